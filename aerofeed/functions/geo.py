"""Geodesy on a sphere of radius 6371.0 km, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def valid_position(lat: Column, lng: Column) -> Column:
    """Latitude in [-90, 90], longitude in [-180, 180], and not the 0, 0 placeholder."""
    return (lat.isNotNull() & lng.isNotNull() & lat.between(-90, 90) & lng.between(-180, 180)
            & ~((lat == 0) & (lng == 0)))


def to_xyz_km(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates in km; straight-line distance never exceeds great-circle."""
    p, l = F.radians(lat), F.radians(lng)
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)
