"""Plain SQL (DuckDB dialect) stating what the index and snapshot jobs return.

Each constant is a plain, single-machine formulation of one job over the tables
``flight_index`` and ``feed_snapshots``; the tests run it with DuckDB on small data and
compare the rows with the Spark job.
"""

# Normalised code: trimmed, upper-cased, empty as NULL.
_N = "nullif(upper(trim({c})), '')"


def _n(c: str) -> str:
    return _N.format(c=c)


PLAUSIBLE = "updated IS NOT NULL AND updated >= 0 AND updated < 100000000000"
VALID_POS = ("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0) "
             "AND lat IS NOT NULL AND lng IS NOT NULL")


def _hav(a_lat: str, a_lng: str, b_lat: str, b_lng: str) -> str:
    return (f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({b_lat} - {a_lat}) / 2), 2) + "
            f"cos(radians({a_lat})) * cos(radians({b_lat})) * pow(sin(radians({b_lng} - {a_lng}) / 2), 2))))")


LATEST_POSITION_SQL = f"""
SELECT hex, doc_id, updated, lat, lng, alt, speed, status FROM (
  SELECT {_n('hex')} AS hex, doc_id, updated, lat, lng, alt, speed, status,
         row_number() OVER (PARTITION BY {_n('hex')} ORDER BY updated DESC, indexed_at DESC, doc_id DESC) AS rn
  FROM flight_index WHERE {PLAUSIBLE} AND {_n('hex')} IS NOT NULL) WHERE rn = 1
"""

POSITIONS_AS_OF_SQL = f"""
SELECT hex, doc_id, updated, lat, lng, alt FROM (
  SELECT {_n('hex')} AS hex, doc_id, updated, lat, lng, alt,
         row_number() OVER (PARTITION BY {_n('hex')} ORDER BY updated DESC, indexed_at DESC, doc_id DESC) AS rn
  FROM flight_index WHERE updated BETWEEN 1773403200 - 3600 AND 1773403200 AND {_n('hex')} IS NOT NULL)
WHERE rn = 1
"""

STALE_AIRCRAFT_SQL = f"""
WITH d AS (SELECT {_n('hex')} AS hex, * EXCLUDE (hex) FROM flight_index WHERE {PLAUSIBLE} AND {_n('hex')} IS NOT NULL),
data_end AS (SELECT max(updated) AS t FROM flight_index WHERE {PLAUSIBLE}),
last AS (SELECT *, row_number() OVER (PARTITION BY hex ORDER BY updated DESC, indexed_at DESC, doc_id DESC) AS rn FROM d)
SELECT hex, doc_id AS last_doc_id, updated AS last_updated, (SELECT t FROM data_end) - updated AS silence_seconds
FROM last WHERE rn = 1 AND lower(trim(status)) = 'en-route' AND updated < (SELECT t FROM data_end) - 3600
"""

DISTINCT_REPORTS_SQL = f"""
SELECT hex, updated, doc_id, copies, lat, lng FROM (
  SELECT {_n('hex')} AS hex, updated, doc_id, lat, lng,
         count(*) OVER (PARTITION BY {_n('hex')}, updated) AS copies,
         row_number() OVER (PARTITION BY {_n('hex')}, updated ORDER BY indexed_at, doc_id) AS rn
  FROM flight_index WHERE updated IS NOT NULL AND {_n('hex')} IS NOT NULL) WHERE rn = 1
"""

AIRCRAFT_TRACK_SQL = f"""
WITH r AS (
  SELECT {_n('hex')} AS hex, updated, lat, lng, alt, min(doc_id) AS doc_id
  FROM flight_index WHERE {PLAUSIBLE} AND lat IS NOT NULL AND lng IS NOT NULL AND {_n('hex')} IS NOT NULL
  GROUP BY ALL)
SELECT hex, row_number() OVER (PARTITION BY hex ORDER BY updated, doc_id) AS seq, doc_id, updated, lat, lng, alt FROM r
"""

FLIGHT_LEGS_SQL = f"""
WITH d AS (SELECT {_n('hex')} AS hex, updated FROM flight_index
           WHERE {PLAUSIBLE} AND {_n('hex')} IS NOT NULL AND {_n('hex')} <> '000000'),
s AS (SELECT hex, updated,
             CASE WHEN updated - lag(updated) OVER (PARTITION BY hex ORDER BY updated) <= 1800 THEN 0 ELSE 1 END AS st
      FROM d),
n AS (SELECT hex, updated, sum(st) OVER (PARTITION BY hex ORDER BY updated ROWS UNBOUNDED PRECEDING) AS leg FROM s)
SELECT hex, CAST(leg AS INTEGER) AS leg_no, min(updated) AS start_updated, max(updated) AS end_updated,
       count(*) AS reports FROM n GROUP BY hex, leg
"""

_POSITIONED = (f"SELECT {_n('hex')} AS hex, doc_id, updated, lat, lng FROM flight_index WHERE {PLAUSIBLE} "
               f"AND {VALID_POS} AND {_n('hex')} IS NOT NULL AND {_n('hex')} <> '000000'")

POSITION_JUMPS_SQL = f"""
WITH d AS ({_POSITIONED}),
p AS (SELECT hex, doc_id, updated, lat, lng,
             lag(doc_id) OVER w AS prev_doc_id, lag(updated) OVER w AS pu, lag(lat) OVER w AS plat,
             lag(lng) OVER w AS plng
      FROM d WINDOW w AS (PARTITION BY hex ORDER BY updated, doc_id)),
q AS (SELECT hex, doc_id, prev_doc_id, updated - pu AS dt_seconds, {_hav('plat', 'plng', 'lat', 'lng')} AS distance_km
      FROM p WHERE prev_doc_id IS NOT NULL)
SELECT *, distance_km / (dt_seconds / 3600.0) AS implied_kmh FROM q
WHERE dt_seconds > 0 AND distance_km / (dt_seconds / 3600.0) > 1500
"""

AIRCRAFT_DAILY_DISTANCE_SQL = f"""
WITH d AS (SELECT {_n('hex')} AS hex, CAST(to_timestamp(updated) AT TIME ZONE 'UTC' AS DATE) AS day, *
             EXCLUDE (hex) FROM flight_index
           WHERE {PLAUSIBLE} AND {_n('hex')} IS NOT NULL AND {_n('hex')} <> '000000'),
a AS (SELECT hex, day, count(*) AS reports, min(updated) AS first_seen, max(updated) AS last_seen,
             max(alt) AS max_alt FROM d GROUP BY hex, day),
p AS (SELECT hex, day, lat, lng, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng FROM d
      WHERE {VALID_POS} WINDOW w AS (PARTITION BY hex, day ORDER BY updated, doc_id)),
s AS (SELECT hex, day, sum({_hav('plat', 'plng', 'lat', 'lng')}) AS km FROM p WHERE plat IS NOT NULL GROUP BY hex, day)
SELECT a.*, coalesce(s.km, 0.0) AS distance_km FROM a LEFT JOIN s USING (hex, day)
"""

NEAREST_AIRCRAFT_SQL = f"""
WITH d AS (SELECT {_n('hex')} AS hex, doc_id, updated, lat, lng FROM flight_index
           WHERE updated >= 1773399600 AND updated < 1773403200 AND {VALID_POS} AND {_n('hex')} IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY hex ORDER BY updated DESC, doc_id DESC) AS rn FROM d),
k AS (SELECT hex, doc_id, {_hav('50.0', '8.0', 'lat', 'lng')} AS distance_km FROM l WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY distance_km, hex) AS INTEGER) AS rank, hex, doc_id, distance_km
FROM k QUALIFY rank <= 5
"""

PROXIMITY_PAIRS_SQL = f"""
WITH d AS (SELECT {_n('hex')} AS hex, lat, lng, alt, updated // 60 * 60 AS minute FROM flight_index
           WHERE {PLAUSIBLE} AND {VALID_POS} AND lower(trim(status)) = 'en-route' AND alt IS NOT NULL
             AND alt >= 300 AND {_n('hex')} IS NOT NULL AND {_n('hex')} <> '000000')
SELECT a.hex AS hex_a, b.hex AS hex_b, to_timestamp(a.minute) AS minute,
       min({_hav('a.lat', 'a.lng', 'b.lat', 'b.lng')}) AS distance_km
FROM d a JOIN d b ON a.minute = b.minute AND a.hex < b.hex AND abs(a.alt - b.alt) < 300
WHERE {_hav('a.lat', 'a.lng', 'b.lat', 'b.lng')} < 10
GROUP BY ALL
"""

BBOX_SEARCH_SQL = """
SELECT doc_id, hex, lat, lng, alt, updated FROM flight_index
WHERE lat BETWEEN 30 AND 60 AND lng BETWEEN -20 AND 40 AND updated >= 1773381600 AND updated < 1773403200
"""

FLIGHT_LOOKUP_SQL = f"""
WITH top AS (SELECT {_n('flight_iata')} AS code, count(*) AS n FROM flight_index
             WHERE {_n('flight_iata')} IS NOT NULL GROUP BY 1 ORDER BY n DESC, code LIMIT 1)
SELECT doc_id, flight_iata, flight_icao, hex, updated, lat, lng, status FROM flight_index
WHERE {_n('flight_iata')} = (SELECT code FROM top) OR {_n('flight_icao')} = (SELECT code FROM top)
"""

_ROUTES = (f"SELECT {_n('dep_icao')} AS dep, {_n('arr_icao')} AS arr, {_n('hex')} AS hex, "
           f"{_n('flight_icao')} AS flight FROM flight_index "
           f"WHERE {_n('dep_icao')} IS NOT NULL AND {_n('arr_icao')} IS NOT NULL")

ROUTE_COUNTS_SQL = f"""
SELECT dep, arr, count(*) AS reports, count(DISTINCT hex) AS aircraft, count(DISTINCT flight) AS flights
FROM ({_ROUTES}) GROUP BY dep, arr
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY aircraft DESC, reports DESC, dep, arr) AS INTEGER) AS rank,
       dep, arr, aircraft, reports
FROM (SELECT dep, arr, count(DISTINCT hex) AS aircraft, count(*) AS reports FROM ({_ROUTES}) GROUP BY dep, arr)
QUALIFY rank <= 10
"""

AIRPORT_TRAFFIC_SQL = f"""
WITH d AS (SELECT {_n('dep_icao')} AS dep, {_n('arr_icao')} AS arr, {_n('hex')} AS hex FROM flight_index),
a AS (SELECT dep AS airport FROM d WHERE dep IS NOT NULL UNION SELECT arr FROM d WHERE arr IS NOT NULL)
SELECT airport,
       (SELECT count(DISTINCT hex) FROM d WHERE d.dep = a.airport) AS departing,
       (SELECT count(DISTINCT hex) FROM d WHERE d.arr = a.airport) AS arriving,
       (SELECT count(*) FROM d WHERE d.dep = a.airport OR d.arr = a.airport) AS reports
FROM a
"""

AIRLINE_ACTIVITY_SQL = f"""
SELECT {_n('airline_icao')} AS airline, to_timestamp(updated // 3600 * 3600) AS hour, count(*) AS reports,
       count(DISTINCT {_n('hex')}) AS aircraft, count(DISTINCT {_n('flight_icao')}) AS flights
FROM flight_index WHERE {PLAUSIBLE} AND {_n('airline_icao')} IS NOT NULL GROUP BY 1, 2
"""

STATUS_COUNTS_SQL = f"""
SELECT to_timestamp(updated // 3600 * 3600) AS hour, nullif(lower(trim(status)), '') AS status, count(*) AS reports
FROM flight_index WHERE {PLAUSIBLE} GROUP BY 1, 2
"""

TYPE_MIX_SQL = f"""
SELECT {_n('airline_icao')} AS airline, {_n('aircraft_icao')} AS aircraft_type,
       count(DISTINCT {_n('hex')}) AS aircraft, count(*) AS reports
FROM flight_index WHERE {_n('airline_icao')} IS NOT NULL AND {_n('aircraft_icao')} IS NOT NULL GROUP BY 1, 2
"""

FLAG_COUNTS_SQL = f"""
SELECT {_n('flag')} AS flag, count(DISTINCT {_n('hex')}) AS aircraft, count(*) AS reports FROM flight_index GROUP BY 1
"""

AIRBORNE_COUNTS_SQL = f"""
SELECT to_timestamp(updated // 600 * 600) AS bucket, count(DISTINCT {_n('hex')}) AS aircraft, count(*) AS reports
FROM flight_index WHERE {PLAUSIBLE} AND lower(trim(status)) = 'en-route' AND {_n('hex')} IS NOT NULL GROUP BY 1
"""

GRID_DENSITY_SQL = f"""
SELECT to_timestamp(updated // 3600 * 3600) AS hour, CAST(floor(lat) AS INTEGER) AS lat_cell,
       CAST(floor(lng) AS INTEGER) AS lng_cell, count(*) AS reports, count(DISTINCT {_n('hex')}) AS aircraft
FROM flight_index WHERE {PLAUSIBLE} AND {VALID_POS} GROUP BY 1, 2, 3
"""

SPEED_ALT_PROFILE_SQL = f"""
SELECT {_n('aircraft_icao')} AS aircraft_type, count(*) AS reports, min(speed) AS min_speed, max(speed) AS max_speed,
       avg(speed) AS avg_speed, min(alt) AS min_alt, max(alt) AS max_alt, avg(alt) AS avg_alt
FROM flight_index WHERE lower(trim(status)) = 'en-route' AND {_n('aircraft_icao')} IS NOT NULL GROUP BY 1
"""

ROUTE_CHANGES_SQL = f"""
WITH d AS (SELECT {_n('flight_icao')} AS flight_icao, CAST(to_timestamp(updated) AT TIME ZONE 'UTC' AS DATE) AS day,
                  {_n('dep_icao')} || '-' || {_n('arr_icao')} AS route
           FROM flight_index WHERE {PLAUSIBLE} AND {_n('flight_icao')} IS NOT NULL
             AND {_n('dep_icao')} IS NOT NULL AND {_n('arr_icao')} IS NOT NULL)
SELECT flight_icao, day, count(DISTINCT route) AS routes, list_sort(list(DISTINCT route)) AS route_list
FROM d GROUP BY 1, 2 HAVING count(DISTINCT route) >= 2
"""

IMPLAUSIBLE_VALUES_SQL = """
SELECT doc_id, 'lat_range' AS rule, lat AS value FROM flight_index WHERE lat < -90 OR lat > 90
UNION ALL SELECT doc_id, 'lng_range', lng FROM flight_index WHERE lng < -180 OR lng > 180
UNION ALL SELECT doc_id, 'null_island', lat FROM flight_index WHERE lat = 0 AND lng = 0
UNION ALL SELECT doc_id, 'alt_range', alt FROM flight_index WHERE alt < 0 OR alt > 20000
UNION ALL SELECT doc_id, 'speed_range', speed FROM flight_index WHERE speed < 0 OR speed > 1300
UNION ALL SELECT doc_id, 'dir_range', dir FROM flight_index WHERE dir < 0 OR dir >= 360
UNION ALL SELECT doc_id, 'time_unit', CAST(updated AS DOUBLE) FROM flight_index
  WHERE updated < 0 OR updated >= 100000000000
"""

CODE_FORMAT_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT doc_id, '{f}' AS field, {f} AS value FROM flight_index WHERE {f} IS NOT NULL "
    f"AND NOT regexp_full_match({f}, '{p}')"
    for f, p in (
        ("hex", "[0-9A-F]{6}"), ("dep_icao", "[A-Z]{4}"), ("arr_icao", "[A-Z]{4}"), ("dep_iata", "[A-Z]{3}"),
        ("arr_iata", "[A-Z]{3}"), ("airline_icao", "[A-Z]{3}"), ("airline_iata", "[A-Z0-9]{2}"),
        ("flight_icao", "[A-Z]{3}[0-9]{1,4}"), ("flight_iata", "[A-Z0-9]{2}[0-9]{1,4}"))
)

REGISTRATION_CONFLICTS_SQL = f"""
WITH d AS (SELECT DISTINCT {_n('hex')} AS hex,
                  nullif(regexp_replace(upper(trim(reg_number)), '[\\p{{Pd}}\\x{{2212}}]', '-', 'g'), '') AS reg
           FROM flight_index)
SELECT hex, count(*) AS registrations, list_sort(list(reg)) AS regs FROM d
WHERE hex IS NOT NULL AND reg IS NOT NULL GROUP BY hex HAVING count(*) >= 2
"""

_FIELDS = ("hex, reg_number, flag, lat, lng, alt, dir, speed, flight_number, flight_icao, flight_iata, dep_icao, "
           "dep_iata, arr_icao, arr_iata, airline_icao, airline_iata, aircraft_icao, updated, status")

INDEX_DUPLICATES_SQL = f"""
SELECT doc_id, first_doc_id FROM (
  SELECT doc_id, first_value(doc_id) OVER (PARTITION BY {_FIELDS} ORDER BY indexed_at, doc_id) AS first_doc_id
  FROM flight_index) WHERE doc_id <> first_doc_id
"""

INDEX_LAG_SQL = f"""
SELECT to_timestamp(epoch_us(indexed_at) // 3600000000 * 3600) AS hour, count(*) AS documents,
       min(epoch_us(indexed_at) / 1e6 - updated) AS min_lag, max(epoch_us(indexed_at) / 1e6 - updated) AS max_lag,
       avg(epoch_us(indexed_at) / 1e6 - updated) AS avg_lag,
       count(*) FILTER (WHERE epoch_us(indexed_at) / 1e6 - updated > 600) AS late
FROM flight_index WHERE {PLAUSIBLE} GROUP BY 1
"""

REPEATED_SNAPSHOTS_SQL = """
SELECT snapshot_id, first_snapshot_id FROM (
  SELECT snapshot_id, first_value(snapshot_id) OVER (PARTITION BY body ORDER BY polled_at, snapshot_id)
         AS first_snapshot_id FROM feed_snapshots WHERE length(body) > 0)
WHERE snapshot_id <> first_snapshot_id
"""

APPROX_TOP_ROUTES_SQL = f"""
WITH c AS (SELECT dep, arr, count(*) AS n FROM ({_ROUTES}) GROUP BY dep, arr)
SELECT dep, arr, CAST(n AS DOUBLE) AS reports_est FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

FLIGHT_LOG_SQL = f"""
WITH d AS (
  SELECT {_n('hex')} AS hex, doc_id, updated, alt, lower(trim(status)) AS state, {_n('dep_icao')} AS dep,
         {_n('arr_icao')} AS arr FROM flight_index
  WHERE {PLAUSIBLE} AND lower(trim(status)) IN ('scheduled', 'en-route', 'landed') AND {_n('hex')} <> '000000'
        AND {_n('dep_icao')} IS NOT NULL AND {_n('arr_icao')} IS NOT NULL),
n AS (SELECT *, lag((state, dep, arr)) OVER w AS before, lead((state, dep, arr)) OVER w AS after FROM d
      WINDOW w AS (PARTITION BY hex ORDER BY updated, doc_id)),
r AS (SELECT *, sum(CASE WHEN before IS NOT DISTINCT FROM (state, dep, arr) THEN 0 ELSE 1 END)
             OVER (PARTITION BY hex ORDER BY updated, doc_id) AS run FROM n)
SELECT arg_min(doc_id, (updated, doc_id)) AS first_doc_id, hex, dep, arr, min(updated) AS first_updated,
       max(updated) AS last_updated, count(*) AS reports, max(alt) AS max_alt,
       bool_or(before IS NOT DISTINCT FROM ('scheduled', dep, arr)) AS took_off,
       bool_or(after IS NOT DISTINCT FROM ('landed', dep, arr)) AS landed
FROM r WHERE state = 'en-route' GROUP BY hex, dep, arr, run
"""

AIRPORT_DIRECTORY_SQL = f"""
WITH e AS (
  SELECT {_n('dep_icao')} AS airport, {_n('dep_iata')} AS iata, lat, lng, lower(trim(status)) = 'scheduled' AS here
  FROM flight_index
  UNION ALL
  SELECT {_n('arr_icao')}, {_n('arr_iata')}, lat, lng, lower(trim(status)) = 'landed' FROM flight_index),
c AS (SELECT airport, iata, row_number() OVER (PARTITION BY airport ORDER BY iata IS NULL, count(*) DESC, iata) AS k
      FROM e WHERE airport IS NOT NULL GROUP BY airport, iata),
p AS (SELECT airport, quantile_disc(lat, 0.5) AS lat, quantile_disc(lng, 0.5) AS lng, count(*) AS positions
      FROM e WHERE here AND {VALID_POS} GROUP BY airport)
SELECT airport, iata, lat, lng, coalesce(positions, 0) AS positions FROM c LEFT JOIN p USING (airport) WHERE k = 1
"""


def _changes(field: str) -> str:
    value = f"regexp_replace({_n(field)}, '[\\p{{Pd}}\\x{{2212}}]', '-', 'g')" if field == "reg_number" else _n(field)
    return f"""
SELECT doc_id, '{field}' AS field, hex, prev_doc_id, updated, old_value, new_value FROM (
  SELECT doc_id, hex, updated, value AS new_value, lag(value) OVER w AS old_value, lag(doc_id) OVER w AS prev_doc_id
  FROM (SELECT doc_id, updated, {_n('hex')} AS hex, {value} AS value FROM flight_index WHERE {PLAUSIBLE})
  WHERE hex IS NOT NULL AND value IS NOT NULL WINDOW w AS (PARTITION BY hex ORDER BY updated, doc_id))
WHERE old_value <> new_value"""


AIRCRAFT_IDENTITY_CHANGES_SQL = " UNION ALL ".join(_changes(f) for f in ("reg_number", "aircraft_icao", "flag"))

#: Job name -> SQL statement of its result.
INDEX_SQL = {
    "latest_position": LATEST_POSITION_SQL,
    "positions_as_of": POSITIONS_AS_OF_SQL,
    "stale_aircraft": STALE_AIRCRAFT_SQL,
    "distinct_reports": DISTINCT_REPORTS_SQL,
    "aircraft_track": AIRCRAFT_TRACK_SQL,
    "flight_legs": FLIGHT_LEGS_SQL,
    "position_jumps": POSITION_JUMPS_SQL,
    "aircraft_daily_distance": AIRCRAFT_DAILY_DISTANCE_SQL,
    "nearest_aircraft": NEAREST_AIRCRAFT_SQL,
    "proximity_pairs": PROXIMITY_PAIRS_SQL,
    "bbox_search": BBOX_SEARCH_SQL,
    "flight_lookup": FLIGHT_LOOKUP_SQL,
    "route_counts": ROUTE_COUNTS_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "airport_traffic": AIRPORT_TRAFFIC_SQL,
    "airline_activity": AIRLINE_ACTIVITY_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "type_mix": TYPE_MIX_SQL,
    "flag_counts": FLAG_COUNTS_SQL,
    "airborne_counts": AIRBORNE_COUNTS_SQL,
    "grid_density": GRID_DENSITY_SQL,
    "speed_alt_profile": SPEED_ALT_PROFILE_SQL,
    "route_changes": ROUTE_CHANGES_SQL,
    "implausible_values": IMPLAUSIBLE_VALUES_SQL,
    "code_format_violations": CODE_FORMAT_VIOLATIONS_SQL,
    "registration_conflicts": REGISTRATION_CONFLICTS_SQL,
    "index_duplicates": INDEX_DUPLICATES_SQL,
    "index_lag": INDEX_LAG_SQL,
    "repeated_snapshots": REPEATED_SNAPSHOTS_SQL,
    "approx_top_routes": APPROX_TOP_ROUTES_SQL,
    "flight_log": FLIGHT_LOG_SQL,
    "airport_directory": AIRPORT_DIRECTORY_SQL,
    "aircraft_identity_changes": AIRCRAFT_IDENTITY_CHANGES_SQL,
}
