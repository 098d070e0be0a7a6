"""Normalising codes and labels as they arrive from the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Leading or trailing white space, Unicode spaces included.
_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove surrounding white space (any Unicode space, not only ASCII blanks)."""
    return F.regexp_replace(c, _SPACE, "")


def norm_code(c: Column) -> Column:
    """Trimmed, upper-cased code; empty text becomes NULL."""
    t = F.upper(strip(c))
    return F.when(t != "", t)


def norm_label(c: Column) -> Column:
    """Trimmed, lower-cased label (flight status); empty text becomes NULL."""
    t = F.lower(strip(c))
    return F.when(t != "", t)


#: Unicode dash punctuation (general category Pd) and the minus sign, written as '-'.
_DASHES = r"[\p{Pd}\x{2212}]"


def norm_registration(c: Column) -> Column:
    """Registration compared across spellings: trimmed, upper-cased, every dash as '-'."""
    t = F.regexp_replace(F.upper(strip(c)), _DASHES, "-")
    return F.when(t != "", t)
