"""Validation and parsing of the ledger's text-coded dates and times.

Malformed text must become null, never an error (ANSI mode raises on a bad
``to_date``), so every parse is guarded by a pattern and uses ``try_`` forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ID_PATTERN = r"^[0-9]{8}$"
# HH:mm:ss with hour 0-23, minutes and seconds 0-59.
STRICT_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# H:M:S with one- or two-digit parts and an optional fraction after the seconds.
LOOSE_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_id(col: Column | str) -> Column:
    """The date a ``yyyyMMdd`` text denotes; null unless it is a real date."""
    c = _c(col)
    return F.when(c.rlike(DATE_ID_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def valid_date_id(col: Column | str) -> Column:
    """True when the text is a real date written ``yyyyMMdd`` (false for null)."""
    return parse_date_id(col).isNotNull()


def valid_time(col: Column | str) -> Column:
    """True for a strict ``HH:mm:ss`` time of day (false for null)."""
    return F.coalesce(_c(col).rlike(STRICT_TIME_PATTERN), F.lit(False))


def hour_of_day(col: Column | str) -> Column:
    """Hour of a loosely written time (``7:5:3``, ``12:00:00.5``); null when invalid."""
    c = _c(col)
    matches = c.rlike(LOOSE_TIME_PATTERN)
    hour = F.regexp_extract(c, LOOSE_TIME_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(c, LOOSE_TIME_PATTERN, 2).try_cast("int")
    second = F.regexp_extract(c, LOOSE_TIME_PATTERN, 3).try_cast("int")
    ok = matches & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(ok, hour)
