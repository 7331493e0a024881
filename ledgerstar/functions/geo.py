"""Street coordinates stored as text ``"lat, lon"``.

The latitude is the text before the first comma and the longitude the text
after the last one (without a comma both are the whole text); each is trimmed
and read as a plain decimal number, else null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _number(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def parse_lat(coords: Column | str, checked: bool = False) -> Column:
    c = F.col(coords) if isinstance(coords, str) else coords
    lat = _number(F.substring_index(c, ",", 1))
    return F.when(lat.between(-90, 90), lat) if checked else lat


def parse_lon(coords: Column | str, checked: bool = False) -> Column:
    c = F.col(coords) if isinstance(coords, str) else coords
    lon = _number(F.substring_index(c, ",", -1))
    return F.when(lon.between(-180, 180), lon) if checked else lon
