"""A filter of fixed size for hashes: what it lets through may be wanted, what it stops is not."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 22


def hash_filter(wanted: DataFrame) -> np.ndarray:
    """Mark the hashes in the only column of ``wanted``, modulo ``FILTER_BITS``: half a megabyte for any number of rows."""
    marks = np.zeros(FILTER_BITS, bool)
    places = wanted.select(F.pmod(F.col(wanted.columns[0]), F.lit(FILTER_BITS)).cast("int").alias("place")).distinct().toArrow()
    marks[places.column("place").to_numpy()] = True
    return np.packbits(marks)


def passes(filtered: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the filter lets through."""
    place = hashes.view(np.int64) % FILTER_BITS
    return (filtered[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
