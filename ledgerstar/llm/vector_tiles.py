"""Compare query vectors with all rows in tiles: a block of queries against a chunk of rows, each of bounded size.

Tiles spread over all tasks. A tile keeps only the best rows of each query, and these are merged afterwards, so neither
queries nor rows ever meet in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_PER_TILE, ROWS_PER_TILE, LEAST_ROWS = 1 << 16, 1 << 18, 1 << 12
#: Queries and rows whose scores are held at one time.
STEP = 128, 8192


def quantised(vector: str, scale: int) -> Column:
    """Every component times ``scale``, rounded down; null for a vector that is null or has a null or non-finite component.

    The result is as exact as single precision, which loses nothing of components that come in it."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("float")))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as rows of a matrix; a shorter vector is filled up with zeros."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    lengths = np.concatenate([np.zeros(0, np.int64), *(np.diff(x.offsets.to_numpy()) for x in chunks)]).astype(np.int64)
    values = np.concatenate([np.zeros(0), *(x.flatten().to_numpy(zero_copy_only=False) for x in chunks)])
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices with as many columns, filled up with zeros, in the smallest type that gives exact products of whole numbers."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    longest = np.prod([np.sqrt((x * x).sum(axis=1).max(initial=0)) for x in (a, b)])
    kind = np.float32 if longest < 2**24 else np.float64
    return a.astype(kind), b.astype(kind)


def best_of_each(group: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group; of equal scores the smaller key comes first."""
    order = np.lexsort((key, -score, group))
    return order[np.arange(len(order)) - np.searchsorted(group[order], group[order]) < k]


def chunk_count(rows: int, blocks: int, tasks: int) -> int:
    """Into how many chunks to deal the rows: small enough for a task, and tiles enough for all tasks."""
    return max(-(-rows // ROWS_PER_TILE), min(tasks, rows // LEAST_ROWS) // max(blocks, 1), 1)


def solve_tiles(queries: DataFrame, rows: DataFrame, chunks: int, solve, schema: str) -> DataFrame:
    """Apply ``solve(queries, rows)`` to every tile.

    Both tables have a column ``block`` that says which tiles they take part in, and ``rows`` a column ``id`` to deal them
    by. Every block of queries meets every chunk of the rows sent to it.
    """
    # Renaming tells the columns of both tables apart where one was made from the other.
    everywhere = queries.select(*(F.col(c).alias(c) for c in queries.columns)).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
    return everywhere.groupBy("block", "chunk").cogroup(dealt.groupBy("block", "chunk")).applyInArrow(solve, schema)


def steps(n: int, size: int):
    """Slices that cover ``n`` rows."""
    return (slice(i, i + size) for i in range(0, n, size))
