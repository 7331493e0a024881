"""Exact top-k search by inner product: every query's best rows, found cell by cell.

Pivots cut the space into cells. A summary of each cell (how far its queries and its nearest rows lie from the pivot) gives
a score that the k best rows of all its queries reach for sure. A row is sent to the queries of a cell only if it can reach
that score. Where the vectors form no groups, as in random data, nearly every row can, and the search compares all; the
tiles stay bounded all the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.vector_tiles import QUERIES_PER_TILE, STEP, as_matrix, best_of_each, chunk_count, same_width, solve_tiles, steps

PIVOTS = 128
FOUND = "query_id bigint, vec_id bigint, score double"


def fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """The vectors with ``width`` columns; further components are nothing to any pivot."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(width - vectors.shape[1], 0))))


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector from every pivot."""
    inside = fitted(vectors, pivots.shape[1])
    squares = (vectors**2).sum(axis=1)[:, None] - 2 * inside @ pivots.T + (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def cell_summary(rows: DataFrame, pivots: np.ndarray, k: int) -> dict[int, dict]:
    """For each pivot's cell: its rows and queries, the distance of its farthest query and of its ``k + 1`` nearest rows."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(as_matrix(batch.column("vector")), pivots)
            cell, asks = far.argmin(axis=1), batch.column("asks").to_numpy(zero_copy_only=False)
            radius = far[np.arange(len(far)), cell]
            yield pa.RecordBatch.from_pylist([
                {"cell": int(c), "n": int(mine.sum()), "asking": int((mine & asks).sum()), "reach": float(radius[mine & asks].max(initial=0)),
                 "nearest": np.sort(radius[mine])[:k + 1].tolist()} for c in np.unique(cell) for mine in [cell == c]], schema)

    schema = pa.schema([("cell", pa.int32()), ("n", pa.int64()), ("asking", pa.int64()), ("reach", pa.float64()), ("nearest", pa.list_(pa.float64()))])
    parts = rows.select("asks", "vector").mapInArrow(summarise, "cell int, n bigint, asking bigint, reach double, nearest array<double>")

    def merged(parts: DataFrame, *by: str) -> DataFrame:
        few = F.slice(F.array_sort(F.flatten(F.collect_list("nearest"))), 1, k + 1)
        return parts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("asking").alias("asking"), F.max("reach").alias("reach"), few.alias("nearest"))

    some = merged(parts.withColumn("part", F.spark_partition_id() % 1000), "cell", "part")
    return {row["cell"]: row.asDict() for row in merged(some, "cell").collect()}

def sure_scores(summary: dict[int, dict], pivots: np.ndarray, k: int) -> np.ndarray:
    """For each cell a score that the ``k`` best other rows of each of its queries reach."""
    norms = np.linalg.norm(pivots, axis=1)
    sure = np.full(len(pivots), -np.inf)
    for i, cell in summary.items():
        # With q = p + a and x = s + b for pivots p and s: qx >= ps - |p||b| - |a||s| - |a||b|.
        least = np.concatenate([pivots[i] @ pivots[j] - norms[i] * r - cell["reach"] * (norms[j] + r)
                                for j, other in summary.items() for r in [np.array(other["nearest"])]])
        if len(least) > k:
            sure[i] = np.sort(least)[-k - 1]  # one of these rows may be the query itself
    return sure


def deal_cells(summary: dict[int, dict], pivots: np.ndarray, size: int) -> np.ndarray:
    """First and last block of each cell's queries: cells beside each other share a block, a large cell has several."""
    left, order = set(summary), []
    while left:
        near = {i: float(((pivots[i] - pivots[order[-1]])**2).sum()) if order else i for i in left}
        order.append(min(near, key=near.get))
        left.remove(order[-1])
    ranges, before = np.full((len(pivots), 2), [0, -1]), 0
    for i in order:
        if summary[i]["asking"]:
            ranges[i] = before // size, (before + summary[i]["asking"] - 1) // size
            before += summary[i]["asking"]
    return ranges


def sent_rows(rows: DataFrame, pivots: np.ndarray, reach: np.ndarray, sure: np.ndarray, blocks: np.ndarray) -> DataFrame:
    """Every row once for each block of queries that it may be a result of."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(len(batch), STEP[1]):
                some = batch.slice(part.start, part.stop - part.start)
                vectors = as_matrix(some.column("vector"))
                norms = np.linalg.norm(vectors, axis=1)[:, None]
                most = fitted(vectors, pivots.shape[1]) @ pivots.T + norms * reach
                wanted = most >= sure - 1e-9 * (1 + norms * (np.linalg.norm(pivots, axis=1) + reach))
                for block in range(blocks.max(initial=-1) + 1):
                    cells = (blocks[:, 0] <= block) & (block <= blocks[:, 1])
                    own = some.filter(pa.array(wanted[:, cells].any(axis=1)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), block, np.int32)), own.column("id"), own.column("vector")], ["block", "id", "vector"])

    return rows.select("id", "vector").mapInArrow(send, f"block int, id bigint, vector {rows.schema['vector'].dataType.simpleString()}")


def placed_queries(rows: DataFrame, pivots: np.ndarray, blocks: np.ndarray) -> DataFrame:
    """Every query in the block, or one of the blocks, of its cell."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last = blocks[distances(as_matrix(batch.column("vector")), pivots).argmin(axis=1)].T
            block = first + batch.column("deal").to_numpy() % np.maximum(last - first + 1, 1)
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), batch.column("id"), batch.column("vector")], ["block", "id", "vector"])

    # Equal queries are answered once.
    asking = rows.where("asks").select("id", "vector").distinct()
    return asking.withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(1 << 30))).mapInArrow(
        place, f"block int, id bigint, vector {rows.schema['vector'].dataType.simpleString()}")


def best_scores(queries: pa.Table, rows: pa.Table, k: int, wanted=None) -> pa.Table:
    """The ``k`` best rows of each query within a tile; ``wanted(query slice, row slice)`` may rule out pairs."""
    asked, ids = queries.column("id").to_numpy(), rows.column("id").to_numpy()
    left, right = same_width(as_matrix(queries.column("vector")), as_matrix(rows.column("vector")))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for q in steps(len(asked), STEP[0]):
        best = found[0]
        for r in steps(len(ids), STEP[1]):
            scores = left[q] @ right[r].T
            scores[asked[q, None] == ids[r]] = -np.inf
            if wanted is not None:
                scores[~wanted(q, r)] = -np.inf
            n = scores.shape[1]
            least = np.partition(scores, n - k, axis=1)[:, n - k, None] if n > k else -np.inf
            query, row = np.nonzero((scores >= least) & (scores > -np.inf))
            more = (np.append(best[0], query), np.append(best[1], ids[r][row]), np.append(best[2], scores[query, row].astype(np.float64)))
            kept = best_of_each(more[0], more[2], more[1], k)
            best = tuple(x[kept] for x in more)
        found.append((asked[q][best[0]], *best[1:]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def ranked(found: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` best of all tiles, numbered from 1."""
    best_first = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For every query the ``k`` other rows with the greatest inner products: query_id, rank, vec_id and score.

    Of equal scores the smaller key comes first. Rows without a key or a vector take no part; components must be finite.
    Rows with the query's own key are no results; otherwise repeated rows count each by themselves. Queries that share a
    key but differ get the best rows of them all. A shorter vector counts as filled up with zeros. An empty table gives no rows. Products of whole numbers are exact up to 2^53.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    picked = rows.select("vector").orderBy(F.xxhash64("id"), "vector").limit(PIVOTS).toArrow().column("vector")
    if not len(picked):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    pivots = np.unique(as_matrix(picked), axis=0)
    summary = cell_summary(rows, pivots, k)
    reach = np.array([summary[i]["reach"] if i in summary else 0 for i in range(len(pivots))])
    blocks = deal_cells(summary, pivots, QUERIES_PER_TILE)
    sent = sent_rows(rows, pivots, reach, sure_scores(summary, pivots, k), blocks)
    chunks = chunk_count(sum(x["n"] for x in summary.values()), int(blocks.max(initial=-1)) + 1, spark.sparkContext.defaultParallelism)
    found = solve_tiles(placed_queries(rows, pivots, blocks), sent, chunks, lambda queries, tile: best_scores(queries, tile, k), FOUND)
    return ranked(found, k, "query_id").select("query_id", "rank", "vec_id", "score")
