"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

An anchor's positives each open a window of scores, from a share of their own score up to it. The windows overlap, and a
search for each would look at most rows several times. Instead the windows' upper ends cut the scores into slots that do
not overlap. Each task keeps the best few rows of every slot. Read from a window's own slot downwards, the slots hold
its best rows in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.nearest_vectors import FOUND, best_scores, ranked
from ledgerstar.llm.scratch import stored
from ledgerstar.llm.vector_tiles import QUERIES_PER_TILE, STEP, as_matrix, best_of_each, chunk_count, same_width, solve_tiles, steps


def find_positives(anchors: DataFrame, rows: DataFrame, chunks: int, n: int) -> DataFrame:
    """The ``n`` best other rows of the anchor's own label, in one sorted list for each anchor."""
    def solve(asked: pa.Table, tile: pa.Table) -> pa.Table:
        own, labels = asked.column("label").to_numpy(), tile.column("label").to_numpy()
        return best_scores(asked, tile, n, lambda q, r: own[q, None] == labels[r])

    best = ranked(solve_tiles(anchors, rows, chunks, solve, FOUND), n, "query_id")
    return best.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))


def best_of_slots(asked: pa.Table, tile: pa.Table, k: int, share: float) -> pa.Table:
    """Within a tile, the ``k`` best rows of another label in each slot of each anchor.

    Slot i holds scores up to that of positive i and above that of the next one. ``share`` is the least share of a
    positive's score that counts.
    """
    anchors, ids = asked.column("id").to_numpy(), tile.column("id").to_numpy()
    own, labels = asked.column("label").to_numpy(), tile.column("label").to_numpy()
    left, right = same_width(as_matrix(asked.column("vector")), as_matrix(tile.column("vector")))
    limits = as_matrix(asked.column("limits"))
    # Where an anchor has fewer positives than others, its last slot is open to the end.
    missing = np.arange(limits.shape[1]) >= np.diff(asked.column("limits").combine_chunks().offsets.to_numpy())[:, None]
    limits[missing] = -np.inf
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for q in steps(len(anchors), STEP[0]):
        best = found[0]
        for r in steps(len(ids), STEP[1]):
            scores = left[q] @ right[r].T
            lowest = np.where(missing[q], np.inf, share * limits[q]).min(axis=1, keepdims=True)
            anchor, row = np.nonzero((scores <= limits[q, :1]) & (scores >= lowest) & (own[q, None] != labels[r]))
            score = scores[anchor, row].astype(np.float64)
            slot = (limits[q][anchor] >= score[:, None]).sum(axis=1)
            more = tuple(map(np.append, best, (anchor, slot, ids[r][row], score)))
            kept = best_of_each(more[0] * (limits.shape[1] + 1) + more[1], more[3], more[2], k)
            best = tuple(x[kept] for x in more)
        found.append((anchors[q][best[0]], *best[1:]))
    return pa.table(dict(zip(("query_id", "slot", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, k: int = 5, percent: int = 80,
                        key: str = "vec_id", vector: str = "vector", label: str = "label") -> DataFrame:
    """For every anchor and each of its positives the ``k`` best rows of another label within the positive's window.

    Positives are the anchor's best other rows of its label by inner product. A window holds the scores from ``percent``
    hundredths of the positive's score up to that score, so a negative positive's window is empty. Of equal scores the
    smaller key comes first. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without a key, label or vector take no part. Keys should be unique: equal anchors are answered once, and other
    repeated rows count each by themselves. An anchor without positives has no rows, and neither has an empty table.
    Scores must be whole numbers under 2^53.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks = -(-n_anchors // QUERIES_PER_TILE) or 1
    chunks = chunk_count(n, blocks, spark.sparkContext.defaultParallelism)
    anchors = rows.where("asks").drop("asks").distinct().withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    tiles = rows.drop("asks").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    positives = stored(find_positives(anchors, tiles, chunks, n_positives), "positives")
    limited = anchors.join(positives.withColumnRenamed("query_id", "id"), "id").select(
        "block", "id", "label", "vector", F.transform("positives", lambda x: x["score"]).alias("limits"))
    slots = solve_tiles(limited, tiles, chunks, lambda asked, tile: best_of_slots(asked, tile, k, percent / 100 - 1e-9),
                        "query_id bigint, slot bigint, vec_id bigint, score double")
    # Slots in order, and the best first within each, give all an anchor's candidates from the best to the last.
    kept = ranked(slots, k, "query_id", "slot").groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "rank", "vec_id", F.col("score").cast("long").alias("score")))).alias("found"))
    windows = positives.join(kept, "query_id").select("query_id", "found", F.posexplode("positives").alias("place", "positive"))
    score = F.col("positive.score").cast("long")
    inside = F.slice(F.filter("found", lambda x: (x["slot"] > F.col("place")) & (100 * x["score"] >= percent * score) & (x["score"] <= score)), 1, k)
    return windows.select(F.col("query_id").alias("anchor_id"), F.col("positive.vec_id").alias("positive_id"), score.alias("positive_score"),
                          F.posexplode(inside).alias("at", "negative")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"), "positive_score",
        F.col("negative.score").alias("negative_score"))
