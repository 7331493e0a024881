"""Cut a corpus into shards of nearly equal bytes, ordered by text, with one exchange of the texts.

Equal texts get neighbouring keys, so copies end up side by side. The shard boundaries come from a histogram sort:
count the bytes below candidate boundaries, look closer only where a boundary must fall, and repeat until it is exact
enough. The counting reads a narrow table of keys and sizes, never the texts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.scratch import stored

KEY_BITS = 63


def splitters(keys: DataFrame, shards: int, tolerance: float = 0.002, bits: int = 10) -> list[int]:
    """``shards - 1`` boundaries of column ``key`` (0 to 2^63 - 1) between which column ``size`` sums to equal parts.

    Each pass splits every interval that holds a boundary into 2^bits parts and counts their bytes and rows, at most
    ``shards * 2^bits`` sums. An interval is fine enough when it holds one row or ``tolerance`` of a shard.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    found: dict[int, int] = {}
    opened = {0: (0, list(range(1, shards)))}  # interval: bytes below it, boundaries in it
    shift = KEY_BITS
    while opened and total:
        finer = max(shift - bits, 0)
        counts = (keys.where(F.shiftright("key", shift).isin(list(opened)) if shift < KEY_BITS else F.lit(True))
                  .groupBy(F.shiftright("key", finer).alias("part")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))
        inside: dict[int, list] = {}
        for row in sorted(counts.collect()):
            inside.setdefault(row.part >> (shift - finer), []).append(row)
        next_opened: dict[int, tuple[int, list[int]]] = {}
        for interval, (below, wanted) in opened.items():
            wanted = list(wanted)
            for row in inside[interval]:
                while wanted and below + row.bytes >= total * wanted[0] / shards:
                    boundary = wanted.pop(0)
                    if row.rows > 1 and row.bytes > tolerance * total / shards and finer:
                        next_opened.setdefault(row.part, (below, []))[1].append(boundary)
                    else:
                        after = below + row.bytes - total * boundary / shards < total * boundary / shards - below
                        found[boundary] = (row.part + after) << finer
                below += row.bytes
        opened, shift = next_opened, finer
    return [found[i] for i in sorted(found)]


def shard_of(key: Column, boundaries: list[int]) -> Column:
    """Number of boundaries at or below the key."""
    return reduce(lambda a, b: a + b, ((key >= F.lit(b)).cast("int") for b in boundaries), F.lit(0))


def place_among(key: Column, group: Column, boundaries: list[list[int]]) -> Column:
    """Number of boundaries at or below the key in its group's list."""
    own = F.element_at(F.array(*(F.array(*map(F.lit, b)).cast("array<bigint>") for b in boundaries)), group + 1)
    return F.size(F.filter(own, lambda b: b <= key))


def shard_documents(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text", row_bytes: int = 16) -> DataFrame:
    """Every document with its shard (0 to ``shards - 1``) and its slot, gapless from 0 within the shard.

    A document weighs the UTF-8 bytes of its text plus ``row_bytes``; a null text has no bytes. Shards weigh the same,
    to within one document. Slots follow the texts' keys, so copies of one text stand side by side, in one shard or in
    neighbouring ones: a text that makes up a third of the corpus is cut too. Each document's row may be repeated. An
    empty table gives an empty result. The result is stored in shard order, with its texts.
    """
    raw = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    keyed = (docs.select(F.col(key), F.col(text).alias("text"), F.octet_length(raw).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
             .withColumn("size", F.col("size") + row_bytes)
             .withColumn("key", F.shiftleft("text_crc32", 31) + F.pmod(F.xxhash64(key), F.lit(1 << 31))))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Shards are cut into ranges of equal weight, one or more for each partition. More ranges are refined in smaller steps.
    pieces = -(-partitions // shards)
    ranges = shards * pieces
    boundaries = splitters(stored(keyed.select("key", "size"), "shard_keys"), ranges, min(0.002 * pieces, 0.1), max(2, 16 - math.ceil(math.log2(ranges))))
    shard = shard_of(F.col("key"), boundaries[pieces - 1::pieces])
    inner = [boundaries[i * pieces:(i + 1) * pieces - 1] for i in range(shards)]
    dealt = stored(keyed.withColumn("shard", shard).withColumn("range", F.col("shard") * pieces + place_among(F.col("key"), F.col("shard"), inner))
                   .repartitionById(ranges, F.col("range"))
                   .sortWithinPartitions("key").withColumn("place", F.monotonically_increasing_id()), "shards")
    # One row for each range.
    parts = dealt.groupBy("shard", "range").agg(F.min("place").alias("start"), F.count("*").alias("rows")).withColumn(
        "before", F.expr("sum(rows) over (partition by shard order by range) - rows"))
    return dealt.join(F.broadcast(parts), ["shard", "range"]).select(
        key, "text", "size", "text_crc32", "shard", (F.col("place") - F.col("start") + F.col("before")).alias("slot"))
