"""Find passages of benchmark items in a corpus with a positional inverted index.

An item's passage is a run of ``window`` words. To look a passage up, start from its rarest words: fetch where they
stand in the corpus, and subtract their places in the item. If up to three words of a passage may differ, one of any four
agrees, so the four rarest find every near passage. Each posting holds a byte for every word around it, which rules out
most alignments; only the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.hash_filter import hash_filter, passes
from ledgerstar.llm.scratch import stored
from ledgerstar.llm.word_blocks import NOT_ALPHANUMERIC, Words, split_words, texts_of


def alphanumeric_words(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    for start, end, texts in texts_of(column).blocks():
        yield start, end, split_words(texts, NOT_ALPHANUMERIC, lower=True)


def item_words(items: DataFrame, key: str, text: str) -> DataFrame:
    """Item ids and the hashes of their words in order; items without words are left out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in alphanumeric_words(batch.column(1)):
                listed = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), listed], ["item", "words"])

    return (items.select(F.coalesce(F.col(key).cast("string"), F.lit("")), text)
            .mapInArrow(read, "item string, words array<bigint>").where(F.size("words") > 0))


def word_counts(docs: DataFrame, text: str, wanted: np.ndarray) -> DataFrame:
    """How often the words that pass the filter occur in the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words.hashes[passes(shared.value, words.hashes)] for _, _, words in alphanumeric_words(batch.column(0))]
            if found:
                word, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def surroundings(words: np.ndarray, first: np.ndarray, row: np.ndarray, at: np.ndarray, window: int, outside: int) -> pa.Array:
    """A byte for every word less than ``window`` places from each ``at``; ``outside`` stands for those beyond its text."""
    places = at[:, None] + np.arange(1 - window, window)
    inside = (places >= first[row][:, None]) & (places < first[row + 1][:, None])
    marks = np.full(places.shape, outside, np.uint8)
    marks[inside] = words[places[inside]] % np.uint64(254) + np.uint64(2)
    ends = np.arange(len(at) + 1, dtype=np.int32) * np.int32(2 * window - 1)
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(marks)])


def rarest_words(items: DataFrame, counts: DataFrame, window: int, near: int) -> DataFrame:
    """Of every window of every item, one more of its rarest words than may differ, with their places and surroundings.

    Words that the corpus lacks are among the rarest, but have no postings and are left out."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, ns in enumerate(batch.column("ns").to_pylist()):
                n = np.array(ns)
                size = min(window, len(n))
                views = sliding_window_view(n, size)
                rarest = np.argsort(views, axis=1, kind="stable")[:, :size - min(near, size) + 1]
                places = np.unique(rarest + np.arange(len(views))[:, None])
                rows += [(item, place) for place in places[n[places] > 0]]
            item, place = np.array(rows, np.int64).reshape(-1, 2).T
            first, hashes = batch.column("words").offsets.to_numpy(), batch.column("words").values.to_numpy()
            at = first[item] + place
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(item)), batch.column("words").take(pa.array(item)), pa.array(place, pa.int32()),
                 pa.array(hashes[at]), surroundings(hashes.view(np.uint64), first, item, at, window, 0)],
                ["item", "words", "place", "word", "around"])

    listed = (items.withColumn("row", F.monotonically_increasing_id())
              .select("row", "item", "words", F.posexplode("words").alias("place", "word"))
              .join(counts, "word", "left")
              .groupBy("row").agg(F.first("item").alias("item"), F.first("words").alias("words"),
                                  F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n")))).alias("ns"))
              .select("item", "words", F.col("ns.n").alias("ns")))
    return listed.mapInArrow(pick, "item string, words array<bigint>, place int, word bigint, around binary")


def postings(docs: DataFrame, key: str, text: str, wanted: np.ndarray, window: int) -> DataFrame:
    """The positional index: word, document, place and surroundings of every occurrence of the words that pass the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    kind = docs.schema[key].dataType.simpleString()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, words in alphanumeric_words(batch.column(1)):
                at = np.flatnonzero(passes(shared.value, words.hashes))
                doc = np.searchsorted(words.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.hashes[at].view(np.int64)), batch.column(0).take(pa.array(doc + start)),
                     pa.array(at - words.first[doc], pa.int32()), surroundings(words.hashes, words.first, doc, at, window, 1)],
                    ["word", "doc", "at", "found"])

    return docs.select(key, text).mapInArrow(post, f"word bigint, doc {kind}, at int, found binary")


def may_be_near(aligned: DataFrame, window: int, near: int) -> DataFrame:
    """Drop alignments whose surroundings, ``around`` and ``found``, agree in too few places of every window."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, found = (texts_of(batch.column(name)).data.reshape(-1, 2 * window - 1) for name in ("around", "found"))
            agree = sliding_window_view(wanted == found, window, axis=1).sum(axis=2).max(axis=1, initial=0)
            least = np.minimum(batch.column("length").to_numpy(), near)
            yield batch.filter(pa.array(agree >= least)).drop_columns(["around", "found"])

    return aligned.mapInArrow(compare, aligned.drop("around", "found").schema)


def mark_aligned(words: np.ndarray, item: np.ndarray, shift: int, window: int, near: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the text covered by windows of the item that agree fully, and in at least ``near`` words."""
    low, high = max(shift, 0), min(shift + len(item), len(words))
    size = min(window, len(item))
    if high - low < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    agree = sliding_window_view(words[low:high] == item[low - shift:high - shift], size).sum(axis=1)
    spread = np.arange(size)
    return tuple(np.unique(np.flatnonzero(agree >= least)[:, None] + spread) + low for least in (size, min(near, size)))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                            item_key: str = "item_id", item_text: str = "text", window: int = 13, near: int = 10) -> DataFrame:
    """Per document: words, words inside passages of benchmark items, words inside near passages, and the items found.

    A passage is ``window`` consecutive words of an item; a shorter item is one passage. In a near passage at least
    ``near`` words agree at their places. Words ignore the case of A to Z. Null and empty texts have no words and no
    passages; neither have items without words. Items that share an id count once. Repeated documents are each reported.
    An empty table of either kind is fine.
    """
    listed = stored(item_words(items, item_key, item_text), "benchmark_words")
    counts = word_counts(docs, text, hash_filter(listed.select(F.explode("words").alias("word"))))
    anchors = stored(rarest_words(listed, counts, window, near), "benchmark_anchors")
    index = postings(docs, key, text, hash_filter(anchors.select("word")), window)
    wanted = anchors.select("item", "place", "word", "around", F.size("words").alias("length"), F.xxhash64("words").alias("version"))
    aligned = may_be_near(index.join(wanted, "word").select("doc", "item", "version", "length", (F.col("at") - F.col("place")).alias("shift"),
                                                            "around", "found"), window, near).distinct()
    bodies = listed.select("item", "words", F.xxhash64("words").alias("version")).distinct()
    found = (aligned.join(bodies, ["item", "version"]).groupBy("doc")
             .agg(F.collect_list(F.struct("item", "shift", "words")).alias("aligned")))
    kind = docs.schema[key].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in alphanumeric_words(batch.column(1)):
                hits, nears, names = np.zeros(end - start, np.int64), np.zeros(end - start, np.int64), [[] for _ in range(end - start)]
                lists = batch.column(2).slice(start, end - start)
                for row in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
                    own = words.hashes[words.first[row]:words.first[row + 1]].view(np.int64)
                    hit, close, items_hit = np.zeros(len(own), bool), np.zeros(len(own), bool), set()
                    candidates = lists[int(row)].values
                    bodies_of = candidates.field("words")
                    for i, (item, shift) in enumerate(zip(candidates.field("item").to_pylist(), candidates.field("shift").to_pylist(), strict=True)):
                        exact, some = mark_aligned(own, bodies_of[i].values.to_numpy(), shift, window, near)
                        hit[exact], close[some] = True, True
                        if len(exact):
                            items_hit.add(item)
                    hits[row], nears[row], names[row] = hit.sum(), close.sum(), sorted(items_hit)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(words.counts, pa.int64()), pa.array(hits), pa.array(nears),
                     pa.array(names, pa.list_(pa.string()))], ["doc", "n_words", "n_hit", "n_near", "items"])

    own_key = F.col(key).eqNullSafe(F.col("doc"))
    return (docs.select(key, F.col(text).alias("_text")).join(found, own_key, "left").select(key, "_text", "aligned")
            .mapInArrow(compare, f"doc {kind}, n_words bigint, n_hit bigint, n_near bigint, items array<string>")
            .withColumnRenamed("doc", key))


def contaminated(hits: str = "n_hit", words: str = "n_words", percent: int = 5):
    """Whether passages of benchmark items make up at least ``percent`` percent of a document's words."""
    return (F.col(hits) > 0) & (100 * F.col(hits) >= percent * F.col(words))
