"""Link documents whose word n-grams overlap, by a search for documents that share enough entries of inverted lists.

Two documents with a Jaccard similarity of t share so many n-grams that at least one lies among the rarest
``1 - t`` of either. So each document is entered in the lists of its rarest n-grams only. These short lists are merged
to find candidates. The long lists, those of common n-grams, are never read: a binary search in the candidate's own
sorted n-grams tells whether it is in them.

Large groups of copies would fill the lists with pairs that say the same, so documents with equal n-grams are one entry.
All links between different sets are found: a group of near copies has as many as its pairs, and the work grows with them.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.components import components
from ledgerstar.llm.hash_filter import hash_filter, passes
from ledgerstar.llm.scratch import stored
from ledgerstar.llm.word_blocks import WHITE_SPACE, mix, split_words, texts_of, windows

#: N-grams are counted by their lowest bits, so the counts have a fixed size. They only decide which are rare.
COUNT_BITS = 20
COUNT_PARTS = 64
#: Bits in the short summary of a set. The long one has two to four bits for each n-gram, and no fewer than the short one.
BITMAP = 2048
Batches = Iterator[pa.RecordBatch]


class NgramSets:
    """Distinct n-grams, as sorted hashes, of a block of texts."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        for low, high in zip(first[:-1], first[1:], strict=True):
            hashes[low:high].sort()
        keep = np.ones(len(hashes), bool)
        keep[1:] = hashes[1:] != hashes[:-1]
        keep[first[:-1][first[:-1] < first[1:]]] = True
        self.hashes = hashes[keep]
        self.first = np.concatenate([[0], np.cumsum(keep)])[first]
        self.sizes = np.diff(self.first)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes))])
        #: One hash for the whole set.
        self.names = mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.first[text]:self.first[text + 1]]


def ngram_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, NgramSets]]:
    for start, end, texts in texts_of(column).blocks():
        words = split_words(texts, WHITE_SPACE, lower=True)
        yield start, end, NgramSets(*windows(words.hashes, words.first, size))


def low_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64)


def survey(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Name and size of every document's n-gram set; and, in rows with a ``part``, how often n-grams occur."""
    names = ["doc", "name", "n", "part", "counts"]

    def read(batches: Batches) -> Batches:
        counts, kind = np.zeros(1 << COUNT_BITS, np.int64), None
        for batch in batches:
            kind = batch.column(0).type
            for start, end, sets in ngram_sets(batch.column(1), size):
                counts += np.bincount(low_bits(sets.hashes), minlength=1 << COUNT_BITS)
                rows = end - start
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, rows), pa.array(sets.names), pa.array(sets.sizes, pa.int32()),
                     pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names)
        if kind is not None:
            parts = [x.astype(np.uint32).tobytes() for x in np.split(counts, COUNT_PARTS)]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(COUNT_PARTS, kind), pa.nulls(COUNT_PARTS, pa.int64()), pa.nulls(COUNT_PARTS, pa.int32()),
                 pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(read, f"doc {kind}, name bigint, n int, part int, counts binary")


def commonness(surveyed: DataFrame) -> np.ndarray:
    """Order of magnitude of each count, a table of 2^``COUNT_BITS`` bytes."""
    def add(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"])

    rows = (surveyed.where("part is not null").select("part", "counts").repartition(COUNT_PARTS, "part")
            .mapInArrow(add, "part int, counts binary").collect())
    counts = np.concatenate([np.frombuffer(row.counts, np.int64) for row in sorted(rows)] or [np.zeros(1 << COUNT_BITS)])
    return np.log2(counts + 1).astype(np.uint8)


def short_lists(docs: DataFrame, text: str, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Entries (n-gram, set name, set size) of every set's rarest n-grams; a task enters equal sets once."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def enter(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in batches:
            for _, _, sets in ngram_sets(batch.column(0), size):
                entries, names, sizes = [np.zeros(0, np.uint64)], [], []
                levels = shared.value[low_bits(sets.hashes)]
                for row, (name, n) in enumerate(zip(sets.names.tolist(), sets.sizes.tolist(), strict=True)):
                    if n and name not in seen:
                        seen.add(name)
                        order = np.argsort(levels[sets.first[row]:sets.first[row + 1]], kind="stable")
                        entries.append(sets.of(row)[order[:head_size(n, percent)]])
                        names.append(name)
                        sizes.append(n)
                lengths = [len(x) for x in entries[1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.repeat(np.array(names, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int32), lengths))], ["ngram", "name", "n"])

    return docs.select(text).mapInArrow(enter, "ngram bigint, name bigint, n int")


def shared_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Entries of lists with two sets or more, each beside the list's first set, its hub. Hubs have no row of their own.
    ``more`` is false only for lists of a hub and one other.

    Sets that are too large for the next smaller one start a list of their own. Sorted lists stream through the tasks, so
    memory doesn't depend on their length.
    """
    def lead(batches: Batches) -> Batches:
        last, hubs = [np.zeros(0, np.int64)] * 3, None
        for batch in batches:
            ngram, name, n = (np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate(last))
            if len(ngram):
                starts = np.ones(len(ngram), bool)
                starts[1:] = (ngram[1:] != ngram[:-1]) | (100 * n[:-1].astype(np.int64) < percent * n[1:].astype(np.int64))
                hub = np.maximum.accumulate(np.where(starts, np.arange(len(ngram)), 0))
                hub_name, hub_n = name[hub], n[hub]
                if hubs:  # the first row was the last one of the batch before
                    hub_name[hub == 0], hub_n[hub == 0] = hubs
                lengths = np.diff(np.append(np.flatnonzero(starts), len(starts)))
                lengths[[0, -1]] = len(ngram) + 2  # these lists may go on in another batch
                more = np.repeat(lengths > 2, np.diff(np.append(np.flatnonzero(starts), len(starts))))
                keep = name != hub_name
                keep[1:] &= name[1:] != name[:-1]
                keep[0] &= hubs is None
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ngram[keep]), pa.array(name[keep]), pa.array(n[keep], pa.int32()), pa.array(hub_name[keep]),
                     pa.array(hub_n[keep], pa.int32()), pa.array(more[keep])], ["ngram", "name", "n", "hub", "hub_n", "more"])
                hubs = hub_name[-1], hub_n[-1]
                last = [ngram[-1:], name[-1:], n[-1:]]

    return (entries.repartition("ngram").sortWithinPartitions("ngram", "n", "name")
            .mapInArrow(lead, "ngram bigint, name bigint, n int, hub bigint, hub_n int, more boolean"))


def similar_sizes(a: str, b: str, percent: int):
    return F.expr(f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})")


def merged_candidates(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets of similar size that share enough of the lists with three sets or more.

    A heap merges a set's short lists, so every candidate comes up once, with the number of lists that name it. Candidates
    named too rarely are dropped: the long lists can't make up for what is missing. (Lists of two aren't counted here, as
    their pairs are compared anyway.)
    """
    lists = lists.where("more")
    members = lists.select("ngram", "name", "n").union(lists.select("ngram", "hub", "hub_n").distinct())

    def pair(batches: Batches) -> Batches:
        """For each list, every set with the later ones of similar size."""
        def rows() -> Iterator[tuple]:
            for ngram, name, n in whole_groups(batches):
                starts = np.flatnonzero(np.concatenate([[True], ngram[1:] != ngram[:-1]]))
                for start, end in zip(starts, np.append(starts[1:], len(ngram)), strict=True):
                    yield from similar_in_list(name[start:end], n[start:end], percent)

        for part in parts(rows(), lambda row: len(row[2])):
            ends = np.cumsum([0, *(len(row[2]) for row in part)])
            names, sizes = (pa.ListArray.from_arrays(ends, pa.array(np.concatenate([row[i] for row in part]))) for i in (2, 3))
            yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in part]), pa.array([row[1] for row in part]), names, sizes],
                                             ["a", "n", "others", "sizes"])

    def merge(batches: Batches) -> Batches:
        listed = ((a, n, zip(names.values.to_pylist(), sizes.values.to_pylist(), strict=True)) for batch in batches for a, n, names, sizes in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True))
        counted = ((a, b) for (a, n), own in groupby(listed, key=lambda row: row[:2])
                   for (b, size), same in groupby(heapq.merge(*(x for _, _, x in own)))
                   if sum(1 for _ in same) >= least_short_lists(n, size, percent))
        for part in parts(counted, lambda row: 1):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*part, strict=True)], ["a", "b"])

    return (members.repartition("ngram").sortWithinPartitions("ngram")
            .mapInArrow(pair, "a bigint, n bigint, others array<bigint>, sizes array<bigint>")
            .repartition("a").sortWithinPartitions("a").mapInArrow(merge, "a bigint, b bigint"))


def whole_groups(batches: Batches) -> Iterator[list[np.ndarray]]:
    """The same rows, sorted by the first column, in blocks that never cut a group of equal values."""
    rest: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(batch.num_columns)]
        if not len(columns[0]):
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if cut or rest and rest[0][0][0] != columns[0][0]:
            block = [np.concatenate(x) for x in zip(*rest, [x[:cut] for x in columns], strict=True)]
            if len(block[0]):
                yield block
            rest = []
        rest.append([x[cut:] for x in columns])
    if rest:
        yield [np.concatenate(x) for x in zip(*rest, strict=True)]


def head_size(n: int, percent: int) -> int:
    """Number of a set's rarest n-grams that are entered in lists."""
    return n - (percent * n + 99) // 100 + 1


def least_short_lists(a: int, b: int, percent: int) -> int:
    """Short lists that two linked sets of these sizes have in common at least.

    The n-grams they share beyond those lists all lie in the rest of one of them.
    """
    shared = -(-percent * (a + b) // (100 + percent))
    return max(shared - max(a - head_size(a, percent), b - head_size(b, percent)), 1)


def similar_in_list(name: np.ndarray, n: np.ndarray, percent: int) -> Iterator[tuple]:
    """Each set of a list, its size, and those of similar size with greater names, in order."""
    order = np.argsort(name)
    name, n = name[order], n[order].astype(np.int64)
    for row in range(len(name) - 1):
        later = n[row + 1:]
        near = (100 * np.minimum(later, n[row]) >= percent * np.maximum(later, n[row])) & (name[row + 1:] != name[row])
        if near.any():
            yield int(name[row]), int(n[row]), name[row + 1:][near], later[near]


def parts(rows: Iterator, weight: Callable, limit: int = 100_000) -> Iterator[list]:
    """Rows gathered into lists of about ``limit`` in weight."""
    part, total = [], 0
    for row in rows:
        part.append(row)
        total += weight(row)
        if total >= limit:
            yield part
            part, total = [], 0
    if part:
        yield part


def fetched_sets(docs: DataFrame, names: DataFrame, text: str, size: int, **forms: Callable[[np.ndarray], bytes]) -> DataFrame:
    """The sets in ``names``, and few others, with a column for each given form."""
    shared = docs.sparkSession.sparkContext.broadcast(hash_filter(names))

    def fetch(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in batches:
            for _, _, sets in ngram_sets(batch.column(0), size):
                rows = np.flatnonzero(passes(shared.value, sets.names))
                wanted = {name: row for name, row in zip(sets.names[rows].tolist(), rows, strict=True) if name not in seen}
                seen.update(wanted)
                formed = [pa.array([form(sets.of(row)) for row in wanted.values()], pa.binary()) for form in forms.values()]
                yield pa.RecordBatch.from_arrays([pa.array(list(wanted), pa.int64()), *formed], ["name", *forms])

    return docs.select(text).mapInArrow(fetch, ", ".join(["name bigint", *(f"{form} binary" for form in forms)]))


def short_bitmap(ngrams: np.ndarray, bits: int = BITMAP) -> bytes:
    """A bit for each remainder of the n-grams by ``bits``, and the number of n-grams."""
    found = np.zeros(bits, bool)
    found[(ngrams % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(found, bitorder="little").tobytes() + len(ngrams).to_bytes(8, "little")


def long_bitmap(ngrams: np.ndarray) -> bytes:
    return short_bitmap(ngrams, max(BITMAP, 2 << len(ngrams).bit_length()))


def folded(bitmap: bytes, length: int) -> int:
    """The bits of a bitmap as if it had been made with ``length`` bytes; both lengths are powers of two."""
    bits, own = int.from_bytes(bitmap[:-8], "little"), len(bitmap) - 8
    while own > length:
        own //= 2
        bits = bits >> 8 * own | bits & ((1 << 8 * own) - 1)
    return bits


def may_be_linked(a: bytes, b: bytes, percent: int) -> bool:
    """False if the bitmaps differ in more bits than linked sets may differ in n-grams."""
    total = int.from_bytes(a[-8:], "little") + int.from_bytes(b[-8:], "little")
    length = min(len(a), len(b)) - 8
    apart = (folded(a, length) ^ folded(b, length)).bit_count()
    return apart * (100 + percent) <= (100 - percent) * total


def overlap_reaches(a: bytes, b: bytes, percent: int) -> bool:
    """Whether the sets' similarity does, by binary search of the smaller one's n-grams in the larger one."""
    few, many = sorted((np.frombuffer(x, np.uint64) for x in (a, b)), key=len)
    places = np.minimum(np.searchsorted(many, few), len(many) - 1)
    common = int((many[places] == few).sum())
    return 100 * common >= percent * (len(few) + len(many) - common)


def compared(pairs: DataFrame, sets: DataFrame, form: str, percent: int, test: Callable[[bytes, bytes, int], bool]) -> DataFrame:
    """The pairs (a, b) of set names whose sets, in the given form, pass the test."""
    def check(batches: Batches) -> Batches:
        for batch in batches:
            keep = [test(a, b, percent) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = sets.select("name", form).dropDuplicates(["name"])
    return (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(check, "a bigint, b bigint").distinct())


def link_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Per document: the number of its distinct n-grams, its component and the number of links found for its text.

    Words are runs without white space, ignoring the case of A to Z. An n-gram is ``size`` consecutive words; a shorter
    text is one n-gram. Two documents are linked if the n-grams that both have are at least ``percent`` percent of those
    that either has. ``component_id`` is the smallest key that links reach. Null and empty texts have no n-grams and no
    links. Documents with equal n-grams are always linked and count as one text: ``n_links`` is the number of other texts,
    all of them, that a document is linked with. Repeated rows stay. An empty table gives an empty result.
    """
    surveyed = stored(survey(docs, key, text, size), "ngram_survey")
    lists = stored(shared_lists(short_lists(docs, text, size, percent, commonness(surveyed)), percent), "ngram_lists")
    names = lists.select("name").union(lists.select("hub"))
    bitmaps = stored(fetched_sets(docs, names, text, size, short=short_bitmap, long=long_bitmap), "ngram_bitmaps")

    def linked(pairs: DataFrame) -> DataFrame:
        """Short bitmaps rule out most pairs, long ones nearly all that are left, so few sets are fetched whole."""
        for form in "short", "long":
            pairs = compared(pairs, bitmaps, form, percent, may_be_linked)
        likely = stored(pairs, "ngram_pairs")
        sets = fetched_sets(docs, likely.select("a").union(likely.select("b")), text, size, ngrams=np.ndarray.tobytes)
        return compared(likely, sets, "ngrams", percent, overlap_reaches)

    alone = lists.where(~F.col("more") & similar_sizes("n", "hub_n", percent)).select(
        F.least("name", "hub").alias("a"), F.greatest("name", "hub").alias("b"))
    links = stored(linked(alone.union(merged_candidates(lists, percent)).distinct()), "ngram_links")
    roots = components(links)
    degrees = links.select("a").union(links.select("b")).groupBy("a").agg(F.count("*").alias("n_links"))
    labelled = (surveyed.where("part is null").select("doc", "name", "n")
                .join(roots.withColumnRenamed("node", "name"), "name", "left")
                .join(degrees.withColumnRenamed("a", "name"), "name", "left")
                .withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "name"))))
    smallest = labelled.where("n > 0").groupBy("root").agg(F.min("doc").alias("smallest"))
    return labelled.join(smallest, "root", "left").select(
        F.col("doc").alias(key), F.col("n").cast("long").alias("n_shingles"), F.coalesce("smallest", "doc").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
