"""Rank documents for queries by the terms they share, from a stored inverted index.

The index is a table with one row for each shard of documents. Every term's postings are cut into blocks, packed into few
bytes, and each block states the most a posting in it can add to a score. A search holds the best documents so far
and what a new one must reach:

* Terms whose greatest shares together stay below that can't make a document a result on their own. Only the lists of
  the other, essential terms are read whole, and they name the candidates.
* For the remaining terms a candidate is dropped as soon as the limits of the blocks it would be in rule it out, so most
  of those blocks are never unpacked.

Each task keeps one heap for each query over all its shards; the heaps are merged at the end. Terms are known by 64-bit
hashes of their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.scratch import stored
from ledgerstar.llm.word_blocks import NOT_ALPHANUMERIC, Texts, pack_numbers, split_words, texts_of, unpack_numbers

SHARD_BYTES = 16 << 20
BLOCK = 64
#: Bytes of query text that one search of the index serves; more queries are served by further searches.
QUERY_BYTES = 16 << 20

INDEX = pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), ("ids", pa.binary()), ("lengths", pa.binary()), ("terms", pa.binary()),
                   ("found", pa.binary()), ("blocks", pa.binary()), ("postings", pa.binary())])
INDEX_COLUMNS = "n_docs bigint, n_terms bigint, ids binary, lengths binary, terms binary, found binary, blocks binary, postings binary"
#: A block's first document, where its bytes start, the most occurrences in one document and the length of the shortest one.
BLOCK_FIELDS = np.dtype([("first", np.uint32), ("start", np.uint32), ("most", np.uint32), ("least", np.uint32)])


def index_shard(ids: np.ndarray, texts: Texts) -> dict:
    """The index row for some documents."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    lengths = words.counts
    order = np.argsort(words.hashes, kind="stable")
    terms, docs = words.hashes[order], np.repeat(np.arange(len(ids)), lengths)[order]
    new_term = np.append(True, terms[1:] != terms[:-1])[:len(terms)]
    at = np.flatnonzero(new_term | np.append(True, docs[1:] != docs[:-1])[:len(terms)])
    times = np.diff(np.append(at, len(terms)))
    lists = np.flatnonzero(new_term[at])
    terms, docs = terms[at], docs[at]
    found = np.diff(np.append(lists, len(at)))
    starts = np.flatnonzero((np.arange(len(at)) - np.repeat(lists, found)) % BLOCK == 0)
    gaps = np.diff(docs, prepend=0)
    gaps[starts] = 0
    packed, places = pack_numbers(np.column_stack((gaps, times)).ravel())
    blocks = np.zeros(len(starts), BLOCK_FIELDS)
    if len(starts):
        blocks["first"], blocks["start"] = docs[starts], places[::2][starts]
        blocks["most"], blocks["least"] = np.maximum.reduceat(times, starts), np.minimum.reduceat(lengths[docs], starts)
    columns = (ids.astype(np.int64), lengths.astype(np.int64), terms[lists], found.astype(np.uint32), blocks, packed)
    return {"n_docs": int(np.count_nonzero(lengths)), "n_terms": int(lengths.sum()),
            **dict(zip(INDEX.names[2:], (x.tobytes() for x in columns), strict=True))}


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Store the inverted index of all texts, a row for every ``shard_bytes`` of text or less.

    Terms are runs of letters, digits and other characters beyond ASCII, ignoring the case of A to Z. Null and empty texts
    have no terms. Rows without a key are left out; repeated rows are indexed each by themselves.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, end, texts in texts_of(batch.column(1)).blocks(shard_bytes):
                yield pa.RecordBatch.from_pylist([index_shard(ids[start:end], texts)], INDEX)

    keyed = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
    return stored(keyed.mapInArrow(index, INDEX_COLUMNS), "term_index")


@dataclass
class Scoring:
    """Weights of terms, and a term's share of a document's score.

    Rare terms weigh more; further occurrences in one document add ever less, and the less the longer it is.
    """

    n_docs: int
    n_terms: int

    def weight(self, found: int) -> int:
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * found + 1)))

    def share(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        times, lengths = times.astype(np.int64), lengths.astype(np.int64)
        size = 50 + 50 * lengths * self.n_docs // self.n_terms
        return 1_000_000_000 * times // (1000 * times + 20 * size)


class Shard:
    """One row of the index, opened for searches with known weights of terms."""

    def __init__(self, row: dict, scoring: Scoring):
        self.ids, self.lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
        self.terms, self.found = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["found"], np.uint32).astype(np.int64)
        self.blocks, self.postings = np.frombuffer(row["blocks"], BLOCK_FIELDS), np.frombuffer(row["postings"], np.uint8)
        self.ends = np.append(self.blocks["start"][1:], len(self.postings)).astype(np.int64)
        self.block_from = np.append(0, np.cumsum(-(-self.found // BLOCK)))
        self.scoring = scoring
        self.lists: dict[int, PostingList | None] = {}

    def postings_of(self, term: int, weight: int) -> PostingList | None:
        """The postings of a term, or None if no document here has it."""
        if term not in self.lists:
            at = int(np.searchsorted(self.terms, np.uint64(term)))
            here = at < len(self.terms) and int(self.terms[at]) == term
            self.lists[term] = PostingList(self, at, weight) if here else None
        return self.lists[term]


class PostingList:
    """The postings of one term in one shard, unpacked as far as they are asked for."""

    def __init__(self, shard: Shard, at: int, weight: int):
        self.shard, self.weight = shard, weight
        self.low, self.high = int(shard.block_from[at]), int(shard.block_from[at + 1])
        blocks = shard.blocks[self.low:self.high]
        self.first = blocks["first"]
        self.limits = weight * shard.scoring.share(blocks["most"], blocks["least"])
        self.limit = int(self.limits.max())
        self.sizes = np.full(self.high - self.low, BLOCK)
        self.sizes[-1] = shard.found[at] - BLOCK * (len(self.sizes) - 1)
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in some blocks, in order, and the term's share of their scores."""
        starts, ends = self.shard.blocks["start"][self.low + blocks].astype(np.int64), self.shard.ends[self.low + blocks]
        sizes = ends - starts
        packed = self.shard.postings[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]
        gaps, times = unpack_numbers(packed).reshape(-1, 2).T
        sizes = self.sizes[blocks]
        sums, heads = np.cumsum(gaps), np.cumsum(sizes) - sizes
        docs = sums + np.repeat(self.first[blocks].astype(np.int64) - sums[heads], sizes)
        return docs, self.weight * self.shard.scoring.share(times, self.shard.lengths[docs])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.read(np.arange(self.high - self.low))
        return self.whole


def search_shard(shard: Shard, terms: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the shard's documents that score ``least`` or more; ``terms`` come with their weights."""
    lists = sorted((x for t, w in terms if (x := shard.postings_of(t, w))), key=lambda x: x.limit)
    reach = np.cumsum([x.limit for x in lists])
    essential = int(np.searchsorted(reach, least))
    scores, named = np.zeros(len(shard.ids), np.int64), np.zeros(len(shard.ids), bool)
    for postings in lists[essential:]:
        docs, shares = postings.all()
        scores[docs] += shares
        named[docs] = True
    docs = np.flatnonzero(named)
    for i in reversed(range(essential)):
        docs = docs[scores[docs] + reach[i] >= least]
        block = np.searchsorted(lists[i].first, docs, "right") - 1
        limits = np.where(block < 0, 0, lists[i].limits[block])
        hopeful = scores[docs] + limits + (reach[i - 1] if i else 0) >= least
        docs, block = docs[hopeful], block[hopeful]
        if not len(docs):
            break
        found, shares = lists[i].read(np.unique(block[block >= 0]))
        if len(found):
            at = np.minimum(np.searchsorted(found, docs), len(found) - 1)
            scores[docs] += np.where(found[at] == docs, shares[at], 0)
    docs = docs[scores[docs] >= least]
    return scores[docs], shard.ids[docs]


def query_terms(rows: list) -> dict[int, set[int]]:
    """Hashes of the terms of every query (id, text)."""
    words = split_words(texts_of(pa.array([text for _, text in rows], pa.string())), NOT_ALPHANUMERIC, lower=True)
    terms: dict[int, set[int]] = {}
    for (query, _), start, end in zip(rows, words.first, words.first[1:], strict=False):
        terms.setdefault(query, set()).update(words.hashes[start:end].tolist())
    return terms


def documents_with(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """In how many documents each of the terms (sorted hashes) occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for here, found in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                _, a, b = np.intersect1d(terms, np.frombuffer(here, np.uint64), assume_unique=True, return_indices=True)
                total[a] += np.frombuffer(found, np.uint32)[b]
        known = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total[known])], ["term", "n"])

    sums = index.select("terms", "found").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()
    return {int(terms[term]): n for term, n in sums}


def search(index: DataFrame, queries: DataFrame, k: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query: its key, rank, doc_id and score.

    Of equal scores the smaller doc_id comes first. A query's terms count once each. Texts that share a key are one query.
    Queries without a key or without terms, an empty index and an empty table of queries give no rows.
    """
    spark = index.sparkSession
    asked = queries.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("query"), F.col(text).alias("text"))
    parts = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    heaps = spark.createDataFrame([], "query bigint, doc_id bigint, score bigint")
    for part in range(parts if n_terms else 0):
        terms = query_terms(asked.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).collect())
        heaps = heaps.unionByName(search_all(index, terms, Scoring(n_docs, n_terms), k))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = heaps.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(key), "rank", "doc_id", "score")


def search_all(index: DataFrame, terms: dict[int, set[int]], scoring: Scoring, k: int) -> DataFrame:
    """The heap of every task for every query."""
    found = documents_with(index, np.array(sorted(set().union(*terms.values())), np.uint64))
    weighed = {query: [(t, scoring.weight(found[t])) for t in sorted(own) if t in found] for query, own in terms.items()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query in weighed}
        for batch in batches:
            for place in range(len(batch)):
                shard = Shard(batch.slice(place, 1).to_pylist()[0], scoring)
                for query, (scores, ids) in heaps.items():
                    least = int(scores[-1]) if len(scores) == k else 1
                    more = search_shard(shard, weighed[query], least)
                    scores, ids = np.append(scores, more[0]), np.append(ids, more[1])
                    order = np.lexsort((ids, -scores))[:k]
                    heaps[query] = scores[order], ids[order]
        for query, (scores, ids) in heaps.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return index.drop("n_docs", "n_terms").mapInArrow(walk, "query bigint, doc_id bigint, score bigint")
