"""Encode texts to the ids of a byte-level BPE vocabulary, and decode ids to the same bytes.

A text is cut into pre-tokens. Most of them are in the vocabulary as they are: a minimal perfect hash finds their id with
two hashes and one comparison. The others are merged from single bytes, lowest rank first, with a heap over linked parts,
so even a pre-token of a million bytes takes no more than n log n steps.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a worker keeps.
REMEMBERED = 300_000


def read_ranks(spark: SparkSession, file: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file with lines of a base64 token and its rank."""
    lines = (row.value.split() for row in spark.read.text(f"file://{file}" if file.startswith("/") else file).collect())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class PerfectHash:
    """Finds each of n keys in a table of n places."""

    def __init__(self, ranks: dict[bytes, int], load: int = 2):
        buckets: list[list[bytes]] = [[] for _ in range(len(ranks) // load + 1)]
        for key in ranks:
            buckets[crc32(key) % len(buckets)].append(key)
        self.keys: list[bytes | None] = [None] * len(ranks)
        #: For each bucket, the start value of the hash that gives all its keys free places; or -1 and below, a place.
        self.seeds = [0] * len(buckets)
        free = 0
        for bucket in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            keys = buckets[bucket]
            if len(keys) > 1:
                seed = 1
                while len(places := {self._place(key, seed) for key in keys}) < len(keys) or any(self.keys[p] is not None for p in places):
                    seed += 1
                self.seeds[bucket] = seed
                for key in keys:
                    self.keys[self._place(key, seed)] = key
            elif keys:
                while self.keys[free] is not None:
                    free += 1
                self.keys[free], self.seeds[bucket] = keys[0], -1 - free
        self.ranks = [ranks[key] for key in self.keys]

    def _place(self, key: bytes, seed: int) -> int:
        value = crc32(key, seed * 0x9E3779B1 & 0xFFFFFFFF) ^ (hash_of_length(len(key)) * seed & 0xFFFFFFFF)
        return (value * 0x85EBCA6B >> 7 & 0xFFFFFFFF) % len(self.keys)

    def get(self, key: bytes) -> int | None:
        seed = self.seeds[crc32(key) % len(self.seeds)]
        place = -1 - seed if seed < 0 else self._place(key, seed)
        return self.ranks[place] if self.keys[place] == key else None


def hash_of_length(length: int) -> int:
    return (length + 1) * 0xC2B2AE35 & 0xFFFFFFFF


def merged(word: bytes, rank_of: Callable[[bytes], int | None]) -> list[int]:
    """Ranks of the parts that are left when no two neighbours form a token."""
    size = len(word)
    end = list(range(1, size + 1))  # of the part that starts here; 0 if none does
    before = list(range(-1, size))  # start of the part before the one that starts here
    heap = [(rank, at, at + 2) for at in range(size - 1) if (rank := rank_of(word[at:at + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, at, stop = heapq.heappop(heap)
        middle = end[at]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of the two parts has been merged since
        end[at], end[middle], before[stop] = stop, 0, at
        if at and (rank := rank_of(word[before[at]:stop])) is not None:
            heapq.heappush(heap, (rank, before[at], stop))
        if stop < size and (rank := rank_of(word[at:end[stop]])) is not None:
            heapq.heappush(heap, (rank, at, end[stop]))
    parts, at = [], 0
    while at < size:
        parts.append(rank_of(word[at:end[at]]))
        at = end[at]
    return parts


class Encoder(dict):
    """Ids of pre-tokens as little-endian bytes; remembers the first ``REMEMBERED`` ones it meets."""

    def __init__(self, whole: PerfectHash):
        super().__init__()
        self.whole = whole
        self.rank_of = dict(zip(whole.keys, whole.ranks, strict=True)).get

    def __missing__(self, piece: str) -> bytes:
        word = piece.encode()
        rank = self.whole.get(word)
        ids = np.array([rank] if rank is not None else merged(word, self.rank_of), "<u4").tobytes()
        if len(self) < REMEMBERED and len(piece) < 100:
            self[piece] = ids
        return ids


_encoders: dict[int, Encoder] = {}


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str = "text", pattern: str = PRE_TOKENS) -> DataFrame:
    """The columns ``keep`` and ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. No text is special: the names of control tokens are encoded like any other text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PerfectHash(ranks))
    version = hash(frozenset(ranks.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _encoders:  # stays while the worker lives
            _encoders.clear()
            _encoders[version] = Encoder(shared.value)
        ids_of, split = _encoders[version].__getitem__, regex.compile(pattern).findall
        for batch in batches:
            ids = [b"".join(map(ids_of, split(x.as_py() or ""))) for x in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(ids, pa.binary())], [*keep, "ids"])

    return docs.select(*keep, text).mapInArrow(run, docs.select(*keep).schema.add("ids", "binary"))


def decode(encoded: DataFrame, ranks: dict[bytes, int], keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` and ``decoded``: the bytes that the ids stand for."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token_of, np.frombuffer(x.as_buffer(), "<u4").tolist())) for x in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.binary())], [*keep, "decoded"])

    return encoded.select(*keep, F.col(ids)).mapInArrow(run, encoded.select(*keep).schema.add("decoded", "binary"))


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
