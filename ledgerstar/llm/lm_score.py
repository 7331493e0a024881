"""Score texts with a word n-gram language model in the form of a weighted backoff automaton.

A state stands for the last words read, two at most. An arc reads one more word, at the price of its log-probability, and
there is one for each run of words seen in training. Where a state has no arc for the next word, its failure arc leads, at
a price, to the state that has forgotten the oldest word. A text's score is the sum of the prices along its way.

The model grows with the corpus and never meets in one place. Texts are stored in blocks. Each block sends the runs it has,
dealt by their hashes, with how often it has seen them in training; what is sent for one part of the hashes is added up in
one task, and each block gets its totals back. From these it builds the states and arcs that its own texts pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.scratch import stored
from ledgerstar.llm.word_blocks import WHITE_SPACE, Texts, mix, pack_numbers, split_words, texts_of, unpack_numbers

#: Words in the longest run.
ORDER = 3
#: For runs of two words and of three: how many sightings the estimate from the shorter run is worth.
PRIORS = (1000, 3)
#: What each known word gives up for unknown ones, of which there may be as many.
DISCOUNT = 0.75
#: Stand for the start and the end of a text among the words' hashes.
START, END = np.uint64(1), np.uint64(2**64 - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 12 << 20
#: Of a run's hash, this many bits name it within its part. A part holds a few million runs however large the corpus is, so
#: one in some hundred thousand may be taken for another.
NAME_BITS = 40


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Store the texts in compressed blocks of about ``BLOCK_BYTES``; a longer text is a block of its own."""
    names = ["block", "keys", "learn", "ends", "size", "texts"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, texts in texts_of(batch.column("text")).blocks(BLOCK_BYTES):
                keys, learn = (batch.column(c).slice(start, end - start) for c in ("key", "learn"))
                row = [[block], pa.ListArray.from_arrays([0, len(keys)], keys), [np.packbits(learn.to_numpy(zero_copy_only=False)).tobytes()],
                       [texts.offsets[1:].tobytes()], [len(texts.data)], [pa.compress(texts.data.tobytes(), "zstd", asbytes=True)]]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in row], names)
                block += 1

    kind = docs.schema["key"].dataType.simpleString()
    return stored(docs.mapInArrow(pack, f"block bigint, keys array<{kind}>, learn binary, ends binary, size bigint, texts binary"), "text_blocks")


def read_tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of a block's texts, each text with its end; where each text starts; which tokens are for training."""
    ends = np.frombuffer(row["ends"], np.int64)
    data = np.frombuffer(pa.decompress(row["texts"], row["size"], "zstd"), np.uint8)
    tokens, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, texts in Texts(data, np.append(0, ends)).blocks(4 << 20):
        words = split_words(texts, WHITE_SPACE, lower=True)
        tokens.append(np.insert(words.hashes, words.first[1:], END))
        counts.append(words.counts + 1)
    sizes = np.concatenate(counts)
    learn = np.unpackbits(np.frombuffer(row["learn"], np.uint8), count=len(ends))
    return np.concatenate(tokens), np.cumsum(sizes) - sizes, np.repeat(learn, sizes)


def before(values: np.ndarray, starts: np.ndarray, first: np.generic) -> np.ndarray:
    """For every token the value of the one before it, and ``first`` where a text starts."""
    moved = np.roll(values, 1)
    moved[starts] = first
    return moved


@dataclass
class Runs:
    """The different runs of one length in a block: their names in order, where each occurs first, and the run that ends at each token."""

    names: np.ndarray
    first: np.ndarray
    at: np.ndarray


def word_runs(tokens: np.ndarray, starts: np.ndarray, parts: int) -> Iterator[Runs]:
    """The single words, then the runs of two and of three words. A name starts with the part that adds the run up."""
    hashes = mix(tokens)
    for length in range(ORDER):
        if length:
            hashes = mix(before(hashes, starts, START) * FACTOR + tokens)
        part = (hashes & np.uint64(0xFFFFFF)) % np.uint64(parts)
        yield Runs(*np.unique(part << np.uint64(NAME_BITS) | hashes >> np.uint64(64 - NAME_BITS), return_index=True, return_inverse=True))


def squeezed(numbers: np.ndarray) -> bytes:
    """Whole numbers, most of them alike or small, in few bytes."""
    return pa.compress(pack_numbers(numbers)[0].tobytes(), "zstd", asbytes=True)


def numbers_in(held: pa.BinaryScalar) -> np.ndarray:
    """The numbers that ``squeezed`` holds."""
    return unpack_numbers(np.frombuffer(pa.CompressedInputStream(pa.BufferReader(held.as_buffer()), "zstd").read(), np.uint8))


def part_starts(names: np.ndarray) -> np.ndarray:
    """Where the runs of each part begin, and the end."""
    parts = names >> np.uint64(NAME_BITS)
    return np.concatenate([[0], np.flatnonzero(parts[1:] != parts[:-1]) + 1, [len(names)]])


def sent_runs(blocks: DataFrame, parts: int) -> DataFrame:
    """What every block has to say: one row for each length and each part of the hashes that it has runs in."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                tokens, starts, learn = read_tokens(row)
                for length, runs in enumerate(word_runs(tokens, starts, parts), 1):
                    n = np.bincount(runs.at, learn, len(runs.names)).astype(np.int64)
                    cuts = part_starts(runs.names)
                    local = (runs.names & np.uint64(2**NAME_BITS - 1)).astype(np.int64)
                    rows = [(row["block"], length, int(runs.names[a] >> np.uint64(NAME_BITS)), squeezed(np.diff(local[a:b], prepend=0)),
                             squeezed(n[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["block", "length", "part", "runs", "n"])

    return blocks.select("block", "learn", "ends", "size", "texts").mapInArrow(send, "block bigint, length bigint, part bigint, runs binary, n binary")


def add_up(table: pa.Table) -> pa.Table:
    """Total counts of all runs in one part, for each block in the order in which it sent them."""
    sent, n = ([numbers_in(x) for x in table.column(c)] for c in ("runs", "n"))
    own, inverse = np.unique(np.concatenate([np.cumsum(x) for x in sent]), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(n), len(own)).astype(np.int64)
    answers = np.split(totals[inverse], np.cumsum([len(x) for x in sent])[:-1])
    once = np.arange(len(sent)) == 0
    return pa.table({"block": table.column("block"), "length": table.column("length"), "part": table.column("part"),
                     "totals": pa.array([squeezed(x) for x in answers], pa.binary()),
                     "tokens": once * totals.sum(), "kinds": once * np.count_nonzero(totals)})


@dataclass
class Automaton:
    """The states and arcs that the texts of one block pass.

    ``arcs[i]`` holds the log10 price of each run of i + 1 words read as an arc, nan where training has no such run, and
    ``failures[i]`` the price of forgetting the oldest word, for states of i + 1 words. The start of a text is a state too.
    """

    arcs: list[np.ndarray]
    failures: list[np.ndarray]
    at_start: list[float]

    @classmethod
    def build(cls, runs: list[Runs], counts: list[np.ndarray], starts: np.ndarray, texts: int, tokens: int, kinds: int) -> Automaton:
        """Arcs and failure arcs from the counts of all runs; ``texts`` have been learned from, each with one start."""
        # Known words give up a part of their share, and as many unknown ones divide it among themselves.
        chance = np.where(counts[0] > 0, counts[0] - DISCOUNT, DISCOUNT * kinds / (kinds + 1) or 1) / max(tokens, 1)
        arcs, failures, at_start = [np.log10(chance)], [], []
        for i, prior in enumerate(PRIORS):
            longer = runs[i + 1]
            shorter = chance[runs[i].at[longer.first]]
            seen = before(counts[i][runs[i].at], starts, np.int64(texts))[longer.first]
            chance = (counts[i + 1] + prior * shorter) / (seen + prior)
            arcs.append(np.where(counts[i + 1] > 0, np.log10(chance), np.nan))
            failures.append(np.log10(prior / (counts[i] + prior)))
            at_start.append(float(np.log10(prior / (texts + prior))))
        return cls(arcs, failures, at_start)

    def walk(self, runs: list[Runs], starts: np.ndarray) -> np.ndarray:
        """The price of every token, read from left to right.

        The state before a token is that of the words just before it, so all texts take their next step at once: the arc
        of the longest known run, after the failure arcs that lead to it.
        """
        price = self.arcs[0][runs[0].at]
        for i, failure in enumerate(self.failures):
            arc = self.arcs[i + 1][runs[i + 1].at]
            price = np.where(np.isnan(arc), before(failure[runs[i].at], starts, np.float64(self.at_start[i])) + price, arc)
        return price


def score_texts(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts and log10-probabilities of every text, by single words and by the full model.

    Tokens are runs without white space, ignoring the case of A to Z, and the end of the text. The model learns from all
    texts where ``learn_from`` is true. ``base_score`` gives each token its count plus a half. Null and empty texts have
    one token, their end. Repeated rows are counted and scored each by themselves. An empty table gives an empty result;
    without texts to learn from, all tokens are unknown.
    """
    blocks = pack_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn")))
    parts = (blocks.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES + 1
    tasks = max(ORDER * parts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    answers = stored(sent_runs(blocks, parts).repartition(tasks, "length", "part").groupBy("length", "part").applyInArrow(
        add_up, "block bigint, length bigint, part bigint, totals binary, tokens bigint, kinds bigint"), "word_runs")
    tokens, kinds = answers.where("length = 1").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        words, starts, _ = read_tokens(row)
        runs = list(word_runs(words, starts, parts))
        answers = answers.sort_by([("length", "ascending"), ("part", "ascending")])
        totals = np.concatenate([numbers_in(x) for x in answers.column("totals")])
        counts = np.split(totals, np.cumsum([len(x.names) for x in runs])[:-1])
        single = counts[0][runs[0].at]
        ends = np.append(starts[1:], len(words))
        automaton = Automaton.build(runs, counts, starts, int(single[ends[0] - 1]), tokens, kinds)  # each text learned from has one end
        base = np.log10((single + 0.5) / (tokens + 0.5 * (kinds + 1)))
        return pa.table({"key": texts.column("keys").combine_chunks().flatten(), "n_tokens": ends - starts,
                         "n_known": np.add.reduceat((single > 0).astype(np.int64), starts), "train_tokens": np.full(len(starts), tokens),
                         "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(automaton.walk(runs, starts), starts)})

    kind = docs.schema[key].dataType.simpleString()
    return (blocks.groupBy("block").cogroup(answers.select("block", "length", "part", "totals").groupBy("block"))
            .applyInArrow(score, f"key {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
            .withColumnRenamed("key", key))
