"""Tell a text's language by how likely each language's pieces are to spell its words.

Every language has a probability for each piece of a fixed public vocabulary. A word can be cut into pieces in many
ways; its probability is the sum over all of them, which a forward pass over its bytes adds up. The piece probabilities
are fitted by expectation-maximisation over the same sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.word_blocks import LOWER, WHITE_SPACE, Texts, run_hashes, running_hashes, split_words, texts_of

#: Words up to this size in bytes, with their blank, are summed together, all of one size at once; longer ones one by one.
TOGETHER = 48
UNKNOWN = "und"


class Pieces:
    """The vocabulary's pieces by hash. A word starts with a blank, so pieces know where words start."""

    def __init__(self, tokens: Iterable[bytes]):
        # No word has white space inside, so neither has a piece of it.
        useful = (bytes(LOWER[np.frombuffer(t, np.uint8)]) for t in tokens if t and not WHITE_SPACE[np.frombuffer(t[1:], np.uint8)].any())
        kept = sorted(set(useful) | {bytes([b]) for b in range(256)})
        self.longest = max(map(len, kept))
        hashes = run_hashes(np.frombuffer(b"".join(kept), np.uint8), np.array([len(t) for t in kept]))
        self.hashes = np.sort(hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each piece, or one more than there are."""
        places = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[np.minimum(places, len(self.hashes) - 1)] == hashes, places, len(self.hashes))

    def lattice(self, words: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """(from, to, piece of each word) for all stretches of words of one length; ``words`` has a row for each."""
        found = []
        for length, hashes in running_hashes(words, self.longest):
            pieces = self.find(hashes)
            used = np.flatnonzero((pieces < len(self.hashes)).any(axis=0)) if length > 1 else range(words.shape[1])
            found += [(int(start), int(start) + length, pieces[:, start]) for start in used]
        return sorted(found, key=lambda x: x[:2])

    def endings(self, word: np.ndarray) -> np.ndarray:
        """For each byte of one word the pieces that end with it; column i has those of i + 1 bytes."""
        pieces = np.full((len(word), self.longest), len(self.hashes))
        for length, hashes in running_hashes(word[None], self.longest):
            pieces[length - 1:, length - 1] = self.find(hashes[0])
        return pieces


def forward(lattice: list[tuple[int, int, np.ndarray]], size: int, chances: np.ndarray) -> list[np.ndarray]:
    """For each place in the words, the summed probability of all ways to get there; a column for each language."""
    sums = [np.ones((len(lattice[0][2]), chances.shape[1])), *(0.0 for _ in range(size))]
    for start, end, piece in lattice:
        sums[end] = sums[end] + sums[start] * chances[piece]
    return sums


def log_sums(pieces: np.ndarray, log_chances: np.ndarray) -> np.ndarray:
    """The same as ``forward`` for one word of any size, in logarithms; ``pieces`` are its endings.

    Row i is the place after i bytes, counted from the last row before the word, of which there are as many as the longest
    piece has bytes.
    """
    size, longest = pieces.shape
    sums = np.full((size + longest, log_chances.shape[1]), -np.inf)
    sums[longest - 1] = 0
    for place in range(size):
        sums[place + longest] = np.logaddexp.reduce(sums[place:place + longest][::-1] + log_chances[pieces[place]])
    return sums


def expected_pieces(pieces: np.ndarray, log_chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in one word, over all ways to cut it, for one language."""
    size, longest = pieces.shape
    before = log_sums(pieces, log_chances)[:, 0]
    after = np.full(size + longest, -np.inf)  # row i is the place after i bytes here
    after[size] = 0
    steps, lengths = log_chances[:, 0], np.arange(longest)
    expected = np.zeros(len(log_chances))
    for place in range(size - 1, -1, -1):
        reach = np.minimum(place + lengths, size - 1)
        piece = np.where(place + lengths < size, pieces[reach, lengths], len(log_chances) - 1)
        ways = steps[piece] + after[place + 1:place + 1 + longest]
        after[place] = np.logaddexp.reduce(ways)
        np.add.at(expected, piece, np.exp(before[place + longest - 1] + ways - before[-1]))
    return expected


def by_length(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, which words, their bytes with a blank in front) for each word length; a long word comes alone."""
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for which in ([same] if length < TOGETHER else same[:, None]):
            letters = np.full((len(which), length + 1), 0x20, np.uint8)
            letters[:, 1:] = LOWER[data[starts[which][:, None] + np.arange(length)]]
            yield int(length) + 1, which, letters


def log_likelihoods(pieces: Pieces, chances: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log-probability of every word (row) in every language (column)."""
    logs, log_chances = np.zeros((len(starts), chances.shape[1])), np.log(np.maximum(chances, 1e-300))
    log_chances[-1] = -np.inf
    for size, which, letters in by_length(data, starts, lengths):
        if size <= TOGETHER:
            logs[which] = np.log(np.maximum(forward(pieces.lattice(letters), size, chances)[size], 1e-300))
        else:
            logs[which] = log_sums(pieces.endings(letters[0]), log_chances)[-1]
    return logs


def fit_piece_chances(pieces: Pieces, samples: list[list[str]], passes: int = 4, smoothing: float = 0.1) -> np.ndarray:
    """Probability of each piece (row) in each language (column), from texts of each language."""
    chances = np.zeros((len(pieces.hashes) + 1, len(samples)))
    for language, texts in enumerate(samples):
        block = texts_of(pa.array(texts, pa.large_string()))
        words = split_words(block, WHITE_SPACE, lower=True)
        _, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        groups = [(size, counts[which], pieces.lattice(letters) if size <= TOGETHER else pieces.endings(letters[0]))
                  for size, which, letters in by_length(block.data, words.starts[at], (words.ends - words.starts)[at])]
        own = np.full((len(chances), 1), 1 / len(pieces.hashes))
        own[-1] = 0
        for _ in range(passes):
            expected = np.full(len(chances), smoothing)
            for size, count, lattice in groups:
                if size > TOGETHER:
                    with np.errstate(divide="ignore"):
                        expected += count[0] * expected_pieces(lattice, np.log(own))
                    continue
                sums = forward(lattice, size, own)
                after = [*(0.0 for _ in range(size)), count[:, None] / sums[size]]
                for start, end, piece in reversed(lattice):
                    ways = after[end] * own[piece]
                    expected += np.bincount(piece, (sums[start] * ways)[:, 0], len(expected))
                    after[start] = after[start] + ways
            expected[-1] = 0
            own = (expected / expected.sum())[:, None]
        chances[:, language] = own[:, 0]
    return chances


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify_languages(docs: DataFrame, learn_from: Column, vocabulary: Iterable[bytes], key: str = "doc_id", text: str = "text",
                       lang: str = "lang", sample: int = 400) -> DataFrame:
    """Each document's most likely language and its probability among the languages learned.

    Languages are the values of ``lang`` where ``learn_from`` is true. The fit reads about ``sample`` texts of each,
    chosen by a hash of the key. Null texts and texts without a letter are ``und`` with score 0, and so is every text if
    there was nothing to learn from. Long texts count whole. Repeated rows stay; an empty table gives an empty result.
    """
    known = docs.where(learn_from & F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in known.groupBy(lang).count().collect()}
    every = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, max(n // sample, 1)))) if sizes else None
    rows = known.where(F.pmod(F.xxhash64(key), every[F.col(lang)]) == 0).select(lang, text).collect() if sizes else []
    names = sorted({row[0] for row in rows})
    pieces = Pieces(vocabulary)
    chances = fit_piece_chances(pieces, [[row[1] for row in rows if row[0] == name] for name in names])
    shared = docs.sparkSession.sparkContext.broadcast((pieces, names, chances))
    kind = docs.schema[key].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, names, chances = shared.value
        for batch in batches:
            for start, end, block in texts_of(batch.column(1)).blocks():
                best, score = np.zeros(end - start, np.int64), np.zeros(end - start)
                if names:
                    words = split_words(block, WHITE_SPACE, lower=True)
                    _, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
                    logs = log_likelihoods(pieces, chances, block.data, words.starts[at], (words.ends - words.starts)[at])
                    total = np.concatenate([np.zeros((1, len(names))), np.cumsum(logs[inverse], axis=0)])
                    total = total[words.first[1:]] - total[words.first[:-1]]
                    best = total.argmax(axis=1)
                    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                lettered = np.array([bool(names) and has_letter(x.as_py()) for x in batch.column(1).slice(start, end - start)], bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start),
                     pa.array([names[i] if good else UNKNOWN for i, good in zip(best, lettered, strict=True)], pa.string()),
                     pa.array(np.where(lettered, score, 0.0))], ["key", "lang_pred", "score"])

    return docs.select(key, text).mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
