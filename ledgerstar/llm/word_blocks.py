"""Words, windows and their 64-bit hashes for whole Arrow columns of text at a time.

Texts stay UTF-8 bytes. Every separator is an ASCII character, so splitting bytes and splitting characters agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over all byte values, true within the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = byte_set((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LINE_BREAK = byte_set((0x0A, 0x0A))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_VALUES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def blocks(self, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
        """Runs of whole texts (from, to, texts) of about ``limit`` bytes; a longer text is a run of its own."""
        start, count = 0, len(self.offsets) - 1
        while start < count:
            end = int(np.searchsorted(self.offsets, self.offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), count)
            low, high = self.offsets[start], self.offsets[end]
            yield start, end, Texts(self.data[low:high], self.offsets[start:end + 1] - low)
            start = end


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column without copying them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    ends = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[ends[0]:ends[-1]], ends - ends[0])


@dataclass
class Words:
    """Words of all texts in order; those of text i are ``first[i]:first[i + 1]``. Positions count bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: Texts, separators: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes outside ``separators``; no run crosses from one text to the next."""
    inside = ~separators[texts.data]
    filled = texts.offsets[:-1] < texts.offsets[1:]
    heads, tails = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[heads] = inside[heads]
    finishes[:-1] &= ~inside[1:]
    finishes[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    letters = texts.data[inside]
    return Words(run_hashes(LOWER[letters] if lower else letters, ends - starts), starts, ends,
                 np.searchsorted(starts, texts.offsets))


def run_hashes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each of the non-empty runs that ``letters`` holds one after another."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    places = np.arange(len(letters)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(_BYTE_VALUES[letters] * powers[places], starts)
    return mix(sums + lengths.astype(np.uint64))


def running_hashes(rows: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``longest`` the hashes, as ``run_hashes`` gives them, of all stretches of the rows' bytes."""
    values, sums, power = _BYTE_VALUES[rows], np.zeros(rows.shape, np.uint64), np.array([1], np.uint64)
    for length in range(1, min(longest, rows.shape[1]) + 1):
        power = power * _BASE
        sums = sums[:, :rows.shape[1] - length + 1] + values[:, length - 1:] * power
        yield length, mix(sums + np.uint64(length))


def windows(hashes: np.ndarray, first: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, and the first of each text as in ``Words.first``.

    With ``short``, a text of fewer words, but not none, has one window: all its words.
    """
    counts = np.diff(first)
    total = len(hashes)
    left = np.repeat(first[1:], counts) - np.arange(total)
    sums = np.zeros(total, np.uint64)
    for place in range(min(size, total)):
        part = hashes[place:] * _PLACE_VALUES[place]
        part[left[:total - place] <= place] = 0
        sums[:total - place] += part
    keep = left >= size
    if short:
        keep |= (np.repeat(counts, counts) < size) & (left == np.repeat(counts, counts))
    at = np.concatenate([[0], np.cumsum(keep)])
    return mix(sums[keep] + np.minimum(left[keep], size).astype(np.uint64)), at[first]


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in as few bytes as they need: seven bits in each, the last byte marked; and where each number starts."""
    sizes, longest = np.ones(len(values), np.int64), int(values.max(initial=0)).bit_length()
    for bits in range(7, longest, 7):
        sizes += values >> bits > 0
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    packed[starts] = values & 127
    for place in range(1, -(-longest // 7)):
        left = np.flatnonzero(sizes > place)
        packed[starts[left] + place] = (values[left] >> (7 * place)) & 127
    packed[starts + sizes - 1] |= 128
    return packed, starts


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    """The numbers that ``pack_numbers`` has packed."""
    if not len(packed):
        return np.zeros(0, np.int64)
    ends = np.flatnonzero(packed >= 128)
    starts = np.append(0, ends[:-1] + 1)
    sizes = ends - starts
    values = (packed[starts] & 127).astype(np.int64)
    for place in range(1, int(sizes.max()) + 1):
        left = np.flatnonzero(sizes >= place)
        values[left] |= (packed[starts[left] + place] & 127).astype(np.int64) << (7 * place)
    return values
