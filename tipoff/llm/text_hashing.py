"""Word and shingle hashes of whole Arrow text columns, without a Python object per word.

A text's words are the maximal runs of bytes outside space, tab and the line
breaks ``\\x0A-\\x0D``, with ``A-Z`` lowered. Hashes are 64-bit: a word's bytes are
summed as a polynomial over random byte values, so one running sum over a column
gives every word's hash by subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_WHITE_OR_PUNCTUATION = _WHITE.copy()
_WHITE_OR_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.default_rng(20_231)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_power_tables: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """Powers of ``base`` from 0 to ``size - 1``; the longest table so far is kept."""
    known = _power_tables.get(int(base))
    if known is None or len(known) < size:
        known = np.full(max(size, 2 * SLICE_BYTES), base, np.uint64)
        known[0] = 1
        _power_tables[int(base)] = known = np.cumprod(known, dtype=np.uint64)
    return known


def _running(values: np.ndarray) -> np.ndarray:
    """Running sum of the values as terms of one long polynomial."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values) + 1)[: len(values)], out=total[1:])
    return total


def _between(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from ``start`` to ``end``, whatever stands before them."""
    return (total[end] - total[start]) * _powers(_INVERSE, len(total))[start]


@dataclass
class Words:
    """The words of some consecutive texts.

    ``hash``, ``start`` and ``end`` have an entry per word (byte positions count
    from the first text's first byte); text ``i`` has words
    ``first[i]`` to ``first[i + 1]`` and begins at byte ``text_start[i]``.
    """

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text_start: np.ndarray
    running: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def beginnings(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes (the whole word's, if it is shorter)."""
        return mix(_between(self.running, self.start, np.minimum(self.end, self.start + size)))


def _text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have at most ``most`` bytes together (one row at least)."""
    at, size = 0, len(batch)
    if not size:
        return
    offsets = _text_buffers(batch.column(column))[1]
    while at < size:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words(texts: pa.Array, punctuation: bool = True) -> Words:
    """Find and hash the words of ``texts``; without ``punctuation``, ASCII punctuation parts words like white space."""
    data, offsets = _text_buffers(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, np.int64), offsets[:-1],
                     np.zeros(1, np.uint64))
    inside = ~(_WHITE if punctuation else _WHITE_OR_PUNCTUATION)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    running = _running(_BYTE_VALUES[data])
    hashes = mix(_between(running, start, end))
    return Words(hashes, start, end, np.searchsorted(start, offsets), offsets[:-1], running)


def runs_of_five(w: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the hash of it and the next four in its text, and whether there are four; or of a shorter ``size``."""
    n = len(w.hash)
    last = np.repeat(w.first[1:], w.counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for k, place in enumerate(_PLACES[: min(n, size)]):
        total[: n - k] += np.where(at[: n - k] + k < last[: n - k], w.hash[k:] * place, np.uint64(0))
    return mix(total), at + size <= last


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of five words, and each text's first shingle (with the end at last).

    A text of one to four words has its whole word sequence as its only shingle.
    """
    hashes, whole = runs_of_five(w)
    own = whole | (np.arange(len(hashes)) == np.repeat(w.first[:-1], w.counts))
    before = np.concatenate([[0], np.cumsum(own)])
    return hashes[own], before[w.first]


def sequence_keys(w: Words) -> list[bytes]:
    """A 128-bit hash of each text's whole word sequence."""
    halves = [_between(_running(v), w.first[:-1], w.first[1:]) for v in (w.hash, mix(w.hash ^ _BASE))]
    return [x.tobytes() for x in np.stack(halves, 1)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (faster than ``np.unique`` on short arrays)."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
