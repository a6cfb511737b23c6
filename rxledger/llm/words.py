"""Words of whole texts as NumPy arrays, for use inside Spark's Arrow functions.

An Arrow batch of texts is read as one run of UTF-8 bytes. Words are maximal
runs of bytes that are not separators; every byte of a non-ASCII character
counts as a word byte. Word and window fingerprints are 64-bit polynomial
hashes taken from running sums, so no step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# space, tab, line feed, vertical tab, form feed, carriage return
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

SLICE_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64) | np.uint64(1)
_WORD_BASE, _WINDOW_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        row = np.full(max(n, 1 << 16), base & (2**64 - 1), dtype=np.uint64)
        row[0] = 1
        known = _powers[base] = np.multiply.accumulate(row)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each fingerprint's information over all 64 bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Spans:
    """Fingerprints of spans of one row of values, equal for equal contents."""

    def __init__(self, values: np.ndarray, base: int):
        self.total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.total[1:])
        self.shift = powers(pow(base, -1, 2**64), len(values) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.shift[starts])


@dataclass
class Words:
    """Words of a run of texts. Text r is data[offsets[r]:offsets[r + 1]] and holds
    words first[r] to first[r + 1]; word i is data[starts[i]:ends[i]]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def spans(self) -> Spans:
        return Spans(_BYTE_VALUES[self.data], _WORD_BASE)

    def hashes(self) -> np.ndarray:
        return self.spans.hashes(self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def windows(word_hashes: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Fingerprints of the word sequences of ``size`` words at ``starts``."""
    return Spans(word_hashes, _WINDOW_BASE).hashes(starts, starts + size)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Every word at which ``size`` consecutive words of one text start."""
    room = np.repeat(words.first[1:], words.counts()) - np.arange(len(words.starts))
    return np.flatnonzero(room >= size)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets at which each begins;
    null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of the batch's rows with about ``most`` bytes of text each; a text
    longer than that makes a run of its own."""
    _, offsets = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """The words of each text."""
    data, offsets = utf8(texts)
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))
