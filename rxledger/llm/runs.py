"""Periodic runs of words: stretches that repeat one phrase over and over.

Runs are found online, by catching squares (a phrase followed by itself). The words
read so far are cut into blocks of every power of two. Once a block of ``size``
words is complete, its catcher waits for the text to end in the same ``size`` words
again, at a distance that suits the size: then a phrase as long as the distance has
begun to repeat. The two places are compared backwards and forwards as far as they
agree, and squares of one period that overlap merge into one run.

A run of at least four phrases holds a block of the right size before its last
phrase, so every run is caught. The comparisons that each appended word brings are
made for a few megabytes of text at once, with fingerprints of all last 1, 2, 4, ...
words; a caught run is checked on the words themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rxledger.llm.frames import with_text_columns
from rxledger.llm.words import Words, mixed, split_words

PHRASES = 4
LEAST_WORDS = 6

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def suffix_marks(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For sizes 1, 2, 4, ... up to ``longest``, the fingerprint of the ``size`` words
    from each place on."""
    marks = [codes]
    while (size := 1 << len(marks)) <= min(longest, len(codes)):
        last = marks[-1]
        marks.append(mixed(last[: len(codes) - size + 1]) * np.uint64(0x9E3779B97F4A7C15) + last[size // 2 :])
    return marks


def caught_squares(marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks that come again, and the distance at which they do."""
    places, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for level, mark in enumerate(marks[1:], 1):
        size = 1 << level
        near, far = -(-(2 * size - 1) // 3), -(-(4 * size - 1) // 3)
        blocks = (len(mark) - near + size - 1) // size
        if blocks <= 0:
            break
        # row b holds the places at which block b may come again
        again = mark[near : near + blocks * size]
        again = np.append(again, np.zeros(blocks * size - len(again), np.uint64)).reshape(blocks, size)[:, : far - near]
        block, after = np.nonzero(again == mark[: blocks * size : size][:blocks, None])
        inside = block * size + near + after < len(mark)
        places.append(block[inside] * size)
        distances.append(near + after[inside])
    return np.concatenate(places), np.concatenate(distances)


def agreement(marks: list[np.ndarray], one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from the places ``one`` and ``other`` on, forwards
    (``step`` 1, these words included) or backwards (-1, the words before them)."""
    one, other, begin = one.copy(), other.copy(), one
    for level in range(len(marks) - 1, -1, -1):
        size, mark = 1 << level, marks[level]
        going = np.arange(len(one))
        while len(going):
            a, b = one[going], other[going]
            if step < 0:
                a, b = a - size, b - size
            fits = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(mark))
            going, a, b = going[fits], a[fits], b[fits]
            same = mark[a] == mark[b]
            going = going[same]
            one[going] += step * size
            other[going] += step * size
    return np.abs(one - begin)


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of the runs in a row of texts, by start and period.
    Starts count from the first word of the first text; no run leaves its text."""
    counts = words.counts()
    # a mark of its own after each text keeps runs from crossing into the next
    codes = np.insert(words.hashes(), words.first[1:], mixed(np.arange(1, len(counts) + 1, dtype=np.uint64)))
    marks = suffix_marks(codes, max(2, int(counts.max(initial=0)) // 2))
    place, period = caught_squares(marks)
    back = agreement(marks, place, place + period, -1)
    start, length = place - back, back + agreement(marks, place, place + period, 1) + period
    long = length >= np.maximum(LEAST_WORDS, PHRASES * period)
    found = np.unique(np.stack([start[long], length[long], period[long]]), axis=1)
    if found.shape[1]:
        # a stretch also repeats with every multiple of its period: the smallest counts
        first = np.append(True, (np.diff(found[:2], axis=1) != 0).any(axis=0))
        found = found[:, first]
        found = found[:, np.lexsort([found[2], found[0]])]
        ends = words.first[1:] + np.arange(len(counts))
        found[0] -= np.searchsorted(ends, found[0])
    return found[0], found[1], found[2]


def _runs_and_rest(texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts)
    start, length, period = find_runs(words)
    text = np.searchsorted(words.first, start, side="right") - 1
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - words.first[text], length, period)], names=RUN.names)

    edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    rest, data = [], words.data.tobytes()
    for row in range(len(texts)):
        own = np.arange(words.first[row], words.first[row + 1])
        own = own[kept[own]]
        rest.append(b" ".join([data[a:b] for a, b in zip(words.starts[own].tolist(), words.ends[own].tolist(), strict=True)]))
    n_words = pa.array(words.counts(), pa.int64())
    return [n_words, pa.ListArray.from_arrays(offsets, runs), pa.array(rest, pa.binary()).cast(pa.string())]


def with_runs(docs: DataFrame, text: str, n_words: str, runs: str, collapsed: str) -> DataFrame:
    """``docs`` with three more columns: the number of words, the runs of the text as
    an array of (start, length, period), in words and by start and period, and the
    text with each run cut to its first phrase, words joined by one space.

    A run is a stretch of words in which every word equals the one ``period`` before
    it, with the smallest such period, at least ``PHRASES`` periods and
    ``LEAST_WORDS`` words long, that can't be made longer at either end. Words are
    separated by white space and compared as written. A null or empty text has no
    words, no runs and an empty collapsed text. Every row is handled on its own, so
    null or repeated ids do no harm; the three names must not repeat those of ``docs``.
    """
    added = T.StructType([T.StructField(n_words, T.LongType()), T.StructField(runs, T.ArrayType(RUN)), T.StructField(collapsed, T.StringType())])
    return with_text_columns(docs, text, added, _runs_and_rest)
