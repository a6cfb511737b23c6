"""Language of whole texts by words first, then by ever shorter character
n-grams.

A word seen in training is scored by its log frequency in each language. An
unseen word is scored by the frequencies of its longest known character
n-grams: five characters, else four, down to one. The language with the highest
sum over all words of a text is chosen.

The model is fitted on about ``SAMPLE_ROWS`` texts of known language at most, of
which every language has an equal share or all its texts; counts are summed by
Spark, and units seen fewer than ``LEAST_TIMES`` times are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.frames import saved, with_text_columns
from rxledger.llm.words import Words, slices, split_words

SAMPLE_ROWS = 20_000
LEAST_TIMES = 3
LONGEST_GRAM = 5
WORD = 0  # in place of an n-gram's length
UNDETERMINED = "und"

# all ASCII but the small letters; texts are in lower case
NO_LETTERS = bytes(b for b in range(128) if not 0x61 <= b <= 0x7A)


def grams(words: Words, of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the character n-grams of the words ``of``, and for each the
    position in ``of`` of its word."""
    characters = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    first, last = np.searchsorted(characters, words.starts[of]), np.searchsorted(characters, words.ends[of])
    count = np.maximum(last - first - n + 1, 0)
    owner = np.repeat(np.arange(len(of)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
    return words.spans.hashes(characters[at], characters[at + n]), owner


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(length, unit, lang, times) of words and n-grams, summed over each slice."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), NO_LETTERS)
            langs, code = np.unique(np.array(part.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
            lang_of = code[words.text_of()]
            everything = np.arange(len(words.starts))
            for length in range(LONGEST_GRAM + 1):
                units, owner = (words.hashes(), everything) if length == WORD else grams(words, everything, length)
                for k, lang in enumerate(langs):
                    found, times = np.unique(units[lang_of[owner] == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), length)), pa.array(found.view(np.int64)), pa.array([lang] * len(found), pa.string()), pa.array(times)],
                        names=["length", "unit", "lang", "times"],
                    )


@dataclass
class LanguageModel:
    """Predicts languages in a task. ``tables`` holds, for words and for each
    n-gram length, sorted fingerprints and their log frequency by language."""

    langs: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]

    def lookup(self, length: int, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, logs = self.tables[length]
        if not len(known):
            return np.zeros(len(units), dtype=bool), np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(known, units), len(known) - 1)
        hit = known[at] == units
        return hit, at[hit]

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """A row of log frequencies by language for each distinct word, and the
        row of each word."""
        units, where, row = np.unique(words.hashes(), return_index=True, return_inverse=True)
        scores = np.zeros((len(units), len(self.langs)))
        hit, at = self.lookup(WORD, units)
        scores[hit] = self.tables[WORD][1][at]
        left = np.flatnonzero(~hit)
        for n in range(LONGEST_GRAM, 0, -1):
            if not len(left):
                break
            found, owner = grams(words, where[left], n)
            hit, at = self.lookup(n, found)
            times = np.bincount(owner[hit], minlength=len(left))
            for k in range(len(self.langs)):
                total = np.bincount(owner[hit], self.tables[n][1][at, k] if len(at) else None, len(left))
                scores[left, k] = total / np.maximum(times, 1)
            left = left[times == 0]
        return scores, row

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, NO_LETTERS)
        n_texts = len(texts)
        if not self.langs:
            return [pa.array([UNDETERMINED] * n_texts, pa.string()), pa.array(np.zeros(n_texts))]
        scores, row = self.word_scores(words)
        text, totals = words.text_of(), np.zeros((n_texts, len(self.langs)))
        for k in range(len(self.langs)):
            totals[:, k] = np.bincount(text, scores[row, k], n_texts)
        best = totals.argmax(axis=1)
        score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        # only texts without a-z can lack letters; look at their characters
        plain = np.add.reduceat(np.append((words.data >= 0x61) & (words.data <= 0x7A), False), np.minimum(words.offsets[:-1], len(words.data))) > 0
        plain &= np.diff(words.offsets) > 0
        none = [not plain[i] and not any(c.isalpha() for c in texts[i].as_py() or "") for i in range(n_texts)]
        return [
            pa.array([UNDETERMINED if none[i] else self.langs[best[i]] for i in range(n_texts)], pa.string()),
            pa.array(np.where(none, 0.0, score)),
        ]


def sample_by_language(known: DataFrame, row: Column, most: int) -> DataFrame:
    """About ``most`` rows of ``known`` at most (column ``lang``, not null). Rows of
    languages with more than an equal share are picked by the hash of ``row``; of
    the other languages all rows stay."""
    counts = saved(known.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows")))
    sizes = sorted(r[0] for r in counts.select("_rows").collect())
    if sum(sizes) <= most:
        return known
    left, share = most, 0.0
    for k, size in enumerate(sizes):
        share = left / (len(sizes) - k)
        if size > share:
            break
        left -= size
    cells = 1 << 30
    limits = counts.select("lang", (F.lit(cells * share) / F.col("_rows")).alias("_limit"))
    picked = F.pmod(F.xxhash64(row, F.lit("sample")), F.lit(cells)) < F.col("_limit")
    return known.join(F.broadcast(limits), "lang").where(picked).drop("_limit")


def fit(docs: DataFrame, text: str, lang: str, most: int = SAMPLE_ROWS, row: str | None = None) -> LanguageModel:
    """The model of at most about ``most`` texts with a language. Rows with a
    null text or language are left out. The column ``row`` tells rows apart;
    without it their texts do, and copies are sampled together."""
    known = docs.select(F.lower(F.col(text)).alias("text"), F.col(lang).alias("lang"), F.col(row or text).alias("row")).where("text is not null and lang is not null")
    units = sample_by_language(known, F.col("row"), most).select("text", "lang").mapInArrow(_count_units, "length long, unit long, lang string, times long")
    counts = saved(units.groupBy("length", "unit", "lang").agg(F.sum("times").alias("times")).where(F.col("times") >= LEAST_TIMES))
    table = counts.toPandas()
    langs = sorted(table["lang"].unique())
    tables = []
    for length in range(LONGEST_GRAM + 1):
        own = table[table["length"] == length]
        keys, row = np.unique(own["unit"].to_numpy(dtype=np.int64).view(np.uint64), return_inverse=True)
        times = np.full((len(keys), len(langs)), 0.5)
        if len(keys):
            times[row, np.searchsorted(langs, own["lang"].to_numpy(dtype=str))] += own["times"].to_numpy()
        tables.append((keys, np.log(times / np.maximum(times.sum(axis=0, keepdims=True), 1)).astype(np.float32)))
    return LanguageModel(langs, tables)


def with_language(docs: DataFrame, text: str, model: LanguageModel, lang_name: str, score_name: str) -> DataFrame:
    """``docs`` with the predicted language of each whole text and the model's
    probability for it. A null text, or one without letters, is ``und`` with
    score 0. Ties go to the first language by name. Both names must be free in
    ``docs``."""
    lower, added = "_lower_text", T.StructType([T.StructField(lang_name, T.StringType()), T.StructField(score_name, T.DoubleType())])
    while lower in docs.columns:
        lower = "_" + lower
    return with_text_columns(docs.withColumn(lower, F.lower(F.col(text))), lower, added, model).drop(lower)
