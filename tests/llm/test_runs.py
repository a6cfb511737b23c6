"""Periodic runs in texts made up for the tests, against a search of every period."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from rxledger.llm import runs
from rxledger.llm.words import split_words


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, each period tried at every word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng: random.Random) -> list[str]:
    words = [rng.choice("abcde"[: rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, rng.choice([8, 40, 150])))]
    if words and rng.random() < 0.5:
        start = rng.randrange(len(words))
        period = min(rng.randint(1, 12), len(words) - start)
        words[start:] = [words[start + (i - start) % period] for i in range(start, len(words))]
    return words


def test_runs_equal_a_full_search():
    rng = random.Random(1)
    for _ in range(300):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 6))]
        split = split_words(pa.array([" ".join(t) for t in texts]))
        start, length, period = runs.find_runs(split)
        expected = [(s + int(split.first[i]), n, p) for i, t in enumerate(texts) for s, n, p in runs_by_search(t)]
        assert list(zip(start.tolist(), length.tolist(), period.tolist(), strict=True)) == expected


@pytest.mark.parametrize("partitions", [1, 3])
def test_runs_of_odd_rows(spark, partitions):
    """Nulls, empty and repeated rows, a clashing column, and a long text that is one run."""
    long = " ".join(["so", "it", "goes"] * 30_000)
    texts = [None, "", " \n ", "no no no no no", "no no no no no no", "a b c d " * 4 + "e", long, long]
    docs = spark.createDataFrame([(i % 5 or None, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, start string").repartition(partitions)
    found = runs.with_runs(docs, "text", "n_words", "runs", "collapsed")
    assert found.columns == ["doc_id", "text", "start", "n_words", "runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (row.text or "").split()
        expected = [(0, len(words), 3)] if row.text == long else runs_by_search(words)
        repeated = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), expected)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_an_empty_table_has_no_runs(spark):
    assert runs.with_runs(spark.createDataFrame([], "text string"), "text", "n", "runs", "rest").collect() == []
