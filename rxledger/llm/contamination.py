"""Benchmark passages inside documents, found by Wu-Manber search over words.

Texts are lower-cased (A-Z only) and read as words of digits, letters and
non-ASCII characters. A window is 13 consecutive words of a benchmark item; an
item with fewer words is one window. All windows of one length are searched
together: at each place the last two words of the window are looked up in a
shift table, which mostly allows a jump past the next words; where it allows
none, the windows ending in those two words are compared directly.

Benchmark texts are dealt into slices of bounded size. Each slice is broadcast
and searched for in one pass over all documents, so that a benchmark collection
of any size is covered without shuffling documents.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.frames import free_name, with_text_columns

WINDOW_WORDS = 13
SLICE_BYTES = 1 << 20

_letters = bytes(range(ord("a"), ord("z") + 1))
_kept = bytes(range(0x30, 0x3A)) + _letters + bytes(range(0x80, 0x100))
_to_words = bytes(b if b in _kept else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("item", T.StringType())]))
_arrow_hits = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item", pa.string())]))


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_to_words).split() if text else []


class WindowTable:
    """Search table for windows that all have ``length`` words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str | None]]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], list[tuple[list[bytes], set[str | None]]]] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block : end]
                self.shifts[key] = min(self.shifts.get(key, self.jump), length - end)
            self.endings[window[-self.block :]].append((list(window), items))

    def search(self, words: list[bytes]):
        """(first word, items) of each occurrence of a window."""
        length, block, jump, shift = self.length, self.block, self.jump, self.shifts.get
        end, last = length, len(words)
        while end <= last:
            key = tuple(words[end - block : end])
            step = shift(key, jump)
            if step:
                end += step
                continue
            here = words[end - length : end]
            for window, items in self.endings[key]:
                if window == here:
                    yield end - length, items
            end += 1


def window_tables(items: list[tuple[str | None, str | None]], size: int) -> list[WindowTable]:
    by_length: dict[int, dict[tuple[bytes, ...], set[str | None]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(size, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[start : start + length])].add(item)
    return [WindowTable(length, windows) for length, windows in by_length.items()]


def find(words: list[bytes], tables: list[WindowTable]) -> list[tuple[int, int, str | None]]:
    """Runs of words covered by windows, by item: (start, end, item)."""
    runs: dict[str | None, list[list[int]]] = defaultdict(list)
    for table in tables:
        for start, items in table.search(words):
            for item in items:
                if runs[item] and runs[item][-1][0] <= start <= runs[item][-1][1]:
                    runs[item][-1][1] = max(runs[item][-1][1], start + table.length)
                else:
                    runs[item].append([start, start + table.length])
    return [(start, end, item) for item, found in runs.items() for start, end in found]


class PassageFinder:
    """Searches texts for one slice of the benchmark; a worker keeps its search
    tables between tasks."""

    in_worker: tuple[str, list[WindowTable]] | None = None

    def __init__(self, items: Broadcast, size: int):
        self.items, self.size, self.job = items, size, uuid.uuid4().hex

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if PassageFinder.in_worker is None or PassageFinder.in_worker[0] != self.job:
            PassageFinder.in_worker = self.job, window_tables(self.items.value, self.size)
        tables, counts, hits = PassageFinder.in_worker[1], [], []
        for text in texts.to_pylist():
            words = words_of(text)
            counts.append(len(words))
            hits.append([{"start": s, "end": e, "item": i} for s, e, i in find(words, tables)])
        return [pa.array(counts, pa.int64()), pa.array(hits, _arrow_hits)]


def with_benchmark_hits(
    docs: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str, name: str,
    size: int = WINDOW_WORDS, slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``name`` (a free name):

    * ``n_words``: words of the text; 0 for null
    * ``n_hit``: words inside any occurrence of a benchmark window
    * ``items``: ids, as sorted strings, of the items with such windows (a null
      id is left out; its windows still count as hits)
    * ``spans``: the covered runs of words as (start, end, item)

    Null or wordless benchmark texts have no windows. Repeated benchmark rows
    change nothing.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size_of_all = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_slices = max(1, -(-size_of_all // slice_bytes))
    found, columns = docs, []
    for k in range(n_slices):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_slices)) == k)
        shared = docs.sparkSession.sparkContext.broadcast([(r.item, r.text) for r in part.collect()])
        counted = free_name(found, f"{name}_words")
        columns.append(free_name(found, f"{name}_spans"))
        added = T.StructType([T.StructField(counted, T.LongType()), T.StructField(columns[-1], SPANS)])
        found = with_text_columns(found, text, added, PassageFinder(shared, size))
    spans = F.array_sort(F.concat(*[F.col(c) for c in columns]))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct(
            F.greatest(acc["upto"], x["end"]).alias("upto"),
            (acc["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(acc["upto"], x["start"]))).alias("n"),
        ),
    )["n"]
    result = F.struct(
        F.col(counted).alias("n_words"),
        covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter(F.transform(spans, lambda x: x["item"]), lambda x: x.isNotNull()))).alias("items"),
        spans.alias("spans"),
    )
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], result.alias(name))


def is_contaminated(found: str) -> Column:
    """At least a twentieth of the words, and at least one, lies in benchmark windows."""
    n_hit, n_words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (n_hit > 0) & (20 * n_hit >= n_words)
