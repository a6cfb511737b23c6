"""Removing passages that occur more than once, found by fixed-block anchors.

Every run of ``WINDOW_WORDS`` words holds a whole block of ``BLOCK_WORDS`` words
that starts at a multiple of ``BLOCK_WORDS`` in its text. So the index holds only
those blocks, which don't overlap, and every rolling window of as many words
probes it. A block whose words occur anywhere else is an anchor. Anchors are then
extended: of the longer windows around them, those whose whole word sequence
starts anywhere else as well cover the words to remove.

Both steps ask one question of word sequences: does it occur elsewhere? Each task
settles what repeats within a few megabytes itself, and sends every sequence once,
as part of a packed array, to the bucket of its fingerprint. A passage that many
texts share thus adds at most one entry for each few megabytes of text, and is
never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.frames import free_name, small_side
from rxledger.llm.words import slices, split_words, window_starts, windows

WINDOW_WORDS = 35
BLOCK_WORDS = 18  # at most (WINDOW_WORDS + 1) / 2
BUCKET_BYTES = 16 << 20
TEXTS_SIDE_BYTES = 48 << 20  # up to here a broadcast spares a shuffle of all texts

ENTRIES = "bucket long, seen binary, asked binary, owner binary, start binary, texts array<long>"


@dataclass
class Ask:
    """Packs the word sequences of a task's texts by bucket of their fingerprint.

    Without anchors, every window of ``BLOCK_WORDS`` words is sent, and the blocks
    ask whether they occur elsewhere. With anchors, the windows of ``size`` words
    around them are sent, and all ask.
    """

    size: int
    buckets: int
    anchored: bool

    def chosen(self, part: pa.RecordBatch, words) -> tuple[np.ndarray, np.ndarray]:
        """The windows to send, and which of them ask."""
        text = words.text_of()
        if not self.anchored:
            starts = window_starts(words, BLOCK_WORDS)
            starts = starts[words.counts()[text[starts]] >= self.size]
            return starts, (starts - words.first[text[starts]]) % BLOCK_WORDS == 0
        lists = part.column("anchors")
        marked = np.zeros(len(words.starts) + 1, dtype=bool)
        marked[np.asarray(lists.flatten()) + np.repeat(words.first[:-1], np.asarray(lists.value_lengths()))] = True
        starts = window_starts(words, self.size)
        begin = words.first[text[starts]]
        starts = starts[marked[begin - (begin - starts) // BLOCK_WORDS * BLOCK_WORDS]]
        return starts, np.ones(len(starts), dtype=bool)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # sequences settled here may go to any bucket; every task begins at another
        number = TaskContext.get().partitionId() * 1_000_003
        for batch in batches:
            for part in slices(batch, "text"):
                number += 1
                words = split_words(part.column("text"))
                starts, asks = self.chosen(part, words)
                if len(starts):
                    yield self.packed(np.asarray(part.column("node")), words, starts, asks, number)

    def packed(self, nodes: np.ndarray, words, starts: np.ndarray, asks: np.ndarray, number: int) -> pa.RecordBatch:
        prints = windows(words.hashes(), starts, self.size if self.anchored else BLOCK_WORDS)
        order = np.argsort(prints)
        prints, asks = prints[order], asks[order]
        owner = words.text_of()[starts[order]]
        start = starts[order] - words.first[owner]
        new = np.append(True, prints[1:] != prints[:-1])
        alone = new & np.append(new[1:], True)
        bucket = ((prints >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)
        kind = np.uint64 if self.anchored else np.uint32  # anchors may be too many, never too few
        open_ones, others, settled = asks & alone, new & ~(asks & alone), asks & ~alone

        rows: list[tuple] = []

        def add(place: int, seen: np.ndarray | None, asked: np.ndarray) -> None:
            texts, own = np.unique(owner[asked], return_inverse=True)
            rows.append((
                place, None if seen is None else prints[seen].astype(kind).tobytes(), prints[asked].astype(kind).tobytes(),
                own.astype(np.uint32).tobytes(), start[asked].astype(np.uint32).tobytes(), nodes[texts].tolist(),
            ))

        edges = np.searchsorted(bucket, np.arange(self.buckets + 1)) if self.buckets < len(bucket) else None
        places = range(self.buckets) if edges is not None else np.unique(bucket).tolist()
        for place in places:
            low, high = (edges[place], edges[place + 1]) if edges is not None else np.searchsorted(bucket, [place, place + 1])
            if high > low:
                add(place, low + np.flatnonzero(others[low:high]), low + np.flatnonzero(open_ones[low:high]))
        if settled.any():
            add(number % self.buckets, None, np.flatnonzero(settled))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), *[pa.binary()] * 4, pa.list_(pa.int64())], strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "seen", "asked", "owner", "start", "texts"])


def _sorted_pairs(nodes: np.ndarray, starts: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of text and start, with each text's group, in order."""
    group = nodes % groups
    order = np.lexsort([starts, nodes, group])
    nodes, starts, group = nodes[order], starts[order], group[order]
    new = np.append(True, (nodes[1:] != nodes[:-1]) | (starts[1:] != starts[:-1]))[: len(nodes)]
    return nodes[new], starts[new], group[new]


def _answers(table: pa.Table, kind: type, groups: int) -> pa.Table:
    """The asked sequences of one bucket that occur elsewhere, packed by group of
    texts: a text's sequences lie in many buckets, and a row for each would be
    far more rows than texts."""
    seen, asked, texts, starts, settled = [], [], [], [], []
    for row in table.to_batches():
        for k in range(row.num_rows):
            witness = row["seen"][k].as_py()
            asked.append(np.frombuffer(row["asked"][k].as_py(), kind))
            settled.append(np.full(len(asked[-1]), witness is None))
            texts.append(np.asarray(row["texts"][k].values, dtype=np.int64)[np.frombuffer(row["owner"][k].as_py(), np.uint32)])
            starts.append(np.frombuffer(row["start"][k].as_py(), np.uint32))
            if witness is not None:
                seen.append(np.frombuffer(witness, kind))
    asked, settled, texts, starts = (np.concatenate(x) for x in (asked, settled, texts, starts))
    every = np.sort(np.concatenate([*seen, asked[~settled]]))
    hit = settled | (np.searchsorted(every, asked, side="right") - np.searchsorted(every, asked) > 1)
    nodes, starts, group = _sorted_pairs(texts[hit], starts[hit].astype(np.int32), groups)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    ends = np.append(first[1:], len(group))
    return pa.table({
        "texts": pa.array(group[first], pa.int64()),
        "nodes": pa.array([nodes[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
        "starts": pa.array([starts[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
    })


def _by_text(table: pa.Table, size: int | None) -> pa.Table:
    """The starts of each text of one group; with ``size``, the runs of words that
    windows of that size cover from there: [start, end, start, end, ...]."""
    nodes = np.frombuffer(b"".join(table["nodes"].to_pylist()), np.int64)
    starts = np.frombuffer(b"".join(table["starts"].to_pylist()), np.int32)
    nodes, places, _ = _sorted_pairs(nodes, starts, 1)
    text = np.append(True, nodes[1:] != nodes[:-1])[: len(nodes)]
    if size is None:
        first = np.flatnonzero(text)
        found = nodes[first]
        offsets = np.append(first, len(nodes))
    else:
        opens = np.flatnonzero(text | np.append(True, np.diff(places) > size)[: len(nodes)])
        closes = np.append(opens[1:], len(nodes)) - 1
        places = np.stack([places[opens], places[closes] + size], axis=1).reshape(-1)
        first = np.flatnonzero(text[opens])
        found = nodes[opens[first]]
        offsets = 2 * np.append(first, len(opens))
    return pa.table({"node": found, "places": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(places, pa.int32()))})


def repeated_places(texts: DataFrame, size: int, buckets: int, anchored: bool) -> DataFrame:
    """(node, places): for each text with sequences that occur elsewhere, the blocks
    that do or, with anchors, the runs of words that such windows cover."""
    kind = np.uint64 if anchored else np.uint32
    covered = size if anchored else None
    entries = texts.mapInArrow(Ask(size, buckets, anchored), ENTRIES)
    answers = entries.groupBy("bucket").applyInArrow(lambda table: _answers(table, kind, buckets), "texts long, nodes binary, starts binary")
    return answers.groupBy("texts").applyInArrow(lambda table: _by_text(table, covered), "node long, places array<int>")


def repeated_runs(docs: DataFrame, text: str, size: int = WINDOW_WORDS) -> DataFrame:
    """For each text of ``docs`` (``node``, its hash) with repeated passages, the runs
    of words they cover: ``runs`` = [start, end, start, end, ...]."""
    if size < 2 * BLOCK_WORDS - 1:
        raise ValueError(f"a window needs at least {2 * BLOCK_WORDS - 1} words")
    texts = docs.select(F.xxhash64(text).alias("node"), F.col(text).alias("text")).where("text is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, total // BUCKET_BYTES)
    anchors = repeated_places(texts, size, buckets, False).withColumnRenamed("places", "anchors")
    anchors = small_side(anchors, 24 + 4 * F.size("anchors"), TEXTS_SIDE_BYTES)
    return repeated_places(texts.join(anchors, "node"), size, max(1, buckets // 2), True).withColumnRenamed("places", "runs")


def _kept(text: str | None, runs: list[int] | None) -> tuple[int, int, str]:
    words = text.encode().split() if text else []
    total = len(words)
    for start, end in zip(reversed((runs or [])[::2]), reversed((runs or [])[1::2]), strict=True):
        del words[start:end]
    return total, total - len(words), b" ".join(words).decode()


@dataclass
class Keep:
    text: str
    runs: str
    names: list[str]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, self.text):
                kept = [_kept(t, r) for t, r in zip(part.column(self.text).to_pylist(), part.column(self.runs).to_pylist(), strict=True)]
                added = [pa.array([k[i] for k in kept], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=self.names)


def without_repeats(docs: DataFrame, text: str, n_words: str, n_removed: str, kept: str, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with its number of words, the number of words that lie in a repeated
    run of at least ``size`` words, and the text without them, its words joined by
    one space. The three names must be free in ``docs``.

    Words are separated by ASCII white space. A run is repeated if it occurs again in
    another text or elsewhere in its own; all its occurrences are removed, judged on
    the texts as given. Null texts have no words.
    """
    node, runs = free_name(docs, "_node"), free_name(docs, "_runs")
    found = small_side(repeated_runs(docs, text, size).select(F.col("node").alias(node), F.col("runs").alias(runs)), 24 + 4 * F.size(runs), TEXTS_SIDE_BYTES)
    joined = docs.withColumn(node, F.xxhash64(text)).join(found, node, "left")
    added = [T.StructField(n_words, T.LongType()), T.StructField(n_removed, T.LongType()), T.StructField(kept, T.StringType())]
    result = joined.mapInArrow(Keep(text, runs, [*joined.columns, n_words, n_removed, kept]), T.StructType([*joined.schema.fields, *added]))
    return result.drop(node, runs)
