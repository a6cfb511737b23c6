"""Near-duplicate texts: a Jaccard join on word n-grams with Bayesian pruning.

A text is the set of its sequences of five words. Each text gets MinHash values;
texts that agree on all values of one band become candidates, and for a pair at
the threshold the chance to miss every band is below 1 in 100,000. For a candidate
pair the values are compared a few at a time: given the agreements so far, the
pair is dropped as soon as the posterior probability that its similarity reaches
the threshold falls below ``TOLERANCE``. The pairs left are verified on the whole
sets.

Candidates are compared in groups, not row by row: every text belongs to one block
of at most about ``BLOCK_TEXTS`` texts that share a band, and blocks that share a
band meet once. So a large group of copies neither lands in one task nor turns
into rows for all its pairs; only counts of links and one connected text per text
leave a task. Equal texts are handled as one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.components import local_roots
from rxledger.llm.frames import free_name, saved, small_side, with_text_columns
from rxledger.llm.vectors import link_classes, with_links
from rxledger.llm.words import Words, split_words, window_starts, windows

NGRAM_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 30, 5
STEP = 10
TOLERANCE = 1e-6
BLOCK_TEXTS = 256
TASK_BYTES = 4 << 20
PAIRS_AT_ONCE = 1 << 18


def ngram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's word n-grams, and where each text's begin. A
    text with fewer words, but not none, has one n-gram: all its words."""
    counts = words.counts()
    starts = window_starts(words, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = words.hashes()
    found = np.concatenate([windows(hashes, starts, size), windows(hashes, words.first[short], counts[short])])
    place = np.concatenate([starts, words.first[short]])
    order = np.argsort(place, kind="stable")
    return found[order], np.searchsorted(place[order], words.first)


def min_hashes(ngrams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text; texts without n-grams get zeros."""
    random = np.random.default_rng(3)
    n = BANDS * BAND_VALUES
    factors, shifts = random.integers(0, 2**32, (2, n), dtype=np.uint32)
    values = np.zeros((len(first) - 1, n), dtype=np.uint32)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        low, high = ngrams.astype(np.uint32), (ngrams >> np.uint64(32)).astype(np.uint32)
        for k in range(n):
            mixed = low * (factors[k] | np.uint32(1)) + shifts[k]
            mixed ^= mixed >> np.uint32(15)
            values[filled, k] = np.minimum.reduceat((mixed + high) * np.uint32(0x9E3779B1), first[filled])
    return values


def fewest_agreements(threshold: float) -> np.ndarray:
    """For each number of values compared, the fewest agreements with which the
    similarity still reaches the threshold with probability ``TOLERANCE``, every
    similarity being equally likely beforehand."""
    grid = (np.arange(4000) + 0.5) / 4000
    least = np.zeros(BANDS * BAND_VALUES + 1, dtype=np.int64)
    for n in range(STEP, len(least), STEP):
        for agreed in range(n + 1):
            logs = agreed * np.log(grid) + (n - agreed) * np.log1p(-grid)
            weight = np.exp(logs - logs.max())
            if weight[grid >= threshold].sum() / weight.sum() >= TOLERANCE:
                least[n] = agreed
                break
    return least


def bands(texts: pa.Array) -> list[pa.Array]:
    """The band fingerprints of each text; none for a text without words."""
    ngrams, first = ngram_hashes(split_words(texts), NGRAM_WORDS)
    values = min_hashes(ngrams, first).reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.full(values.shape[:2], 0, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = (keys ^ values[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    filled = np.diff(first) > 0
    return [pa.array([list(row) if full else [] for row, full in zip(keys.view(np.int64), filled, strict=True)], pa.list_(pa.int64()))]


@dataclass
class CompareBlocks:
    """Links between the texts of the block pairs in a task's table."""

    threshold: float
    least: np.ndarray

    def pairs(self, table: pa.Table):
        """Runs of row pairs to compare: all pairs inside a block, or all between two."""
        pair, side = np.asarray(table["pair"]), np.asarray(table["side"])
        order = np.lexsort([side, pair])
        edges = np.flatnonzero(np.diff(pair[order], prepend=pair[order][0] - 1, append=pair[order][-1] + 1))
        ready, held = [], 0
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            rows = order[begin:end]
            left, right = rows[side[rows] < 2], rows[side[rows] == 2]
            if len(right):
                found = np.repeat(left, len(right)), np.tile(right, len(left))
            elif side[rows[0]] == 0:
                a, b = np.triu_indices(len(left), 1)
                found = left[a], left[b]
            else:
                continue
            ready.append(found)
            held += len(found[0])
            if held >= PAIRS_AT_ONCE:
                yield tuple(np.concatenate(x) for x in zip(*ready, strict=True))
                ready, held = [], 0
        if ready:
            yield tuple(np.concatenate(x) for x in zip(*ready, strict=True))

    def __call__(self, table: pa.Table) -> pa.Table:
        node, copies = np.asarray(table["node"]), np.asarray(table["copies"])
        ngrams, first = ngram_hashes(split_words(table["text"].combine_chunks()), NGRAM_WORDS)
        values = min_hashes(ngrams, first)
        sets: dict[int, set[int]] = {}

        def ngram_set(row: int) -> set[int]:
            if row not in sets:
                sets[row] = set(ngrams[first[row] : first[row + 1]].tolist())
            return sets[row]

        links, linked = np.zeros(len(node), dtype=np.int64), []
        for a, b in self.pairs(table):
            agreed = np.zeros(len(a), dtype=np.int64)
            for n in range(STEP, values.shape[1] + 1, STEP):
                agreed += (values[a, n - STEP : n] == values[b, n - STEP : n]).sum(axis=1)
                left = agreed >= self.least[n]
                a, b, agreed = a[left], b[left], agreed[left]
            close = np.zeros(len(a), dtype=bool)
            for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
                one, other = ngram_set(x), ngram_set(y)
                both = len(one & other)
                close[i] = both >= self.threshold * (len(one) + len(other) - both)
            a, b = a[close], b[close]
            links += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(b, copies[a], len(node)).astype(np.int64)
            linked.append((a, b))
        a, b = (np.concatenate([x[k] for x in linked]) if linked else np.zeros(0, np.int64) for k in (0, 1))
        root, found = local_roots(len(node), a, b), np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "root": node[root[found]]})


def text_node(text: str) -> Column:
    """What stands for all rows with this text; null if it has no words."""
    return F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(text))


def text_links(rows: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The distinct texts of ``rows`` (``id``, ``text``, ``node``) and the links found
    between them, as :func:`rxledger.llm.vectors.link_classes` takes them."""
    added = T.StructType([T.StructField("bands", T.ArrayType(T.LongType()))])
    banded = with_text_columns(rows.where("node is not null"), "text", added, bands).withColumn("bytes", F.octet_length("text")).drop("text")
    distinct = saved(banded.groupBy("node").agg(F.first("bands").alias("bands"), F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id")))

    # bands that several texts share, and each text's block: part of the most shared
    # band that it reaches, itself or through one neighbour
    single = distinct.select("node", F.explode("bands").alias("band"))
    shared = single.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = saved(single.join(small_side(shared, 24), "band"))
    own = small_side(members.groupBy("node").agg(F.max(F.struct("size", "band")).alias("home")), 40)
    reached = small_side(members.join(own, "node").groupBy("band").agg(F.max("home").alias("home")), 40)
    home = members.select("node", "band").join(reached, "band").groupBy("node").agg(F.max("home").alias("home"))
    home = saved(home.select("node", "home.band"))
    full = small_side(home.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("parts")), 24)
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = small_side(home.join(full, "band").select("node", F.xxhash64("band", part).alias("block")), 24)

    # pairs of blocks that share a band; a block alone is a pair with itself
    met = saved(members.join(blocks, "node").select("band", "block").distinct())
    several = met.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    met = met.join(small_side(several, 16), "band")
    between = met.select("band", F.col("block").alias("low")).join(met.select("band", F.col("block").alias("high")), "band").where("low < high").select("low", "high").distinct()
    between = between.withColumn("pair", F.xxhash64("low", "high"))
    sides = between.select(F.col("low").alias("block"), "pair", F.lit(1).alias("side")).union(between.select(F.col("high").alias("block"), "pair", F.lit(2).alias("side")))
    alone = blocks.select("block").distinct().select("block", F.xxhash64("block").alias("pair"), F.lit(0).alias("side"))
    meetings = small_side(sides.union(alone), 28)

    texts = rows.select("node", "text").join(blocks, "node").groupBy("node", "block").agg(F.first("text").alias("text"))
    texts = texts.join(small_side(distinct.select("node", "copies").where("copies > 1"), 24), "node", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    met_bytes = distinct.select("node", "bytes").join(blocks, "node").groupBy("block").agg(F.sum("bytes").alias("bytes")).join(meetings, "block")
    tasks = max(1, (met_bytes.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES)
    compare = CompareBlocks(threshold, fewest_agreements(threshold))
    compared = texts.join(meetings, "block").withColumn("task", F.pmod("pair", F.lit(tasks))).groupBy("task")
    found = saved(compared.applyInArrow(lambda table: compare(table), "node long, links long, root long"))
    return distinct, found


def keyed_rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), text_node(text).alias("node"))


def near_duplicates(docs: DataFrame, doc_id: str, text: str, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_links`` (other rows whose text has a
    similarity of at least ``threshold``, equal texts included) and ``component``
    (the smallest id reachable by such links, its own included).

    Words are separated by white space and compared as written. Texts that are null
    or have no words link with nothing. Rows are told apart by their text, so null or
    repeated ids do no harm.
    """
    rows = keyed_rows(docs, doc_id, text)
    return with_links(rows, *text_links(rows, threshold))


def one_of_each(docs: DataFrame, doc_id: str, text: str, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each group of connected near-duplicates, the one with
    the smallest id. Rows that link with nothing all stay."""
    node, group, least = (free_name(docs, n) for n in ("_node", "_class", "_least"))
    classes = link_classes(*text_links(keyed_rows(docs, doc_id, text), threshold))
    joined = docs.withColumn(node, text_node(text)).join(classes.select(F.col("node").alias(node), F.col("class").alias(group), F.col("component").alias(least)), node, "left")
    first = joined.where(F.col(group).isNotNull() & F.col(doc_id).eqNullSafe(F.col(least))).dropDuplicates([group])
    return joined.where(F.col(group).isNull()).unionByName(first).select(*[F.col(f"`{c}`") for c in docs.columns])
