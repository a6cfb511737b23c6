"""Near-duplicate vectors by counting collisions on many projections.

Two close vectors fall close together on most random lines. Vectors are
projected on ``LINES`` lines and sorted on each; a pair collides on a line if one
lies within a window around the other. Pairs that collide on enough lines are
verified by their exact cosine. Window and count are set so that a pair right at
the threshold passes with probability ``RECALL``.

To keep this work from growing with the square of the table, vectors are first
dealt to cells by the signs of further projections, in several independent
layouts; only vectors of one cell meet. The number of layouts is set so that a
pair at the threshold shares a cell with probability ``RECALL``. Large cells are
cut into blocks and every pair of blocks is a group of its own. Equal vectors are
handled as one.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.components import components, local_roots
from rxledger.llm.frames import saved, small_side

LINES = 16
WINDOW = 1.5  # in standard deviations of a threshold pair's distance on a line
RECALL = 0.998
CELL_ROWS = 16
BLOCK_ROWS = 512
TASK_ROWS = 8192


@dataclass
class Plan:
    """How vectors of one table are compared."""

    threshold: float
    bits: int
    layouts: int
    window: float
    least: int

    @classmethod
    def of(cls, rows: int, threshold: float) -> Plan:
        bits = max(1, min(48, ceil(log2(max(2, rows / CELL_ROWS)))))
        together = (1 - acos(threshold) / pi) ** bits
        layouts = ceil(log(1 - RECALL) / log(1 - together)) if together < 1 else 1
        near = erf(WINDOW / sqrt(2))
        passing = [sum(comb(LINES, k) * near**k * (1 - near) ** (LINES - k) for k in range(c, LINES + 1)) for c in range(LINES + 1)]
        least = max(c for c in range(LINES + 1) if passing[c] >= RECALL)
        return cls(threshold, bits, layouts, WINDOW * sqrt(2 - 2 * threshold), least)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each layout."""
        lines = np.random.default_rng(1).normal(size=(self.layouts * self.bits, vectors.shape[1]))
        signs = (vectors @ lines.T > 0).reshape(len(vectors), self.layouts, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unit vectors in double precision, by length: (rows, matrix)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(column.value_lengths())
    values, ends = np.asarray(column.flatten(), dtype=np.float64), np.cumsum(sizes)
    found = []
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        matrix = values[(ends[rows] - size)[:, None] + np.arange(size)]
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        found.append((rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))
    return found


@dataclass
class DealCells:
    plan: Plan

    def __call__(self, batches):
        for batch in batches:
            cells = np.zeros((batch.num_rows, self.plan.layouts), dtype=np.int64)
            for rows, matrix in unit_rows(batch.column("vector")) if batch.num_rows else []:
                cells[rows] = self.plan.cells(matrix)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(list(cells), pa.list_(pa.int64()))], names=["node", "cells"])


@dataclass
class CompareCells:
    """Links between the vectors of each group of a task's table."""

    plan: Plan

    def candidates(self, group: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Codes a * n + b of the pairs of one group that collide often enough."""
        n, codes = len(matrix), []
        places = matrix @ np.random.default_rng(2).normal(size=(matrix.shape[1], LINES))
        apart = 2 * (np.abs(places).max() + self.plan.window) + 1
        for line in range(LINES):
            value = group * apart + places[:, line]
            order = np.argsort(value)
            last = np.searchsorted(value[order], value[order] + self.plan.window, side="right")
            count = last - np.arange(n) - 1
            one = np.repeat(np.arange(n), count)
            other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
            one, other = order[one], order[other]
            codes.append(np.minimum(one, other) * n + np.maximum(one, other))
        found, times = np.unique(np.concatenate(codes), return_counts=True)
        return found[times >= self.plan.least]

    def __call__(self, table: pa.Table) -> pa.Table:
        node, copies = np.asarray(table["node"]), np.asarray(table["copies"])
        layout, block = np.asarray(table["layout"]), np.asarray(table["block"])
        keys = np.stack([layout, np.asarray(table["cell"]), np.asarray(table["low"]), np.asarray(table["high"])])
        group = np.unique(keys, axis=1, return_inverse=True)[1].reshape(-1)
        links, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        for rows, matrix in unit_rows(table["vector"]):
            codes = self.candidates(group[rows], matrix)
            a, b = codes // len(rows), codes % len(rows)
            close = np.einsum("ij,ij->i", matrix[a], matrix[b]) >= self.plan.threshold
            # two blocks of one cell also meet inside each; pairs of several layouts count in the first
            low, high = keys[2][rows], keys[3][rows]
            own = block[rows]
            close &= (own[a] != own[b]) | (low[a] == high[a])
            cells = self.plan.cells(matrix)
            a, b = a[close], b[close]
            first = (cells[a] == cells[b]).argmax(axis=1) == layout[rows][a]
            links += np.bincount(rows[a[first]], copies[rows[b[first]]], len(node)).astype(np.int64)
            links += np.bincount(rows[b[first]], copies[rows[a[first]]], len(node)).astype(np.int64)
            root = np.minimum(root, local_roots(len(node), rows[a[first]], rows[b[first]]))
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked], "root": node[root[linked]]})


def near_vectors(vectors: DataFrame, vec_id: str, vector: str, threshold: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: ``id``, ``n_links`` (other rows with a cosine
    of at least ``threshold``) and ``component`` (the smallest id reachable by such
    links, its own included).

    Vectors that are null, all zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths. Every link returned is exact; a
    pair right at the threshold is found with probability ``RECALL`` squared, a
    closer one more surely.
    """
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(F.col(vector), lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("id"), F.when(usable, F.col(vector)).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = saved(rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id")))
    plan = Plan.of(distinct.count(), threshold)

    dealt = distinct.select("node", "vector").mapInArrow(DealCells(plan), "node long, cells array<long>")
    dealt = saved(dealt.select("node", F.posexplode("cells").alias("layout", "cell")))
    sizes = dealt.groupBy("layout", "cell").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    members = dealt.join(small_side(sizes, 64), ["layout", "cell"]).withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    members = saved(members.select("node", "layout", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    tasks = max(1, members.count() // TASK_ROWS)
    task = F.pmod(F.xxhash64("layout", "cell", "low", "high"), F.lit(tasks))
    compare = CompareCells(plan)
    compared = members.join(distinct.select("node", "vector", "copies"), "node").withColumn("task", task).groupBy("task").applyInArrow(lambda rows: compare(rows), "node long, links long, root long")
    return with_links(rows, distinct, saved(compared))


def link_classes(distinct: DataFrame, found: DataFrame) -> DataFrame:
    """The nodes that several rows share or that have links: ``node``, ``n_links``,
    ``class`` (equal for connected nodes) and ``component`` (its smallest id).

    ``distinct`` has a row for each node with its ``copies`` and ``least_id``;
    ``found`` has, in any number of rows a node, counts of ``links`` to other nodes'
    rows and a connected node ``root``."""
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = saved(distinct.select("node", "least_id").join(roots, "node"))
    least = linked.groupBy("root").agg(F.min("least_id").alias("least"))
    classes = linked.join(small_side(least, 48), "root").select("node", "root", "least")
    nodes = distinct.select("node", "copies", "least_id").join(links, "node", "left").where("copies > 1 or links is not null").join(classes, "node", "left")
    found_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    component = F.when(F.col("root").isNull(), F.col("least_id")).otherwise(F.col("least")).alias("component")
    return small_side(nodes.select("node", found_links, F.coalesce("root", "node").alias("class"), component), 64)


def with_links(rows: DataFrame, distinct: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` (``id``, ``node``) with their links and component; a row with a null
    node, or alone with its node, has no links. See :func:`link_classes`."""
    joined = rows.select("id", "node").join(link_classes(distinct, found), "node", "left")
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component")).alias("component")
    return joined.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component)
