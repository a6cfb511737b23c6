"""Connected components of links between rows, found by contraction.

In each round every node moves to the neighbour, or itself, that comes first in
a random order, and links are redrawn between the places moved to. The nodes
that still have links fall by a constant factor a round, chains included. Once the
links left, of all components together, fit easily into one task, it finishes them at
once, which saves many small rounds; until then no component is gathered in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.frames import saved, small_side

PAIR_BYTES = 48
TASK_LINKS = 1 << 20  # 16 MB; more links are first contracted over all tasks


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links a[i]-b[i], the smallest node reachable."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before, root)
        root = root[root]
        if np.array_equal(before, root):
            return root


def _finished(table: pa.Table) -> pa.Table:
    """(node, root) of the nodes of a whole table of links."""
    links = np.stack([np.asarray(table["a"]), np.asarray(table["b"])])
    nodes, place = np.unique(links, return_inverse=True)
    return pa.table({"node": nodes, "root": nodes[local_roots(len(nodes), *place.reshape(links.shape))]})


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a`` and ``b``, of type
    long): two nodes are connected exactly if they have the same root, one of the
    component's nodes."""
    links = saved(links.where("a <> b").select("a", "b").distinct())
    moves: list[DataFrame] = []
    while (left := links.count()) > task_links:
        def turn(node: str, seed: int = len(moves)):
            return F.struct(F.xxhash64(F.col(node), F.lit(seed)).alias("turn"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(turn("b")).alias("next"))
        move = small_side(first.select(F.col("a").alias("node"), F.least("next", turn("a"))["node"].alias("root")), PAIR_BYTES)
        moves.append(move)
        ends = [move.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        links = saved(moved.where("a <> b").distinct())
    if left or not moves:
        moves.append(small_side(links.groupBy().applyInArrow(_finished, "node long, root long"), PAIR_BYTES))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = small_side(moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")), PAIR_BYTES)
    return found
