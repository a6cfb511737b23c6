"""Connected components on chains, stars and rings, contracted over all tasks or not."""

from __future__ import annotations

import random

import pytest

from rxledger.llm.components import components

CHAIN = [(i, i + 1) for i in range(1000, 1060)]
STAR = [(1, i) for i in range(2, 40)]
RING = [(i, i % 9 + 100) for i in range(100, 109)] + [(108, 100)]


@pytest.mark.parametrize("task_links", [0, 30, 1 << 20], ids=["over all tasks", "finished in one", "in one"])
def test_connected_nodes_share_a_root(spark, task_links):
    links = [*CHAIN, *STAR, *RING, (5000, 5000), (1, 2), (2, 1), (-7, -8)]
    random.Random(0).shuffle(links)
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long").repartition(3), task_links).collect()}
    groups = [{n for link in part for n in link} for part in (CHAIN, STAR, RING, [(-7, -8)])]
    assert set(found) == set().union(*groups)
    roots = [{found[n] for n in group} for group in groups]
    assert all(len(r) == 1 and r <= group for r, group in zip(roots, groups, strict=True))
    assert len(set().union(*roots)) == len(groups)


def test_no_links_no_components(spark):
    for task_links in (0, 10):
        assert components(spark.createDataFrame([(3, 3)], "a long, b long"), task_links).collect() == []
