"""Physical plan properties that matter on large inputs: no Python in the
plan, filters and pruning at the scan, the roster broadcast, per-task top-k
before the shuffle, and partial aggregation before every exchange."""

from __future__ import annotations

import pytest

from rxledger.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [ "drug_metrics", "chain_drug_metrics",
     "cheapest_pharmacies", "duplicate_claim_ids", "orphan_reverts"],
)
def test_no_python_in_plans(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_gets_pushed_filters_and_pruned_columns(spark, sf0001):
    plan = _plan(queries.cheapest_pharmacies(spark, sf0001))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(npi), IsNotNull(ndc)]" in plan
    assert "file:string" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_roster_is_broadcast_to_aggregated_rows(spark, sf0001):
    plan = _plan(queries.top_chains(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    below_join = plan.split("BroadcastHashJoin", 1)[1]
    assert "HashAggregate" in below_join


def test_top_k_is_cut_before_the_shuffle(spark, sf0001):
    for df in (queries.top_chains_ranked(spark, sf0001), queries.cheapest_pharmacies(spark, sf0001),
               queries.common_quantities_top5(spark, sf0001)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("WindowGroupLimit") >= 2


def test_windows_are_partitioned(spark, sf0001):
    for name in ("all_chains_ranked", "quantity_ranking", "cheapest_pharmacies", "common_quantities_top5"):
        plan = getattr(queries, name)(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
        windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
        assert windows and all("windowspecdefinition(ndc" in line for line in windows)


def test_aggregates_combine_before_exchange(spark, sf0001):
    plan = queries.claim_metrics(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
