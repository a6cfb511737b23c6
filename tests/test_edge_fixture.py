"""Expected results on the hand-made edge tables, worked out by hand."""

from __future__ import annotations

import math
import os

import pytest

from rxledger.operators import audits, conform, metrics, ranking
from tests.edge_tables import edge_tables

INF = math.inf


@pytest.fixture(scope="module")
def raw(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def valid(raw):
    return raw.conformed()


def test_rejected_rows_name_bad_columns(raw):
    got = sorted(
        (r["dataset"], r["record_id"], tuple(r["bad_columns"]))
        for r in conform.rejected_rows(raw.pharmacies, raw.claims, raw.reverts).collect()
    )
    assert got == [
        ("claims", "c11", ("price",)),
        ("claims", "c12", ("quantity",)),
        ("claims", "c13", ("timestamp",)),
        ("pharmacies", "05", ("chain",)),
        ("reverts", "r4", ("claim_id",)),
    ]


def test_claim_metrics(valid):
    got = {
        (r["npi"], r["ndc"]): (r["fills"], r["total_price"], r["avg_price"], r["reverted"])
        for r in metrics.claim_metrics(valid.claims, valid.reverts).collect()
    }
    assert got == {
        ("01", "010"): (2, 16.0, 2.0, 2),
        ("02", "020"): (2, 9.0, INF, 0),
        ("03", "010"): (1, 17.0, 2.0, 0),
        ("03", "020"): (1, 2.68, 2.68, 0),
        ("04", "010"): (1, 50.0, 5.0, 0),
        ("04", "020"): (1, 0.0, None, 0),
        ("09", "010"): (1, 1.0, 0.5, 1),
        ("09", "030"): (1, 0.25, 0.12, 0),
    }


def test_top_chains(valid):
    got = {
        r["ndc"]: [(c["name"], c["avg_price"]) for c in r["chain"]]
        for r in ranking.top_chains(valid.claims, valid.pharmacies).collect()
    }
    assert got == {"010": [("alpha", 2.0), ("beta", 2.0)], "020": [("beta", 2.67), ("alpha", INF)]}


def test_common_quantities(valid):
    got = {r["ndc"]: r["most_prescribed_quantity"] for r in ranking.common_quantities(valid.claims).collect()}
    assert got == {"010": [2.0, 10.0, 8.5], "020": [0.0, 1.0, 4.0], "030": [2.0]}


def test_all_chains_ranked_puts_null_last(valid):
    got = sorted(
        (r["ndc"], r["rank"], r["chain"]) for r in ranking.all_chains_ranked(valid.claims, valid.pharmacies).collect()
    )
    assert got == [
        ("010", 1, "alpha"), ("010", 2, "beta"), ("010", 3, "gamma"),
        ("020", 1, "beta"), ("020", 2, "alpha"), ("020", 3, "gamma"),
    ]


def test_net_metrics_drop_reverted_claims(valid):
    got = {(r["npi"], r["ndc"]): r["fills"] for r in metrics.net_claim_metrics(valid.claims, valid.reverts).collect()}
    assert ("09", "010") not in got and got[("01", "010")] == 1


def test_orphan_reverts_tell_rejected_from_absent(raw, valid):
    got = [(r["id"], r["claim_state"]) for r in audits.orphan_reverts(raw.claims, valid.reverts).collect()]
    assert got == [("r3", "rejected")]


def test_results_do_not_depend_on_partitioning(spark, valid):
    base = sorted(map(tuple, metrics.claim_metrics(valid.claims, valid.reverts).collect()))
    spread = metrics.claim_metrics(valid.claims.repartition(7), valid.reverts.repartition(3))
    assert sorted(map(tuple, spread.collect())) == base


def test_no_reverts_gives_zero_reverted(valid):
    rows = metrics.claim_metrics(valid.claims, valid.reverts.limit(0)).collect()
    assert rows and all(r["reverted"] == 0 for r in rows)
