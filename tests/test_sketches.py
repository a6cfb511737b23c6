"""Bounded-memory summaries checked against exact counts within their error
bounds: the top quantity is within 1% of the drug's claims of the true
maximum, frequent quantities obey the 5%/4% support band, and distinct
pharmacy estimates are within max(1, 5%) of the exact count."""

from __future__ import annotations

import os

import pytest

from rxledger.operators import sketches
from rxledger.plans import queries
from rxledger.plans.reference_sql import CONFORMED_CLAIMS_SQL
from tests.compare import duckdb_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


def _exact_counts(folder):
    sql = f"WITH v AS ({CONFORMED_CLAIMS_SQL}) SELECT ndc, quantity, count(*) FROM v GROUP BY ndc, quantity"
    counts, totals = {}, {}
    for ndc, quantity, n in duckdb_rows(folder, sql):
        counts[(ndc, quantity)] = n
        totals[ndc] = totals.get(ndc, 0) + n
    return counts, totals


def test_top_quantity_within_bound(spark, folder):
    counts, totals = _exact_counts(folder)
    rows = queries.approx_top_quantity(spark, folder).collect()
    assert {r["ndc"] for r in rows} == set(totals) and len(rows) == len(totals)
    for r in rows:
        n = totals[r["ndc"]]
        c_max = max(c for (d, _), c in counts.items() if d == r["ndc"])
        c = counts[(r["ndc"], r["quantity"])]
        assert c >= c_max - 0.01 * n
        assert abs(r["approx_claims"] - c) <= 0.01 * n


def test_frequent_quantities_band(spark, folder):
    counts, totals = _exact_counts(folder)
    got = {(r["ndc"], r["quantity"]): r["approx_claims"] for r in queries.approx_quantity_frequencies(spark, folder).collect()}
    for (ndc, q), c in counts.items():
        n = totals[ndc]
        if c >= 0.05 * n:
            assert (ndc, q) in got
        if c < 0.04 * n:
            assert (ndc, q) not in got
    for key, approx in got.items():
        assert abs(approx - counts[key]) <= 0.01 * totals[key[0]]


def test_distinct_pharmacies_within_bound(spark, folder):
    sql = f"WITH v AS ({CONFORMED_CLAIMS_SQL}) SELECT ndc, count(DISTINCT npi) FROM v GROUP BY ndc"
    exact = dict(duckdb_rows(folder, sql))
    got = {r["ndc"]: r["approx_pharmacies"] for r in queries.approx_drug_pharmacy_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    for ndc, e in exact.items():
        assert abs(got[ndc] - e) <= max(1, 0.05 * e)


def test_top_quantity_of_many_equally_common_ones(spark):
    """A made-up drug with 5,000 quantities, each in two claims."""
    claims = spark.range(10_000).selectExpr("'010' AS ndc", "CAST(id % 5000 + 1 AS DOUBLE) AS quantity")
    (row,) = sketches.approx_top_quantity(claims).collect()
    assert row["quantity"] in range(1, 5001)
    assert abs(row["approx_claims"] - 2) <= 100
