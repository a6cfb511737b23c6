"""Audits on small made-up claims where the answer is known."""

from __future__ import annotations

import math

from rxledger.layouts import RAW_CLAIMS
from rxledger.operators import audits
from rxledger.operators.conform import conform_claims

TS = "2024-05-01T09:00:00"


def _claims(spark, rows):
    # made-up claims: (id, ndc, price, quantity) with one pharmacy and one delivery file
    data = [(i, "01", ndc, p, q, TS, "claims/2024-05-03/a.json") for i, ndc, p, q in rows]
    return conform_claims(spark.createDataFrame(data, RAW_CLAIMS))


def test_price_outliers_flag_prices_far_from_the_drug_median(spark):
    rows = [(f"n{k}", "010", "10.0", "10") for k in range(9)]  # unit price 1.0
    rows += [("hi", "010", "300.0", "10"), ("lo", "010", "0.5", "10"), ("free", "010", "0", "5"), ("inf", "010", "3", "0")]
    rows += [("other", "020", "50.0", "1")]
    got = {r["id"]: r["ratio"] for r in audits.price_outliers(_claims(spark, rows)).collect()}
    assert set(got) == {"hi", "lo"}
    assert math.isclose(got["hi"], 30.0) and math.isclose(got["lo"], 0.05)


def test_late_deliveries_count_days_after_claim_date(spark):
    claims = _claims(spark, [("a", "010", "1", "1"), ("b", "020", "1", "1")])
    late = {r["ndc"]: (r["late_claims"], r["max_delay_days"]) for r in audits.late_deliveries(claims).collect()}
    assert late == {"010": (1, 2), "020": (1, 2)}
    assert audits.late_deliveries(claims, late_after_days=2).count() == 0
