"""Totals that must agree across reports, on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rxledger.plans import queries
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_fills_add_up_to_valid_claims(spark, folder):
    valid = queries.conformed_claims(spark, folder).count()
    assert _sum(queries.claim_metrics(spark, folder), "fills") == valid
    assert _sum(queries.drug_metrics(spark, folder), "fills") == valid
    assert _sum(queries.pharmacy_metrics(spark, folder), "fills") == valid
    assert _sum(queries.monthly_drug_metrics(spark, folder), "fills") == valid


def test_reverted_adds_up_to_matched_pairs(spark, folder):
    pairs = queries.claim_revert_matches(spark, folder).where("revert_id IS NOT NULL").count()
    assert _sum(queries.claim_metrics(spark, folder), "reverted") == pairs
    assert _sum(queries.revert_counts(spark, folder), "reverted") == pairs
    assert _sum(queries.reverted_claims(spark, folder), "reverts") <= pairs


def test_quantity_counts_add_up(spark, folder):
    valid = queries.conformed_claims(spark, folder).count()
    assert _sum(queries.quantity_ranking(spark, folder), "claims") == valid
    lists = queries.common_quantities(spark, folder)
    ranked = queries.quantity_ranking(spark, folder).count()
    assert _sum(lists.select(F.size("most_prescribed_quantity").alias("n")), "n") == ranked
