"""Claim metrics: fills, total price, mean unit price and reverts.

All metric families derive from one base aggregate per (npi, ndc): claim
rows, price sum, unit-price sum and count (means are finished as sum/count,
so they can be re-aggregated exactly like Spark's ``avg``), and matched
reverts. The base aggregate is where the claims are reduced: every later
grouping (per drug, per pharmacy, per chain) works on it, not on claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.parsing import legacy_identifier
from rxledger.functions.pricing import mean_or_null, round_cents, unit_price
from rxledger.operators.matching import (
    known_claims,
    roster,
    roster_npis,
    unreverted_claims,
    with_revert_counts,
)

def pharmacy_drug_totals(
    claims: DataFrame, reverts: DataFrame | None = None, keys: tuple[str, ...] = ("npi", "ndc")
) -> DataFrame:
    """Base aggregate over valid claims by ``keys``: fills, price_sum,
    unit_sum, unit_n (non-null unit prices) and, when ``reverts`` is given,
    reverted (matched claim/revert pairs)."""
    cols = list(dict.fromkeys(["id", *keys, "price", "quantity"]))
    if reverts is not None:
        rows = with_revert_counts(claims, reverts, cols)
        reverted = [F.sum("n_reverts").alias("reverted")]
    else:
        rows = claims.select(*cols)
        reverted = []
    u = unit_price()
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum("price").alias("price_sum"),
        F.sum(u).alias("unit_sum"),
        F.count(u).alias("unit_n"),
        *reverted,
    )


def finish_metrics(
    totals: DataFrame, keys: tuple[str, ...], with_reverts: bool = True, extra: tuple = ()
) -> DataFrame:
    """Rounded metric columns from summed totals, followed by ``extra``."""
    cols = [
        *keys,
        F.col("fills").cast("bigint").alias("fills"),
        round_cents("price_sum").alias("total_price"),
        round_cents(mean_or_null("unit_sum", "unit_n")).alias("avg_price"),
    ]
    if with_reverts:
        cols.append(F.coalesce(F.col("reverted"), F.lit(0)).cast("bigint").alias("reverted"))
    return totals.select(*cols, *extra)


def claim_metrics(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Per (npi, ndc): fills, total_price, avg_price (mean of price/quantity)
    and reverted (matched revert rows), rounded half-even to cents. Reverted
    claims stay in fills and prices; the roster is not consulted."""
    return finish_metrics(pharmacy_drug_totals(claims, reverts), ("npi", "ndc"))


def revert_counts(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Per (npi, ndc) of valid claims: matched reverts, 0 when none."""
    totals = pharmacy_drug_totals(claims, reverts)
    return totals.select("npi", "ndc", F.col("reverted").cast("bigint").alias("reverted"))


def legacy_key_claims(claims: DataFrame) -> DataFrame:
    """Claims with npi and ndc in the legacy form (leading zeros of
    all-digit codes dropped); claim ids keep their form."""
    return claims.withColumn("npi", legacy_identifier("npi")).withColumn("ndc", legacy_identifier("ndc"))


def claim_metrics_legacy_keys(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Claim metrics grouped on legacy identifiers; keys that become equal
    merge."""
    return claim_metrics(legacy_key_claims(claims), reverts)


def known_pharmacy_metrics(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Claim metrics over claims of pharmacies on the roster only."""
    return claim_metrics(known_claims(claims, pharmacies), reverts)


def net_claim_metrics(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Fills, total price and mean unit price per (npi, ndc) over claims no
    valid revert names."""
    totals = pharmacy_drug_totals(unreverted_claims(claims, reverts))
    return finish_metrics(totals, ("npi", "ndc"), with_reverts=False)


def drug_metrics(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Per ndc: claim metrics over all its claims plus the number of distinct
    pharmacies. Re-aggregates the (npi, ndc) base, so the distinct count is a
    plain row count and a popular drug is already reduced per pharmacy."""
    base = pharmacy_drug_totals(claims, reverts)
    per_drug = base.groupBy("ndc").agg(
        F.sum("fills").alias("fills"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("unit_sum").alias("unit_sum"),
        F.sum("unit_n").alias("unit_n"),
        F.sum("reverted").alias("reverted"),
        F.count(F.lit(1)).alias("pharmacies"),
    )
    return finish_metrics(per_drug, ("ndc",), extra=(F.col("pharmacies").cast("bigint").alias("pharmacies"),))


def pharmacy_metrics(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per npi of valid claims: fills, distinct drugs, rounded total price,
    matched reverts and whether the npi is on the roster."""
    base = pharmacy_drug_totals(claims, reverts)
    per_pharmacy = base.groupBy("npi").agg(
        F.sum("fills").cast("bigint").alias("fills"),
        F.count(F.lit(1)).cast("bigint").alias("drugs"),
        round_cents(F.sum("price_sum")).alias("total_price"),
        F.sum("reverted").cast("bigint").alias("reverted"),
    )
    known = roster_npis(pharmacies).withColumnRenamed("npi", "rnpi")
    joined = per_pharmacy.join(known, per_pharmacy["npi"] == known["rnpi"], "left")
    return joined.select(
        "npi", "fills", "drugs", "total_price", "reverted", known["rnpi"].isNotNull().alias("known")
    )


def chain_drug_metrics(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per (chain, ndc): claim metrics where a claim counts once per roster
    line of its pharmacy. The (npi, ndc) base is joined to the roster, so
    the join sees aggregated rows instead of claims."""
    base = pharmacy_drug_totals(claims, reverts)
    joined = base.join(roster(pharmacies), "npi")
    per_chain = joined.groupBy("chain", "ndc").agg(
        F.sum("fills").alias("fills"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("unit_sum").alias("unit_sum"),
        F.sum("unit_n").alias("unit_n"),
        F.sum("reverted").alias("reverted"),
    )
    return finish_metrics(per_chain, ("chain", "ndc"))


def claim_unit_prices(claims: DataFrame) -> DataFrame:
    """Every valid claim with its unrounded unit price."""
    return claims.select("id", "npi", "ndc", "price", "quantity", unit_price().alias("unit_price"))


def monthly_drug_metrics(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Per drug and calendar month of the claim (``yyyy-MM``): claim metrics
    over that month's claims, rounded as claim metrics are."""
    dated = claims.withColumn("month", F.date_format("timestamp", "yyyy-MM"))
    return finish_metrics(pharmacy_drug_totals(dated, reverts, keys=("ndc", "month")), ("ndc", "month"))


def chain_revert_rates(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per chain: fills and matched reverts of its pharmacies' claims (a
    claim counts once per roster line of its pharmacy) and revert_rate =
    reverted / fills, unrounded."""
    joined = pharmacy_drug_totals(claims, reverts).join(roster(pharmacies), "npi")
    per_chain = joined.groupBy("chain").agg(
        F.sum("fills").cast("bigint").alias("fills"), F.sum("reverted").cast("bigint").alias("reverted")
    )
    return per_chain.select("chain", "fills", "reverted", (F.col("reverted") / F.col("fills")).alias("revert_rate"))
