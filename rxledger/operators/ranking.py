"""Rankings: cheapest chains and pharmacies per drug, and each drug's
quantities by frequency.

Rankings run on aggregated rows (one per drug and chain, pharmacy or
quantity), never on claims. Top-k filters on ``row_number`` let Spark insert
a partial ``WindowGroupLimit`` before the shuffle, so a drug sold everywhere
still moves only k rows per map task. Ties are broken by a second key, so
every ordering is total and ``row_number`` is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.pricing import mean_or_null, round_cents_exact
from rxledger.operators.matching import roster
from rxledger.operators.metrics import pharmacy_drug_totals


def _price_order(c: str) -> Column:
    """Ascending price with NaN and null together last."""
    return F.when(~F.isnan(c), F.col(c)).asc_nulls_last()


def chain_prices(totals: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per (ndc, chain) from per-(npi, ndc) totals (fills, unit_sum,
    unit_n): claims and the unrounded mean unit price. The roster join
    multiplies the few aggregated rows, not the claims."""
    joined = totals.join(roster(pharmacies), "npi")
    return joined.groupBy("ndc", "chain").agg(
        F.sum("fills").cast("bigint").alias("claims"),
        mean_or_null(F.sum("unit_sum"), F.sum("unit_n")).alias("avg_unit_price"),
    )


def chain_unit_prices(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per (ndc, chain): claims (a claim counts once per roster line of its
    pharmacy) and the unrounded mean unit price over them.

    Claims are first reduced per (npi, ndc); the roster join then multiplies
    those few rows, and the mean is finished as sum/count.
    """
    return chain_prices(pharmacy_drug_totals(claims), pharmacies)


def rank_chains(prices: DataFrame) -> DataFrame:
    """Rank each drug's chains by mean unit price, cheapest first; NaN and
    null means last, ties by chain name (code-point order)."""
    w = Window.partitionBy("ndc").orderBy(_price_order("avg_unit_price"), F.col("chain").asc())
    return prices.select("ndc", F.row_number().over(w).alias("rank"), "chain", "avg_unit_price")


def all_chains_ranked(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Every chain selling each drug with its rank, cheapest first."""
    return rank_chains(chain_unit_prices(claims, pharmacies))


def top_ranked_chains(prices: DataFrame, k: int = 2) -> DataFrame:
    """Flat top-k chains from per-(ndc, chain) prices, with the price rounded
    from its exact binary value."""
    ranked = rank_chains(prices).where(F.col("rank") <= k)
    return ranked.select("ndc", "rank", "chain", round_cents_exact("avg_unit_price").alias("avg_price"))


def top_chains_ranked(claims: DataFrame, pharmacies: DataFrame, k: int = 2) -> DataFrame:
    """Flat top chains: the k cheapest chains per drug with their rank and
    price rounded from its exact binary value."""
    return top_ranked_chains(chain_unit_prices(claims, pharmacies), k)


def nest_ranked(flat: DataFrame, key: str, items: list[tuple[str, str]], out: str) -> DataFrame:
    """Fold flat ranked rows (key, rank, ...) into one ordered array per key.
    ``items`` maps each element field to its source column. The arrays hold
    at most the rows that survived the rank filter."""
    element = F.struct(F.col("rank"), *[F.col(src).alias(dst) for dst, src in items])
    folded = flat.groupBy(key).agg(F.sort_array(F.collect_list(element)).alias("_ranked"))
    names = [dst for dst, _ in items]
    return folded.select(
        key,
        F.transform("_ranked", lambda x: F.struct(*[x[n].alias(n) for n in names])).alias(out),
    )


def nest_top_chains(flat: DataFrame) -> DataFrame:
    """Fold flat ranked chains into ``array<struct<name, avg_price>>`` per drug."""
    return nest_ranked(flat, "ndc", [("name", "chain"), ("avg_price", "avg_price")], "chain")


def top_chains(claims: DataFrame, pharmacies: DataFrame, k: int = 2) -> DataFrame:
    """Per drug sold by a roster pharmacy: the k cheapest chains as
    ``array<struct<name, avg_price>>``, cheapest first."""
    return nest_top_chains(top_chains_ranked(claims, pharmacies, k))


def cheapest_pharmacies(claims: DataFrame, k: int = 2) -> DataFrame:
    """Per drug, the k pharmacies (known or not) with the lowest mean unit
    price, ties by npi; price rounded from its exact binary value."""
    base = pharmacy_drug_totals(claims).select(
        "ndc", "npi", mean_or_null("unit_sum", "unit_n").alias("avg_unit_price")
    )
    w = Window.partitionBy("ndc").orderBy(_price_order("avg_unit_price"), F.col("npi").asc())
    ranked = base.select("ndc", "npi", "avg_unit_price", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "ndc", "rank", "npi", round_cents_exact("avg_unit_price").alias("avg_price")
    )


def quantity_counts(claims: DataFrame) -> DataFrame:
    """Claim rows per (ndc, quantity); quantities compare as numbers."""
    return claims.groupBy("ndc", "quantity").agg(F.count(F.lit(1)).alias("claims"))


def quantity_ranking(claims: DataFrame) -> DataFrame:
    """Each drug's quantities with claim counts and rank (most claims first,
    then smaller quantity)."""
    counts = quantity_counts(claims)
    w = Window.partitionBy("ndc").orderBy(F.col("claims").desc(), F.col("quantity").asc())
    return counts.select("ndc", "quantity", "claims", F.row_number().over(w).alias("rank"))


def fold_quantities(counts: DataFrame, limit: int | None = None) -> DataFrame:
    """Per drug, from (ndc, quantity, claims) counts: the quantities ordered
    by claims descending, then quantity. With ``limit``, a rank filter keeps
    the first ``limit`` before the fold, so arrays stay that short."""
    if limit is None:
        element = F.struct((-F.col("claims")).alias("neg_claims"), F.col("quantity"))
        folded = counts.groupBy("ndc").agg(F.sort_array(F.collect_list(element)).alias("_ranked"))
    else:
        w = Window.partitionBy("ndc").orderBy(F.col("claims").desc(), F.col("quantity").asc())
        flat = counts.select("ndc", "quantity", F.row_number().over(w).alias("rank")).where(F.col("rank") <= limit)
        folded = flat.groupBy("ndc").agg(F.sort_array(F.collect_list(F.struct("rank", "quantity"))).alias("_ranked"))
    return folded.select("ndc", F.transform("_ranked", lambda x: x["quantity"]).alias("most_prescribed_quantity"))


def common_quantities(claims: DataFrame, limit: int | None = None) -> DataFrame:
    """Per drug: its distinct quantities, most frequent first, ties by
    quantity; optionally only the first ``limit``."""
    return fold_quantities(quantity_counts(claims), limit)


def unit_price_by_quantity(claims: DataFrame) -> DataFrame:
    """Per (ndc, quantity): claim rows and their unrounded mean unit price."""
    base = pharmacy_drug_totals(claims, keys=("ndc", "quantity"))
    return base.select(
        "ndc",
        "quantity",
        F.col("fills").cast("bigint").alias("claims"),
        mean_or_null("unit_sum", "unit_n").alias("avg_unit_price"),
    )
