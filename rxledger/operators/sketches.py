"""Bounded-memory summaries of quantities and pharmacies per drug.

Quantities per drug use Spark's frequent-items sketch (``approx_top_k``): each
task keeps at most ``TRACKED_ITEMS`` counters per drug, sketches of the same
drug merge after the shuffle, and a count's error stays within about
3.5 / ``TRACKED_ITEMS`` of the drug's claims, so a drug holding many claims or
many distinct quantities never needs memory beyond its sketch. Distinct
pharmacies per drug use HyperLogLog++ (``approx_count_distinct``), whose state
is a fixed-size register array per drug.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counters each frequent-items sketch keeps per drug (error about 0.35% of the
# drug's claims, well inside 1%).
TRACKED_ITEMS = 1000

# Most items a drug can hold at 4.5% support or more, with room to spare.
FREQUENT_ITEMS = 32

# Relative standard deviation of the HyperLogLog++ sketch (about 16k
# registers per drug); keeps the error well inside 5% of the exact count.
DISTINCT_RSD = 0.01


def _quantity_sketch(k: int) -> Column:
    """Top-k (item, count) estimates of a drug's quantities; ``+ 0.0`` makes
    -0.0 and 0.0 one value, as numbers compare."""
    return F.call_function("approx_top_k", F.col("quantity") + F.lit(0.0), F.lit(k), F.lit(TRACKED_ITEMS))


def approx_top_quantity(claims: DataFrame) -> DataFrame:
    """Per drug: the quantity with the largest estimated claim count, and
    that estimate. Where no quantity is frequent enough for the sketch to name
    one, all counts lie within its error, so the smallest quantity stands for
    them with an estimate of one claim."""
    top = claims.groupBy("ndc").agg(_quantity_sketch(1).alias("top"), F.min(F.col("quantity") + F.lit(0.0)).alias("least"))
    best = F.get(F.col("top"), 0)
    return top.select(
        "ndc",
        F.coalesce(best["item"].cast("double"), "least").alias("quantity"),
        F.when(best["item"].isNull(), 1).otherwise(best["count"]).cast("bigint").alias("approx_claims"),
    )


def approx_quantity_frequencies(claims: DataFrame, support: float = 0.05, floor: float = 0.04) -> DataFrame:
    """Per drug: the quantities holding about ``support`` or more of the
    drug's claims, with estimated counts. An estimate is kept when it reaches
    the middle of ``floor`` and ``support``; the sketch error is far smaller
    than that gap, so every quantity at ``support`` or more is kept and none
    below ``floor``."""
    per_drug = claims.groupBy("ndc").agg(
        F.count(F.lit(1)).alias("n"), _quantity_sketch(FREQUENT_ITEMS).alias("items")
    )
    items = per_drug.select("ndc", "n", F.explode("items").alias("it"))
    cut = (support + floor) / 2
    return items.where(F.col("it.count") >= F.lit(cut) * F.col("n")).select(
        "ndc", F.col("it.item").cast("double").alias("quantity"), F.col("it.count").cast("bigint").alias("approx_claims")
    )


def approx_drug_pharmacy_counts(claims: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per drug: estimated number of distinct npi values among its claims."""
    return claims.groupBy("ndc").agg(
        F.approx_count_distinct("npi", rsd).cast("bigint").alias("approx_pharmacies")
    )
