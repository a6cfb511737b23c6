"""Data-quality audits over claims, reverts and the roster: repeated ids,
orphan and early reverts, unknown pharmacies, roster conflicts, legacy
identifier collisions, late deliveries and price outliers.

Each audit reduces its input with a partial aggregate before any shuffle join
(a repeated id collapses map-side), and only keys that survive the audit are
collected into (small, per-key) arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.parsing import is_finite, legacy_identifier
from rxledger.functions.pricing import unit_price
from rxledger.operators.conform import all_valid, claim_values
from rxledger.operators.matching import broadcast_if_small, revert_counts_by_claim, roster_npis, small_side
from rxledger.session import checkpoint_root


def reverted_claims(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Per distinct valid claim id named by a valid revert: the revert rows
    naming it and their first and last timestamps. Reverts are counted per
    claim id first, then kept when the id is a valid claim: a semi join with
    the distinct valid ids, so repeated claim rows neither multiply the counts
    nor pile a hot id into one task."""
    counts = revert_counts_by_claim(reverts).withColumnRenamed("claim_id", "id")
    return counts.join(claims.select("id").distinct(), "id", "left_semi").select(
        "id", F.col("reverts").cast("bigint").alias("reverts"), "first_reverted_at", "last_reverted_at"
    )


def unknown_pharmacy_claims(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Claim npis absent from the roster (exact text), with claim rows and
    distinct drugs."""
    per_drug = claims.groupBy("npi", "ndc").agg(F.count(F.lit(1)).alias("n"))
    unknown = per_drug.join(roster_npis(pharmacies), "npi", "left_anti")
    return unknown.groupBy("npi").agg(
        F.sum("n").cast("bigint").alias("claims"), F.count(F.lit(1)).cast("bigint").alias("drugs")
    )


def orphan_reverts(raw_claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Valid reverts whose claim_id is no valid claim's id, with claim_state
    'rejected' (the id was received but every row was invalid) or 'absent'
    (never received). One aggregate of the raw claims per id says whether any
    of its rows is valid (materialized, so a hot claim id among the reverts
    can be split by adaptive execution); reverts then left-join it once."""
    valid = all_valid(claim_values())
    per_id = small_side(raw_claims.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(valid).alias("any_valid")))
    r = reverts.select("id", "claim_id", "timestamp")
    joined = r.join(per_id.withColumnRenamed("id", "cid"), r["claim_id"] == F.col("cid"), "left")
    return joined.where(F.col("any_valid").isNull() | ~F.col("any_valid")).select(
        r["id"],
        "claim_id",
        "timestamp",
        F.when(F.col("any_valid").isNull(), F.lit("absent")).otherwise(F.lit("rejected")).alias("claim_state"),
    )


def duplicate_claim_ids(raw_claims: DataFrame) -> DataFrame:
    """Claim ids held by two or more raw rows, with the number of rows,
    distinct versions (npi, ndc, price, quantity, timestamp as written) and
    distinct files. Identical rows collapse in the first, map-side combined
    aggregate."""
    version = F.struct("npi", "ndc", "price", "quantity", "timestamp")
    per_version = (
        raw_claims.where(F.col("id").isNotNull())
        .groupBy("id", version.alias("version"), "file")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_version.groupBy("id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count_distinct("version").cast("bigint").alias("versions"),
            F.count_distinct("file").cast("bigint").alias("files"),
        )
        .where(F.col("rows") >= 2)
    )


def duplicate_revert_ids(raw_reverts: DataFrame) -> DataFrame:
    """Revert ids held by two or more raw rows, with the number of rows,
    distinct non-null claim ids and distinct files."""
    per_version = (
        raw_reverts.where(F.col("id").isNotNull())
        .groupBy("id", "claim_id", "file")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_version.groupBy("id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count_distinct("claim_id").cast("bigint").alias("claim_ids"),
            F.count_distinct("file").cast("bigint").alias("files"),
        )
        .where(F.col("rows") >= 2)
    )


def pharmacy_chain_conflicts(pharmacies: DataFrame) -> DataFrame:
    """Roster npis listed under two or more distinct chains (exact text),
    with those chains in code-point order."""
    pairs = pharmacies.select("npi", "chain").distinct()
    per_npi = pairs.groupBy("npi").agg(F.array_sort(F.collect_list("chain")).alias("chains"))
    return per_npi.where(F.size("chains") >= 2)


def reverts_before_claim(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Matched (claim row, revert row) pairs whose revert is stamped strictly
    earlier than the claim."""
    c = claims.select(F.col("id").alias("claim_id"), F.col("timestamp").alias("claim_timestamp"))
    r = reverts.select(
        F.col("claim_id").alias("rid"), F.col("id").alias("revert_id"), F.col("timestamp").alias("revert_timestamp")
    )
    joined = c.join(r, (c["claim_id"] == r["rid"]) & (r["revert_timestamp"] < c["claim_timestamp"]), "inner")
    return joined.select("claim_id", "revert_id", "claim_timestamp", "revert_timestamp")


def legacy_key_collisions(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """(kind, legacy form) pairs reached from two or more distinct written
    values, with those values in code-point order. Written values are
    de-duplicated before the fold, so each array holds distinct codes only."""
    written = (
        claims.select(F.lit("npi").alias("kind"), F.col("npi").alias("value"))
        .unionByName(pharmacies.select(F.lit("npi").alias("kind"), F.col("npi").alias("value")))
        .unionByName(claims.select(F.lit("ndc").alias("kind"), F.col("ndc").alias("value")))
        .distinct()
    )
    folded = written.groupBy("kind", legacy_identifier("value").alias("legacy_value")).agg(
        F.array_sort(F.collect_list("value")).alias("written")
    )
    return folded.where(F.size("written") >= 2)


def delivery_delay_days(claims: DataFrame) -> DataFrame:
    """Claims with ``delay_days``: days from the claim's date to the date of
    the delivery folder its file sits in (``<dataset>/<yyyy-MM-dd>/<name>``);
    null when the path carries no date."""
    delivered = F.try_to_date(F.regexp_extract("file", r"^[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
    return claims.withColumn("delay_days", F.datediff(delivered, F.to_date("timestamp")))


def late_deliveries(claims: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per (npi, ndc) with late claims: claim rows, claims delivered more than
    ``late_after_days`` days after their own date, and the longest delay."""
    delays = delivery_delay_days(claims)
    late = F.col("delay_days") > late_after_days
    per_pair = delays.groupBy("npi", "ndc").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(late).alias("late_claims"),
        F.max("delay_days").alias("max_delay_days"),
    )
    return per_pair.where(F.col("late_claims") > 0).select(
        "npi", "ndc", "claims", "late_claims", F.col("max_delay_days").cast("int").alias("max_delay_days")
    )


# How far (as a factor either way) a unit price may sit from its drug's median
# before the claim is reported as a price outlier.
OUTLIER_FACTOR = 10.0

# Accuracy of the per-drug median sketch: rank error at most 1/accuracy of the
# drug's claims; groups up to this size get the exact lower median.
MEDIAN_ACCURACY = 10_000


def price_outliers(claims: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Valid claims whose positive, finite unit price is more than ``factor``
    times above or below the median unit price of their drug.

    The median per drug is ``percentile_approx`` (a mergeable quantile
    sketch, built partially per task, so a drug holding many claims never
    gathers them in one place). The per-drug medians are checkpointed to the
    shared checkpoint folder (computed once), then joined back to the claims,
    broadcast after a size check."""
    priced = claims.select("id", "npi", "ndc", unit_price().alias("unit_price")).where(
        is_finite("unit_price") & (F.col("unit_price") > 0)
    )
    checkpoint_root(claims.sparkSession)
    medians = priced.groupBy("ndc").agg(
        F.percentile_approx("unit_price", 0.5, MEDIAN_ACCURACY).alias("drug_median")
    ).checkpoint()
    joined = priced.join(broadcast_if_small(medians), "ndc")
    ratio = F.col("unit_price") / F.col("drug_median")
    return joined.select("id", "npi", "ndc", "unit_price", "drug_median", ratio.alias("ratio")).where(
        (F.col("ratio") > factor) | (F.col("ratio") < 1 / factor)
    )
