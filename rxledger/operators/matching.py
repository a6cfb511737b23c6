"""Joins between claims, reverts and the pharmacy roster.

Reverts are always reduced to one row per ``claim_id`` before they meet the
claims, so a claim named by many reverts never fans out into many joined rows
(and a hot claim id collapses in the map-side partial aggregate).

A reduced side (revert counts, distinct roster npis) is materialized once in
the shared checkpoint folder (:func:`small_side`). It is then broadcast when a
bounded count proves it small. Otherwise the join is a shuffle join between
two plain shuffles, which adaptive execution can split when one key of the
large side is hot; with an aggregate directly under the join it could not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.pricing import unit_price
from rxledger.session import checkpoint_root

# Session setting that bounds how many rows a broadcast join side may have
# (about 50 MB at the widest broadcast rows here, a claim id and a count).
BROADCAST_ROWS_SETTING = "rxledger.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows (``limit`` stops the scan
    early), so it stays cheap even when the answer is no. A larger table is
    returned unmarked and joined by shuffle.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize a reduced join side in the shared checkpoint folder, then
    broadcast it if it has at most ``max_rows`` rows; a larger one is joined
    by shuffle, where skewed partitions of the other side can be split."""
    checkpoint_root(df.sparkSession)
    return broadcast_if_small(df.checkpoint(), max_rows)


def revert_counts_by_claim(reverts: DataFrame) -> DataFrame:
    """One row per revert ``claim_id``: number of revert rows naming it and
    the first and last revert timestamps."""
    return reverts.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("reverts"),
        F.min("timestamp").alias("first_reverted_at"),
        F.max("timestamp").alias("last_reverted_at"),
    )


def with_revert_counts(claims: DataFrame, reverts: DataFrame, keep: list[str]) -> DataFrame:
    """Claims (columns ``keep``) with ``n_reverts``: how many valid revert rows
    name each claim row exactly; 0 when none. Left join on the pre-counted
    reverts, so the row count equals the claim row count."""
    counts = small_side(reverts.groupBy(F.col("claim_id").alias("rid")).agg(F.count(F.lit(1)).alias("n_reverts")))
    c = claims.select(*keep)
    joined = c.join(counts, c["id"] == counts["rid"], "left")
    return joined.select(*[c[k] for k in keep], F.coalesce(counts["n_reverts"], F.lit(0)).alias("n_reverts"))


def claim_revert_matches(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Each valid claim row beside each valid revert naming it (exact id),
    plus one row with null revert columns per claim no revert names."""
    c = claims.select("id", "npi", "ndc")
    r = reverts.select(
        F.col("claim_id").alias("rid"),
        F.col("id").alias("revert_id"),
        F.col("timestamp").alias("revert_timestamp"),
    )
    return c.join(r, c["id"] == r["rid"], "left").select("id", "npi", "ndc", "revert_id", "revert_timestamp")


def roster(pharmacies: DataFrame) -> DataFrame:
    """(npi, chain) of each valid roster line, repeats kept, size-checked for
    broadcast."""
    return broadcast_if_small(pharmacies.select("npi", "chain"))


def roster_npis(pharmacies: DataFrame) -> DataFrame:
    """Distinct npi of the valid roster, materialized and size-checked for
    broadcast."""
    return small_side(pharmacies.select("npi").distinct())


def claims_with_chain(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Each valid claim paired with the chain of each roster line of its npi
    (exact match); claims of unknown pharmacies keep a null chain."""
    c = claims.select("id", "npi", "ndc", unit_price().alias("unit_price"))
    return c.join(roster(pharmacies), "npi", "left").select("id", "npi", "ndc", "unit_price", "chain")


def known_claims(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Claims whose npi is on the roster; each counts once however many
    roster lines match (semi join)."""
    return claims.join(roster_npis(pharmacies), "npi", "left_semi")


def unreverted_claims(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Claims that no valid revert names (anti join on the distinct
    reverted ids); every row with a reverted id goes, repeats included."""
    ids = small_side(reverts.select(F.col("claim_id").alias("id")).distinct())
    return claims.join(ids, "id", "left_anti")
