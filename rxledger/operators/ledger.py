"""The claim ledger: the current version of every claim, and how the ledger looked
at earlier dates.

A claim may arrive several times: repeated, corrected, or with its id in another
case. The version from the latest delivery file counts. It is picked by an aggregate,
so any number of copies of a claim collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.parsing import standard_ndc, standard_npi
from rxledger.operators.matching import broadcast_if_small, small_side

# The order of a claim's versions: the greatest counts.
VERSION = ("file", "timestamp", "price", "quantity", "npi", "ndc")


def current_versions(claims: DataFrame) -> DataFrame:
    """One row per claim id, in lower case: the current version of the valid
    ``claims``, with standard pharmacy and drug codes."""
    latest = claims.groupBy(F.lower("id").alias("id")).agg(F.max(F.struct(*VERSION)).alias("v"))
    return latest.select("id", standard_npi("v.npi").alias("npi"), standard_ndc("v.ndc").alias("ndc"), "v.price", "v.quantity", "v.timestamp")


def reverted_at(reverts: DataFrame) -> DataFrame:
    """(``id``, ``reverted_at``): the first revert time of each claim id that a valid
    revert names, in lower case."""
    return reverts.groupBy(F.lower("claim_id").alias("id")).agg(F.min("timestamp").alias("reverted_at"))


def current_claims(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """The ledger without chains: current versions, and when they were reverted."""
    return current_versions(claims).join(small_side(reverted_at(reverts)), "id", "left")


def claim_ledger(claims: DataFrame, reverts: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per claim of the valid ``claims``: its current version, the ``chain``
    that ``roster`` (one row per npi) gives its pharmacy, and its first revert."""
    chains = broadcast_if_small(roster.select("npi", "chain"))
    ledger = current_claims(claims, reverts).join(chains, "npi", "left")
    return ledger.select("id", "npi", "ndc", "chain", "price", "quantity", "timestamp", "reverted_at")


def chain_at_fill(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Each claim of the ledger with the ``chain`` its pharmacy belonged to when it was
    filled, beside the ``current_chain``. Claims from before a pharmacy's first listing
    go to its first chain; without any listing ``chain`` is null.

    ``history`` has a row for each change of chain, so a pharmacy's few changes travel
    as one list, and a claim meets one row however often its pharmacy changed hands."""
    changes = F.sort_array(F.collect_list(F.struct(F.col("since").cast("timestamp_ntz").alias("since"), "chain")))
    owners = small_side(history.groupBy("npi").agg(changes.alias("changes")))
    begun = F.filter("changes", lambda c: c["since"] <= F.col("timestamp"))
    chain = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("changes", F.lit(1)))["chain"]
    return ledger.join(owners, "npi", "left").select("id", "npi", "timestamp", chain.alias("chain"), F.col("chain").alias("current_chain"))


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def delivery_month(file: str = "file") -> Column:
    """Month number of the date folder of a delivery file, null if it has none."""
    return _month_number(F.regexp_extract(file, r"^[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date"))


def monthly_restatements(claims: DataFrame, reverts: DataFrame, first: int, last: int) -> DataFrame:
    """Each month's claims as the ledger held them at the end of every month from
    ``first`` to ``last`` (month numbers, as :func:`delivery_month` gives them).

    ``as_of`` and ``month`` (of the claims) are given by their first day; ``claims``,
    ``reverted`` and ``net_price``, the price of those not reverted, add up the
    ledger that only the files delivered by then would give. Files without a date in
    their path count as delivered in the first month.

    Every version of a claim is current for a span of months. Spans are added up by
    their ends first; only these few sums are then spread over the months between.
    """
    delivered = F.coalesce(delivery_month(), F.lit(first))
    versions = claims.groupBy(F.lower("id").alias("id"), delivered.alias("since")).agg(F.max(F.struct(*VERSION)).alias("v"))
    by_month = Window.partitionBy("id").orderBy("since")
    versions = versions.select(
        "id",
        "since",
        F.coalesce(F.lead("since").over(by_month), F.lit(last + 1)).alias("until"),
        # a later delivery of an earlier file leaves the current version as it is
        F.max("v").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("v"),
    )
    named = small_side(reverts.groupBy(F.lower("claim_id").alias("id")).agg(F.min(delivered).alias("named")))
    spans = versions.join(named, "id", "left").withColumn("named", F.least("until", F.greatest("since", F.coalesce("named", "until"))))

    def span(since: str, until: str, reverted: bool) -> Column:
        return F.struct(F.col(since).alias("since"), F.col(until).alias("until"), F.lit(reverted).alias("reverted"))

    month = _month_number(F.col("v.timestamp")).alias("month")
    spans = spans.select(month, "v.price", F.explode(F.array(span("since", "named", False), span("named", "until", True))).alias("s")).where("s.since < s.until")
    sums = spans.groupBy("month", "s.since", "s.until", "s.reverted").agg(F.count(F.lit(1)).alias("claims"), F.sum("price").alias("price"))
    known = sums.withColumn("as_of", F.explode(F.sequence(F.col("since"), F.col("until") - 1)))
    totals = known.groupBy("as_of", "month").agg(
        F.sum("claims").alias("claims"),
        F.coalesce(F.sum(F.when(F.col("reverted"), F.col("claims"))), F.lit(0)).alias("reverted"),
        F.coalesce(F.sum(F.when(~F.col("reverted"), F.col("price"))), F.lit(0.0)).alias("net_price"),
    )

    def first_day(number: str) -> Column:
        return F.make_date((F.col(number) / 12).cast("int"), F.col(number) % 12 + 1, F.lit(1)).alias(number)

    return totals.select(first_day("as_of"), first_day("month"), "claims", "reverted", "net_price")
