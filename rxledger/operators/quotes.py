"""Quotes: what a prescription will cost at a pharmacy, from earlier claims.

A quote starts from what the drug costs on average and adds what its chain, the
pharmacy, and the pharmacy for this very drug charge more or less, all in logs of the
unit price. Each of these differences is drawn towards the one before it, as if
``WEIGHTS`` further claims had shown no difference, so a few claims say little and many
say nearly all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators.matching import small_side
from rxledger.session import checkpoint_root

WEIGHTS = {("chain",): 20, ("npi",): 5, ("npi", "ndc"): 5}
LEAST, MOST = 1e-300, 1e300


def price_quotes(ledger: DataFrame) -> DataFrame:
    """A quote for every claim of the last month of ``ledger``, from the months before:
    ``id``, ``npi``, ``ndc``, ``quantity``, ``price`` and ``quoted_price``.

    Claims that were reverted, or have no price and quantity above 0, stay out. A drug
    without earlier claims gets no quote; a new pharmacy gets that of its chain, one
    without a chain that of the drug."""
    sold = ledger.where("reverted_at is null and price > 0 and quantity > 0").select("id", "npi", "ndc", "chain", "quantity", "price", "timestamp")
    checkpoint_root(ledger.sparkSession)
    sold = sold.checkpoint()
    month = F.date_trunc("month", F.lit(sold.agg(F.max("timestamp")).first()[0])).cast("timestamp_ntz")

    known = sold.where(F.col("timestamp") < month).groupBy("npi", "ndc", "chain")
    cells = known.agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("price") - F.ln("quantity")).alias("total")).checkpoint()
    drugs = small_side(cells.groupBy("ndc").agg((F.sum("total") / F.sum("n")).alias("drug")))
    rest = cells.join(drugs, "ndc").withColumn("total", F.col("total") - F.col("n") * F.col("drug"))

    found = sold.where(F.col("timestamp") >= month).join(drugs, "ndc", "left").withColumn("log_price", F.col("drug"))
    more = F.coalesce("more", F.lit(0.0))
    for keys, weight in WEIGHTS.items():
        means = small_side(rest.groupBy(*keys).agg((F.sum("total") / (F.sum("n") + weight)).alias("more")))
        rest = rest.join(means, list(keys), "left").withColumn("total", F.col("total") - F.col("n") * more).drop("more")
        found = found.join(means, list(keys), "left").withColumn("log_price", F.col("log_price") + more).drop("more")
    quote = F.greatest(F.lit(LEAST), F.least(F.lit(MOST), F.exp(F.col("log_price") + F.ln("quantity"))))
    return found.select("id", "npi", "ndc", "quantity", "price", F.when(F.col("drug").isNotNull(), quote).alias("quoted_price"))
