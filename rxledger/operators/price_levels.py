"""How dear each pharmacy is, whatever mix of drugs it sells.

Log unit prices are taken as the sum of a pharmacy's and a drug's effect, fitted by
least squares over all claims. Claims are first reduced to one row per pharmacy and
drug, the cells of a sparse matrix. The pharmacy effects follow from the drug effects,
and these are found by conjugate gradients: each step multiplies the matrix by a
column of drug values, as two joins and two sums, so neither the cells nor the
effects are ever held in one place.

Prices compare only within a market: pharmacies that are linked, directly or through
others, by the drugs they sell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.session import checkpoint_root

# Steps end when the mean residual of a claim, in logs, is below this. A level is then
# off by far less than the 0.1% that prices are compared to.
TOLERANCE = 1e-7


def _saved(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def markets(cells: DataFrame) -> DataFrame:
    """(``npi``, ``market``): the first pharmacy, in code-point order, that each
    pharmacy of ``cells`` (``npi``, ``ndc``) is linked to by common drugs.

    Every pharmacy takes the smallest name among all that share a drug with it, then
    the name that this one has taken, until nothing changes; so names also travel
    along long chains of pharmacies in few rounds."""
    names = _saved(cells.select("npi", F.col("npi").alias("market")).distinct())
    while True:
        sold = cells.join(names, "npi").groupBy("ndc").agg(F.min("market").alias("market"))
        least = _saved(cells.join(sold, "ndc").groupBy("npi").agg(F.min("market").alias("market")))
        taken = least.select(F.col("npi").alias("market"), F.col("market").alias("next"))
        after = _saved(least.join(taken, "market").select("npi", F.col("next").alias("market")))
        if after.join(names, ["npi", "market"], "left_anti").isEmpty():
            return after
        names = after


def _drug_means(cells: DataFrame, value: Column) -> DataFrame:
    """(``npi``, ``mean``): mean of a value of ``cells``, over claims."""
    return cells.groupBy("npi").agg((F.sum(F.col("fills") * value) / F.sum("fills")).alias("mean"))


def drug_effects(cells: DataFrame) -> DataFrame:
    """(``ndc``, ``x``): least-squares drug effects, up to a constant per market.

    ``cells`` has one row per ``npi`` and ``ndc``, with the number of ``fills`` and the
    mean log price ``y``."""

    def apart(value: str, per_drug: DataFrame) -> DataFrame:
        """Sums per drug of a value of its cells, less its mean at their pharmacy."""
        joined = per_drug if value == "y" else cells.join(per_drug, "ndc")
        joined = joined.join(_drug_means(joined, F.col(value)), "npi")
        return joined.groupBy("ndc").agg(F.sum(F.col("fills") * (F.col(value) - F.col("mean"))).alias("q"), F.sum("fills").alias("fills"))

    # x: the effects so far, r: what is left to explain, p: the direction to go
    steps = apart("y", cells).select("ndc", "fills", F.lit(0.0).alias("x"), F.col("q").alias("r"), (F.col("q") / F.col("fills")).alias("p"))
    steps = _saved(steps)
    while True:
        moved = _saved(steps.join(apart("p", steps.select("ndc", "p")).select("ndc", "q"), "ndc"))
        n, rr, rq, qq, pq = moved.agg(F.sum("fills"), *[F.sum(F.col(a) * F.col(b) / F.col("fills")) for a, b in ("rr", "rq", "qq")], F.sum(F.col("p") * F.col("q"))).first()
        if not n or rr <= n * TOLERANCE**2 or pq <= 0:
            return moved.select("ndc", "x")
        far = rr / pq
        turn = max(0.0, rr - 2 * far * rq + far**2 * qq) / rr
        left = F.col("r") - far * F.col("q")
        steps = moved.select("ndc", "fills", (F.col("x") + far * F.col("p")).alias("x"), left.alias("r"), (left / F.col("fills") + turn * F.col("p")).alias("p"))


def pharmacy_price_levels(ledger: DataFrame) -> DataFrame:
    """One row per pharmacy with claims that were not reverted and have a price and a
    quantity above 0: its ``market``, named after the market's first pharmacy, its
    ``fills``, and its ``price_level``, 1.1 being 10% above the market's mean."""
    sold = ledger.where("reverted_at is null and price > 0 and quantity > 0")
    log_price = F.ln("price") - F.ln("quantity")
    cells = _saved(sold.groupBy("npi", "ndc").agg(F.count(F.lit(1)).alias("fills"), F.avg(log_price).alias("y")))
    rest = cells.join(drug_effects(cells), "ndc")
    effects = rest.groupBy("npi").agg(F.sum("fills").alias("fills"), (F.sum(F.col("fills") * (F.col("y") - F.col("x"))) / F.sum("fills")).alias("effect"))
    effects = _saved(effects.join(markets(cells), "npi"))
    middle = effects.groupBy("market").agg((F.sum(F.col("fills") * F.col("effect")) / F.sum("fills")).alias("middle"))
    return effects.join(middle, "market").select("npi", "market", "fills", F.exp(F.col("effect") - F.col("middle")).alias("price_level"))
