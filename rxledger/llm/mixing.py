"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to one exponent between 0 (equal
shares) and 1 (natural shares), and the results are normalised to weights. The
exponent is found by bisection, so that the mix meets a target entropy or
repeats no source more than a given number of times. The token budget is the
smallest at which every document is used at least once; sources that are to
weigh more than their size are repeated.

Weights become rows as budgeted block permutations: each source is read in a
new random order in every pass, and cut into as many blocks as the whole mix has,
each with the same share of the source's budget. Block k of the mix holds block
k of every source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.frames import free_name, saved, small_side

BLOCK_TOKENS = 1 << 20
MAX_REPEATS = 2.0
CELLS = 1024
SECTIONS = 16
ROUNDS = 6


def find_exponent(sources: DataFrame, entropy: float | None, max_repeats: float | None) -> float:
    """The exponent for ``sources`` (column ``share``): the largest that reaches
    ``entropy`` (in nats), or the smallest that keeps ``max_repeats``. Targets out
    of reach give 0 or 1."""
    low, high = 0.0, 1.0
    top = sources.agg(F.max("share")).first()[0]
    if top is None:
        return 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        columns = []
        for k, a in enumerate(tried):
            power = F.pow("share", F.lit(a))
            if entropy is not None:
                columns.append((F.log(F.sum(power)) - F.sum(power * a * F.log("share")) / F.sum(power)).alias(f"v{k}"))
            else:
                columns.append(F.max(F.pow(F.lit(top) / F.col("share"), F.lit(1 - a))).alias(f"v{k}"))
        values = sources.agg(*columns).first()
        # both measures fall as the exponent grows
        target = entropy if entropy is not None else max_repeats
        above = sum(v > target for v in values)
        low, high = tried[max(0, above - 1)], tried[min(SECTIONS, above)]
    return low if entropy is not None else high


def source_budgets(sized: DataFrame, entropy: float | None = None, max_repeats: float | None = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sized`` (columns ``source``, not null, and
    ``tokens``, at least 1): its tokens, weight and repeats (at least 1)."""
    totals = saved(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    everything, largest = totals.agg(F.sum("tokens"), F.max("tokens")).first()
    totals = totals.withColumn("share", F.col("tokens") / F.lit(everything))
    exponent = find_exponent(totals, entropy, max_repeats)
    norm = totals.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
    return totals.select(
        "source",
        "tokens",
        (F.pow("share", F.lit(exponent)) / F.lit(norm)).alias("weight"),
        F.pow(F.lit(largest) / F.col("tokens"), F.lit(1 - exponent)).alias("repeats"),
    )


def mixed(
    docs: DataFrame, source: str, tokens: Column, row: Column, epoch: str, block: str, rank: str,
    entropy: float | None = None, max_repeats: float | None = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS, seed: int = 0,
) -> DataFrame:
    """The mix: every row of ``docs`` once or more, with the pass over its source
    (``epoch``, from 0), the number of its ``block`` and its ``rank`` there; read
    rows by block and rank. The three names must be free in ``docs``.

    ``tokens`` is the length of a row, at least 1; ``row`` tells rows apart. A null
    source is a source of its own. In each block every source keeps its weight to
    within one document.
    """
    own, length, cell, plan_of, start, at = (free_name(docs, n) for n in ("_source", "_tokens", "_cell", "_plan", "_start", "_at"))
    keyed = docs.withColumns({own: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")), length: tokens.cast("long")})
    budgets = small_side(source_budgets(keyed.select(F.col(own).alias("source"), F.col(length).alias("tokens")), entropy, max_repeats), 100)
    budget = budgets.agg(F.sum(F.col("tokens") * F.col("repeats"))).first()[0] or 0
    n_blocks = max(1, -(-int(budget) // block_tokens))
    plan = budgets.select(F.col("source").alias(own), F.struct(F.col("tokens").alias("all"), "repeats").alias(plan_of))

    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.round(f"{plan_of}.repeats", 6)).cast("int") - 1))
    copies = keyed.join(plan, own).withColumn(epoch, passes)
    copies = copies.withColumn(rank, F.xxhash64(row, F.col(epoch), F.lit(seed)))
    copies = copies.withColumn(cell, F.shiftrightunsigned(rank, 64 - CELLS.bit_length() + 1).cast("int"))

    # where each cell starts in its source's pass: sums of cells, then running sums
    groups = [own, epoch, cell]
    narrow = keyed.select(own, length, row.alias("_row")).join(plan, own).withColumn(epoch, passes)
    narrow = narrow.withColumn(cell, F.shiftrightunsigned(F.xxhash64("_row", F.col(epoch), F.lit(seed)), 64 - CELLS.bit_length() + 1).cast("int"))
    cells = narrow.groupBy(*groups).agg(F.sum(length).alias("_size"))
    earlier = F.sum("_size").over(Window.partitionBy(own, epoch).orderBy(cell)) - F.col("_size")
    starts = small_side(cells.select(*groups, earlier.alias(start)), 64)

    running = F.sum(length).over(Window.partitionBy(*groups).orderBy(rank).rowsBetween(Window.unboundedPreceding, 0)) - F.col(length)
    placed = copies.join(starts, groups).withColumn(at, running + F.col(start) + F.col(epoch) * F.col(f"{plan_of}.all"))
    whole = F.col(f"{plan_of}.all") * F.col(f"{plan_of}.repeats")
    kept = placed.where((F.col(epoch) == 0) | (F.col(at) < whole))
    number = F.least(F.floor(F.col(at) * n_blocks / whole), F.lit(n_blocks - 1)).cast("int")
    return kept.withColumn(block, number).select(*[F.col(f"`{c}`") for c in docs.columns], epoch, block, rank)
