"""One clean roster from the lines that chains send month after month.

The lines are first counted per spelling, pharmacy and file, so a pharmacy or chain
listed very often costs no more than any other from there on.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.parsing import standard_npi
from rxledger.operators.matching import small_side


def _one_spelling(names: pd.Series) -> pd.Series:
    """Names without spaces at their ends, in one case and one form of accents."""
    return names.map(lambda n: unicodedata.normalize("NFC", unicodedata.normalize("NFD", n.strip(" ")).casefold()), na_action="ignore")


def most_frequent(count: Column | str, name: str) -> Column:
    """Aggregate: the ``name`` with the largest ``count``, the first in code-point
    order of several."""
    return F.min(F.struct((-F.col(count) if isinstance(count, str) else -count).alias("count"), F.col(name).alias("name")))["name"]


def chain_names(spellings: DataFrame) -> DataFrame:
    """(``spelling``, ``chain``): the name to use for each spelling of a chain, the
    one of its spellings that has most rows.

    ``spellings`` has the columns ``chain`` and ``rows``, in any number of rows a
    spelling. Spellings belong together if they differ only in case, in spaces at
    their ends, or in composed against decomposed accents."""
    # Spark has no function for Unicode normal forms; this sees each spelling once
    normal = F.pandas_udf(_one_spelling, "string")
    counted = spellings.groupBy("chain").agg(F.sum("rows").alias("rows")).withColumn("key", normal("chain"))
    counted = counted.select("key", "chain", "rows")
    names = counted.groupBy("key").agg(most_frequent("rows", "chain").alias("name"))
    return counted.join(names, "key").select(F.col("chain").alias("spelling"), F.col("name").alias("chain"))


def named_lines(pharmacies: DataFrame) -> DataFrame:
    """Valid roster lines as ``npi`` (standard form), ``file``, ``chain`` (the name to
    use) and ``rows``: how many lines say so."""
    lines = pharmacies.groupBy(F.col("chain").alias("spelling"), standard_npi("npi").alias("npi"), "file").agg(F.count(F.lit(1)).alias("rows"))
    names = small_side(chain_names(lines.select(F.col("spelling").alias("chain"), "rows")))
    return lines.join(names, "spelling").groupBy("npi", "file", "chain").agg(F.sum("rows").alias("rows"))


def master_roster(pharmacies: DataFrame) -> DataFrame:
    """One row per pharmacy: ``npi``, ``chain`` and ``file``, the latest roster file
    that lists it. The chain is the one this file gives it; of several, the one with
    most lines there, then the first by name."""
    per_file = named_lines(pharmacies).groupBy("npi", "file").agg(most_frequent("rows", "chain").alias("chain"))
    latest = per_file.groupBy("npi").agg(F.max(F.struct("file", "chain")).alias("latest"))
    return latest.select("npi", "latest.chain", "latest.file")


def chain_history(pharmacies: DataFrame) -> DataFrame:
    """Which chain each pharmacy belonged to, and when: ``npi``, ``chain``, ``since``
    and ``until``, the day on which another chain follows (null for the last one).

    It comes from the monthly rosters, files named ``roster-yyyy-MM.csv``, each of
    which counts from the first day of its month. Of several chains that a month's
    files give a pharmacy, the one with most lines counts, then the first by name."""
    month = F.concat(F.regexp_extract("file", r"roster-([0-9]{4}-[0-9]{2})\.csv$", 1), F.lit("-01")).try_cast("date")
    listed = named_lines(pharmacies).withColumn("since", month).where("since is not null")
    listed = listed.groupBy("npi", "since", "chain").agg(F.sum("rows").alias("rows"))
    listed = listed.groupBy("npi", "since").agg(most_frequent("rows", "chain").alias("chain"))
    by_month = Window.partitionBy("npi").orderBy("since")
    changes = listed.withColumn("before", F.lag("chain").over(by_month)).where("not chain <=> before")
    return changes.select("npi", "chain", "since", F.lead("since").over(by_month).alias("until"))
