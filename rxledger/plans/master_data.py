"""Clean master tables, and the reports that rest on them.

Each function takes ``(spark, tables_dir)``; those that write a table take an
``output_root`` as well, a new folder under the shared checkpoint folder by default.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators import ledger, price_levels, quotes, roster
from rxledger.session import work_folder
from rxledger.sources.tables import RawTables, read_valid


def _as_table(rows: DataFrame, output_root: str | None, name: str) -> DataFrame:
    """``rows``, written as the Parquet table ``name``, which must not exist yet."""
    path = os.path.join(output_root or work_folder(rows.sparkSession, name), name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def master_roster(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """One line per pharmacy with its current chain, written as ``master_roster``."""
    return _as_table(roster.master_roster(read_valid(spark, tables_dir).pharmacies), output_root, "master_roster")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = read_valid(spark, tables_dir)
    return ledger.claim_ledger(valid.claims, valid.reverts, roster.master_roster(valid.pharmacies))


def claim_ledger(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """One current record per claim, written as the table ``claim_ledger``."""
    return _as_table(_ledger(spark, tables_dir), output_root, "claim_ledger")


def chain_at_fill(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Every claim with its pharmacy's chain when it was filled. The chains of each
    pharmacy, with their dates, are written as the table ``chain_history``."""
    history = _as_table(roster.chain_history(read_valid(spark, tables_dir).pharmacies), output_root, "chain_history")
    return ledger.chain_at_fill(_ledger(spark, tables_dir), history)


def monthly_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's claims as known at the end of every month with deliveries."""
    raw = RawTables.read(spark, tables_dir)
    files = raw.claims.select("file").union(raw.reverts.select("file"))
    first, last = files.agg(F.min(ledger.delivery_month()), F.max(ledger.delivery_month())).first()
    valid = raw.conformed()
    return ledger.monthly_restatements(valid.claims, valid.reverts, first or 0, last or 0)


def pharmacy_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How dear each pharmacy is against others that sell the same drugs."""
    valid = read_valid(spark, tables_dir)
    return price_levels.pharmacy_price_levels(ledger.current_claims(valid.claims, valid.reverts))


def price_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes for the claims of the last month, from those of earlier months."""
    return quotes.price_quotes(_ledger(spark, tables_dir))
