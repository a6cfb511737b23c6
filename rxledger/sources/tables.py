"""Readers for raw record tables stored as Parquet.

A table folder holds ``pharmacies.parquet``, ``claims.parquet``,
``reverts.parquet`` and ``landing_files.parquet`` (each a Parquet file or a
folder of Parquet files). Raw tables keep every value as text; they are read
with an explicit schema so no inference pass runs and only the needed columns
reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rxledger.layouts import LANDING_FILES, RAW_LAYOUTS
from rxledger.operators.conform import CONFORMERS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Raw records of ``dataset`` (pharmacies, claims or reverts): text
    values plus ``file``."""
    return spark.read.schema(RAW_LAYOUTS[dataset]).parquet(table_path(folder, dataset))


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table: one row per raw file (path, body, modified)."""
    return spark.read.schema(LANDING_FILES).parquet(table_path(folder, "landing_files"))


@dataclass(frozen=True)
class RawTables:
    """The three raw datasets."""

    pharmacies: DataFrame
    claims: DataFrame
    reverts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawTables:
        return cls(*(read_raw(spark, folder, d) for d in ("pharmacies", "claims", "reverts")))

    def conformed(self) -> ValidTables:
        """Valid rows of each dataset, typed (lazy; nothing runs)."""
        return ValidTables(
            CONFORMERS["pharmacies"](self.pharmacies),
            CONFORMERS["claims"](self.claims),
            CONFORMERS["reverts"](self.reverts),
        )


@dataclass(frozen=True)
class ValidTables:
    """Typed, validated datasets."""

    pharmacies: DataFrame
    claims: DataFrame
    reverts: DataFrame


def read_valid(spark: SparkSession, folder: str) -> ValidTables:
    """Read the raw tables of ``folder`` and validate them."""
    return RawTables.read(spark, folder).conformed()
