"""A small hand-made set of raw tables covering the edge cases of the
rules (made up for the tests; identifiers are shortened but keep a
leading zero)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rxledger.layouts import RAW_CLAIMS, RAW_PHARMACIES, RAW_REVERTS
from rxledger.sources.tables import RawTables

TS = "2024-01-01T00:00:00"

PHARMACIES = [
    ("alpha", "01", "p/a.csv"),
    ("alpha", "02", "p/a.csv"),
    ("beta", "03", "p/a.csv"),
    ("gamma", "04", "p/a.csv"),
    ("", "05", "p/a.csv"),  # empty chain: rejected
]

CLAIMS = [
    ("c1", "01", "010", "10.0", "10", TS, "c/a.json"),
    ("c2", "01", "010", "6.0", "2", TS, "c/a.json"),
    ("c3", "03", "010", "17.0", "8.5", TS, "c/a.json"),
    ("c4", "04", "010", "50.0", "10.0", TS, "c/a.json"),
    ("c5", "09", "010", "1.0", "2", TS, "c/a.json"),
    ("c6", "02", "020", "5.0", "0", TS, "c/a.json"),
    ("c7", "02", "020", "4.0", "4", TS, "c/a.json"),
    ("c8", "03", "020", "2.675", "1", TS, "c/a.json"),
    ("c9", "04", "020", "0.0", "0", TS, "c/a.json"),
    ("c10", "09", "030", "0.25", "2", TS, "c/a.json"),
    ("c11", "01", "010", "abc", "1", TS, "c/a.json"),  # bad price
    ("c12", "01", "010", "1.0", None, TS, "c/a.json"),  # missing quantity
    ("c13", "01", "010", "1.0", "1", "2024-02-30T00:00:00", "c/a.json"),  # impossible date
]

REVERTS = [
    ("r1", "c1", "2024-01-02T00:00:00", "r/a.json"),
    ("r1", "c1", "2024-03-02T00:00:00", "r/a.json"),  # same revert re-sent
    ("r2", "c5", "2023-12-31T00:00:00", "r/a.json"),  # before its claim
    ("r3", "c11", "2024-01-02T00:00:00", "r/a.json"),  # names a rejected claim
    ("r4", None, "2024-01-02T00:00:00", "r/a.json"),  # no claim id: rejected
]


def edge_tables(spark: SparkSession) -> RawTables:
    return RawTables(
        spark.createDataFrame(PHARMACIES, RAW_PHARMACIES),
        spark.createDataFrame(CLAIMS, RAW_CLAIMS),
        spark.createDataFrame(REVERTS, RAW_REVERTS),
    )
