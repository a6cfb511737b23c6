"""Declared layouts of the three datasets, raw (as received) and typed.

Raw tables hold every value as text plus the ``file`` it came from; typed
tables are what validation keeps. Column order is the declared order, which
the rejected-row report also follows.
"""

from __future__ import annotations

from pyspark.sql import types as T

PHARMACY_COLUMNS = ("chain", "npi")
CLAIM_COLUMNS = ("id", "npi", "ndc", "price", "quantity", "timestamp")
REVERT_COLUMNS = ("id", "claim_id", "timestamp")

DECLARED_COLUMNS = {
    "pharmacies": PHARMACY_COLUMNS,
    "claims": CLAIM_COLUMNS,
    "reverts": REVERT_COLUMNS,
}

DATASETS = ("pharmacies", "claims", "reverts")


def _strings(names, extra=("file",)) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in (*names, *extra)])


RAW_PHARMACIES = _strings(PHARMACY_COLUMNS)
RAW_CLAIMS = _strings(CLAIM_COLUMNS)
RAW_REVERTS = _strings(REVERT_COLUMNS)

RAW_LAYOUTS = {"pharmacies": RAW_PHARMACIES, "claims": RAW_CLAIMS, "reverts": RAW_REVERTS}

PHARMACIES = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("npi", T.StringType()),
        T.StructField("file", T.StringType()),
    ]
)

CLAIMS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("npi", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("file", T.StringType()),
    ]
)

REVERTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("claim_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("file", T.StringType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modified", T.TimestampType()),
    ]
)
