"""The metrics store equals claim metrics over the batches applied so far,
after every batch, and never applies a batch twice."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from rxledger.layouts import RAW_CLAIMS, RAW_REVERTS
from rxledger.operators.conform import conform_claims, conform_reverts
from rxledger.operators.metrics import claim_metrics
from rxledger.plans.incremental import MetricsStore, _bucket
from rxledger.sources.tables import read_raw
from tests.compare import diff, spark_rows

TS = "2024-01-05T10:00:00"

# Made-up deliveries: a revert delivered before its claim, a claim re-sent in
# a later file, a revert naming nothing, an invalid claim row.
CLAIMS = [
    ("a", "01", "010", "10.0", "2", TS, "claims/2024-01-05/x.json"),
    ("b", "01", "010", "3.0", "0", TS, "claims/2024-01-05/x.json"),
    ("c", "02", "020", "abc", "1", TS, "claims/2024-01-06/y.json"),
    ("d", "02", "020", "4.0", "4", TS, "claims/2024-01-08/z.json"),
    ("a", "01", "010", "10.0", "2", TS, "claims/2024-01-09/w.json"),
]
REVERTS = [
    ("r1", "d", "2024-01-06T00:00:00", "reverts/2024-01-06/r.json"),
    ("r2", "a", "2024-01-10T00:00:00", "reverts/2024-01-10/s.json"),
    ("r3", "zz", "2024-01-10T00:00:00", "reverts/2024-01-10/s.json"),
]


ORDER = [
    "claims/2024-01-05/x.json", "claims/2024-01-06/y.json", "reverts/2024-01-06/r.json",
    "claims/2024-01-08/z.json", "claims/2024-01-09/w.json", "reverts/2024-01-10/s.json",
]


def _metrics_of(claims, reverts, files):
    return spark_rows(claim_metrics(conform_claims(claims.where(F.col("file").isin(files))), conform_reverts(reverts.where(F.col("file").isin(files)))))


@pytest.mark.parametrize("first", [0, 2, 4])
def test_the_table_is_right_after_every_batch(spark, scratch, first):
    """However many of the files came with an earlier run."""
    claims, reverts = spark.createDataFrame(CLAIMS, RAW_CLAIMS), spark.createDataFrame(REVERTS, RAW_REVERTS)
    store = MetricsStore(spark, os.path.join(scratch, "store"))
    early = F.col("file").isin(ORDER[:first])
    assert store.apply(claims.where(early), reverts.where(early)) == bool(first)
    assert store.apply(claims, reverts)
    assert [r.file for r in store.batches().orderBy("run", "delivery", "file").collect()] == ORDER
    for k, file in enumerate(ORDER, start=1):
        assert not diff(spark_rows(store.metrics(after=file)), _metrics_of(claims, reverts, ORDER[:k])), file
    assert not store.apply(claims, reverts)
    final = {(r["npi"], r["ndc"]): (r["fills"], r["reverted"]) for r in store.metrics().collect()}
    assert final == {("01", "010"): (3, 2), ("02", "020"): (1, 1)}


def test_a_stopped_run_leaves_nothing_behind(spark, scratch, monkeypatch):
    claims, reverts = spark.createDataFrame(CLAIMS, RAW_CLAIMS), spark.createDataFrame(REVERTS, RAW_REVERTS)
    store = MetricsStore(spark, os.path.join(scratch, "store"))
    late = F.col("file") > "reverts/2024-01-06/r.json"
    assert store.apply(claims, reverts.where("false"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(store, "_finish", stop)
        store.apply(claims, reverts.where(late))
    # a file with an earlier date has arrived since
    assert store.apply(claims, reverts)
    assert not diff(spark_rows(store.metrics()), _metrics_of(claims, reverts, ORDER))
    assert store.batches().count() == len(ORDER)


def test_a_small_delivery_reads_only_its_own_buckets(spark, scratch):
    # made-up claims; once they are stored, all buckets but one are made unreadable
    sent = [(f"c{i}", "01", "010", "2.0", "1", TS, "claims/2024-01-05/x.json") for i in range(400)]
    claims, none = spark.createDataFrame(sent, RAW_CLAIMS), spark.createDataFrame([], RAW_REVERTS)
    store = MetricsStore(spark, os.path.join(scratch, "store"))
    assert store.apply(claims, none)
    own = spark.range(1).select(F.lit("c7").alias("id")).select(_bucket("id")).first()[0]
    files = glob.glob(os.path.join(scratch, "store", "claims", "attempt=*", "bucket=*", "*.parquet"))
    others = [f for f in files if f"bucket={own}{os.sep}" not in f]
    assert len(files) - 1 == len(others) > 100
    for path in others:
        with open(path, "w") as file:
            file.write("not a table")
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    assert store.apply(claims, spark.createDataFrame([("r1", "c7", TS, "reverts/2024-01-06/r.json")], RAW_REVERTS))
    assert [(r["fills"], r["reverted"]) for r in store.metrics().collect()] == [(400, 1)]


def test_merged_tables_equal_claim_metrics(spark, sf0001, scratch):
    claims, reverts = read_raw(spark, sf0001, "claims"), read_raw(spark, sf0001, "reverts")
    store = MetricsStore(spark, os.path.join(scratch, "store"))
    early = F.col("file").contains("/2024-0")
    assert store.apply(claims.where(early), reverts.where(early)) and store.apply(claims, reverts)
    want = claim_metrics(conform_claims(claims), conform_reverts(reverts))
    assert not diff(spark_rows(store.metrics()), spark_rows(want), cents=True)
