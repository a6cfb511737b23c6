"""Keep a claim metrics table current as claim and revert files are delivered.

A batch is one delivery file (the ``file`` column of the raw claims or reverts);
batches apply in order of delivery date (the date folder of the path), then path.
A run applies all batches that are new, reading each raw row once, and stores the
metrics after every single batch: per (npi, ndc), running sums over the batches
that changed it. The store under ``root`` holds these tables, each with a folder of
its own for every attempt at a run:

* ``batches`` - the delivery files applied,
* ``claims`` and ``reverts`` - rows per claim id and batch, so that a revert meets
  its claim whichever comes first; split into buckets by claim id, of which a run
  reads only those that its own rows fall into,
* ``changes`` - the totals of each (npi, ndc) after each batch that changed them,
* ``totals`` - the totals of every (npi, ndc) after the run.

``runs`` names the folder of each finished run, in a single file written last. A
run that is stopped before that leaves nothing that counts, and the next one
starts at the first batch not yet applied.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions.pricing import unit_price
from rxledger.operators.conform import conform_claims, conform_reverts
from rxledger.operators.metrics import finish_metrics
from rxledger.session import work_folder
from rxledger.sources.tables import read_raw

# Every run of a store must deal claim ids alike, so this is no setting.
BUCKETS = 128
BATCH = "at struct<run: bigint, delivery: string, file: string>"
SUMS = "fills bigint, price_sum double, unit_sum double, unit_n bigint, reverted bigint"
SUM_COLUMNS = ("fills", "price_sum", "unit_sum", "unit_n", "reverted")
SCHEMAS = {
    "runs": "run bigint, folder string",
    "batches": BATCH,
    "claims": f"id string, npi string, ndc string, {BATCH}, fills bigint, price_sum double, unit_sum double, unit_n bigint, bucket int",
    "reverts": f"claim_id string, {BATCH}, n bigint, bucket int",
    "changes": f"npi string, ndc string, {BATCH}, {SUMS}",
    "totals": f"npi string, ndc string, {SUMS}",
}


def delivery_date(file: Column) -> Column:
    """Delivery date folder of a delivery file path (``<dataset>/<date>/<name>``)."""
    return F.regexp_extract(file, r"^[^/]+/([^/]+)/", 1)


def _bucket(claim_id: str) -> Column:
    return F.pmod(F.xxhash64(claim_id), F.lit(BUCKETS)).cast("int").alias("bucket")


def _sums(over=None) -> list[Column]:
    """Sums of the totals, in groups or ``over`` a window; counts start at 0."""
    sums = {c: F.sum(c) if over is None else F.sum(c).over(over) for c in SUM_COLUMNS}
    return [(s if c.endswith("_sum") else F.coalesce(s, F.lit(0))).alias(c) for c, s in sums.items()]


class MetricsStore:
    """A claim metrics table kept current by merging delivery batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def runs(self) -> list[str]:
        """Folders of the finished runs, in order."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "runs"))
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return []
        return [r.folder for r in self.spark.read.schema(SCHEMAS["runs"]).parquet(path.toString()).orderBy("run").collect()]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[name])
        table = self.spark.read.schema(SCHEMAS[name]).option("basePath", os.path.join(self.root, name))
        return table.parquet(*[self._path(name, f) for f in folders]).drop("attempt")

    def _path(self, name: str, folder: str) -> str:
        return os.path.join(self.root, name, f"attempt={folder}")

    def _read_beside(self, rows: DataFrame, name: str, folders: list[str]) -> DataFrame:
        """The table ``name``, in the buckets that the ids of ``rows`` fall into."""
        buckets = [r.bucket for r in rows.select("bucket").distinct().collect()]
        return self._read(name, folders).where(F.col("bucket").isin(buckets))

    def batches(self) -> DataFrame:
        """The batches applied: run, delivery and file."""
        return self._read("batches", self.runs()).select("at.*")

    def metrics(self, after: str | None = None) -> DataFrame:
        """The metrics table (fills, total_price, avg_price, reverted per npi and
        ndc, rounded as claim metrics are), now or as it was after the batch of
        the delivery file ``after``."""
        runs = self.runs()
        if after is None:
            return finish_metrics(self._read("totals", runs[-1:]), ("npi", "ndc"))
        batch = self._read("batches", runs).where(F.col("at.file") == after).first()
        if batch is None:
            raise ValueError(f"not applied: {after}")
        run = batch["at"]["run"]
        upto = F.struct(*[F.lit(v).alias(k) for k, v in batch["at"].asDict().items()])
        changes = self._read("changes", runs[run - 1 : run]).where(F.col("at") <= upto)
        before = self._read("totals", runs[: run - 1][-1:])
        # totals of the run before come first, as their batch is null
        versions = before.unionByName(changes, allowMissingColumns=True)
        newest = F.max(F.struct("at", F.struct(*SUM_COLUMNS).alias("sums"))).alias("newest")
        return finish_metrics(versions.groupBy("npi", "ndc").agg(newest).select("npi", "ndc", "newest.sums.*"), ("npi", "ndc"))

    def _finish(self, run: int, folder: str) -> None:
        row = self.spark.createDataFrame([(run, folder)], SCHEMAS["runs"])
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "runs"))

    def apply(self, claims: DataFrame, reverts: DataFrame) -> bool:
        """Apply every batch of the raw ``claims`` and ``reverts`` that is new;
        false if there is none. Rows without a file are one batch, the first."""
        runs = self.runs()
        run, folder = len(runs) + 1, f"run-{uuid.uuid4().hex}"
        applied = self._read("batches", runs).select(F.col("at.file").alias("file"))

        def new(rows: DataFrame) -> DataFrame:
            rows = rows.withColumn("file", F.coalesce("file", F.lit("")))
            return rows.join(applied, "file", "left_anti") if runs else rows

        def write(name: str, rows: DataFrame) -> DataFrame:
            writer = rows.write
            if "bucket" in rows.columns:
                # few files a bucket, and several for one that outgrows a task
                writer = rows.hint("rebalance", "bucket").write.partitionBy("bucket")
            writer.parquet(self._path(name, folder))
            return self._read(name, [folder])

        claims, reverts = new(claims), new(reverts)
        at = F.struct(F.lit(run).cast("bigint").alias("run"), delivery_date(F.col("file")).alias("delivery"), "file").alias("at")
        files = claims.select("file").union(reverts.select("file")).distinct()
        if write("batches", files.select(at)).isEmpty():
            return False

        price = unit_price()
        totals = [F.count(F.lit(1)).alias("fills"), F.sum("price").alias("price_sum"), F.sum(price).alias("unit_sum"), F.count(price).alias("unit_n")]
        filled = conform_claims(claims).groupBy("id", "npi", "ndc", "file").agg(*totals)
        new_claims = write("claims", filled.select("id", "npi", "ndc", at, "fills", "price_sum", "unit_sum", "unit_n", _bucket("id")))
        named = conform_reverts(reverts).groupBy("claim_id", "file").agg(F.count(F.lit(1)).alias("n"))
        new_reverts = write("reverts", named.select("claim_id", at, "n", _bucket("claim_id")))

        # a claim and its revert count from the later of their two batches on
        def matched(c: DataFrame, r: DataFrame) -> DataFrame:
            r = r.select(F.col("claim_id").alias("id"), F.col("at").alias("reverted_at"), "n")
            return c.join(r, "id").select("npi", "ndc", F.greatest("at", "reverted_at").alias("at"), (F.col("fills") * F.col("n")).alias("reverted"))

        pairs = matched(new_claims, self._read_beside(new_claims, "reverts", [*runs, folder]))
        if runs:
            pairs = pairs.unionByName(matched(self._read_beside(new_reverts, "claims", runs), new_reverts))
        steps = new_claims.drop("id", "bucket").unionByName(pairs, allowMissingColumns=True).groupBy("npi", "ndc", "at").agg(*_sums())
        steps = steps.unionByName(self._read("totals", runs[-1:]), allowMissingColumns=True)
        so_far = Window.partitionBy("npi", "ndc").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        changes = write("changes", steps.select("npi", "ndc", "at", *_sums(so_far)).where("at is not null"))

        last = changes.groupBy("npi", "ndc").agg(F.max_by(F.struct(*SUM_COLUMNS), "at").alias("sums")).select("npi", "ndc", "sums.*")
        kept = self._read("totals", runs[-1:]).join(last, ["npi", "ndc"], "left_anti")
        write("totals", last.unionByName(kept))
        self._finish(run, folder)
        return True


def incremental_metrics_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivery file of the raw tables of ``tables_dir`` into a
    new metrics store under the shared checkpoint folder; returns the final
    metrics table."""
    store = MetricsStore(spark, work_folder(spark, "metrics-store"))
    store.apply(read_raw(spark, tables_dir, "claims"), read_raw(spark, tables_dir, "reverts"))
    return store.metrics()
