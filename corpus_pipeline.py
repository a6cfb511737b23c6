"""From raw documents to training shards.

Five stages, each a function of ``(spark, docs, tables_dir)`` whose result is
written and read again as the next one's documents: drop texts of low quality,
keep one document of each group of near-duplicates, drop documents that hold
benchmark passages, mix the sources to their target weights, and deal the mix
into shards of equal size, in its order. All return the columns of ``documents``;
the mix adds each row's place in it, and the shards replace that by theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm import contamination, mixing, near_duplicates, quality, queries, sharding
from rxledger.llm.frames import free_name
from rxledger.session import work_folder


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    score = free_name(docs, "_score")
    model = queries.quality_model(docs, queries.table(spark, tables_dir, "labels"))
    scored = quality.with_quality(docs, "text", model, score)
    return scored.where(F.col(score) >= queries.GOOD_SCORE).select(*_columns(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs, "doc_id", "text")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    found = free_name(docs, "_found")
    benchmark = queries.table(spark, tables_dir, "benchmark")
    searched = contamination.with_benchmark_hits(docs, "text", benchmark, "item_id", "text", found)
    return searched.where(~contamination.is_contaminated(found)).select(*_columns(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice, with its block of the mix
    and its rank there as the last two columns."""
    epoch, block, rank = (free_name(docs, n) for n in ("_epoch", "_block", "_rank"))
    return mixing.mixed(docs, "source", queries.word_tokens(F.col("text")), F.col("doc_id"), epoch, block, rank).drop(epoch)


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents of the mix, in its order, with their ``shard`` and ``slot``."""
    block, rank = docs.columns[-2:]
    # the block in the upper bits of 63, and as much of the rank as the rest holds
    bits = int(docs.agg(F.max(block)).first()[0] or 0).bit_length()
    order = F.shiftleft(F.col(block).cast("long"), 63 - bits).bitwiseOR(F.shiftrightunsigned(F.col(rank).bitwiseXOR(F.lit(-(1 << 63))), bits + 1))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    own = docs.drop(block, rank)
    return sharding.with_ordered_shards(docs, queries.SHARDS, size, order, free_name(own, "shard"), free_name(own, "slot")).drop(block, rank)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shards of all documents of a folder of tables."""
    folder = work_folder(spark, "corpus")
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
