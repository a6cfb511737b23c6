"""Reports of the text jobs over a folder of tables: each function takes
``(spark, tables_dir)`` and returns one row per document or vector."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import rxledger
from rxledger.llm import archives, contamination, language, mixing, near_duplicates, quality, repeats, secrets, sharding, tokens, vectors, whitening
from rxledger.session import work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
GOOD_SCORE = 0.3
SHARDS = 8


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder. Python workers on this machine will import the
    package from where this process did."""
    root = str(Path(rxledger.__file__).parents[1])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, paths]))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The classifier of these documents; labels of fold 0 are kept from it."""
    labelled = quality.labelled_texts(docs, labels.where(fold("doc_id", 5) != 0), "doc_id", "text", "quality")
    return quality.fit(labelled, docs)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that saw no label of fold 0."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = quality.with_quality(docs.select("doc_id", "text"), "text", quality_model(docs, labels), "score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = tokens.with_token_counts(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that saw no document of fold 2."""
    docs = table(spark, tables_dir, "documents")
    model = language.fit(docs.where(fold("doc_id", 4) != 2), "text", "lang", row="doc_id")
    found = language.with_language(docs.select("doc_id", "text"), "text", model, "lang_pred", "score")
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed patterns'
    matches, and all spans with those of the character models."""
    found = secrets.with_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"), "text")
    spans = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter(spans, lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(fixed).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they contaminate it."""
    docs, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = contamination.with_benchmark_hits(docs.select("doc_id", "text"), "text", benchmark, "item_id", "text", "found")
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated("found").alias("contaminated"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal bytes, equal texts side by side."""
    text = F.col("text")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same")
    )
    dealt = sharding.with_shards(docs, SHARDS, F.col("size"), F.col("same"), F.col("doc_id"), "shard", "slot")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def word_tokens(text: Column) -> Column:
    """Length of a text for mixing: its words and one end mark."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of all documents: small sources up to twice, in blocks."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", word_tokens(F.col("text")).alias("n_tokens"))
    return mixing.mixed(docs, "source", F.col("n_tokens"), F.col("doc_id"), "epoch", "block", "rank")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between near-duplicate embeddings; the first of each component is kept."""
    found = vectors.near_vectors(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between near-duplicate documents; the first of each class is kept."""
    found = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), F.col("component").alias("class_id"), "n_links", F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document inside passages of 35 words or more that repeat, and
    a digest of the text without them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeats.without_repeats(docs, "text", "n_words", "n_removed", "kept")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as found in the web archives that this writes: equal pages are kept
    once, the others refer to it."""
    written = archives.write_packages(table(spark, tables_dir, "pages"), "page_id", "url", "html", work_folder(spark, "archives"))
    found = archives.read_packages(written, payloads=False)
    return found.select(
        archives.page_key("record_id").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        archives.page_key("refers_to").try_cast("long").alias("refers_to"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding, a row for each."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found, model = whitening.with_whitened(vectors, "embedding", "found", components=16)
    n, explained, error = (model.n, model.explained.tolist(), model.identity_error) if model else (0, [], 0.0)
    rows = found.where("found is not null").select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
