"""Queries that run the corpus operators with default settings on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm import (
    decontamination,
    extraction,
    mixing,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    simhash,
    spans,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and outlier test."""
    return quality_rules.evaluate_quality(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its assigned slot and shard."""
    return sharding.assign_shards(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a hash of the remaining bytes."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        spans.total_length("removed_spans").alias("n_removed"),
        F.expr("bigint(size(removed_spans)) AS n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the temperature-sampled corpus, with one row per sampled copy of a document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contaminated word count and a hash of the matched benchmark items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length."""
    articles = extraction.extract_articles(read_table(spark, folder, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, holding out a third of the labels for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    classifier = quality_classifier.train_classifier(docs, labels.filter(~held_out))
    return classifier.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )
