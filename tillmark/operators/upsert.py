"""Key-based upsert and deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_on_keys(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    update_keys = updates.select(*(F.col(key).alias(f"_new_{key}") for key in keys))
    return target.join(
        update_keys, [F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys], how
    )


def get_matched_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``target`` rows that ``updates`` (one row per key) would replace."""
    return _join_on_keys(target, updates, keys, "left_semi")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows with new keys and overwrite all non-key columns of matched rows, even with nulls.

    Key matching is null-safe. ``updates`` must have one row per key, which both
    :func:`deduplicate_by_key` and :func:`get_latest_versions` guarantee.
    """
    return _join_on_keys(target, updates, keys, "left_anti").union(
        updates.select(target.columns)
    )


def merge_batches(batches: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's row from the last batch containing it. Keys must be unique per batch."""
    if len(batches) == 1:
        return batches[0]
    indexed_batches = (
        batch.withColumn("_batch", F.lit(index)) for index, batch in enumerate(batches)
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("_batch"))
    )
    ranked = reduce(DataFrame.unionByName, indexed_batches).withColumn(
        "_age", recency_rank
    )
    return ranked.filter("_age = 1").drop("_batch", "_age")


def missing_rows(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the ``delivered`` rows missing from ``stored``, counting each duplicate separately."""
    return delivered.select(stored.columns).exceptAll(stored)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its count in ``copies``. Fails if rows sharing a key differ."""
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        F.min(F.struct(*value_columns)).alias("_least"),
        F.max(F.struct(*value_columns)).alias("_greatest"),
        F.count("*").alias("copies"),
    )
    error_message = F.concat(
        F.lit("different rows share the key "), F.struct(*keys).cast("string")
    )
    conflict_check = F.assert_true(
        F.col("_least") == F.col("_greatest"), error_message
    ).isNull()
    return (
        grouped.filter(conflict_check)
        .select(*keys, "_least.*", "copies")
        .select(*df.columns, "copies")
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns with nulls lowest.

    Ties are broken by the remaining columns in order, so the result is independent of input order
    and batching. Rows are partially aggregated in each task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *version)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*version, *value_columns)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(df.columns)


def newer_versions(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the updates that have a new key or are newer than the stored row.

    Uses the same ordering as :func:`get_latest_versions`.
    """
    value_columns = [name for name in updates.columns if name not in (*keys, *version)]
    sort_key = F.struct(*version, *value_columns)
    stored_versions = stored.select(
        *(F.col(key).alias(f"_old_{key}") for key in keys), sort_key.alias("_rank")
    )
    key_conditions = [F.col(key).eqNullSafe(F.col(f"_old_{key}")) for key in keys]
    return updates.join(
        stored_versions, [*key_conditions, F.col("_rank") >= sort_key], "left_anti"
    )
