"""Data profiling and quality checks. These only report, and never modify or reject input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import parse_amount
from tillmark.functions.sketches import distinct_sketch
from tillmark.functions.text import quoted, text_literal
from tillmark.functions.times import TimeLike, time_literal
from tillmark.operators.joins import with_totals
from tillmark.session import materialize_with_metrics


def union_reports(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports by column name, prepending a column that identifies the source report."""
    labeled = (
        df.selectExpr(f"{text_literal(name)} AS {label}", "*")
        for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[tuple[str, str]],
    build_aggs: Callable[[str, str], Mapping[str, str]],
) -> DataFrame:
    """Compute the same aggregates for many columns in one pass, with one row per ``column_name``.

    ``columns`` holds (name, type) pairs. ``build_aggs`` takes a quoted column name and its type,
    and returns SQL aggregate expressions keyed by alias.
    """

    def build_struct_sql(name: str, dtype: str) -> str:
        fields = (
            f"{expr} AS {alias}"
            for alias, expr in build_aggs(quoted(name), dtype).items()
        )
        return f"struct({text_literal(name)} AS column_name, {', '.join(fields)})"

    summaries = ", ".join(build_struct_sql(*column) for column in columns)
    return df.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def count_row_occurrences(df: DataFrame, greatest: Sequence[str] = ()) -> DataFrame:
    """Return distinct rows with their occurrence count in ``copies``. Missing values compare equal.

    Columns in ``greatest`` are excluded from the grouping key and aggregated with ``max``.
    """
    group_cols = (quoted(name) for name in df.columns if name not in greatest)
    max_aggs = (F.max(quoted(name)).alias(name) for name in greatest)
    return df.groupBy(*group_cols).agg(F.expr("count(*) AS copies"), *max_aggs)


def _hash_pair_sql(columns: Sequence[str]) -> str:
    fields = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return f"xxhash64(0, {fields}), xxhash64(1, {fields})"


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of ``columns``, which is much cheaper to shuffle than their values.

    The probability of any collision among a trillion distinct rows is about 1 in 10**15.
    """
    return F.expr(f"struct({_hash_pair_sql(columns)})")


def _is_future(column: str, dtype: str, as_of: TimeLike) -> str:
    is_temporal = dtype == "date" or dtype.startswith("timestamp")
    return f"{column} > {time_literal(as_of)}" if is_temporal else "false"


def profile(df: DataFrame, as_of: TimeLike | None = None) -> DataFrame:
    """Profile each column's type, missing and distinct counts, plus table size and duplicate rows.

    If ``as_of`` is given, ``future_values`` counts the later values in each date or timestamp
    column. All metrics are computed in one scan, and rows are compared by :func:`row_digest`.
    """

    def build_aggs(column: str, dtype: str) -> dict[str, str]:
        agg_exprs = {
            "data_type": text_literal(dtype),
            "row_count": "count(*)",
            "column_count": str(len(df.columns)),
            "missing": f"count(*) - count({column})",
            "distinct_values": f"count(DISTINCT {column})",
            "duplicate_rows": f"count(*) - count(DISTINCT {_hash_pair_sql(df.columns)})",
        }
        if as_of is not None:
            agg_exprs["future_values"] = f"count_if({_is_future(column, dtype, as_of)})"
        return agg_exprs

    return aggregate_per_column(nan_to_null(df), df.dtypes, build_aggs)


def table_overview(df: DataFrame, as_of: TimeLike) -> DataFrame:
    """Compute the shuffle-free part of :func:`profile`: types, size, missing and future counts."""

    def build_aggs(column: str, dtype: str) -> dict[str, str]:
        return {
            "data_type": text_literal(dtype),
            "row_count": "count(*)",
            "column_count": str(len(df.columns)),
            "missing": f"count(*) - count({column})",
            "future_values": f"count_if({_is_future(column, dtype, as_of)})",
        }

    return aggregate_per_column(nan_to_null(df), df.dtypes, build_aggs)


def quick_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and missing counts and estimated cardinality per column in one scan."""

    def build_aggs(column: str, _: str) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "missing": f"count(*) - count({column})",
            "approx_distinct": f"hll_sketch_estimate({distinct_sketch(column)})",
        }

    return aggregate_per_column(nan_to_null(df), df.dtypes, build_aggs)


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check ``keys`` for uniqueness, returning one row with duplicate key and row counts."""
    return count_row_occurrences(df.select(*keys)).selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "count_if(copies > 1) AS repeated_keys",
        "coalesce(sum(copies - 1), 0) AS surplus_rows",
        "count_if(copies > 1) = 0 AS key_unique",
    )


def is_outside_domain(column: str, allowed: Sequence[Any], allow_null: bool) -> Column:
    """Return a predicate that is true for invalid values. Unlike ``NOT IN``, it is never null."""
    return F.coalesce(~F.col(column).isin(*allowed), F.lit(not allow_null))


def check_domains(
    df: DataFrame, domains: Mapping[str, tuple[Sequence[Any], bool]]
) -> DataFrame:
    """Return each invalid value with its ``column_name`` and ``row_count``, using one scan.

    ``domains`` maps each column to its allowed values and whether it is nullable. NaN is treated as
    null. Each invalid value appears in its original column, with the other checked columns null.
    """

    def build_violation(name: str) -> Column:
        values = (
            F.when(F.lit(column == name), F.col(column)).alias(column)
            for column in domains
        )
        violation = F.struct(F.lit(name).alias("column_name"), *values)
        return F.when(is_outside_domain(name, *domains[name]), violation)

    violations = nan_to_null(df).select(
        F.inline(F.array(*map(build_violation, domains)))
    )
    grouped = violations.filter("column_name IS NOT NULL").groupBy(
        "column_name", *domains
    )
    return grouped.agg(F.count("*").alias("row_count"))


def find_future_rows(df: DataFrame, column: str, as_of: TimeLike) -> DataFrame:
    """Return rows where ``column`` is strictly after ``as_of``."""
    return df.filter(f"{quoted(column)} > {time_literal(as_of)}")


def check_foreign_key(
    child: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Return non-null foreign keys missing from the single-column ``parent_keys``, with row counts.

    ``orphan_percent`` is relative to the child table's distinct keys, not its rows.
    """
    key_counts = child.filter(F.isnotnull(foreign_key)).groupBy(foreign_key).count()
    parent_lookup = (
        parent_keys.toDF(foreign_key).distinct().selectExpr("*", "true AS known")
    )
    orphan_counts = key_counts.join(parent_lookup, foreign_key, "left").selectExpr(
        foreign_key, "if(known, 0, count) AS row_count"
    )
    orphan_pct_sql = "try_divide(100 * count_if(row_count > 0), count(*))"
    return with_totals(orphan_counts, orphan_percent=orphan_pct_sql).filter(
        "row_count > 0"
    )


def negative_amounts(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` parses to a negative amount, with the total ``negative_count``.

    ``column`` is replaced by the parsed amount, and the raw string is kept in ``<column>_text``.
    """
    text_col = f"{column}_text"
    negative_df = (
        df.withColumnRenamed(column, text_col)
        .filter(F.col(text_col).contains("-"))
        .withColumn(column, parse_amount(text_col))
        .filter(F.col(column) < 0)
    )
    materialized_df, metrics = materialize_with_metrics(negative_df, rows="count(*)")
    return materialized_df.withColumn(
        "negative_count", F.lit(metrics["rows"]).cast("bigint")
    )
