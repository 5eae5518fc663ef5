"""Value distributions: frequencies, monthly counts, histograms and summary statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillmark.functions.literals import array_literal, inline_table
from tillmark.functions.numbers import unscaled_to_decimal, finite_or_null, percent
from tillmark.functions.text import quoted
from tillmark.functions.times import month_start
from tillmark.operators.joins import with_totals
from tillmark.operators.ordering import top_rows
from tillmark.operators.quantiles import exact_quantiles
from tillmark.session import materialize

QUARTILES = (0.25, 0.5, 0.75)

_BINS_SCHEMA = "bin int, lower_edge double, upper_edge double, value_count bigint"


def value_counts(df: DataFrame, column: Column | str) -> DataFrame:
    """Return each distinct ``value``, including null, with its ``row_count``."""
    return (
        df.select(column)
        .toDF("value")
        .groupBy("value")
        .agg(F.count("*").alias("row_count"))
    )


def value_shares(df: DataFrame, column: Column | str) -> DataFrame:
    """Return :func:`value_counts` with each value's percentage of all rows as ``row_percent``."""
    counts = with_totals(value_counts(df, column), all_rows="sum(row_count)")
    share = percent("row_count", "all_rows")
    return counts.select("value", "row_count", share.alias("row_percent"))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values, ignoring case. Ties sort by code point, nulls last."""
    order = [F.desc("row_count"), F.asc_nulls_last("value")]
    return top_rows(value_counts(df, F.lower(column)), order, k)


def monthly_counts(
    df: DataFrame, time_col: str, output_col: str = "row_count"
) -> DataFrame:
    """Count rows per ``month_end`` from the earliest month to the latest, filling gaps with 0."""
    counts = materialize(df.groupBy(month_start(time_col).alias("month")).count())
    bounds = counts.selectExpr("min(month) AS first", "max(month) AS last")
    offsets = bounds.selectExpr(
        "first", "explode(sequence(0, int(months_between(last, first)))) AS n"
    )
    calendar = offsets.selectExpr("add_months(first, n) AS month")
    return calendar.join(counts, "month", "left").select(
        F.last_day("month").alias("month_end"),
        F.coalesce("count", F.lit(0)).alias(output_col),
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count finite values in ``bins`` equal-width bins between the minimum and maximum.

    Bins are numbered from 0 and empty ones are kept. A value on an edge goes to the upper bin, but
    the last bin is closed. If all values are equal, the range is padded by 0.5 on each side.
    """
    values = df.select(finite_or_null(quoted(column)).alias("value"))
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        return inline_table(df.sparkSession, [], _BINS_SCHEMA)

    padding = Fraction(1, 2) if min_value == max_value else 0
    low = Fraction(str(min_value)) - padding
    high = Fraction(str(max_value)) + padding
    edges = [low + (high - low) * index / bins for index in range(bins + 1)]
    counts = _count_per_bin(values, edges)
    rows = [
        dict(
            bin=index,
            lower_edge=lower,
            upper_edge=upper,
            value_count=counts.get(index, 0),
        )
        for index, (lower, upper) in enumerate(pairwise(map(float, edges)))
    ]
    return inline_table(df.sparkSession, rows, _BINS_SCHEMA)


def _count_per_bin(values: DataFrame, edges: Sequence[Fraction]) -> dict[int, int]:
    """Count the rows whose ``value`` falls in each bin, given evenly spaced edges."""
    data_type = values.schema["value"].dataType
    bins = len(edges) - 1
    if isinstance(data_type, DecimalType):
        bounds = [
            unscaled_to_decimal(math.ceil(edge * 10**data_type.scale), data_type.scale)
            for edge in edges
        ]
        bounds_array = array_literal(bounds, f"decimal(38,{data_type.scale})")
    else:
        bounds = [float(edge) for edge in edges]
        bounds_array = array_literal(bounds, "double")

    # Find the nearest edge in floating point, then compare against it exactly to choose the bin.
    offset = (F.col("value") - bounds[0]).cast("double") + float(
        Fraction(bounds[0]) - edges[0]
    )
    nearest_edge = (offset / float(edges[1] - edges[0]) + 0.5).cast("int")
    with_edge = values.withColumn("edge", F.least(nearest_edge, F.lit(bins - 1)))
    is_below_edge = (F.col("value") < F.get(bounds_array, "edge")).cast("int")
    return dict(with_edge.groupBy(F.col("edge") - is_below_edge).count().collect())


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize finite values per column: count, mean, sample stddev, min, max, exact quartiles."""
    quartiles = exact_quantiles(df, columns, QUARTILES)

    def summarize(name: str) -> Column:
        value = finite_or_null(f"double({quoted(name)})")
        q1, median, q3 = map(_double_literal, quartiles[name])
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.max(value).alias("max_value"),
        )

    return df.agg(F.array(*map(summarize, columns)).alias("rows")).select(
        F.inline("rows")
    )


def box_stats(df: DataFrame, column: str, whisker: float = 1.5) -> DataFrame:
    """Return one row of box plot statistics: quartiles, whiskers and outlier counts on each side.

    Whiskers end at the furthest values within ``whisker`` interquartile ranges of the box.
    """
    q1, median, q3 = map(
        _double_literal, exact_quantiles(df, [column], QUARTILES)[column]
    )
    value = finite_or_null(f"double({quoted(column)})")
    low_fence = q1 - (q3 - q1) * whisker
    high_fence = q3 + (q3 - q1) * whisker
    inlier = F.when(value.between(low_fence, high_fence), value)
    return df.agg(
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.least(q1, F.min(inlier)).alias("whisker_low"),
        F.greatest(q3, F.max(inlier)).alias("whisker_high"),
        F.count_if(value < low_fence).alias("outliers_low"),
        F.count_if(value > high_fence).alias("outliers_high"),
    )


def approx_quartiles(
    df: DataFrame, key: str, column: str, rank_error: float = 0.001
) -> DataFrame:
    """Return a column's exact count, min and max, and its approximate quartiles, per key.

    Each quartile's rank is off by at most ``rank_error`` times the key's value count.
    """
    accuracy = math.ceil(2 / rank_error)
    stats = (
        df.filter(F.col(column).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("value_count"),
            F.min(column).alias("min_value"),
            F.percentile_approx(
                F.col(column).cast("double"), QUARTILES, accuracy
            ).alias("cuts"),
            F.max(column).alias("max_value"),
        )
    )

    def clamp_quartile(index: int) -> Column:
        # The sketch stores doubles, so a high-precision decimal can round past the min or max.
        estimate = F.col("cuts")[index]
        low = F.col("min_value")
        high = F.col("max_value")
        typed = estimate.cast(df.schema[column].dataType)
        return (
            F.when(estimate <= low, low).when(estimate >= high, high).otherwise(typed)
        )

    quartiles = [
        clamp_quartile(i).alias(name) for i, name in enumerate(("q1", "median", "q3"))
    ]
    return stats.select(key, "value_count", "min_value", *quartiles, "max_value")


def _double_literal(value: Fraction | None) -> Column:
    return F.lit(None if value is None else float(value)).cast("double")
