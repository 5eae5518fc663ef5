"""Global row numbers and running totals without a single-partition shuffle.

A window with no partition key runs in a single task. Instead, rows are range-partitioned and
numbered within each partition, then offset by the row counts and sums of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Context, Decimal, localcontext
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from tillmark.functions.literals import array_literal
from tillmark.functions.text import bucketize
from tillmark.session import materialize_with_metrics

_EXACT_SUM_CONTEXT = Context(prec=76)


@dataclass(frozen=True)
class Ranking:
    """Ranked ``rows``, their ``count``, and the grand total of each running column."""

    rows: DataFrame
    count: int
    totals: dict[str, Decimal | int | float]


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    running: Sequence[str] = (),
    position: str = "position",
) -> Ranking:
    """Add a 1-based row number and a ``running_<name>`` total for each column in ``running``.

    Running totals include the current row and accumulate ties one row at a time. ``order_by``
    should break all ties between distinct rows; otherwise their numbering is nondeterministic.
    """
    sorted_df, partition_stats = _range_partition_and_sort(df, order_by, running)

    def prefix_sums(field: str) -> list:
        with localcontext(_EXACT_SUM_CONTEXT):
            return list(
                accumulate(
                    (stats.get(field) or 0 for stats in partition_stats), initial=0
                )
            )

    *starts, count = prefix_sums("_size")
    offsets = [
        start + 1 - (stats.get("_first") or 0)
        for start, stats in zip(starts, partition_stats)
    ]
    new_cols = {
        position: F.col("_row") + F.get(array_literal(offsets, "bigint"), "_range")
    }

    window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name in running:
        *sum_offsets, totals[name] = prefix_sums(name)
        dtype = _addend_type(df.schema[name].dataType)
        local_sum = F.coalesce(F.sum(name).over(window), F.lit(0)).cast(dtype)
        new_cols[f"running_{name}"] = local_sum + F.get(
            array_literal(sum_offsets, dtype), "_range"
        )
    if running:
        # The window would otherwise hash-partition the ranges, and collisions would cause skew.
        sorted_df = sorted_df.repartitionById(len(partition_stats), "_range")
    return Ranking(
        sorted_df.withColumns(new_cols).drop("_range", "_row"), count, totals
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], sum_cols: Sequence[str]
) -> tuple[DataFrame, list[dict[str, Any]]]:
    """Return the sorted rows and per-partition statistics.

    Each row gets a partition id, ``_range``, and a ``_row`` id that is consecutive within it.
    """
    # Break ties by source partition id so that heavily duplicated rows do not all land in one
    # partition. Unlike a random salt, this is stable across task retries.
    sorted_df = (
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    agg_exprs = {
        "_size": "count(*)",
        "_first": "min(_row)",
        **{n: f"sum({n})" for n in sum_cols},
    }
    result_df, metrics = materialize_with_metrics(
        sorted_df, _last_range="max(_range)", **agg_exprs
    )
    if not metrics["_last_range"]:
        return result_df, [metrics]

    aggregates = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in agg_exprs.items()
    )
    stats = {
        row[0]: row.asDict()
        for row in result_df.groupBy("_range").agg(*aggregates).collect()
    }
    return result_df, [
        stats.get(index, {}) for index in range(metrics["_last_range"] + 1)
    ]


def _addend_type(dtype: DataType) -> str:
    # Use precision 37, as adding two precision-38 decimals would reduce the result's scale by one.
    if isinstance(dtype, DecimalType):
        return f"decimal(37,{dtype.scale})"
    return "bigint" if isinstance(dtype, IntegralType) else "double"


def assign_row_ids(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "id"
) -> DataFrame:
    """Prepend a column of consecutive zero-based ids, assigned in the given order."""
    ranked = rank_rows(df, order_by, position="_position").rows
    return ranked.select((F.col("_position") - 1).alias(name), *df.columns)


def with_ntile(
    df: DataFrame, order_by: Sequence[Column | str], tiles: int, name: str
) -> DataFrame:
    """Assign ordered rows to near-equal buckets numbered 1 to ``tiles``, larger buckets first."""
    ranking = rank_rows(df, order_by, position=name)
    tile_size, remainder = divmod(ranking.count, tiles)
    upper_bounds = [tile * tile_size + min(tile, remainder) for tile in range(1, tiles)]
    tile = bucketize(F.col(name), upper_bounds, range(1, tiles + 1))
    return ranking.rows.withColumn(name, tile)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits at most ``k`` rows."""
    top_k = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_k.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )
