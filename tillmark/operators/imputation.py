"""Impute missing values with exact medians.

Manually entered columns have low cardinality and are expensive to parse. Rows are therefore counted
per raw value first, and only the distinct values are parsed and ranked. The table itself is scanned
once, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillmark.functions.numbers import unscaled_to_decimal, round_half_away
from tillmark.functions.times import time_literal
from tillmark.operators.ordering import rank_rows

Reader = Callable[[DataFrame], DataFrame]


def compute_medians(
    raw: DataFrame, columns: Sequence[str], parse: Reader
) -> dict[str, Column]:
    """Return the median of each numeric or timestamp column that has values, as a typed literal.

    ``parse`` replaces each column with its typed value, or null if invalid, and must not depend on
    other columns to do so. Medians are interpolated, and decimal medians are rounded half away
    from zero.
    """
    counts = parse(raw.groupingSets([[name] for name in columns], *columns).count())
    return {
        name: _midpoint(*middle_values, counts.schema[name].dataType)
        for name, middle_values in _find_middle_values(counts, columns).items()
    }


def impute_medians(
    raw: DataFrame, columns: Sequence[str], parse: Reader = lambda df: df
) -> DataFrame:
    """Apply ``parse``, then fill nulls with :func:`compute_medians`. All-null columns stay null."""
    medians = compute_medians(raw, columns, parse)
    return parse(raw).withColumns(
        {name: F.coalesce(name, median) for name, median in medians.items()}
    )


def _find_middle_values(
    counts: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[Any, Any]]:
    """Return the two middle values of each column that has non-null values.

    Each row of ``counts`` holds a value count for a single column.
    """
    weights = [f"if({name} IS NULL, 0, count) AS {name}_rows" for name in columns]
    ranking = rank_rows(
        counts.selectExpr(*columns, *weights),
        columns,
        [f"{name}_rows" for name in columns],
    )
    aggs = {}
    for name in columns:
        if total := ranking.totals[f"{name}_rows"]:
            end_rank = f"running_{name}_rows"
            start_rank = f"running_{name}_rows - {name}_rows"
            middle = f"if(2 * ({start_rank}) <= {total} AND {total} <= 2 * {end_rank}, {name}, NULL)"
            aggs[name] = f"array(min({middle}), max({middle}))"
    return (
        dict(zip(aggs, ranking.rows.selectExpr(*aggs.values()).first())) if aggs else {}
    )


def _midpoint(low: Any, high: Any, data_type: DataType) -> Column:
    if isinstance(low, datetime):
        return F.expr(time_literal(low + (high - low) // 2))
    midpoint = (Fraction(low) + Fraction(high)) / 2
    if isinstance(data_type, DecimalType):
        return F.lit(
            unscaled_to_decimal(
                round_half_away(midpoint * 10**data_type.scale), data_type.scale
            )
        ).cast(data_type)
    return F.lit(float(midpoint))
