"""Exact order statistics and quantiles in a few scans, without sorting or shuffling the data.

Spark's ``percentile`` collects every distinct value in one task. Here a quantile sketch brackets
each target rank, and each further scan narrows the bracket by a factor of about 100. A final scan
counts the values below the bracket and collects those inside it. Ten million rows take two scans;
a trillion take five.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillmark.functions.numbers import finite_or_null
from tillmark.functions.text import quoted

MAX_COLLECTED_VALUES = 100_000
TASKS_PER_SKETCH = 1000

_GRID_STEPS = 500
_GRID = f"from_json('{[step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]}', 'array<double>')"
_SKETCH_ACCURACY = 2 * _GRID_STEPS


class OrderStatistic(NamedTuple):
    """The value at a given rank and the number of tied values at lower ranks."""

    value: Any
    ties_before: int


class Selection(NamedTuple):
    """A column's finite value count and its requested order statistics."""

    size: int
    picks: list[OrderStatistic]


class _Bracket(NamedTuple):
    """A closed interval of a column with at most ``inside`` values strictly between its bounds."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    inside: float = math.inf

    def as_sql(self) -> tuple[str, str, str]:
        """Return SQL that casts the column and both bounds to double, preserving sort order."""
        return (
            f"double({quoted(self.column)})",
            f"double('{self.low}')",
            f"double('{self.high}')",
        )


def order_statistics(
    df: DataFrame,
    rank_fns: Mapping[str, Callable[[int], Sequence[int]]],
    listed_values: int = MAX_COLLECTED_VALUES,
) -> dict[str, Selection]:
    """Find values of numeric columns by their zero-based ascending rank.

    ``rank_fns`` maps each column to a function that takes its value count and returns the target
    ranks. Null, NaN and infinite values are ignored, and ``picks`` is empty for a column with no
    finite values. All columns share the same scans, and at most ``listed_values`` values are
    collected per rank.
    """
    values = df.select(*(finite_or_null(quoted(name)).alias(name) for name in rank_fns))
    sketches = _build_sketches(values, map(_Bracket, rank_fns))
    sizes = {
        bracket.column: sum(row.inside for row in rows)
        for bracket, rows in sketches.items()
    }
    ranks = {
        name: list(rank_fns[name](size)) if size else [] for name, size in sizes.items()
    }
    brackets = {
        (name, rank): _Bracket(name) for name in rank_fns for rank in ranks[name]
    }
    if any(not 0 <= rank < sizes[name] for name, rank in brackets):
        raise ValueError("a rank lies outside its column")

    while sketches:
        for (name, rank), bracket in brackets.items():
            if bracket in sketches:
                brackets[name, rank] = _narrow_bracket(bracket, sketches[bracket], rank)
        sketches = _build_sketches(
            values, {b for b in brackets.values() if b.inside > listed_values}
        )

    counts = _count_bracket_values(values, set(brackets.values()))
    return {
        name: Selection(sizes[name], _select_by_rank(counts.get(name, []), ranks[name]))
        for name in rank_fns
    }


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float | Fraction]
) -> dict[str, list[Fraction | None]]:
    """Compute exact quantiles of numeric columns. They are ``None`` if no values are finite.

    The quantile ``p`` of ``n`` ascending values lies at zero-based position ``p * (n - 1)`` and is
    interpolated linearly.
    """

    def get_positions(size: int) -> list[Fraction]:
        return [Fraction(str(p)) * (size - 1) for p in probabilities]

    def get_ranks(size: int) -> list[int]:
        return [
            round_fn(pos)
            for pos in get_positions(size)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(selection: Selection) -> list[Fraction | None]:
        if not selection.size:
            return [None] * len(probabilities)
        bounds = [Fraction(stat.value) for stat in selection.picks]
        intervals = zip(get_positions(selection.size), bounds[::2], bounds[1::2])
        return [low + (high - low) * (pos % 1) for pos, low, high in intervals]

    selections = order_statistics(df, dict.fromkeys(columns, get_ranks))
    return {name: interpolate(selection) for name, selection in selections.items()}


def _build_sketches(
    values: DataFrame, brackets: Iterable[_Bracket]
) -> dict[_Bracket, list[Row]]:
    """Build a quantile sketch for each bracket and task group.

    Each sketch holds the count of values at or below the lower bound, plus the count and
    approximate quantiles of the values strictly inside the bracket.
    """
    brackets = list(brackets)
    if not brackets:
        return {}

    def build_sketch_agg(bracket: _Bracket) -> Column:
        value, low, high = bracket.as_sql()
        interior_value = f"if({value} > {low} AND {value} < {high}, {value}, NULL)"
        return F.expr(
            f"""struct(count_if({value} <= {low}) AS before, count({interior_value}) AS inside,
                       percentile_approx({interior_value}, {_GRID}, {_SKETCH_ACCURACY}) AS grid)"""
        )

    # Merge sketches in two levels to keep the scan parallel and avoid merging them all in one task.
    groups = values.withColumn(
        "_tasks", F.expr(f"spark_partition_id() DIV {TASKS_PER_SKETCH}")
    )
    merged = groups.groupBy("_tasks").agg(*map(build_sketch_agg, brackets)).collect()
    return {
        bracket: [row[1 + index] for row in merged]
        for index, bracket in enumerate(brackets)
    }


def _narrow_bracket(bracket: _Bracket, sketches: Sequence[Row], rank: int) -> _Bracket:
    offset = rank - sum(sketch.before for sketch in sketches)
    size = sum(sketch.inside for sketch in sketches)
    if offset < 0:
        return bracket._replace(high=bracket.low, inside=0)
    if offset >= size:
        return bracket._replace(low=bracket.high, inside=0)
    # Each grid point covers one step of its sketch's values; its rank error is at most half a step.
    points = sorted(
        (point, sketch.inside) for sketch in sketches for point in sketch.grid or ()
    )
    cum_weights = list(accumulate(weight for _, weight in points))
    indices = (
        bisect_right(cum_weights, offset * _GRID_STEPS + margin * size)
        for margin in (-1, 2)
    )
    low, high = (points[min(index, len(points) - 1)][0] for index in indices)
    return _Bracket(bracket.column, low, high, 5 * size / _GRID_STEPS)


def _count_bracket_values(
    values: DataFrame, brackets: set[_Bracket]
) -> dict[str, list[tuple[Any, int]]]:
    """Return ascending (value, count) pairs per column. ``None`` marks a gap between brackets."""
    keys: dict[str, tuple[str, str]] = {}
    group_cols: dict[str, Column] = {}
    for index, name in enumerate(sorted({bracket.column for bracket in brackets})):
        bracket_exprs = [
            bracket.as_sql() for bracket in brackets if bracket.column == name
        ]
        interval_sql = " + ".join(
            f"int({value} >= {low})" for value, low, _ in bracket_exprs
        )
        in_bracket_sql = " OR ".join(
            f"{value} >= {low} AND {value} <= {high}"
            for value, low, high in bracket_exprs
        )
        interval_col, value_col = keys[name] = f"_stretch{index}", f"_listed{index}"
        group_cols[interval_col] = F.expr(interval_sql)
        group_cols[value_col] = F.expr(f"if({in_bracket_sql}, {quoted(name)}, NULL)")
    if not keys:
        return {}

    groups = values.withColumns(group_cols).groupingSets(
        list(keys.values()), *group_cols
    )
    count_rows = groups.agg(F.expr("count(*) AS rows")).collect()
    value_counts = {}
    for name, (interval_col, value_col) in keys.items():
        col_rows = [row for row in count_rows if row[interval_col] is not None]
        col_rows.sort(
            key=lambda row: (row[interval_col], row[value_col] is None, row[value_col])
        )
        value_counts[name] = [(row[value_col], row.rows) for row in col_rows]
    return value_counts


def _select_by_rank(
    value_counts: list[tuple[Any, int]], ranks: Sequence[int]
) -> list[OrderStatistic]:
    first_ranks = list(accumulate((count for _, count in value_counts), initial=0))
    stats = []
    for rank in ranks:
        index = bisect_right(first_ranks, rank) - 1
        if index >= len(value_counts) or value_counts[index][0] is None:
            raise RuntimeError("the input changed between scans; materialize it first")
        stats.append(OrderStatistic(value_counts[index][0], rank - first_ranks[index]))
    return stats
