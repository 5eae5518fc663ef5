"""Partition feature space into cells with roughly equal numbers of training rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import array_literal

# Splits are fitted on a sample, which these limits cap at about two million points.
MAX_DEPTH = 17
_POINTS_PER_CELL = 16
_MIN_SAMPLE_POINTS = 4096

# Splits with at least this fraction of rows on the smaller side are ranked by feature range alone.
_MIN_SPLIT_BALANCE = 0.35

_MARGIN = 0.8
_MAX_OVERLAP_FRACTION = 0.15
_NO_SPLIT = float(np.finfo(float).max)
_SPLIT_TYPE = "struct<axis int, value double, low double, high double>"


class CellSplit(NamedTuple):
    """A split of a cell at ``value`` on one feature. ``low`` and ``high`` bound its overlap."""

    axis: int
    value: float
    low: float
    high: float


@dataclass(frozen=True)
class CellTree:
    """A k-d tree stored by level, with one binary split for each cell of the previous level.

    If the leaves would be too large, each is hash-partitioned by id into ``slices`` buckets.
    """

    features: Sequence[str]
    levels: Sequence[Sequence[CellSplit]]
    slices: int = 1

    @property
    def cell_count(self) -> int:
        """The number of cells, including empty ones."""
        return 2 ** len(self.levels) * self.slices

    def _steps(self) -> Iterator[tuple[Column, Column]]:
        """Yield, per level, the split for a row's ``cell`` and the row's value on its axis."""
        for level in self.levels:
            splits = array_literal((split._asdict() for split in level), _SPLIT_TYPE)
            split = splits[F.col("cell")]
            yield split, F.array(*self.features)[split["axis"]]

    def _sliced(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("id", "cell"), F.lit(self.slices)).cast("int")
        return df.withColumn("cell", F.col("cell") * self.slices + bucket)

    def assign(self, df: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
        """Add a ``cell`` column with the id of the cell containing each row.

        If feature ``weights`` are given, also add ``clearance``: :meth:`overlap` places all rows
        closer than this distance in the row's cell.
        """
        initial_clearance = F.lit(math.inf if self.slices == 1 else 0.0)
        df = df.withColumns({"cell": F.lit(0), "clearance": initial_clearance})
        for split, value in self._steps():
            is_right = value > split["value"]
            if weights is not None:
                boundary_distance = F.when(is_right, value - split["low"]).otherwise(
                    split["high"] - value
                )
                weighted_distance = (
                    boundary_distance
                    * array_literal(weights.tolist(), "double")[split["axis"]]
                )
                df = df.withColumn("clearance", F.least("clearance", weighted_distance))
            df = df.withColumn("cell", 2 * F.col("cell") + is_right.cast("int"))
        return self._sliced(df if weights is not None else df.drop("clearance"))

    def overlap(self, df: DataFrame) -> DataFrame:
        """Assign cells as in :meth:`assign`, replicating rows near a split to both sides."""
        df = df.withColumn("cell", F.lit(0))
        left_child = 2 * F.col("cell")
        for split, value in self._steps():
            first, last = (
                (value > split[bound]).cast("int") + left_child
                for bound in ("high", "low")
            )
            df = df.withColumn("cell", F.explode(F.sequence(first, last)))
        return self._sliced(df)


def fit_cells(
    points: DataFrame,
    features: Sequence[str],
    weights: np.ndarray,
    rows: int,
    cells: int,
    k: int,
) -> CellTree:
    """Build a k-d tree by splitting on the widest feature until there are at least ``cells`` cells.

    Splits are fitted on a deterministic sample selected by id hash, so they depend only on the
    data. Their placement affects the load balance of an exact search, but never its results.
    """
    required_depth = (max(cells, 1) - 1).bit_length()
    depth = min(required_depth, MAX_DEPTH)
    if not depth:
        return CellTree(features, [])
    is_sampled = F.pmod(F.xxhash64("id"), F.lit(rows)) < max(
        _POINTS_PER_CELL << depth, _MIN_SAMPLE_POINTS
    )
    sample = points.filter(is_sampled).select(*features).toArrow()

    groups, levels = [
        np.column_stack([column.to_numpy() for column in sample.columns])
    ], []
    for level in range(depth):
        # Estimated fraction of a cell's rows between a split and the k-th neighbour across it.
        overlap_fraction = min(
            _MAX_OVERLAP_FRACTION,
            _MARGIN * (k * 2**level / rows) ** (1 / len(features)),
        )
        levels.append(
            [
                _build_split_with_margins(
                    group, *_find_best_split(group, weights), overlap_fraction
                )
                for group in groups
            ]
        )
        groups = [
            group[(group[:, split.axis] > split.value) == is_right]
            for group, split in zip(groups, levels[-1])
            for is_right in (False, True)
        ]
    return CellTree(features, levels, 2 ** (required_depth - depth))


def _build_split_with_margins(
    group: np.ndarray, axis: int, value: float, overlap_fraction: float
) -> CellSplit:
    offsets = np.abs(group[:, axis] - value)
    margin = (
        float(np.quantile(offsets, 2 * overlap_fraction)) if value < _NO_SPLIT else 0.0
    )
    return CellSplit(axis, value, value - margin, value + margin)


def _find_best_split(group: np.ndarray, weights: np.ndarray) -> tuple[int, float]:
    """Return the axis and threshold of the best split, ranked by balance, then weighted range.

    Equal values stay on the same side, so a feature dominated by one value splits unevenly.
    """
    sorted_values = np.sort(group, axis=0)
    left_counts = np.arange(1, len(group))[:, None]
    balance = np.minimum(left_counts, len(group) - left_counts) * (
        sorted_values[1:] > sorted_values[:-1]
    )
    if not balance.any():
        return 0, _NO_SPLIT
    best_balance = np.minimum(balance.max(axis=0) / len(group), _MIN_SPLIT_BALANCE)
    axis = np.lexsort(((sorted_values[-1] - sorted_values[0]) * weights, best_balance))[
        -1
    ]
    return int(axis), float(sorted_values[balance[:, axis].argmax(), axis])
