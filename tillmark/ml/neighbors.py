"""A nearest-neighbour join that avoids a cross join.

Training rows are partitioned into cells of feature space. Each query first searches its own cell,
which bounds the distance to its k-th neighbour. Only queries whose search radius intersects other
cells are shuffled again, and only to those cells. For low-dimensional data the cost grows linearly
with the row count, and neither side is broadcast.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.functions.literals import array_literal
from tillmark.ml.cell_search import CellSearch
from tillmark.ml.cells import fit_cells
from tillmark.ml.geometry import BoundingBoxTree
from tillmark.session import materialize, materialize_with_metrics

CELL_ROWS = 50_000

# Query batches shrink to keep every core busy, down to this fraction of the cell size.
_MIN_BATCH_FRACTION = 0.04

_NEXT_CELLS = "next_cells array<int>"


def find_nearest_neighbors(
    train_df: DataFrame,
    queries: DataFrame,
    scales: Mapping[str, float],
    label: str,
    k: int,
    *,
    key: str = "id",
    fold: str | None = None,
    recall: float = 1.0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Add ``neighbors``: each query's ``k`` nearest training rows, or all if there are fewer.

    Each neighbour is a struct of ``distance``, ``id`` and ``label``, sorted by distance, then id.

    Args:
        train_df: rows with a unique ``key``, the ``label`` and finite features.
        queries: rows with a unique ``key`` and finite features. All columns are preserved.
        scales: maps each feature to the scale by which its differences are divided.
        fold: a column in both inputs; rows in the same fold cannot be each other's neighbours.
        recall: the minimum fraction of all returned neighbours guaranteed to be true neighbours.
            Below 1, cells overlap slightly and queries search only their own cell. The result then
            depends on the data and these arguments, but not on the cluster.
        cell_rows: the approximate number of training rows, and of queries, per task.
    """
    if k < 1 or not 0 <= recall <= 1:
        raise ValueError("k must be positive, and recall must lie between 0 and 1")
    search = CellSearch(1 / np.array(list(scales.values()), float), k)
    point_exprs = [
        f"{key} AS id",
        *(f"double({name}) AS {axis}" for name, axis in zip(scales, search.axes)),
    ]
    # Without a fold column, put the two inputs in different folds so that no pair is excluded.
    candidates_df = train_df.selectExpr(
        *point_exprs, f"{fold or 0} AS fold", f"{label} AS label"
    )
    query_points_df = queries.selectExpr(
        *point_exprs, f"{fold or 1} AS fold", "struct(*) AS query"
    )

    points, metrics = materialize_with_metrics(
        _prune_duplicate_points(candidates_df, search), rows="count(*)"
    )
    row_count = metrics["rows"]
    tree = fit_cells(
        points,
        search.axes,
        search.weights,
        row_count,
        math.ceil(row_count / cell_rows),
        k,
    )
    cells = _PartitionedPoints(tree.assign(points), tree.cell_count, cell_rows)
    if recall == 1 or cell_rows < k:
        results_df = _search_exactly(cells, tree.assign(query_points_df), search)
    else:
        overlapping_cells = replace(cells, points=tree.overlap(points))
        assigned_df = tree.assign(query_points_df, search.weights)
        results_df = _search_in_one_pass(
            overlapping_cells, cells, assigned_df, search, recall
        )
    return results_df.select("query.*", "neighbors")


def _search_in_one_pass(
    overlapping_cells: _PartitionedPoints,
    cells: _PartitionedPoints,
    queries: DataFrame,
    search: CellSearch,
    recall: float,
) -> DataFrame:
    """Run an approximate search in each query's overlapping cell and enforce the recall target.

    A neighbour within the query's clearance is guaranteed to be a true neighbour. If too many are
    unverified, the queries with the most unverified neighbours fall back to exact search. Queries
    with too few neighbours also fall back.
    """
    k = search.k
    unverified_count = "size(filter(neighbors, near -> near.distance > clearance))"
    is_incomplete = f"size(neighbors) < {k} AND clearance < double('Infinity')"
    results_df, metrics = materialize_with_metrics(
        overlapping_cells.meet(queries, search.at_home, _NEXT_CELLS).withColumn(
            "doubts", F.expr(f"if({is_incomplete}, {k + 1}, {unverified_count})")
        ),
        queries=f"array({', '.join(f'count_if(doubts = {n})' for n in range(k + 2))})",
    )
    histogram = metrics["queries"]
    error_budget = (1 - recall) * k * sum(histogram[: k + 1])
    threshold = bisect_right(
        list(accumulate(n * histogram[n] for n in range(k + 1))), error_budget
    )
    accepted_df = results_df.filter(F.col("doubts") < threshold).select(
        "query", "neighbors"
    )
    if not any(histogram[threshold:]):
        return accepted_df
    fallback_df = results_df.filter(F.col("doubts") >= threshold).select(
        queries.columns
    )
    return accepted_df.union(_search_exactly(cells, fallback_df, search))


def _search_exactly(
    cells: _PartitionedPoints, queries: DataFrame, search: CellSearch
) -> DataFrame:
    if cells.count == 1:
        return cells.meet(queries, search.at_home, _NEXT_CELLS).select(
            "query", "neighbors"
        )
    search_with_bounds = replace(search, cells=cells.boxes(search))
    first_pass_df = materialize(
        cells.meet(queries, search_with_bounds.at_home, _NEXT_CELLS)
    )
    resolved_df = first_pass_df.filter("size(next_cells) = 0")
    pending_df = first_pass_df.filter("size(next_cells) > 0")

    radius = f"coalesce(get(neighbors, {search.k - 1}).distance, double('Infinity')) AS radius"
    probes_df = pending_df.selectExpr(
        "id", "fold", *search.axes, radius, "explode(next_cells) AS cell"
    )
    second_pass_df = (
        cells.meet(probes_df, search.on_visit)
        .filter("size(neighbors) > 0")
        .groupBy("id")
        .agg(F.flatten(F.collect_list("neighbors")).alias("rivals"))
    )
    top_k = F.slice(F.sort_array(F.concat("neighbors", "rivals")), 1, search.k)
    merged_df = pending_df.join(second_pass_df, "id", "left").select(
        "query", F.coalesce(top_k, "neighbors").alias("neighbors")
    )
    return resolved_df.select("query", "neighbors").unionByName(merged_df)


def _prune_duplicate_points(points: DataFrame, search: CellSearch) -> DataFrame:
    """Keep the k lowest ids among training rows with the same coordinates and fold.

    The remaining duplicates can never be selected, and no split could spread them across cells.
    """
    window = Window.partitionBy(*search.axes, "fold").orderBy("id")
    ranked_df = points.withColumn("twin", F.row_number().over(window))
    return ranked_df.filter(F.col("twin") <= search.k).drop("twin")


def _compute_batch_size(queries: DataFrame, rows: int, max_size: int) -> int:
    rows_per_core = rows / queries.sparkSession.sparkContext.defaultParallelism
    return math.ceil(min(max(rows_per_core, max_size * _MIN_BATCH_FRACTION), max_size))


@dataclass(frozen=True)
class _PartitionedPoints:
    """Training rows with their assigned ``cell``."""

    points: DataFrame
    count: int
    task_rows: int

    def boxes(self, search: CellSearch) -> BoundingBoxTree:
        """Build a tree of per-cell bounding boxes. The distance to an empty cell is infinite."""
        mins = np.full((len(search.axes), self.count), np.inf)
        maxs = -mins
        bounds = (F.array(*map(agg_func, search.axes)) for agg_func in (F.min, F.max))
        for cell, cell_min, cell_max in (
            self.points.groupBy("cell").agg(*bounds).collect()
        ):
            mins[:, cell], maxs[:, cell] = cell_min, cell_max
        return BoundingBoxTree(mins, maxs, search.weights)

    def meet(
        self,
        queries: DataFrame,
        search_func: Callable[[pa.Table, pa.Table], pa.Table],
        *extra_fields: str,
    ) -> DataFrame:
        """Cogroup each cell's queries and training rows, and apply ``search_func``.

        ``search_func`` must append ``neighbors`` and ``extra_fields``. To mitigate skew, a cell
        with many queries is salted across several tasks, with its training rows replicated to each.
        """
        query_counts = dict(queries.groupBy("cell").count().collect())
        batch_size = _compute_batch_size(
            queries, sum(query_counts.values()), self.task_rows
        )
        tasks_per_cell = [
            math.ceil(query_counts.get(cell, 0) / batch_size)
            for cell in range(self.count)
        ]
        *task_offsets, task_count = accumulate(tasks_per_cell, initial=0)
        num_salts, task_offset = (
            F.get(array_literal(values, "int"), "cell")
            for values in (tasks_per_cell, task_offsets)
        )

        def group_by_task(df: DataFrame) -> GroupedData:
            return df.repartitionById(max(task_count, 1), "task").groupBy("task")

        salted_queries_df = queries.withColumn(
            "task", task_offset + F.pmod(F.hash("id"), num_salts)
        )
        task_ids = F.explode(F.sequence(task_offset, task_offset + num_salts - 1))
        replicated_points_df = self.points.filter(num_salts > 0).withColumn(
            "task", task_ids
        )

        dtypes = dict(self.points.dtypes)
        neighbor_type = (
            f"struct<distance: double, id: {dtypes['id']}, label: {dtypes['label']}>"
        )
        appended_schema = StructType.fromDDL(
            ", ".join([f"neighbors array<{neighbor_type}>", *extra_fields])
        )
        cogrouped = group_by_task(salted_queries_df).cogroup(
            group_by_task(replicated_points_df)
        )
        return cogrouped.applyInArrow(
            lambda left, right: search_func(left, right),
            StructType([*salted_queries_df.schema, *appended_schema]),
        )
