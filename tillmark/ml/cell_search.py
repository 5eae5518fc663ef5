"""Per-task nearest-neighbour search of one cell's training rows for a batch of queries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillmark.ml.geometry import BoundingBoxTree, find_nearest_points


@dataclass(frozen=True)
class CellSearch:
    """Search parameters, plus the bounding boxes of all cells for a multi-cell search."""

    weights: np.ndarray
    k: int
    cells: BoundingBoxTree | None = None

    @property
    def axes(self) -> list[str]:
        """The feature column names shared by the query and training tables."""
        return [f"x{index}" for index in range(len(self.weights))]

    def at_home(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Append neighbours from each query's own cell, and the cells that may have closer ones."""
        neighbors, distances = self._nearest(
            queries, points, np.full(len(queries), np.inf)
        )
        results = queries.append_column("neighbors", neighbors)
        return results.append_column("next_cells", self._next_cells(queries, distances))

    def on_visit(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Append neighbours from this cell that are within each query's ``radius``."""
        neighbors, _ = self._nearest(queries, points, queries["radius"].to_numpy())
        return queries.append_column("neighbors", neighbors)

    def _positions(self, table: pa.Table) -> np.ndarray:
        return np.stack([table[axis].to_numpy() for axis in self.axes])

    def _nearest(
        self, queries: pa.Table, points: pa.Table, radii: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        points = points.sort_by("id")
        folds = queries["fold"].to_numpy(), points["fold"].to_numpy()
        indices, distances = find_nearest_points(
            self._positions(queries),
            self._positions(points),
            self.weights,
            self.k,
            radii,
            folds,
        )
        is_valid = np.isfinite(distances)
        matches = points.select(["id", "label"]).take(indices[is_valid])
        fields = [
            pa.array(distances[is_valid]),
            *(column.combine_chunks() for column in matches.columns),
        ]
        neighbors = pa.StructArray.from_arrays(fields, ["distance", "id", "label"])
        return _to_list_array(neighbors, is_valid.sum(axis=1)), distances

    def _next_cells(self, queries: pa.Table, distances: np.ndarray) -> pa.Array:
        if self.cells is None:
            return _to_list_array(pa.array([], pa.int32()), np.zeros(len(queries), int))
        positions = self._positions(queries)
        query_idx, cell_ids = map(
            np.concatenate, zip(*self.cells.in_reach(positions, distances[:, -1]))
        )
        is_other_cell = cell_ids != queries["cell"].to_numpy()[query_idx]
        cells_per_query = np.bincount(query_idx[is_other_cell], minlength=len(queries))
        return _to_list_array(
            pa.array(cell_ids[is_other_cell], pa.int32()), cells_per_query
        )


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    offsets = pa.array(np.concatenate([[0], lengths.cumsum()]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)
