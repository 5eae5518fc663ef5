"""Vectorized NumPy routines for nearest-neighbour search within one task's cell.

Coordinate arrays have shape ``(n_features, n_points)``. Differences are computed in the original
units before weighting, so that equidistant points on opposite sides of a query tie exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLOCK_POINTS = 48
_PAIR_BATCH_SIZE = 4096


class BoundingBoxTree:
    """A binary tree of bounding boxes, built bottom-up. The leaf count must be a power of two."""

    def __init__(self, mins: np.ndarray, maxs: np.ndarray, weights: np.ndarray) -> None:
        self._weights = weights
        self._levels = [(mins, maxs)]
        while mins.shape[1] > 1:
            mins = np.minimum(mins[:, ::2], mins[:, 1::2])
            maxs = np.maximum(maxs[:, ::2], maxs[:, 1::2])
            self._levels.insert(0, (mins, maxs))
        self.depth = len(self._levels) - 1

    def gaps(
        self, positions: np.ndarray, box_idx: np.ndarray, level: int = -1
    ) -> np.ndarray:
        """Return each position's distance to its box, a lower bound for any point inside it."""
        mins, maxs = (bounds.take(box_idx, axis=1) for bounds in self._levels[level])
        return _weighted_norms(
            np.maximum(mins - positions, positions - maxs).clip(min=0), self._weights
        )

    def descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Greedily descend to a box at ``level`` that contains or is close to each query."""
        box_idx = np.zeros(queries.shape[1], int)
        for child_level in range(1, level + 1):
            left_dist, right_dist = (
                self.gaps(queries, 2 * box_idx + child, child_level) for child in (0, 1)
            )
            box_idx = 2 * box_idx + (right_dist < left_dist)
        return box_idx

    def in_reach(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query, leaf box) index pairs for all leaves within each query's radius.

        A query's pairs are never split across batches.
        """
        stack = [(0, np.arange(len(radii)), np.zeros(len(radii), int))]
        while stack:
            level, query_idx, box_idx = stack.pop()
            if len(query_idx) > _PAIR_BATCH_SIZE and query_idx[0] < query_idx[-1]:
                mid = query_idx.searchsorted(
                    (query_idx[0] + query_idx[-1]) // 2, "right"
                )
                stack += [
                    (level, query_idx[mid:], box_idx[mid:]),
                    (level, query_idx[:mid], box_idx[:mid]),
                ]
            elif level < self.depth:
                query_idx = query_idx.repeat(2)
                box_idx = (2 * box_idx[:, None] + [0, 1]).ravel()
                in_radius = (
                    self.gaps(queries.take(query_idx, axis=1), box_idx, level + 1)
                    <= radii[query_idx]
                )
                stack.append((level + 1, query_idx[in_radius], box_idx[in_radius]))
            else:
                yield query_idx, box_idx


def find_nearest_points(
    queries: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    radii: np.ndarray,
    folds: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest points within each query's radius.

    ``folds`` is ``(query_folds, point_folds)``; points in a query's own fold are excluded.
    Ties go to the lower point index, and unfilled results have an infinite distance.
    """
    neighbor_idx = np.zeros((len(radii), k), int)
    neighbor_distances = np.full((len(radii), k), np.inf)
    if not points.size:
        return neighbor_idx, neighbor_distances
    slots = _build_spatial_blocks(points, weights)
    point_idx = slots % points.shape[1]
    blocks = points[:, point_idx].copy()
    block_folds = folds[1][point_idx]
    is_padding = slots != point_idx
    tree = BoundingBoxTree(blocks.min(axis=2), blocks.max(axis=2), weights)

    def compute_distances(query_idx: np.ndarray, block_idx: np.ndarray) -> np.ndarray:
        offsets = blocks.take(block_idx, axis=1)
        offsets -= queries.take(query_idx, axis=1)[:, :, None]
        is_excluded = is_padding[block_idx] | (
            block_folds[block_idx] == folds[0][query_idx, None]
        )
        return np.where(is_excluded, np.inf, _weighted_norms(offsets, weights))

    # Probe a few blocks near each query to get an upper bound on its k-th neighbour distance.
    subtree_height = min((10 * k // slots.shape[1]).bit_length(), tree.depth)
    radii, unbounded_idx = radii.copy(), np.flatnonzero(
        np.isinf(radii) & (slots.size >= k)
    )
    subtree_roots = tree.descend(
        queries.take(unbounded_idx, axis=1), tree.depth - subtree_height
    )
    batch_size = max(_PAIR_BATCH_SIZE >> subtree_height, 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(unbounded_idx), batch_size)
    ):
        probe_blocks = (subtree_roots[batch, None] << subtree_height) + np.arange(
            1 << subtree_height
        )
        probe_distances = compute_distances(
            unbounded_idx[batch].repeat(1 << subtree_height), probe_blocks.ravel()
        ).reshape(len(probe_blocks), -1)
        radii[unbounded_idx[batch]] = np.partition(probe_distances, k - 1, axis=1)[
            :, k - 1
        ]

    for query_idx, block_idx in tree.in_reach(queries, radii):
        distances = compute_distances(query_idx, block_idx)
        pair, slot = np.divmod(
            np.flatnonzero(distances <= radii[query_idx, None]), slots.shape[1]
        )
        query = query_idx[pair]
        point = point_idx[block_idx[pair], slot]
        distance = distances[pair, slot]
        query_starts = query.searchsorted(query)
        distance_rank = np.unique(distance, return_inverse=True)[1]
        order = (
            (query_starts * len(query) + distance_rank) * points.shape[1] + point
        ).argsort()
        rank = np.arange(len(query)) - query_starts
        is_top_k = rank < k
        neighbor_idx[query[is_top_k], rank[is_top_k]] = point[order[is_top_k]]
        neighbor_distances[query[is_top_k], rank[is_top_k]] = distance[order[is_top_k]]
    return neighbor_idx, neighbor_distances


def _weighted_norms(offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    squared_norms = np.zeros(offsets.shape[1:])
    for feature_offsets, weight in zip(offsets, weights):
        feature_offsets *= weight
        squared_norms += np.square(feature_offsets, out=feature_offsets)
    return np.sqrt(squared_norms, out=squared_norms)


def _build_spatial_blocks(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Group indices of nearby points into equal-sized blocks. Out-of-range indices are padding."""
    num_points = points.shape[1]
    depth = ((num_points - 1) // _BLOCK_POINTS).bit_length()
    slots = np.arange(-(-num_points >> depth) << depth)[None]
    for _ in range(depth):
        block_points = points.take(slots, axis=1, mode="wrap")
        split_axes = (np.ptp(block_points, axis=2) * weights[:, None]).argmax(axis=0)
        order = block_points[split_axes, np.arange(len(slots))].argpartition(
            slots.shape[1] // 2, axis=1
        )
        slots = np.take_along_axis(slots, order, axis=1).reshape(2 * len(slots), -1)
    return slots
