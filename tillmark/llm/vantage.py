"""Exact Hamming-distance neighbour search over 64-bit fingerprints, using vantage-point trees.

Each node splits fingerprints by their distance to a vantage point. By the triangle inequality, if
two fingerprints are within ``reach`` of each other, their distances to that point differ by at most
``reach``. The branches overlap by that margin, so no cross-branch comparisons are needed.

Distances between 64-bit hashes concentrate around 32, so a wide overlap would replicate nearly a
third of the rows at every level. However, a pair within ``d`` bits is within ``d // 2`` on at least
one 32-bit half. One tree is built per half with this narrower overlap, and a node uses the full
fingerprint only when that gives a better split.

The upper tree levels partition a DataFrame into shards, and the lower levels run within each shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.components import EDGE_SCHEMA, roots_to_edges, union_components
from tillmark.session import materialize_with_metrics

SHARD_SIZE = 20_000

_HALF_MASKS = (0xFFFFFFFF, 0xFFFFFFFF << 32)
_FULL_MASK = (1 << 64) - 1
_LEAF_SIZE = 256
_SAMPLE_SIZE = 2048
_MIN_SAMPLE_SIZE = 32
_NUM_SPLIT_CANDIDATES = 6
_MAX_BRANCH_FRACTION = 0.9
_COMPARISON_BATCH_SIZE = 1 << 21
_SHARD_SCHEMA = "half int, shard string, size long, fingerprint long"


class Node(NamedTuple):
    """A split at Hamming distance ``radius`` from ``vantage``, using only the bits in ``mask``."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    reach: int

    def branches(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split fingerprints into inner and outer branches that overlap by ``reach``."""
        distance = np.bitwise_count(
            (fingerprints.view(np.uint64) ^ self.vantage) & self.mask
        )
        inner = fingerprints[distance <= self.radius + self.reach]
        return inner, fingerprints[distance > self.radius]


def choose_split_node(
    fingerprints: np.ndarray, half: int, max_distance: int
) -> Node | None:
    """Return the most balanced candidate split, or None if the fingerprints are too similar."""
    sample = fingerprints[:: max(1, len(fingerprints) // _LEAF_SIZE)].view(np.uint64)
    rng = np.random.default_rng([len(fingerprints), int(sample[0])])
    candidates = np.concatenate(
        [
            rng.choice(sample, _NUM_SPLIT_CANDIDATES),
            rng.integers(_FULL_MASK, size=_NUM_SPLIT_CANDIDATES, dtype="u8"),
        ]
    )
    best_node = None
    best_size = _MAX_BRANCH_FRACTION * len(sample)
    for mask, reach in (
        (_HALF_MASKS[half], max_distance // 2),
        (_FULL_MASK, max_distance),
    ):
        distances = np.bitwise_count((candidates[:, None] ^ sample) & np.uint64(mask))
        cum_counts = np.cumsum(
            [np.bincount(row, minlength=65 + reach) for row in distances], axis=1
        )
        max_branch_sizes = np.maximum(
            cum_counts[:, reach:], len(sample) - cum_counts[:, :65]
        )
        candidate_idx, radius = np.unravel_index(
            max_branch_sizes.argmin(), max_branch_sizes.shape
        )
        if max_branch_sizes[candidate_idx, radius] < best_size:
            best_size = max_branch_sizes[candidate_idx, radius]
            best_node = Node(
                candidates[candidate_idx], np.uint64(mask), int(radius), reach
            )
    return best_node


def iter_leaves(
    sample: np.ndarray,
    members: np.ndarray,
    half: int,
    max_distance: int,
    leaf_size: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Build a tree from ``sample`` and yield each leaf's sample count and assigned ``members``."""
    stack = [(sample, members)]
    while stack:
        sample, members = stack.pop()
        node = (
            choose_split_node(sample, half, max_distance)
            if len(sample) > leaf_size
            else None
        )
        if node is None:
            yield len(sample), members
        else:
            stack += zip(node.branches(sample), node.branches(members))


def _split_shards(
    oversized: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Split each shard by several tree levels without loading a whole shard into one task.

    Each shard is hash-partitioned into buckets. A small sample of the shard is replicated to every
    bucket, so they all build the same subtree. The sample affects only balance, not the matches.
    """

    def split_bucket(bucket: pa.Table) -> pa.Table:
        half, shard, size = (
            bucket[name][0].as_py() for name in ("half", "shard", "size")
        )
        values = bucket["fingerprint"].to_numpy()
        is_sample = bucket["guiding"].to_numpy()
        sample = np.sort(values[is_sample])
        leaf_size = max(
            min(_MIN_SAMPLE_SIZE, shard_size), len(sample) * shard_size / size
        )
        sample_counts, members = zip(
            *iter_leaves(sample, values[~is_sample], half, max_distance, leaf_size)
        )
        # Mark an unsplittable shard with size 0 so that it is not retried.
        sizes = (
            np.array(sample_counts) * size // len(sample)
            if len(sample_counts) > 1
            else np.array([0])
        )
        leaf_ids = np.repeat(np.arange(len(members)), [len(leaf) for leaf in members])
        return pa.table(
            {
                "half": np.full(len(leaf_ids), half, np.int32),
                "shard": pa.array([f"{shard}.{n}" for n in range(len(members))]).take(
                    leaf_ids
                ),
                "size": sizes[leaf_ids],
                "fingerprint": np.concatenate(members),
            }
        )

    num_buckets = F.ceil(F.col("size") / shard_size)
    row_hash = F.xxhash64("shard", "fingerprint")
    members = oversized.withColumns(
        {"piece": F.pmod(row_hash, num_buckets), "guiding": F.lit(False)}
    )
    samples = oversized.filter(F.pmod(row_hash, F.col("size")) < _SAMPLE_SIZE).select(
        "*",
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("piece"),
        F.lit(True).alias("guiding"),
    )
    buckets = members.unionByName(samples).groupBy("half", "shard", "piece")
    return buckets.applyInArrow(split_bucket, _SHARD_SCHEMA)


def build_overlapping_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Shard the distinct fingerprints so that every pair within ``max_distance`` shares a shard."""
    distinct, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), largest="count(*)"
    )
    shards = distinct.selectExpr(
        "explode(array(0, 1)) AS half",
        "'' AS shard",
        f"{metrics['largest']}L AS size",
        "fingerprint",
    )
    completed = []
    while (metrics["largest"] or 0) > shard_size:
        completed.append(shards.filter(F.col("size") <= shard_size))
        subshards = _split_shards(
            shards.filter(F.col("size") > shard_size), max_distance, shard_size
        )
        shards, metrics = materialize_with_metrics(subshards, largest="max(size)")
    return reduce(DataFrame.unionByName, completed, shards).drop("size")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return (``node``, ``root``) edges spanning the components of pairs within ``max_distance``.

    Every such pair is found, but each shard emits only a spanning forest. This preserves the exact
    connectivity, while a dense cluster of near-duplicates costs only one row per fingerprint.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["fingerprint"].to_numpy())
        roots = np.arange(len(values))
        for _, leaf in iter_leaves(
            values, values, shard["half"][0].as_py(), max_distance, _LEAF_SIZE
        ):
            positions = np.searchsorted(values, leaf)
            bits = leaf.view(np.uint64)
            batch_size = max(1, _COMPARISON_BATCH_SIZE // len(leaf))
            for start in range(0, len(leaf), batch_size):
                distances = np.bitwise_count(
                    bits[start : start + batch_size, None] ^ bits[start:]
                )
                left, right = np.nonzero(distances <= max_distance)
                roots = union_components(
                    roots, positions[start + left], positions[start + right]
                )
        return roots_to_edges(values, roots)

    shards = build_overlapping_shards(fingerprints, max_distance, shard_size)
    return shards.groupBy("half", "shard").applyInArrow(search_shard, EDGE_SCHEMA)
