"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.frames import LookupTable
from tillmark.session import materialize_with_metrics

EDGE_SCHEMA = "node long, root long"
EDGES_PER_BLOCK = 200_000


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into ``roots``, which maps each index to the smallest one in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def roots_to_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to its root. ``nodes`` must be sorted ascending."""
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    return roots_to_edges(
        nodes, union_components(np.arange(len(nodes)), *np.split(node_indices, 2))
    )


def connected_components(
    links: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two long columns. Root nodes get no row of their own. Each
    iteration contracts blocks of about ``block_links`` edges into star graphs, then merges stars
    across blocks with a small-star and a large-star step (Kiveris et al., 2014). A long chain
    converges in a logarithmic number of iterations.
    """
    links, metrics = materialize_with_metrics(
        links.toDF("node", "root"), links="count(*)"
    )
    while True:
        num_blocks = max(1, math.ceil(metrics["links"] / block_links))
        bucketed_df = links.withColumn(
            "block", F.pmod(F.xxhash64("node"), F.lit(num_blocks))
        )
        links, metrics = materialize_with_metrics(
            bucketed_df.groupBy("block").applyInArrow(_contract_edges, EDGE_SCHEMA),
            links="count(*)",
        )
        if num_blocks == 1:
            return links

        parent_lookup = LookupTable(
            links.groupBy("node").agg(F.min("root").alias("parent")), ["node"]
        )
        siblings_df = (
            parent_lookup.attach(links, "root")
            .filter("root != parent")
            .selectExpr("root AS child", "parent AS node", "true AS moved")
        )
        children_df = parent_lookup.table.selectExpr(
            "node AS child", "parent AS node", "false AS moved"
        )
        reparented_df = parent_lookup.attach(
            children_df.unionByName(siblings_df), "child"
        ).selectExpr(
            "child AS node",
            "coalesce(parent, node) AS root",
            "moved OR parent IS NOT NULL AS moved",
        )
        reparented_df, metrics = materialize_with_metrics(
            reparented_df, links="count(*)", moves="count_if(moved)"
        )
        links = reparented_df.drop("moved")
        if not metrics["moves"]:
            return links
