"""Connected components, computed locally within a task or distributed across a DataFrame."""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from spokewise.operators.joins import join_skewed
from spokewise.sources.scratch import materialize


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one node-to-root edge per non-root node, preserving its components."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` reachable via `edges` (`node`, `other` pairs).

    `nodes` is scanned twice, so it should be materialized.
    """
    stars = _find_component_roots(edges)
    roots = stars.select(col("root").alias("node"), "root").distinct()
    members = materialize(
        stars.union(roots).join(nodes.select("node", "first_id"), "node")
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = join_skewed(members, component_ids, ["root"], "node").select(
        "node", "component_id"
    )
    return nodes.join(labelled, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def _find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Edges always point to the smaller node and their count never
    grows. Neighbours are only aggregated, never collected, so components can be arbitrarily large.
    """
    cols = ("node", "other")
    edges = materialize(
        input_edges.select(greatest(*cols), least(*cols)).toDF(*cols).distinct()
    )
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(edges):
        lowest = edges.groupBy("node").agg(F.min("other").alias("lowest"))
        edges = materialize(next(steps)(edges, lowest).toDF(*cols).distinct())
    return edges.withColumnRenamed("other", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.where("side = 0 AND links > 1").isEmpty()


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return join_skewed(edges, lowest, ["node"], "other").select(src, "lowest")


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    lowest_by_dst = lowest.withColumnRenamed("node", "other")
    joined = join_skewed(edges, lowest_by_dst, ["other"], "node", "left")
    return joined.select("node", coalesce("lowest", "other"))
