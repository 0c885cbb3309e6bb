"""Exact Hamming distance range search over 64-bit fingerprints using vantage-point trees.

Each split bisects the fingerprints by their distance from a vantage point. By the triangle
inequality, two fingerprints on opposite sides can only match if both are near the boundary. The
top levels of the tree partition fingerprints into shards, and each shard builds its own subtree.

A fingerprint near a boundary may also be replicated to other shards, where it is used only as a
query. These replicas are flagged by the `is_visitor` column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, shiftleft, shiftrightunsigned, xxhash64

from spokewise.llm.components import spanning_edges
from spokewise.llm.rows import shard_count

# Fingerprints sampled per shard to fit the partition tree. The sample only affects its balance.
_SAMPLE_PER_SHARD = 128

# Subtrees with at most this many pairs are compared in a single vectorised operation.
_LEAF_PAIRS = 1 << 17

# Approximate number of replicas or edges that a task buffers before processing them.
_BUFFER = 1 << 20

# Each level of the partition tree duplicates three quarters of the replicas. Above this shard
# count, that costs more than replicating fingerprints across a forest.
_MAX_SINGLE_TREE_SHARDS = 16

# Narrower bands have too few distinct values to justify a forest, and wider ones are unnecessary.
_BAND_BITS = range(4, 17)

# A `branch` stores its index within the tree in these low bits and the tree id above them. The root
# is 1, and the inner and outer children of n are 2n and 2n + 1.
_BRANCH_BITS = 32


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int,
    every_pair: bool = False,
) -> DataFrame:
    """Return (`node`, `other`) edges between near-duplicates among the distinct `node` values.

    Every pair within `max_distance` bits is found. Unless `every_pair` is set, each task emits only
    enough edges to preserve the connected components, so a dense cluster's edge count grows
    linearly rather than quadratically. Each task keeps about `shard_size` fingerprints in memory
    and streams the replicas.
    """
    num_rows = fingerprints.count()
    num_shards = shard_count(fingerprints.sparkSession, num_rows, shard_size)
    with_roots = fingerprints.select(
        "node", _tree_roots(max_distance, num_shards).alias("branch")
    )
    sample_interval = max(1, num_rows // (num_shards * _SAMPLE_PER_SHARD))
    # Each tree collects one row per split, which is one fewer than its number of shards.
    tops = (
        with_roots.where(xxhash64("node") % sample_interval == 0)
        .groupBy("branch")
        .applyInArrow(
            _fit_partition_tree, "branch long, vantage long, radius long, last long"
        )
        .toArrow()
        .sort_by("branch")
    )
    routed = with_roots.mapInArrow(
        partial(_route_to_shards, tops, max_distance),
        "shard long, is_visitor boolean, node long",
    )
    # The search is compute-heavy relative to its input size, so partitions must not be coalesced.
    return (
        routed.repartition(4 * num_shards, "shard")
        .sortWithinPartitions("shard", "is_visitor")
        .mapInArrow(
            partial(_search_shards, max_distance, every_pair), "node long, other long"
        )
    )


def _tree_roots(max_distance: int, num_shards: int) -> Column:
    """Return the root of each tree that a fingerprint is assigned to.

    A single tree is enough for a small number of shards. Otherwise the bits are split into
    `max_distance` + 1 bands. Near-duplicates must match exactly in at least one band, so a forest
    of shallow trees, one per band value, finds the same pairs.
    """
    num_bands = max_distance + 1
    width = min(64 // num_bands, _BAND_BITS[-1])
    if num_shards <= _MAX_SINGLE_TREE_SHARDS or width not in _BAND_BITS:
        return lit(1).cast("long")
    tree_ids = [
        shiftrightunsigned(shiftleft("node", band * width), 64 - width) * num_bands
        + band
        for band in range(num_bands)
    ]
    return explode(
        F.array(*(shiftleft(tree_id, _BRANCH_BITS) + 1 for tree_id in tree_ids))
    )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


class _VantageSplit(NamedTuple):
    """A split at `radius` from `vantage`. Fingerprints on the boundary are inside if <= `last`."""

    vantage: np.int64
    radius: np.int8
    last: np.int64

    @classmethod
    def halving(cls, points: np.ndarray) -> _VantageSplit:
        points = points[:: max(1, len(points) // (2 * _SAMPLE_PER_SHARD))]
        vantage = points[len(points) // 2]
        distances = _hamming_distances(points, vantage)
        median_idx = np.lexsort((points, distances))[(len(points) - 1) // 2]
        return cls(vantage, distances[median_idx], points[median_idx])

    def sides(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for points inside the split and points within `reach` of its boundary."""
        margin = _hamming_distances(points, self.vantage) - self.radius
        return margin < (points <= self.last), np.abs(margin) <= reach


def _inner_child(branch: np.ndarray) -> np.ndarray:
    return branch + branch % (1 << _BRANCH_BITS)


def _fit_partition_tree(sample: pa.Table) -> pa.Table:
    """Bisect a tree's sample until each leaf represents one shard, so larger trees grow deeper."""
    splits = []
    stack = [(sample["branch"][0].as_py(), np.sort(sample["node"].to_numpy()))]
    while stack:
        branch, points = stack.pop()
        if len(points) > 1.25 * _SAMPLE_PER_SHARD:
            split = _VantageSplit.halving(points)
            inside, _ = split.sides(points, 0)
            splits.append((branch, *split))
            stack += [
                (_inner_child(branch), points[inside]),
                (_inner_child(branch) + 1, points[~inside]),
            ]
    columns = np.array(splits, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["branch", *_VantageSplit._fields])


def _route_to_shards(
    tops: pa.Table, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its own shard and replicate it to later shards within `reach`.

    `tops` holds the partition tree's splits. Each pair only needs comparing in one shard, so a
    primary fingerprint is only replicated from the inner side of a split to the outer side.
    """
    split_ids, *split_fields = (column.to_numpy() for column in tops.columns)
    for batch in batches:
        nodes = batch["node"].to_numpy()
        branches = batch["branch"].to_numpy()
        is_replica = np.zeros(len(nodes), bool)
        while len(nodes):
            split_indices = split_ids.searchsorted(branches)
            has_split = split_indices < split_ids.searchsorted(branches, "right")
            level = pa.record_batch(
                {"shard": branches, "is_visitor": is_replica, "node": nodes}
            )
            yield level.filter(~has_split)

            nodes = nodes[has_split]
            is_replica = is_replica[has_split]
            inner = _inner_child(branches[has_split])
            splits = _VantageSplit(
                *(field[split_indices[has_split]] for field in split_fields)
            )
            inside, near_boundary = splits.sides(nodes, reach)
            to_inner = inside | (near_boundary & is_replica)
            to_outer = ~inside | near_boundary
            nodes = np.concatenate([nodes[to_inner], nodes[to_outer]])
            branches = np.concatenate([inner[to_inner], inner[to_outer] + 1])
            is_replica = np.concatenate(
                [is_replica[to_inner], (is_replica | inside)[to_outer]]
            )


def _search_shards(
    reach: int, every_pair: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each shard's primary fingerprints, which come first, then probe with replicas."""
    for _, shard in groupby(_runs(batches), itemgetter(0)):
        primaries = np.empty(0, np.int64)
        for is_replica, runs in groupby(shard, itemgetter(1)):
            node_arrays = map(itemgetter(2), runs)
            if not is_replica:
                primaries = np.concatenate(list(node_arrays))
            for queries in (
                _concat_in_batches(node_arrays) if is_replica else [primaries]
            ):
                for pairs in _concat_in_batches(
                    _find_near_pairs(queries, primaries, reach)
                ):
                    node, other = pairs.T if every_pair else spanning_edges(*pairs.T)
                    yield pa.record_batch({"node": node, "other": other})


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Split sorted batches into runs of fingerprints with the same shard and replica flag."""
    for batch in batches:
        shards, is_replica, nodes = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        boundaries = (
            np.flatnonzero(
                (shards[1:] != shards[:-1]) | (is_replica[1:] != is_replica[:-1])
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(nodes)]):
            yield shards[start], is_replica[start], nodes[start:end]


def _concat_in_batches(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= _BUFFER:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _find_near_pairs(
    queries: np.ndarray, points: np.ndarray, reach: int
) -> Iterator[np.ndarray]:
    """Yield all (query, point) pairs within `reach`, once each if both inputs are the same array."""
    stack = [(queries, points)]
    while stack:
        queries, points = stack.pop()
        is_self_join = queries is points
        if len(queries) * len(points) <= _LEAF_PAIRS or len(points) < 2:
            hits = np.flatnonzero(_hamming_distances(queries[:, None], points) <= reach)
            if len(hits):
                pairs = np.column_stack(
                    [queries[hits // len(points)], points[hits % len(points)]]
                )
                yield pairs[pairs[:, 0] > pairs[:, 1]] if is_self_join else pairs
            continue
        split = _VantageSplit.halving(points)
        inside, near_boundary = split.sides(points, reach)
        inner, outer = points[inside], points[~inside]
        inner_boundary = points[inside & near_boundary]
        outer_boundary = points[~inside & near_boundary]
        if is_self_join:
            stack += [(inner, inner), (outer, outer), (inner_boundary, outer_boundary)]
        else:
            inside, near_boundary = split.sides(queries, reach)
            stack += [
                (queries[inside], inner),
                (queries[~inside], outer),
                (queries[inside & near_boundary], outer_boundary),
                (queries[~inside & near_boundary], inner_boundary),
            ]
