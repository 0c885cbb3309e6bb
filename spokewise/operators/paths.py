"""Traversal of linked rows to any depth, with cycle detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from spokewise.operators.joins import join_skewed
from spokewise.operators.skew import fits_broadcast, materialize_unless_small
from spokewise.sources.scratch import materialize

# Broadcast joins need no shuffle, so each iteration can afford several pointer jumps.
_BROADCAST_JUMPS = 4

_PATH_COLUMNS = ("last_id", "next_id", "hops")


def follow_links(links: DataFrame) -> DataFrame:
    """Follow `next_id` from each `id` in `links` until it is null or matches no `id`.

    In the result, `next_id` is that terminal value, `last_id` is the id of the last link, and
    `hops` is the number of links traversed. If the path enters a cycle, all three are null and
    `in_loop` is true. Other columns are preserved.

    Uses pointer jumping: each unfinished path is extended by the known path of the row it points
    to, so every iteration at least doubles `max_hops`, and finished paths are not rewritten. If no
    path has length n, no finite path is longer, so any unfinished path must enter a cycle.
    """
    hops, max_hops = col("hops"), 1
    first_hop = {"last_id": col("id"), "hops": lit(1).cast("bigint")}
    unfinished = materialize_unless_small(links).withColumns(first_hop)
    finished = unfinished.limit(0)
    while True:
        known_paths = finished.unionByName(unfinished).select(
            col("id").alias("next_id"), struct(*_PATH_COLUMNS).alias("onward")
        )
        num_jumps = _BROADCAST_JUMPS if fits_broadcast(known_paths) else 1
        if num_jumps == 1 and fits_broadcast(unfinished):
            # Avoid shuffling all known paths when only a few are unfinished.
            known_paths = known_paths.join(
                unfinished.select("next_id"), "next_id", "left_semi"
            )
        for _ in range(num_jumps):
            unfinished = _pointer_jump(unfinished, known_paths)
        max_hops *= num_jumps + 1

        paths = materialize(unfinished)
        finished = finished.unionByName(paths.where(hops < max_hops))
        unfinished = paths.where(hops == max_hops)
        if paths.where(hops == max_hops - 1).isEmpty():
            paths = finished.unionByName(
                unfinished.drop(*_PATH_COLUMNS), allowMissingColumns=True
            )
            return paths.withColumn("in_loop", hops.isNull())


def _pointer_jump(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    next_path = {name: col(f"onward.{name}") for name in _PATH_COLUMNS}
    next_path["hops"] += col("hops")
    has_ended = isnull("onward")
    extended = {
        name: when(has_ended, col(name)).otherwise(next_path[name])
        for name in _PATH_COLUMNS
    }
    return (
        join_skewed(paths, known_paths, ["next_id"], "id", "left")
        .withColumns(extended)
        .drop("onward")
    )
