"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from spokewise.operators.skew import fits_broadcast
from spokewise.sources.scratch import materialize

# Below this many rows per shard, the overhead of another shard outweighs the added parallelism.
_MIN_SHARD_ROWS = 1000


def row_key() -> Column:
    """Return a non-null key that distinguishes documents even if `doc_id` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def wrap_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest all columns of `df` in a `row` struct to avoid name collisions, and add `columns`."""
    return df.select(struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and add `results`, replacing any columns with the same name."""
    columns = {
        n.lower(): col("row")[n].alias(n) for n in df.schema["row"].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in results.items()}
    return df.select(*columns.values())


def join_row_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap `docs` and join them to `results`, which has at most one narrow row per `row_key`.

    If the measured size of `results` is small enough to broadcast, the documents are not shuffled.
    Otherwise a shuffle hash join shuffles them once and avoids a sort.
    """
    results = materialize(results)
    if not fits_broadcast(results):
        results = results.hint("shuffle_hash")
    return wrap_rows(docs, row_key()).join(results, "row_key", how)


def wide_hash(*values: Column | str) -> Column:
    """Return a 128-bit hash, since a 64-bit hash would collide across trillions of values."""
    return struct(
        xxhash64(*values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def shard_count(spark: SparkSession, num_rows: int, shard_size: int) -> int:
    """Return the shard count needed to stay within `shard_size` rows each and use all cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_SHARD_ROWS
    )
    return max(1, parallelism, math.ceil(num_rows / shard_size))
