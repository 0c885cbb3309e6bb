"""DataFrame size estimation and hot key detection."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from spokewise.sources.scratch import materialize

# Default minimum row count for a hot key. The session setting overrides it.
HOT_KEY_ROWS = 100_000
HOT_KEY_ROWS_SETTING = "spark.spokewise.hotKeyRows"

# Expected number of sampled rows for a key at that threshold.
_SAMPLE_HITS = 50


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which uses input file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `frame` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize `df` to get a reliable size estimate, unless it is small enough to broadcast.

    Useful when a filter or aggregation produces far less data than Spark estimates.
    """
    return df if fits_broadcast(df) else materialize(df)


def _hot_key_threshold(spark: SparkSession, total_rows: float = 0) -> float:
    """Return the larger of the configured minimum and half the rows per shuffle partition."""
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    return max(min_rows, total_rows / _max_hot_keys(spark))


def _max_hot_keys(spark: SparkSession) -> int:
    return 2 * spark._jconf.numShufflePartitions()


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes and the number of salts each one needs.

    The threshold guarantees at most two hot keys per shuffle partition on average.
    """

    key_hash: Column
    pieces_by_hash: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    @property
    def is_hot(self) -> Column:
        return self.key_hash.isin(list(self.pieces_by_hash))

    @property
    def pieces(self) -> Column:
        """The salt count for a row's key, or 1 if the key is not hot."""
        hashes = defaultdict(list)
        for key_hash, num_salts in self.pieces_by_hash.items():
            hashes[num_salts].append(key_hash)
        cases = [
            when(self.key_hash.isin(hashes[num_salts]), num_salts)
            for num_salts in hashes
        ]
        return coalesce(*cases, lit(1))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the values of `keys` that have too many rows in `df` for one task.

    Unless `df` is small, this runs a Spark job over a small sample of its key columns. Every file
    is sampled because rows are often clustered by key. The outcome only affects partitioning,
    never query results.
    """
    key_hash = _key_hash(keys)
    if fits_broadcast(df):
        return HotKeys(key_hash, {})
    fraction = min(1.0, _SAMPLE_HITS / _hot_key_threshold(df.sparkSession))
    sample = df.select(key_hash.alias("key_hash")).sample(fraction, seed=0)
    return HotKeys(key_hash, _salt_counts_by_hash(sample, F.count("*") / fraction))


def find_hot_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the join keys that have too many input and output rows for one task.

    Even small inputs can cause a large join fan-out, so both sides are always counted in full.
    """
    key_hash = _key_hash(keys)
    left_keys, right_keys = (
        df.select(key_hash.alias("key_hash"), lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (right, False))
    )
    num_pairs = count_if("is_left").cast("double") * count_if(~col("is_left"))
    loads = (
        left_keys.union(right_keys)
        .groupBy("key_hash")
        .agg((num_pairs + F.count("*")).alias("load"))
    )
    return HotKeys(key_hash, _salt_counts_by_hash(loads, F.sum("load")))


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(struct(*keys))


def _salt_counts_by_hash(hashes: DataFrame, count_expr: Column) -> dict[int, int]:
    """Return the salt count for each hot `key_hash`, using `count_expr` as its row count."""
    spark = hashes.sparkSession
    # The rollup's grand total sorts first, followed by every candidate hot key.
    counts = dict(
        hashes.rollup("key_hash")
        .agg(count_expr.alias("rows"))
        .where(col("rows") >= _hot_key_threshold(spark))
        .orderBy(desc("rows"))
        .take(_max_hot_keys(spark) + 1)
    )
    threshold = _hot_key_threshold(spark, counts.pop(None, 0))
    # Salt buckets can hash to the same task, so each is capped at half the threshold. Rounding to
    # powers of two limits the distinct salt counts, which keeps the per-row expression short.
    return {
        key: 2 ** math.ceil(math.log2(2 * count / threshold))
        for key, count in counts.items()
        if count >= threshold
    }
