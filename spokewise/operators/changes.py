"""Operators for change data capture (CDC) feeds with late, duplicate or out-of-order records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from spokewise.functions.dates import to_day, start_of_day
from spokewise.functions.predicates import holds, is_delete


def change_order() -> Column:
    """Return the sort key for an id's changes: source timestamp, then change id."""
    return struct("changed_at", "change_id")


def with_change_day(changes: DataFrame) -> DataFrame:
    """Add the date of `changed_at` as `change_day`.

    Parquet predicate pushdown works on dates, but not on timestamps without a time zone.
    """
    return changes.withColumn("change_day", to_day("changed_at"))


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Column,
) -> DataFrame:
    """Keep one row per key, selected by `agg_func` (`F.max_by` or `F.min_by`).

    Partial aggregation reduces hot keys within each task before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_latest_changes(feed: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change for each id, or for each combination of id and `extra_keys`."""
    return deduplicate_by_key(feed, ["id", *extra_keys], max_by, change_order())


def get_unchanged_rows(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    return target.join(latest_changes.select("id"), "id", "left_anti")


def get_upserted_rows(latest_changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the inserted and updated rows, given one change per id."""
    return latest_changes.where(~is_delete()).select(*columns)


def apply_changes(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to `target`, given one change per id."""
    return get_unchanged_rows(target, latest_changes).unionByName(
        get_upserted_rows(latest_changes, target.columns)
    )


def get_modified_ids(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the changed ids, skipping no-op upserts to `target`. Expects one change per id."""
    row = struct(*target.columns)
    existing = target.select(col("id").alias("_id"), row.alias("_row"))
    is_unchanged = (col("id") == col("_id")) & (when(~is_delete(), row) == col("_row"))
    return latest_changes.join(existing, is_unchanged, "left_anti").select("id")


def first_snapshot_index(day: Column, first_snapshot_date: date) -> Column:
    """Return the zero-based index of the first weekly snapshot (taken at 00:00) after `day`."""
    return greatest(
        floor(datediff(day, lit(first_snapshot_date)) / 7) + 1, lit(0)
    ).cast("int")


def build_weekly_states(
    initial_rows: DataFrame,
    feed: DataFrame,
    first_snapshot_date: date,
    num_snapshots: int,
) -> DataFrame:
    """Return the row versions visible in weekly snapshots, valid from index `since` to `until` - 1.

    Only the latest change before each snapshot is kept, so an id's window partition is bounded by
    the number of snapshots regardless of how often it changes.
    """
    last_snapshot_date = first_snapshot_date + timedelta(weeks=num_snapshots - 1)
    snapshot_index = first_snapshot_index(to_day("changed_at"), first_snapshot_date)
    changes = feed.where(
        col("changed_at") < start_of_day(lit(last_snapshot_date))
    ).select(
        *initial_rows.columns,
        "op",
        "changed_at",
        "change_id",
        snapshot_index.alias("since"),
    )
    version_window = Window.partitionBy("id").orderBy(asc_nulls_first("changed_at"))
    return (
        initial_rows.withColumn("since", lit(0))
        .unionByName(get_latest_changes(changes, "since"), allowMissingColumns=True)
        .withColumn("until", lead("since", default=num_snapshots).over(version_window))
        .where((col("since") < col("until")) & ~holds(is_delete()))
        .select(*initial_rows.columns, "since", "until")
    )


def explode_snapshots() -> Column:
    """Emit one row per snapshot from `since` to `until` - 1. Aggregate by that range first."""
    return explode(sequence("since", col("until") - 1))
