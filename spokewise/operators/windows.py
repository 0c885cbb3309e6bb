"""Window functions that handle skewed partition keys.

A standard window sorts all rows of a key in one task, which is fine unless the key is hot. Rows of
hot keys are instead range partitioned into evenly sized slices in window order. Each slice is
processed independently, and only boundary rows are combined to propagate values between slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from spokewise.operators.skew import find_hot_keys

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(carried: Column, own: Column) -> Column:
    return coalesce(carried + own, carried, own)


# Functions that combine an aggregate over preceding slices with the one in the current slice.
_COMBINERS = {F.sum: _null_safe_add, F.min: least, F.max: greatest}


@dataclass(frozen=True)
class RunningAggregate:
    """A running `F.sum`, `F.min` or `F.max` of `value` through the current row, output as `name`.

    If set, `overall` names a second column holding the same aggregate over all rows of the key.
    """

    name: str
    aggregate: Callable[[Column | str], Column]
    value: Column | str
    overall: str | None = None


@dataclass(frozen=True)
class SkewAwareWindow:
    """Chainable window operations, partitioned by `keys` and sorted by `order`.

    Create one with `build_window`, and call `rows()` to get the resulting DataFrame.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    def with_previous(self, value: Column | str, name: str) -> SkewAwareWindow:
        """Add the previous row's `value` (lag), which is null on a key's first row."""
        return self._with_neighbour(lag(value), name, "_first")

    def with_next(self, value: Column | str, name: str) -> SkewAwareWindow:
        """Add the next row's `value` (lead), which is null on a key's last row."""
        return self._with_neighbour(lead(value), name, "_last")

    def with_running(self, *aggs: RunningAggregate) -> SkewAwareWindow:
        """Add running aggregates."""
        window = self._window()
        window_cols = {
            name: agg.aggregate(agg.value).over(window.rowsBetween(*frame))
            for agg in aggs
            for name, frame in (
                (agg.name, _RUNNING_FRAME),
                (agg.overall, _UNBOUNDED_FRAME),
            )
            if name
        }
        return self._step(
            self.ordinary.withColumns(window_cols), lambda: self._run_in_slices(aggs)
        )

    def where(self, condition: Column) -> SkewAwareWindow:
        return self._step(
            self.ordinary.where(condition), lambda: self.sliced.where(condition)
        )

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def _step(
        self, ordinary: DataFrame, sliced_fn: Callable[[], DataFrame]
    ) -> SkewAwareWindow:
        return replace(
            self, ordinary=ordinary, sliced=None if self.sliced is None else sliced_fn()
        )

    def _with_neighbour(
        self, shift: Column, name: str, boundary_col: str
    ) -> SkewAwareWindow:
        def shift_slices() -> DataFrame:
            boundary_window = self._across(col("_first") | col("_last"))
            shifted = when(col(boundary_col), shift.over(boundary_window)).otherwise(
                col(name)
            )
            sliced_df = self._with_edges({name: shift.over(self._window("_slice"))})
            return sliced_df.withColumn(name, shifted).drop("_first", "_last")

        return self._step(
            self.ordinary.withColumn(name, shift.over(self._window())), shift_slices
        )

    def _run_in_slices(self, aggs: Sequence[RunningAggregate]) -> DataFrame:
        """Compute running aggregates per slice, then combine them across slices.

        Each slice's last row supplies its total and receives the aggregate of preceding slices.
        """
        is_last = col("_last")
        slice_window = self._window("_slice")
        boundary_window = self._across(is_last)
        whole_slice = slice_window.rowsBetween(*_UNBOUNDED_FRAME)

        local_cols = {}
        boundary_cols = {}
        combined_cols = {}
        for agg in aggs:
            partial = col(agg.name)
            carry_col = f"_to_{agg.name}"
            total_col = f"_all_{agg.name}"
            cross_slice_agg = agg.aggregate(when(is_last, partial))
            local_cols[agg.name] = agg.aggregate(agg.value).over(
                slice_window.rowsBetween(*_RUNNING_FRAME)
            )
            boundary_cols[carry_col] = cross_slice_agg.over(
                boundary_window.rowsBetween(*_PRECEDING_FRAME)
            )
            combined_cols[agg.name] = _COMBINERS[agg.aggregate](
                F.max(carry_col).over(whole_slice), partial
            )
            if agg.overall:
                boundary_cols[total_col] = cross_slice_agg.over(
                    boundary_window.rowsBetween(*_UNBOUNDED_FRAME)
                )
                combined_cols[agg.overall] = F.max(total_col).over(whole_slice)
        result = (
            self._with_edges(local_cols)
            .withColumns(boundary_cols)
            .withColumns(combined_cols)
        )
        return result.drop("_first", "_last", *boundary_cols)

    def _with_edges(self, columns: dict[str, Column]) -> DataFrame:
        slice_window = self._window("_slice")
        boundary_flags = {
            "_first": row_number().over(slice_window) == 1,
            "_last": lead(lit(False), default=True).over(slice_window),
        }
        return self.sliced.withColumns({**boundary_flags, **columns})

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _across(self, is_boundary: Column) -> WindowSpec:
        """Return a window that groups a key's boundary rows and partitions the rest by slice."""
        return self._window(when(is_boundary, -1).otherwise(col("_slice")))


def slice_count(df: DataFrame) -> int:
    """Return the slice count for hot keys: several per partition, to even out hash placement."""
    return 4 * df.sparkSession._jconf.numShufflePartitions()


def build_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    like: DataFrame | None = None,
) -> SkewAwareWindow:
    """Build a skew-aware window partitioned by `keys`. `order_by` must have no ties within a key.

    If `df` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as
    `like` for hot key detection.
    """
    if not (hot_keys := find_hot_keys(like or df, keys)):
        return SkewAwareWindow(keys, order_by, df)
    is_hot = hot_keys.is_hot
    # Spark computes the range boundaries once, so a retried task sees the same slice.
    partitioned = df.where(is_hot).repartitionByRange(slice_count(df), *keys, *order_by)
    sliced = partitioned.withColumn("_slice", spark_partition_id())
    return SkewAwareWindow(keys, order_by, df.where(~is_hot), sliced)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None, **aggs: Column
) -> DataFrame:
    """Add the named group aggregates to each row. `keys` must not be null.

    Non-skewed groups share one shuffle. The number of hot groups is at most twice the number of
    shuffle partitions, so their aggregates are broadcast to avoid shuffling their rows. See
    `build_window` for `like`.
    """
    hot_keys = find_hot_keys(like or df, keys)
    window = Window.partitionBy(*keys)
    window_cols = {name: agg.over(window) for name, agg in aggs.items()}
    if not hot_keys:
        return df.withColumns(window_cols)
    is_hot = hot_keys.is_hot
    hot_df = df.where(is_hot)
    hot_aggregates = hot_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    non_hot_df = df.where(~is_hot).withColumns(window_cols)
    return non_hot_df.unionByName(hot_df.join(broadcast(hot_aggregates), list(keys)))
