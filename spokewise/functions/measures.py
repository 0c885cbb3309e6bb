"""Aggregates and ratios that distinguish missing data (null) from zero."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)


def row_count() -> Column:
    return count("*")


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`, returning 0 instead of null."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value), lit(0))


def count_or_null(scope: Column, weight: str | None = None) -> Column:
    """Count rows matching `scope`, optionally weighted by `weight`; null if none match."""
    return F.sum(when(scope, 1 if weight is None else col(weight)))


def conditional_counts(
    conditions: Mapping[str, Column],
    scope: Column | None = None,
    suffix: str = "",
    weight: str | None = None,
) -> list[Column]:
    """Return one named count per condition, optionally weighted by the `weight` column.

    With `scope`, only matching rows are counted, and groups with no such rows get nulls. This is
    equivalent to aggregating the filtered rows separately and outer-joining, without a second scan.
    """

    def count_where(condition: Column) -> Column:
        if scope is None:
            return (
                count_if(condition)
                if weight is None
                else sum_or_zero(weight, where=condition)
            )
        increment = when(condition, 1 if weight is None else col(weight)).otherwise(0)
        return F.sum(when(scope, increment))

    return [
        count_where(condition).alias(name + suffix)
        for name, condition in conditions.items()
    ]


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null unless `denominator` is positive."""
    denominator = col(denominator) if isinstance(denominator, str) else denominator
    return when(denominator > 0, try_divide(numerator, denominator))


def share_within_group(measure: str, *keys: str) -> Column:
    """Return each row's share of the `measure` total per `keys`, for small aggregated groups."""
    return safe_ratio(measure, F.sum(measure).over(Window.partitionBy(*keys)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return call_function("div", dividend, divisor)


def ceil_percent_of(total: Column, percent: Column | int) -> Column:
    """Return `percent` percent of `total`, rounded up, without floating-point error."""
    return ceil(total.cast("decimal(20,0)") * percent / 100).cast("bigint")
