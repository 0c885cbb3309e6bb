"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    floor,
    trunc,
    weekofyear,
    when,
    year,
)


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_day(date_col: Column | str) -> Column:
    return _column(date_col).cast("date")


def trunc_to_week(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(date_col, "week")


def trunc_to_month(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col, "month")


def start_month() -> Column:
    return trunc_to_month("start_date").alias("start_month")


def create_month() -> Column:
    return trunc_to_month("create_date").alias("create_month")


def reporting_period(date_col: str, as_of: date) -> list[Column]:
    """Return `period_start` and `grain`: weekly within the month of `as_of`, otherwise monthly."""
    month = trunc_to_month(date_col)
    is_current = month == as_of.replace(day=1)
    return [
        when(is_current, trunc_to_week(date_col))
        .otherwise(month)
        .alias("period_start"),
        when(is_current, "week").otherwise("month").alias("grain"),
    ]


def lead_days() -> Column:
    """Return the lead time in days from a lease's booking to its start."""
    return datediff("start_date", to_day("create_date"))


def consent_week(iso_year: bool = False) -> list[Column]:
    """Return the year and ISO week number of `consent_date`.

    The dashboard labels weeks with the calendar year, so 31 December can share week 1 with the
    previous 2 January. With `iso_year`, use the ISO week-numbering year (that of the Thursday).
    """
    day = date_add(trunc_to_week("consent_date"), 3) if iso_year else "consent_date"
    return [
        year(day).alias("consent_year"),
        weekofyear("consent_date").alias("consent_week"),
    ]


def start_of_day(date_col: Column | str) -> Column:
    return _column(date_col).cast("timestamp_ntz")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential calendar month index for month differences and window range frames."""
    return year(date_col) * 12 + F.month(date_col)


def _seconds_between(start: Column | str, end: Column | str) -> Column:
    # `timestamp_diff` converts via the session time zone and is off by an hour in a DST gap.
    return (_column(end) - _column(start)).cast("decimal(20,6)")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start`, rounded down to whole seconds."""
    return floor(_seconds_between(start, end)).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return (_seconds_between(start, end) * 1_000_000).cast("bigint")
