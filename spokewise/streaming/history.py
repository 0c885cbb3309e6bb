"""Look up the stored changes that a micro-batch must be compared against."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date


@dataclass(frozen=True)
class BatchDayRange:
    """The min and max `change_day` of a micro-batch as epoch days; None if the batch is empty.

    Stored changes are roughly ordered by time, so filtering on this range lets the Parquet scan
    skip the rest of the history. A late-arriving change widens the range and is not lost.
    """

    first: int | None
    last: int | None

    @classmethod
    def of(cls, batch_df: DataFrame) -> BatchDayRange:
        epoch_day = unix_date("change_day")
        return cls(*batch_df.agg(F.min(epoch_day), F.max(epoch_day)).first())

    def cut(self, history: DataFrame, margin_days: int = 0) -> DataFrame:
        """Filter `history` to this date range, extended by `margin_days` on both sides."""
        start_date = date_from_unix_date(lit(self.first) - margin_days)
        end_date = date_from_unix_date(lit(self.last) + margin_days)
        return history.where(col("change_day").between(start_date, end_date))

    def unseen(
        self, changes: DataFrame, history: DataFrame, *feed_keys: str
    ) -> DataFrame:
        """Deduplicate `changes` and drop those already in `history`.

        Duplicates have the same `change_day`, so only this date range is checked. Change IDs are
        unique only within a feed, so rows from multiple feeds also need `feed_keys` as join keys.
        """
        new_changes = changes.distinct().join(
            self.cut(history), ["change_id", *feed_keys], "left_anti"
        )
        return new_changes.select(*changes.columns)
