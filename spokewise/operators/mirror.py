"""A stored replica of a source table, updated from a change data capture (CDC) feed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spokewise.operators.changes import (
    apply_changes,
    change_order,
    get_upserted_rows,
    get_latest_changes,
    with_change_day,
)
from spokewise.operators.joins import bloom_semi_join, bloom_prefilter
from spokewise.operators.skew import fits_broadcast
from spokewise.session import run_concurrently
from spokewise.sources.schemas import FEED_HEADER_SCHEMA
from spokewise.sources.store import Snapshot, Transaction

# Compact once the change log reaches this fraction of the base table's size.
FOLD_AT_SHARE = 0.5

_CHANGE_METADATA_COLUMNS = ("id", "changed_at", "change_id", "change_day")


@dataclass(frozen=True)
class MirrorTable:
    """A merge-on-read replica consisting of the base table `name` and a change log.

    Rewriting a very large table for each small batch is too expensive. Instead, `merge` appends to
    the change log `<name>_recent`, `read` applies that log to the base table, and the two are
    compacted occasionally. `<name>_stamps` tracks the latest compacted change for each id,
    including deletes, so that a stale change can never overwrite a row or restore a deleted one.
    """

    name: str

    @property
    def _recent(self) -> str:
        return f"{self.name}_recent"

    @property
    def _stamps(self) -> str:
        return f"{self.name}_stamps"

    def exists(self, snapshot: Snapshot) -> bool:
        return self._recent in snapshot

    def load(self, txn: Transaction, df: DataFrame) -> None:
        """Run a full load from `df`. Later merges keep only the columns present in `df`."""
        header_fields = [
            FEED_HEADER_SCHEMA[name] for name in ("op", "changed_at", "change_id")
        ]
        change_schema = StructType(df.schema.fields + header_fields).add(
            "change_day", "date"
        )
        self._rewrite(txn, df)
        txn.clear(self._recent, change_schema)
        txn.clear(
            self._stamps,
            StructType([change_schema[name] for name in _CHANGE_METADATA_COLUMNS]),
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows."""
        return self._laid_over(snapshot, lambda df: df)

    def read_ids(self, snapshot: Snapshot, ids_df: DataFrame) -> DataFrame:
        """Return the current rows whose `id` is in `ids_df`, filtering before the shuffle."""
        return self._laid_over(snapshot, lambda df: bloom_semi_join(df, ids_df, "id"))

    def versions(self, snapshot: Snapshot) -> DataFrame:
        """Return all stored row versions, including outdated ones, without a shuffle."""
        base_df = snapshot[self.name]
        return base_df.unionByName(
            get_upserted_rows(snapshot[self._recent], base_df.columns)
        )

    def _laid_over(
        self, snapshot: Snapshot, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        base_df = filter_fn(snapshot[self.name])
        if not snapshot.folders(self._recent):
            return base_df
        return apply_changes(
            base_df, get_latest_changes(filter_fn(snapshot[self._recent]))
        )

    def merge(self, txn: Transaction, feed: DataFrame) -> DataFrame:
        """Merge the feed and return the applied changes, at most one per id."""
        changes = with_change_day(feed).select(*txn.schema(self._recent).names)
        latest = get_latest_changes(changes)
        # Only changes dated on or after the feed's earliest day can supersede an incoming change.
        may_supersede = col("change_day") >= changes.agg(F.min("change_day")).scalar()
        candidates = self._known_stamps(txn).where(may_supersede)
        if not fits_broadcast(candidates):
            candidates = bloom_prefilter(candidates, changes, "id")
        existing = candidates.select("id", change_order()).toDF("_id", "_order")
        is_stale = (col("id") == col("_id")) & (change_order() <= col("_order"))
        applied_changes = txn.append(
            self._recent, latest.join(existing, is_stale, "left_anti")
        )
        if txn.size(self._recent) >= FOLD_AT_SHARE * txn.notes[f"{self.name}_bytes"]:
            self.fold(txn)
        return applied_changes

    def fold(self, txn: Transaction) -> None:
        """Compact the change log into the base table so that it can be read as plain Parquet."""
        if txn.folders(self._recent):
            current_df = self.read(txn)
            change_metadata = get_latest_changes(self._known_stamps(txn))
            run_concurrently(
                current_df.sparkSession,
                lambda: self._rewrite(txn, current_df),
                lambda: txn.replace(self._stamps, change_metadata),
            )
            txn.clear(self._recent, txn.schema(self._recent))

    def _rewrite(self, txn: Transaction, df: DataFrame) -> None:
        txn.replace(self.name, df)
        txn.notes[f"{self.name}_bytes"] = txn.size(self.name)

    def _known_stamps(self, snapshot: Snapshot) -> DataFrame:
        return snapshot[self._stamps].unionByName(
            snapshot[self._recent].select(*_CHANGE_METADATA_COLUMNS)
        )
