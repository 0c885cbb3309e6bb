"""A merge-on-read table for incremental upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from spokewise.operators.changes import deduplicate_by_key
from spokewise.operators.joins import bloom_semi_join
from spokewise.sources.store import Snapshot, Transaction


@dataclass(frozen=True)
class MergeOnReadTable:
    """A stored table that is deduplicated by `keys` on read, keeping the latest `revision`.

    Upserts are appended. Compaction drops superseded rows once the table has doubled in size, so
    amortized write amplification is constant regardless of batch size.
    """

    name: str
    keys: Sequence[str]

    def read(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those whose first key is in `keys_df`."""
        df = snapshot[self.name]
        if keys_df is not None:
            df = bloom_semi_join(df, keys_df, self.keys[0])
        if len(snapshot.folders(self.name)) > 1:
            df = deduplicate_by_key(df, self.keys, max_by, col("revision"))
        return df.drop("revision")

    def revise(self, txn: Transaction, df: DataFrame) -> None:
        """Upsert `df`, which must have unique keys. Call at most once per commit."""
        revision = {"revision": lit(txn.number)}
        compacted_size_key = f"{self.name}_bytes"
        txn.append(self.name, df.withColumns(revision))
        size = txn.size(self.name)
        if (
            len(txn.folders(self.name)) > 1
            and size >= 2 * txn.notes[compacted_size_key]
        ):
            txn.replace(self.name, self.read(txn).withColumns(revision))
        if len(txn.folders(self.name)) == 1:
            txn.notes[compacted_size_key] = txn.size(self.name)
