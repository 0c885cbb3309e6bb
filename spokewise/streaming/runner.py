"""Apply each micro-batch of a stream to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spokewise.sources.scratch import scratch_scope
from spokewise.sources.store import Snapshot, TableStore, Transaction

_LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of source files per micro-batch.
        every: Processing-time interval, such as "5 minutes", for a long-running job. If unset, the
            job processes all available data and returns, and the next run resumes from there.
    """

    files_per_batch: int = 10_000
    every: str | None = None


CATCH_UP = TriggerConfig()


def make_empty_table_initializer(
    schemas: Mapping[str, StructType | str],
) -> Callable[[Transaction], None]:
    """Return a job initializer that creates an empty table for each schema."""

    def initialize(txn: Transaction) -> None:
        for name, schema in schemas.items():
            txn.clear(
                name, StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    return initialize


def run_stream(
    stream: DataFrame,
    output_dir: str | None,
    trigger_config: TriggerConfig,
    job_signature: str,
    initialize: Callable[[Transaction], None],
    process_batch: Callable[[Transaction, DataFrame], None],
) -> Snapshot:
    """Run `initialize` once per output directory, then `process_batch` for each micro-batch.

    On restart, Spark replays the in-flight batch. The batch ID is committed with the tables, so a
    batch that was already applied is skipped. `job_signature` identifies the job and the settings
    its tables depend on; an output directory cannot be resumed with a different signature. A
    batch's intermediate tables are removed when it ends.
    """
    store = TableStore(stream.sparkSession, output_dir)
    checkpoint_dir = store.path("_stream")
    with store.transaction() as txn:
        txn.require_note("stream", job_signature)
        if _LAST_BATCH not in txn.notes:
            initialize(txn)
            txn.notes[_LAST_BATCH] = -1
        elif txn.notes[_LAST_BATCH] >= 0 and not store.files.exists(checkpoint_dir):
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone, so the stream cannot tell what is new"
            )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.transaction() as txn:
            if batch_id > txn.notes[_LAST_BATCH]:
                process_batch(txn, batch_df)
                txn.notes[_LAST_BATCH] = batch_id

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch_once).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.snapshot()
