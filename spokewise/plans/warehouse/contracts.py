"""Upsert the change feed into the contract table and build its SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from spokewise.functions.predicates import is_distinct_from, is_delete
from spokewise.operators.changes import get_latest_changes
from spokewise.operators.mirror import MirrorTable
from spokewise.operators.windows import RunningAggregate, build_window
from spokewise.sources.arrivals import read_unmerged_rows
from spokewise.sources.store import TableStore
from spokewise.sources.tables import Source, Tables

CONTRACTS = MirrorTable("contract")

_TRACKED_COLUMNS = (
    "service_version",
    "consent_option",
    "consent_date",
    "employee_count",
)


def upsert_contracts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the contract feed's inserts, updates and deletes into the stored contract table.

    The first run performs an initial load from the source. Changes that are no newer than those
    already merged are ignored, so feed batches may overlap or arrive out of order. The table is
    compacted only once enough changes have accumulated, so other jobs should read it with
    `CONTRACTS.read(TableStore(spark, output_dir).snapshot())`.
    """
    tables = Tables(spark, source)
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        if not CONTRACTS.exists(txn):
            CONTRACTS.load(txn, tables["contract"])
    with store.transaction() as txn:
        if (feed := read_unmerged_rows(txn, tables, "contract_feed")) is not None:
            CONTRACTS.merge(txn, feed)
    return CONTRACTS.read(txn)


def contract_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 history of each contract's version, consent and employee count.

    Periods are numbered from 1 per contract. `valid_from` is null for a period that predates the
    change feed, and `valid_to` is null for the current period.
    """
    tables = Tables(spark, source)
    feed = tables["contract_feed"]
    terms = struct(*_TRACKED_COLUMNS)

    # Deletes get null terms, which close the current period without opening a new one.
    new_terms = when(~is_delete(), terms).alias("terms")
    has_terms = isnotnull("terms")
    changes = get_latest_changes(
        feed.select("id", "changed_at", "change_id", new_terms), "changed_at"
    )
    initial_states = tables["contract"].select("id", terms.alias("terms"))
    states = changes.unionByName(initial_states, allowMissingColumns=True)
    periods = (
        build_window(states, ["id"], ["changed_at"], like=feed)
        .with_previous("terms", "terms_before")
        .where(is_distinct_from("terms", "terms_before"))
        .with_running(RunningAggregate("period_no", F.sum, has_terms.cast("int")))
        .with_next("changed_at", "valid_to")
        .where(has_terms)
    )
    return periods.rows().select(
        col("id").alias("contract_id"),
        col("period_no").cast("int"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        "terms.*",
    )


def store_contract_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 contract history and overwrite the `contract_history` table."""
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace("contract_history", contract_history(spark, source))
    return txn["contract_history"]
