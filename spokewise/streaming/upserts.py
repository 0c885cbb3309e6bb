"""Tables maintained by upserting from a CDC stream, where later changes supersede earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.dates import consent_week
from spokewise.functions.measures import row_count, sum_or_zero
from spokewise.functions.predicates import is_existing, is_on_new_version
from spokewise.operators.changes import get_upserted_rows
from spokewise.operators.counts import add_counts, negate_counts
from spokewise.operators.mirror import MirrorTable
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.session import run_concurrently
from spokewise.sources.store import Transaction
from spokewise.sources.tables import Source, Tables
from spokewise.streaming.runner import CATCH_UP, TriggerConfig, run_stream

LEASES = MirrorTable("leasing")
CONVERSIONS = "conversions_by_week"

_CONVERTED = MirrorTable("converted_contracts")


def stream_lease_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Upsert into a stored lease table, handling late, duplicate and out-of-order changes.

    Other jobs read it with `LEASES.read(TableStore(spark, output_dir).snapshot())`.
    """
    tables = Tables(spark, source)
    changes = tables.stream("leasing_feed", pace.files_per_batch).drop("received_at")

    def initialize(txn: Transaction) -> None:
        LEASES.load(txn, tables["leasing"])

    return LEASES.read(
        run_stream(changes, output_dir, pace, LEASES.name, initialize, LEASES.merge)
    )


def stream_conversions_by_week(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain weekly conversion counts for existing contracts, retracting reverted conversions.

    For each contract changed in a micro-batch, its previous contribution is subtracted and its
    current contribution is added. A week with no remaining contracts is dropped.
    """
    tables = Tables(spark, source)
    keys = ["consent_year", "consent_week"]
    is_converted = is_existing(rules) & is_on_new_version(rules)
    columns = ["id", "sign_date", "consent_date", "service_version", "employee_count"]
    changes = tables.stream("contract_feed", pace.files_per_batch).select(
        *columns, "op", "changed_at", "change_id"
    )

    def count_conversions(contracts: DataFrame) -> DataFrame:
        return (
            contracts.where(is_converted)
            .groupBy(*consent_week())
            .agg(
                row_count().alias("contracts"),
                sum_or_zero("employee_count").alias("employees"),
            )
        )

    def initialize(txn: Transaction) -> None:
        converted = tables["contract"].where(is_converted).select(*columns)
        run_concurrently(
            spark,
            lambda: _CONVERTED.load(txn, converted),
            lambda: txn.replace(CONVERSIONS, count_conversions(converted)),
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        previous_snapshot = txn.store.snapshot()
        applied_changes = _CONVERTED.merge(txn, batch_df)
        retractions = negate_counts(
            count_conversions(_CONVERTED.read_ids(previous_snapshot, applied_changes)),
            keys,
        )
        additions = count_conversions(get_upserted_rows(applied_changes, columns))
        txn.replace(
            CONVERSIONS, add_counts(keys, txn[CONVERSIONS], retractions, additions)
        )

    job_signature = f"{CONVERSIONS} {rules.to_json()}"
    return run_stream(
        changes, output_dir, pace, job_signature, initialize, process_batch
    )[CONVERSIONS]
