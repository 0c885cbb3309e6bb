"""Alerts on legacy packages that are booked under the new service version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.packages import has_legacy_package
from spokewise.functions.predicates import is_countable, is_delete
from spokewise.operators.changes import with_change_day
from spokewise.plans.audit.mismatches import find_legacy_package_mismatches
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.store import Transaction
from spokewise.sources.tables import Source, Tables
from spokewise.streaming.history import BatchDayRange
from spokewise.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    run_stream,
    make_empty_table_initializer,
)

ALERTS = "legacy_package_alerts"
_ALERTS_SCHEMA = """change_id bigint, lease_id bigint, contract_id bigint, config_id bigint,
    changed_at timestamp_ntz, employer string, days_since_service_start int, change_day date"""


def stream_legacy_package_alerts(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append one alert for each lease change with a legacy package on a new-version contract.

    Redelivered changes are deduplicated, and a later correction does not retract an alert.
    """
    tables = Tables(spark, source)
    candidate_changes = (
        tables.stream("leasing_feed", pace.files_per_batch)
        .where(~is_delete() & is_countable(rules) & has_legacy_package(rules))
        .drop("op", "received_at", "name", "start_date", "changed", "previous_id")
        .withColumnRenamed("id", "lease_id")
        .transform(with_change_day)
    )

    def append_alerts(txn: Transaction, batch: DataFrame) -> None:
        new_changes = BatchDayRange.of(batch).unseen(batch, txn[ALERTS])
        mismatches = find_legacy_package_mismatches(
            new_changes, tables, rules, row_id="change_id"
        )
        txn.append(ALERTS, mismatches.select(*txn.schema(ALERTS).names))

    settings = f"{ALERTS} {rules.to_json()}"
    initializer = make_empty_table_initializer({ALERTS: _ALERTS_SCHEMA})
    snapshot = run_stream(
        candidate_changes, output_dir, pace, settings, initializer, append_alerts
    )
    return snapshot[ALERTS].drop("change_day")
