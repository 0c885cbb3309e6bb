"""Backfill new-version lease counts as of past weekly refreshes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, greatest, least, lit

from spokewise.functions.dates import start_month
from spokewise.functions.measures import row_count
from spokewise.functions.packages import is_new_compatible, has_no_service
from spokewise.functions.predicates import (
    is_countable,
    is_on_new_version,
    is_since_consent,
)
from spokewise.operators.changes import explode_snapshots, build_weekly_states
from spokewise.operators.joins import join_skewed
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.store import TableStore
from spokewise.sources.tables import Source, Tables

TABLE = "leases_by_refresh"


def backfill_dashboard(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    first_refresh: date = date(2026, 9, 21),
    last_refresh: date = date(2026, 12, 21),
) -> DataFrame:
    """Count new-version leases per start month as of each Monday, to show how months were restated.

    Computes all Mondays from `first_refresh` to `last_refresh` in one pass over the source and
    overwrites only their partitions. Returns the full stored table.
    """
    refresh_dates = _mondays_between(first_refresh, last_refresh)
    counts = _counts_by_refresh(Tables(spark, source), rules, refresh_dates)
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace_partitions(TABLE, counts, "refresh_date", refresh_dates)
    return txn[TABLE]


def _mondays_between(start: date, end: date) -> list[date]:
    first_monday = start + timedelta(days=-start.weekday() % 7)
    if first_monday > end:
        raise ValueError(f"There is no Monday from {start} to {end}")
    return [
        first_monday + timedelta(days=offset)
        for offset in range(0, (end - first_monday).days + 1, 7)
    ]


def _counts_by_refresh(
    tables: Tables, rules: Rules, refresh_dates: list[date]
) -> DataFrame:
    is_eligible = is_countable(rules) & is_new_compatible(rules)
    is_new = is_on_new_version(rules)
    leasing = (
        tables["leasing"].drop("name", "changed", "previous_id").where(is_eligible)
    )
    contract = (
        tables["contract"].select("id", "service_version", "consent_date").where(is_new)
    )
    first_refresh = refresh_dates[0]
    num_snapshots = len(refresh_dates)
    lease_states = build_weekly_states(
        leasing, tables["leasing_feed"], first_refresh, num_snapshots
    ).where(is_eligible)
    contract_states = (
        build_weekly_states(
            contract, tables["contract_feed"], first_refresh, num_snapshots
        )
        .where(is_new)
        .withColumnsRenamed(
            {"id": "contract_id", "since": "terms_since", "until": "terms_until"}
        )
    )

    # Aggregate by validity interval first, so only the counts are exploded to one row per refresh.
    interval_counts = (
        join_skewed(lease_states, contract_states, ["contract_id"], "id", like=leasing)
        .withColumn("since", greatest("since", "terms_since"))
        .withColumn("until", least("until", "terms_until"))
        .where((col("since") < col("until")) & is_since_consent(rules))
        .groupBy("since", "until", start_month())
        .agg(
            row_count().alias("leases"), count_if(has_no_service()).alias("no_service")
        )
    )
    return (
        interval_counts.withColumn("refresh", explode_snapshots())
        .withColumn("refresh_date", date_add(lit(first_refresh), col("refresh") * 7))
        .groupBy("refresh_date", "start_month")
        .agg(F.sum("leases").alias("leases"), F.sum("no_service").alias("no_service"))
    )
