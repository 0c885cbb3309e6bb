"""Incremental lease counts. Each micro-batch is aggregated and added to the running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, date_sub, explode

from spokewise.functions.dates import start_month, trunc_to_week
from spokewise.functions.measures import safe_ratio, row_count, conditional_counts
from spokewise.functions.packages import tier_split_conditions
from spokewise.functions.predicates import (
    holds,
    is_countable,
    is_free_choice,
    is_on_known_version,
    is_on_new_version,
)
from spokewise.operators.counts import add_counts
from spokewise.operators.leases import (
    select_contract_terms,
    filter_since_consent,
    with_package_names,
)
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.store import Transaction
from spokewise.sources.tables import Source, Tables
from spokewise.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    run_stream,
    make_empty_table_initializer,
)

TIER_SPLIT = "tier_split"
_TIER_SPLIT_SCHEMA = """start_month date, is_foc boolean, leases bigint,
    basic bigint, comfort bigint, unlimited bigint, no_service bigint"""

ROLLING_BOOKINGS = "rolling_bookings"
_ROLLING_BOOKINGS_SCHEMA = """period_start date, service_version string,
    leases bigint, with_service bigint, uptake_rate double"""


def _read_lease_stream(tables: Tables, rules: Rules, pace: TriggerConfig) -> DataFrame:
    leases = tables.stream("leasing", pace.files_per_batch).where(is_countable(rules))
    lease_id = col("id").alias("lease_id")
    return leases.select(
        lease_id, "contract_id", "create_date", "start_date", "config_id"
    )


def stream_tier_split(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the new version's tier split, grouped by start month and free-choice flag."""
    tables = Tables(spark, source)
    keys = ["start_month", "is_foc"]
    contracts = select_contract_terms(tables, "is_mandatory").where(
        is_on_new_version(rules)
    )

    def process_batch(txn: Transaction, leases: DataFrame) -> None:
        counts = (
            with_package_names(filter_since_consent(leases, contracts, rules), tables)
            .groupBy(start_month(), holds(is_free_choice()).alias("is_foc"))
            .agg(
                row_count().alias("leases"),
                *conditional_counts(tier_split_conditions(rules)),
            )
        )
        txn.replace(TIER_SPLIT, add_counts(keys, txn[TIER_SPLIT], counts))

    lease_stream = _read_lease_stream(tables, rules, pace)
    job_signature = f"{TIER_SPLIT} {rules.to_json()}"
    initialize = make_empty_table_initializer({TIER_SPLIT: _TIER_SPLIT_SCHEMA})
    return run_stream(
        lease_stream, output_dir, pace, job_signature, initialize, process_batch
    )[TIER_SPLIT]


def stream_rolling_bookings(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    period_weeks: int = 4,
) -> DataFrame:
    """Maintain booking counts and uptake per version over sliding windows that start on Mondays.

    Leases are pre-aggregated by week, then each week is exploded into the windows that contain it.
    """
    tables = Tables(spark, source)
    keys = ["period_start", "service_version"]
    contracts = select_contract_terms(tables).where(is_on_known_version(rules))
    period_starts = array(
        *(date_sub("week", 7 * weeks) for weeks in range(period_weeks))
    )

    def process_batch(txn: Transaction, leases: DataFrame) -> None:
        counts = (
            filter_since_consent(leases, contracts, rules)
            .groupBy(trunc_to_week("create_date").alias("week"), "service_version")
            .agg(row_count().alias("leases"), count("config_id").alias("with_service"))
            .withColumn("period_start", explode(period_starts))
            .drop("week")
        )
        totals = add_counts(keys, txn[ROLLING_BOOKINGS].drop("uptake_rate"), counts)
        rates = totals.withColumn("uptake_rate", safe_ratio("with_service", "leases"))
        txn.replace(ROLLING_BOOKINGS, rates)

    lease_stream = _read_lease_stream(tables, rules, pace).drop("start_date")
    job_signature = f"{ROLLING_BOOKINGS} {period_weeks} {rules.to_json()}"
    initialize = make_empty_table_initializer(
        {ROLLING_BOOKINGS: _ROLLING_BOOKINGS_SCHEMA}
    )
    return run_stream(
        lease_stream, output_dir, pace, job_signature, initialize, process_batch
    )[ROLLING_BOOKINGS]
