"""Lease counts and run-off projections for legacy packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    sequence,
)

from spokewise.functions.dates import create_month, month_number, start_month
from spokewise.functions.measures import row_count, sum_or_zero, conditional_counts
from spokewise.functions.packages import has_legacy_package, legacy_split_conditions
from spokewise.functions.predicates import (
    has_start,
    is_countable,
    is_on_legacy_version,
    starts_after_cutover,
)
from spokewise.operators.leases import join_contracts, with_package_names
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def _leases_started_since_cutover(tables: Tables, rules: Rules) -> DataFrame:
    return tables.leases.where(is_countable(rules) & starts_after_cutover(rules))


def _old_packages_on_old_contracts(tables: Tables, rules: Rules) -> DataFrame:
    contracts = tables.contracts.where(is_on_legacy_version(rules))
    leases = _leases_started_since_cutover(tables, rules).where(
        has_legacy_package(rules)
    )
    return join_contracts(leases, contracts.select("contract_id"), "left_semi")


def package_split_all_versions(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count legacy-package and no-service leases by start month, across all contract versions."""
    leases = _leases_started_since_cutover(Tables(spark, source), rules)
    counts = leases.groupBy(start_month()).agg(
        *conditional_counts(legacy_split_conditions(rules))
    )
    return counts.orderBy("start_month")


def package_count_by_creation(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count legacy-package leases on legacy contracts by creation timestamp to reveal bulk inserts.

    The output only shows the month, so each month appears once per timestamp and package.
    """
    tables = Tables(spark, source)
    leases = _old_packages_on_old_contracts(tables, rules)
    counts = leases.groupBy("create_date", "config_id").agg(row_count().alias("leases"))
    enriched = with_package_names(counts, tables)
    return enriched.select(create_month(), "leases", "config_id", "config_name")


def package_count_by_month(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count legacy-package leases on legacy contracts by creation month."""
    tables = Tables(spark, source)
    leases = _old_packages_on_old_contracts(tables, rules)
    counts = leases.groupBy(create_month(), "config_id").agg(
        row_count().alias("leases")
    )
    return (
        with_package_names(counts, tables)
        .select("create_month", "config_id", "config_name", "leases")
        .orderBy(asc_nulls_last("create_month"), "config_id")
    )


def legacy_package_runoff(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    term_months: int = 36,
) -> DataFrame:
    """Count running, starting and expiring legacy-package leases and their contracts by month.

    Leases are pre-aggregated by start month before being exploded over the term. To avoid double
    counting, a cohort only counts a contract in the months that do not overlap with the term of
    that contract's previous cohort.
    """
    if term_months < 1:
        raise ValueError("term_months must be positive")
    monthly_starts = (
        Tables(spark, source)
        .leases.where(is_countable(rules) & has_legacy_package(rules) & has_start())
        .groupBy("config_id", "contract_id", start_month())
        .agg(row_count().alias("leases"))
    )

    month_idx = month_number("start_month")
    window = Window.partitionBy("config_id", "contract_id").orderBy("start_month")
    overlap = greatest(lag(month_idx).over(window) + term_months - month_idx, lit(0))
    cohorts = (
        monthly_starts.withColumn("overlap", overlap)
        .groupBy("config_id", "start_month", "overlap")
        .agg(F.sum("leases").alias("leases"), count("contract_id").alias("contracts"))
    )

    age = col("age")
    return (
        cohorts.withColumn("age", explode(sequence(lit(0), lit(term_months - 1))))
        .groupBy("config_id", add_months("start_month", age).alias("report_month"))
        .agg(
            F.sum("leases").alias("running"),
            sum_or_zero("leases", where=age == 0).alias("starting"),
            sum_or_zero("leases", where=age == term_months - 1).alias("expiring"),
            sum_or_zero("contracts", where=age >= col("overlap")).alias("contracts"),
        )
    )
