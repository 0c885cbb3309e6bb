"""Headline totals and the row-level consent listing for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, struct

from spokewise.functions.measures import row_count, sum_or_zero
from spokewise.functions.packages import has_no_service
from spokewise.functions.predicates import (
    has_opted_out,
    is_existing,
    is_on_new_version,
    is_ordinary,
)
from spokewise.plans.dashboard.lease_base import WEIGHT_COLUMN, dashboard_leases
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.spreadsheet import publish_csv_dir, publish_csv_file
from spokewise.sources.tables import Source, Tables


def _has_declined(rules: Rules) -> Column:
    return is_existing(rules) & has_opted_out(rules)


def _count_leases_without_service(leases: DataFrame, rules: Rules) -> DataFrame:
    is_counted = is_on_new_version(rules) & has_no_service() & isnotnull("consent_date")
    return leases.where(is_counted).agg(
        sum_or_zero(WEIGHT_COLUMN).alias("leases_without_service")
    )


def _total_employees() -> Column:
    return F.sum("employee_count").alias("total_employees")


def opt_out_count(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count contracts signed before the cut-over that opted out of the new version."""
    opted_out = Tables(spark, source).contracts.where(_has_declined(rules))
    return opted_out.agg(row_count().alias("opt_out_contracts"))


def eligible_without_service(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active leases that were eligible for a new-version package but have none.

    Unlike the monthly datasets, this includes changed leases and requires a non-null consent date.
    """
    return _count_leases_without_service(
        dashboard_leases(Tables(spark, source), rules), rules
    )


def total_eligible_employees(spark: SparkSession, source: Source) -> DataFrame:
    """Sum eligible employees across all contracts, regardless of state or version."""
    return Tables(spark, source).contracts.agg(_total_employees())


def count_leases_by_state(leases: DataFrame, rules: Rules) -> DataFrame:
    """Count the dashboard's ordinary new-version `leases` by lease state."""
    new_version_leases = leases.where(is_on_new_version(rules) & is_ordinary())
    return new_version_leases.groupBy("state").agg(F.sum(WEIGHT_COLUMN).alias("leases"))


def leases_by_state(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active leases created under the new version by state, with or without a package."""
    return count_leases_by_state(dashboard_leases(Tables(spark, source), rules), rules)


def compute_headline_totals(
    leases: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    """Aggregate the dashboard's `leases` and the contracts into one row of three totals."""
    opt_outs = count_if(_has_declined(rules)).alias("opt_out_contracts")
    contract_totals = tables.contracts.agg(
        struct(opt_outs, _total_employees())
    ).scalar()
    return (
        _count_leases_without_service(leases, rules)
        .withColumn("totals", contract_totals)
        .select(
            "totals.opt_out_contracts",
            "leases_without_service",
            "totals.total_employees",
        )
    )


def rollout_totals(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return totals for opt-outs, new-version leases without a package and eligible employees."""
    tables = Tables(spark, source)
    return compute_headline_totals(dashboard_leases(tables, rules), tables, rules)


def publish_rollout_totals(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the result of `rollout_totals` as a single CSV file."""
    return publish_csv_file(
        rollout_totals(spark, source, rules), output_dir, "rollout_totals"
    )


def consent_listing(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the unmodified consent columns of every contract signed before the cut-over."""
    return (
        Tables(spark, source)
        .contracts.where(is_existing(rules))
        .select(
            "consent_option",
            "consent_status",
            "service_version",
            "consent_date",
            "sign_date",
        )
    )


def publish_consent_listing(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the consent listing, one row per existing contract, as a directory of CSV files."""
    return publish_csv_dir(
        consent_listing(spark, source, rules), output_dir, "consent_listing"
    )
