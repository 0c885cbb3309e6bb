"""Volumes of the leases included in the dashboard, by period and per eligible employee."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from spokewise.functions.dates import (
    create_month,
    lead_days,
    trunc_to_month,
    reporting_period,
    start_month,
)
from spokewise.functions.measures import safe_ratio, row_count, share_within_group
from spokewise.functions.packages import is_new_compatible
from spokewise.functions.predicates import (
    has_start,
    is_on_new_version,
    is_running,
    service_start,
)
from spokewise.operators.leases import (
    get_counted_leases,
    get_known_version_leases,
    get_new_version_leases,
)
from spokewise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def hybrid_period_bucket(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count new-version leases by creation date: weekly in the `as_of` month, monthly otherwise."""
    return (
        get_new_version_leases(Tables(spark, source), rules)
        .where(is_new_compatible(rules))
        .groupBy(*reporting_period("create_date", as_of))
        .agg(row_count().alias("leases"))
    )


def leases_per_eligible_employee(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly new-version leases per thousand employees eligible as of that month."""
    tables = Tables(spark, source)
    contracts = tables.contracts.where(is_on_new_version(rules) & is_running(rules))
    leases = get_counted_leases(
        tables.leases.where(has_start() & is_new_compatible(rules)),
        contracts.select("contract_id", "consent_date"),
        rules,
    ).select(start_month(), lit(1).alias("leases"))
    newly_eligible = contracts.where(service_start().isNotNull()).select(
        trunc_to_month(service_start()).alias("start_month"), "employee_count"
    )
    monthly_counts = (
        leases.unionByName(newly_eligible, allowMissingColumns=True)
        .groupBy("start_month")
        .agg(count("leases").alias("leases"), F.sum("employee_count").alias("joined"))
    )

    eligible = coalesce(F.sum("joined").over(Window.orderBy("start_month")), lit(0))
    return (
        monthly_counts.select(
            "start_month", "leases", eligible.alias("eligible_employees")
        )
        .where(col("leases") > 0)
        .withColumn(
            "leases_per_thousand",
            safe_ratio(col("leases") * 1000, "eligible_employees"),
        )
    )


def creation_start_matrix(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count leases by creation month and start month, to reconcile reports grouped by either."""
    counts = (
        get_known_version_leases(Tables(spark, source), rules)
        .groupBy("service_version", create_month(), start_month())
        .agg(row_count().alias("leases"), avg(lead_days()).alias("mean_lead_days"))
    )
    return counts.select(
        "service_version",
        "create_month",
        "start_month",
        "leases",
        share_within_group("leases", "service_version", "create_month").alias("share"),
        "mean_lead_days",
    )
