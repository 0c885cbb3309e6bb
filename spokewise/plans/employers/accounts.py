"""Employer-level metrics for account managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, min_by, row_number, struct, when

from spokewise.functions.dates import start_month
from spokewise.functions.measures import safe_ratio, row_count, sum_or_zero
from spokewise.functions.packages import is_new_compatible, has_service
from spokewise.functions.predicates import (
    has_opted_out,
    has_start,
    is_countable,
    is_on_new_version,
    is_running,
)
from spokewise.operators.leases import (
    select_contract_terms,
    get_counted_leases,
    join_contracts,
    join_employers,
)
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def employer_scorecard(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise roll-out status, size, leases and top package per employer with a running contract.

    Employers without leases are included. Ties between packages are broken by the lowest id.
    """
    tables = Tables(spark, source)
    contracts = tables.contracts.where(is_running(rules))
    contract_employers = contracts.select("contract_id", "partner_id")
    contract_metrics = contracts.groupBy("partner_id").agg(
        row_count().alias("contracts"),
        count_if(is_on_new_version(rules)).alias("converted"),
        count_if(has_opted_out(rules)).alias("opted_out"),
        F.sum("employee_count").alias("employees"),
    )

    package_sort_key = when(has_service(), struct(-col("leases"), "config_id"))
    lease_metrics = (
        join_contracts(tables.leases.where(is_countable(rules)), contract_employers)
        .groupBy("partner_id", "config_id")
        .agg(row_count().alias("leases"), F.max("create_date").alias("last_lease_at"))
        .groupBy("partner_id")
        .agg(
            F.sum("leases").alias("leases"),
            sum_or_zero("leases", where=has_service()).alias("with_service"),
            F.max("last_lease_at").alias("last_lease_at"),
            min_by("config_id", package_sort_key).alias("top_config_id"),
        )
    )
    return (
        contract_metrics.join(tables.employers, "partner_id")
        .join(lease_metrics, "partner_id", "left")
        .fillna(0, subset=["leases", "with_service"])
        .select(
            "partner_id",
            "employer",
            "contracts",
            "converted",
            "opted_out",
            "employees",
            "leases",
            "with_service",
            safe_ratio(col("leases") * 100, "employees").alias("leases_per_hundred"),
            "last_lease_at",
            "top_config_id",
        )
    )


def top_employers_per_month(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES, places: int = 10
) -> DataFrame:
    """Return each month's top employers by new-version lease starts, with their monthly share."""
    tables = Tables(spark, source)
    converted = select_contract_terms(tables, "partner_id").where(
        is_on_new_version(rules)
    )
    contracts = join_employers(
        converted, tables.employers.select("partner_id"), "left_semi"
    )
    counts = (
        get_counted_leases(
            tables.leases.where(has_start() & is_new_compatible(rules)),
            contracts,
            rules,
        )
        .groupBy(start_month(), "partner_id")
        .agg(row_count().alias("leases"))
    )

    # Compute only the rank over this window, so Spark pushes the top-N limit below the shuffle.
    rank_window = Window.partitionBy("start_month").orderBy(
        desc("leases"), "partner_id"
    )
    top_n = counts.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= places
    )
    monthly_totals = counts.groupBy("start_month").agg(
        F.sum("leases").alias("month_leases")
    )
    return (
        top_n.join(monthly_totals, "start_month")
        .join(tables.employers, "partner_id")
        .withColumn("month_share", safe_ratio("leases", "month_leases"))
        .select(
            "start_month", "place", "partner_id", "employer", "leases", "month_share"
        )
    )
