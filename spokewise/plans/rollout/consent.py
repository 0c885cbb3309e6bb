"""Consent outcomes and conversion timing for contracts signed before the cutover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    grouping_id,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from spokewise.functions.dates import consent_week, trunc_to_week
from spokewise.functions.measures import (
    safe_ratio,
    row_count,
    share_within_group,
    sum_or_zero,
)
from spokewise.functions.predicates import (
    is_existing,
    is_on_new_version,
    is_running,
    switch_day,
)
from spokewise.operators.leases import join_employers
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def undecided_contracts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return employers whose existing contract is on the new version but has no consent option."""
    tables = Tables(spark, source)
    is_undecided = (
        is_existing(rules) & is_on_new_version(rules) & isnull("consent_option")
    )
    undecided = join_employers(tables.contracts.where(is_undecided), tables.employers)
    return undecided.select("partner_id", "consent_option", "employer")


def conversions_by_iso_week(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    iso_year: bool = False,
) -> DataFrame:
    """Count existing contracts converted to the new version by ISO week of consent.

    Contracts with a null consent date are grouped in the last row. Weeks are labelled with the
    calendar year of the consent date, or with the ISO week-numbering year if `iso_year` is set.
    """
    converted = Tables(spark, source).contracts.where(
        is_existing(rules) & is_on_new_version(rules)
    )
    weekly_counts = converted.groupBy(*consent_week(iso_year)).agg(
        row_count().alias("contracts")
    )
    return weekly_counts.orderBy(asc_nulls_last("consent_year"), "consent_week")


def consent_breakdown(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count existing contracts and employees by consent option, status and version, with subtotals.

    `rolled_up` is the grouping ID bitmask that distinguishes subtotal nulls from nulls in the data
    (4 = option, 2 = status, 1 = version). Contracts are pre-aggregated to the finest grain before
    the cube is computed.
    """
    dimensions = ["consent_option", "consent_status", "service_version"]
    subtotals = (
        Tables(spark, source)
        .contracts.where(is_existing(rules))
        .groupBy(*dimensions)
        .agg(row_count().alias("contracts"), F.sum("employee_count").alias("employees"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("contracts").alias("contracts"),
            F.sum("employees").alias("employees"),
        )
    )
    share = share_within_group("contracts", "rolled_up").alias("contract_share")
    return subtotals.select("rolled_up", *dimensions, "contracts", "employees", share)


def rollout_progress_by_week(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the cumulative converted share of running existing contracts and employees by week.

    Includes every week from the first conversion to the last, even weeks with no conversions.
    """
    # Unconverted contracts get a null week, which sorts last and only contributes to the totals.
    conversion_week = when(is_on_new_version(rules), trunc_to_week(switch_day(rules)))
    weekly_counts = (
        Tables(spark, source)
        .contracts.where(is_existing(rules) & is_running(rules))
        .groupBy(conversion_week.alias("week"))
        .agg(
            row_count().alias("contracts"),
            sum_or_zero("employee_count").alias("employees"),
        )
    )

    cumulative_window = Window.orderBy(asc_nulls_last("week"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    progress = weekly_counts.withColumns(
        {
            "converted_to_date": F.sum("contracts").over(cumulative_window),
            "employees_to_date": F.sum("employees").over(cumulative_window),
            "all_contracts": F.sum("contracts").over(full_window),
            "all_employees": F.sum("employees").over(full_window),
            "quiet_days": datediff(lead("week").over(cumulative_window), "week") - 7,
        }
    ).where(col("week").isNotNull())

    day_offset = explode(sequence(lit(0), coalesce("quiet_days", lit(0)), lit(7)))
    return progress.withColumn("days_later", day_offset).select(
        date_add("week", "days_later").alias("week_start"),
        when(col("days_later") == 0, col("contracts")).otherwise(0).alias("converted"),
        "converted_to_date",
        "employees_to_date",
        safe_ratio("converted_to_date", "all_contracts").alias("contract_share"),
        safe_ratio("employees_to_date", "all_employees").alias("employee_share"),
    )
