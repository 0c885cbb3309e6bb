"""Package uptake rates and tier mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from spokewise.functions.dates import month_number, start_month
from spokewise.functions.measures import safe_ratio, row_count, conditional_counts
from spokewise.functions.packages import (
    has_no_service,
    has_service,
    is_in_dataset_total,
    tier_conditions,
)
from spokewise.functions.predicates import has_start, is_free_choice
from spokewise.operators.leases import (
    get_known_version_leases,
    get_new_version_leases,
    with_package_names,
)
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def service_uptake_rates(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the monthly share of leases with a package by version, overall and for free choice.

    Each version counts the same leases as the `leases` column of its dashboard dataset.
    """
    agg_exprs = []
    for suffix, condition in (("", lit(True)), ("_foc", is_free_choice())):
        lease_count = count_if(condition)
        service_count = count_if(condition & has_service())
        agg_exprs += [
            lease_count.alias(f"leases{suffix}"),
            service_count.alias(f"with_service{suffix}"),
            safe_ratio(service_count, lease_count).alias(f"uptake_rate{suffix}"),
        ]
    return (
        get_known_version_leases(Tables(spark, source), rules, "is_mandatory")
        .where(is_in_dataset_total(rules))
        .groupBy("service_version", start_month())
        .agg(*agg_exprs)
    )


def tier_mix_trend(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each tier's monthly share of new-version leases.

    Also reports the month-over-month change and the rolling three-month share. Both use range
    frames over calendar months, so a month without leases counts as a gap and is not skipped.
    """
    tables = Tables(spark, source)
    conditions = {**tier_conditions(rules), "none": has_no_service()}
    tier_shares = (
        with_package_names(
            get_new_version_leases(tables, rules).where(has_start()), tables
        )
        .groupBy(start_month())
        .agg(row_count().alias("all_leases"), *conditional_counts(conditions))
        .unpivot(["start_month", "all_leases"], list(conditions), "tier", "leases")
        .withColumn("share", safe_ratio("leases", "all_leases"))
    )

    tier_window = Window.partitionBy("tier").orderBy(month_number("start_month"))
    prev_month_window = tier_window.rangeBetween(-1, -1)
    window_3m = tier_window.rangeBetween(-2, 0)
    share_3m = safe_ratio(
        F.sum("leases").over(window_3m), F.sum("all_leases").over(window_3m)
    )
    return tier_shares.select(
        "start_month",
        "tier",
        "leases",
        "share",
        (col("share") - F.max("share").over(prev_month_window)).alias("share_change"),
        share_3m.alias("share_3m"),
    )
