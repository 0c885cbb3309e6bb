"""Cohort analyses of leasing activity around a contract's conversion to the new version."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    lit,
    product,
    when,
)

from spokewise.functions.dates import to_day, month_number, trunc_to_month
from spokewise.functions.measures import safe_ratio, row_count, sum_or_zero
from spokewise.functions.packages import has_service
from spokewise.functions.predicates import (
    created_after,
    is_countable,
    is_existing,
    is_free_choice,
    is_on_new_version,
    is_running,
    service_start,
)
from spokewise.operators.leases import join_contracts
from spokewise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def consent_cohort_uptake(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count leases and active contracts by monthly cohort and months since service start.

    A cohort consists of the running new-version contracts with the same service start month.
    """
    tables = Tables(spark, source)
    contracts = tables.contracts.where(
        is_on_new_version(rules) & is_running(rules)
    ).withColumn("cohort_month", trunc_to_month(service_start()))
    cohorts = contracts.groupBy("cohort_month").agg(
        row_count().alias("cohort_contracts"),
        sum_or_zero("employee_count").alias("cohort_employees"),
    )
    months_since = month_number("create_date") - month_number("cohort_month")
    activity = (
        join_contracts(tables.leases.where(is_countable(rules)), contracts)
        .where(created_after(service_start()))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            row_count().alias("leases"),
            count_distinct("contract_id").alias("active_contracts"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return activity.join(cohorts, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_contracts",
        "cohort_employees",
        "leases",
        "active_contracts",
        F.sum("leases").over(cumulative_window).alias("leases_to_date"),
        safe_ratio("active_contracts", "cohort_contracts").alias("active_share"),
    )


def _group_leases_by_contract(leases: DataFrame, contracts: DataFrame) -> GroupedData:
    """Group leases by contract, adding a null placeholder row to each so none is dropped if empty."""
    contracts = contracts.select("contract_id", "consent_date")
    padded = join_contracts(leases, contracts).unionByName(
        contracts, allowMissingColumns=True
    )
    return padded.groupBy(*contracts.columns)


def uptake_before_after_conversion(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    window_days: int = 180,
) -> DataFrame:
    """Compare leases and uptake before and after consent for each converted free-choice contract.

    Each period spans `window_days`. Contracts without leases are included.
    """
    tables = Tables(spark, source)
    contracts = tables.contracts.where(
        is_on_new_version(rules)
        & is_existing(rules)
        & is_free_choice()
        & col("consent_date").isNotNull()
    )
    after_start, after_consent, after_end = (
        created_after(date_add("consent_date", days))
        for days in (-window_days, 0, window_days)
    )
    periods = {
        "before": after_start & ~after_consent,
        "after": after_consent & ~after_end,
    }
    lease_counts = {period: count_if(cond) for period, cond in periods.items()}
    service_counts = {
        period: count_if(cond & has_service()) for period, cond in periods.items()
    }
    return (
        _group_leases_by_contract(tables.leases.where(is_countable(rules)), contracts)
        .agg(
            *(lease_counts[p].alias(f"leases_{p}") for p in periods),
            *(
                safe_ratio(service_counts[p], lease_counts[p]).alias(f"uptake_{p}")
                for p in periods
            ),
        )
        .withColumn("uptake_change", col("uptake_after") - col("uptake_before"))
    )


def time_to_first_lease(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from a contract's consent to its first lease.

    Contracts with no lease between consent and `as_of` are right-censored at `as_of`.
    """
    tables = Tables(spark, source)
    contracts = tables.contracts.where(
        is_on_new_version(rules) & (col("consent_date") <= as_of)
    )
    leases = tables.leases.where(is_countable(rules) & (to_day("create_date") <= as_of))
    first_lease_date = F.min(when(created_after("consent_date"), to_day("create_date")))
    duration_counts = (
        _group_leases_by_contract(leases, contracts)
        .agg(first_lease_date.alias("first_day"))
        .withColumn(
            "wait_days", datediff(coalesce("first_day", lit(as_of)), "consent_date")
        )
        .groupBy("wait_days")
        .agg(row_count().alias("contracts"), count("first_day").alias("first_leases"))
    )

    at_risk = F.sum("contracts").over(Window.orderBy(desc("wait_days")))
    conditional_survival = 1 - col("first_leases") / col("at_risk")
    return duration_counts.withColumn("at_risk", at_risk).select(
        "wait_days",
        "at_risk",
        "first_leases",
        (col("contracts") - col("first_leases")).alias("censored"),
        product(conditional_survival)
        .over(Window.orderBy("wait_days"))
        .alias("waiting_share"),
    )
