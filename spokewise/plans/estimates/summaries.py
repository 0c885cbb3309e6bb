"""Distinct counts, quantiles and heavy hitters from mergeable sketches and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from spokewise.functions.dates import create_month, lead_days, month_number, start_month
from spokewise.functions.measures import ceil_percent_of, row_count
from spokewise.functions.predicates import (
    has_employees,
    has_start,
    is_countable,
    is_on_known_version,
    is_running,
)
from spokewise.operators.leases import get_known_version_leases
from spokewise.operators.ranking import cumulative_size_histogram
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables

# 2^14 HyperLogLog registers give a relative standard error of 0.8 percent.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_LEAD_TIME_PERCENTILES = (50, 90, 99)
_COVERAGE_PERCENTS = (50, 70, 90)


def approx_active_employers(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct employers with lease starts per month, rolling 12 months and to date.

    One HyperLogLog sketch is built per month, and the sketches are merged for the longer windows.
    """
    monthly_sketches = (
        get_known_version_leases(Tables(spark, source), rules, "partner_id")
        .where(has_start() & col("partner_id").isNotNull())
        .groupBy("service_version", start_month())
        .agg(
            row_count().alias("leases"),
            hll_sketch_agg("partner_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    window = Window.partitionBy("service_version").orderBy(month_number("start_month"))
    merged_sketch = hll_union_agg("sketch")
    return monthly_sketches.withColumns(
        {
            "employers": hll_sketch_estimate("sketch"),
            "employers_12m": hll_sketch_estimate(
                merged_sketch.over(window.rangeBetween(-11, 0))
            ),
            "employers_to_date": hll_sketch_estimate(merged_sketch.over(window)),
        }
    ).drop("sketch")


def approx_lead_time_quantiles(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p99 lead time from booking to start, per version and month."""
    fractions = [percentile / 100 for percentile in _LEAD_TIME_PERCENTILES]
    quantiles = percentile_approx(lead_days(), fractions, _QUANTILE_ACCURACY)
    quantile_cols = [
        quantiles[i].alias(f"p{percentile}_days")
        for i, percentile in enumerate(_LEAD_TIME_PERCENTILES)
    ]
    return (
        get_known_version_leases(Tables(spark, source), rules)
        .where(has_start())
        .groupBy("service_version", create_month())
        .agg(row_count().alias("leases"), *quantile_cols)
    )


def approx_coverage_threshold(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the contract size thresholds covering 50, 70 and 90 percent of employees per version.

    Coverage counts contracts at or above the threshold. A size histogram is as compact as a sketch,
    so the thresholds are exact.
    """
    contracts = Tables(spark, source).contracts.where(
        is_on_known_version(rules) & is_running(rules) & has_employees()
    )
    meets_target = col("running_employees") >= ceil_percent_of(
        col("total_employees"), col("target_percent")
    )
    return (
        cumulative_size_histogram(contracts, by=["service_version"])
        .withColumn("target_percent", explode(lit(list(_COVERAGE_PERCENTS))))
        .where(meets_target)
        .groupBy("service_version", "target_percent", "total_employees")
        .agg(F.max("employee_count").alias("threshold"))
    )


def approx_heavy_contracts(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    one_in: int = 1000,
) -> DataFrame:
    """Return the contracts that account for at least `1 / one_in` of all active, ordinary leases.

    Partial aggregation already collapses the hot keys before the shuffle, so no sketch is needed
    and the counts are exact.
    """
    leases = Tables(spark, source).leases.where(
        is_countable(rules) & col("contract_id").isNotNull()
    )
    counts = leases.groupBy("contract_id").agg(row_count().alias("estimated_leases"))
    return counts.withColumn(
        "total_leases", counts.agg(F.sum("estimated_leases")).scalar()
    ).where(col("estimated_leases") * one_in >= col("total_leases"))
