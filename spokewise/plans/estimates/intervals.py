"""Confidence intervals for the monthly uptake rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from spokewise.functions.dates import start_month
from spokewise.functions.measures import clamp, safe_ratio, row_count
from spokewise.functions.predicates import has_start, is_free_choice
from spokewise.operators.leases import get_known_version_leases
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables

# Critical value for a two-sided 95 percent confidence interval.
_Z_SCORE = 1.96


def uptake_rate_intervals(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly free-choice uptake rates with 95 percent confidence intervals.

    Choices are correlated within a contract, so standard errors are clustered by contract. They are
    null for months with a single contract. Residuals are computed in a second pass that reuses the
    shuffle, because the one-pass formula loses precision when one contract is very large.
    """
    group_keys = ["service_version", "start_month"]
    clusters = (
        get_known_version_leases(Tables(spark, source), rules, "is_mandatory")
        .where(is_free_choice() & has_start())
        .groupBy("service_version", start_month(), "contract_id")
        .agg(row_count().alias("size"), count("config_id").alias("booked"))
        .groupBy(*group_keys, "size", "booked")
        .agg(row_count().alias("alike"))
    )

    frequency = col("alike")
    size = col("size")
    booked = col("booked")
    rate = col("uptake_rate")
    num_contracts = col("contracts")
    std_error = col("std_error")
    monthly_rates = clusters.groupBy(*group_keys).agg(
        F.sum(frequency * size).alias("leases"),
        F.sum(frequency).alias("contracts"),
        safe_ratio(F.sum(frequency * booked), F.sum(frequency * size)).alias(
            "uptake_rate"
        ),
    )
    sum_of_squares = F.sum(frequency * (booked - rate * size) ** 2)
    bookings_std_error = sqrt(
        safe_ratio(sum_of_squares * num_contracts, num_contracts - 1)
    )
    return (
        clusters.join(monthly_rates, group_keys)
        .groupBy(*monthly_rates.columns)
        .agg(safe_ratio(bookings_std_error, "leases").alias("std_error"))
        .withColumn("lower_bound", clamp(rate - _Z_SCORE * std_error, 0.0, 1.0))
        .withColumn("upper_bound", clamp(rate + _Z_SCORE * std_error, 0.0, 1.0))
    )
