"""Ranks and running totals over contracts in descending order of size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    isnotnull,
    row_number,
    spark_partition_id,
)

from spokewise.functions.measures import row_count
from spokewise.operators.skew import materialize_unless_small
from spokewise.operators.windows import RunningAggregate, build_window
from spokewise.sources.scratch import materialize


def size_histogram(
    contracts: DataFrame, by: Sequence[str] = (), **sums: Column
) -> DataFrame:
    """Aggregate `contracts`, `employees` and each column in `sums` per `employee_count`.

    Tied contracts share their running totals, so one row per distinct size is enough.
    """
    extra_aggs = [F.sum(value).alias(name) for name, value in sums.items()]
    return contracts.groupBy(*by, "employee_count").agg(
        row_count().alias("contracts"),
        F.sum("employee_count").alias("employees"),
        *extra_aggs,
    )


def cumulative_size_histogram(
    contracts: DataFrame, by: Sequence[str] = (), **sums: Column
) -> DataFrame:
    """Return the histogram of non-null sizes, with running and overall totals for each metric.

    `running_<metric>` covers the current and all larger sizes; `total_<metric>` covers all sizes.
    """
    histogram = materialize_unless_small(
        size_histogram(contracts.where(isnotnull("employee_count")), by, **sums)
    )
    running_aggs = [
        RunningAggregate(f"running_{metric}", F.sum, metric, overall=f"total_{metric}")
        for metric in ("contracts", "employees", *sums)
    ]
    return (
        build_window(histogram, by, [desc("employee_count")])
        .with_running(*running_aggs)
        .rows()
    )


def rank_by_size(contracts: DataFrame) -> DataFrame:
    """Rank contracts by descending size, breaking ties by ascending `contract_id`.

    Adds `place` (1-based), `running_employees` up to that rank, and `total_contracts`. Range
    partitioning on size and id avoids skew even when most contracts have the same size. The range
    boundaries are sampled, so the partitioned data is materialized before it is used twice.
    """
    order_by = [desc("employee_count"), asc("contract_id")]
    partitioned = materialize(
        contracts.repartitionByRange(*order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    # One row per partition, so both the global window and the broadcast are bounded.
    partition_totals = partitioned.groupBy("_range").agg(
        row_count().alias("contracts"), F.sum("employee_count").alias("employees")
    )
    running_window = Window.orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        "_range",
        (F.sum("contracts").over(running_window) - col("contracts")).alias("place"),
        (F.sum("employees").over(running_window) - col("employees")).alias(
            "running_employees"
        ),
        F.sum("contracts").over(full_window).alias("total_contracts"),
    )

    local_window = Window.partitionBy("_range").orderBy(*order_by)
    local_exprs = {"place": row_number(), "running_employees": F.sum("employee_count")}
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(
            {
                name: col(name) + expr.over(local_window)
                for name, expr in local_exprs.items()
            }
        )
        .drop("_range")
    )
