"""Employee coverage by contract size, and prioritization of contracts for conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    least,
    struct,
    when,
)

from spokewise.functions.measures import (
    ceil_percent_of,
    safe_ratio,
    row_count,
    sum_or_zero,
    integer_divide,
)
from spokewise.functions.predicates import (
    has_employees,
    has_opted_out,
    holds,
    is_existing,
    is_on_legacy_version,
    is_on_new_version,
    is_running,
)
from spokewise.operators.joins import join_skewed
from spokewise.operators.leases import join_employers
from spokewise.operators.ranking import (
    rank_by_size,
    cumulative_size_histogram,
    size_histogram,
)
from spokewise.operators.skew import fits_broadcast
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.scratch import materialize
from spokewise.sources.tables import Source, Tables


def top_employers_by_version(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the largest running contracts and their employees by service version.

    Only contracts with a matching employer are included. Contracts with a null employee count sort
    first, so they count towards the top-k limit but are excluded from the reported counts.
    """
    tables = Tables(spark, source)
    running = tables.contracts.where(is_running(rules)).select(
        "contract_id", "partner_id", "employee_count", "service_version"
    )
    top_contracts = _top_contracts_of_known_employers(
        running, tables.employers.select("partner_id"), rules.top_contracts
    )
    return top_contracts.groupBy("service_version").agg(
        count("employee_count").alias("contracts"),
        F.sum("employee_count").alias("employees"),
    )


def _top_contracts_of_known_employers(
    contracts: DataFrame, employer_ids: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` largest contracts that have a matching employer.

    Most contracts have a match, so joining only the largest `2 * top_k` is usually enough and
    avoids shuffling either table. Falls back to joining all contracts if too few of them match.
    """
    sort_cols = [desc_nulls_first("employee_count"), "contract_id"]
    if not fits_broadcast(employer_ids):
        candidates = contracts.orderBy(*sort_cols).limit(2 * top_k)
        matched = materialize(candidates.join(employer_ids, "partner_id"))
        if matched.count() >= top_k:
            return matched.orderBy(*sort_cols).limit(top_k)
    return (
        join_employers(contracts, employer_ids, "left_semi")
        .orderBy(*sort_cols)
        .limit(top_k)
    )


def cumulative_employees_top_k(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the running total of eligible employees over the k largest contracts.

    Tied contracts share one total, which includes ties beyond the top k. Contracts with a null
    employee count sort first and have a null total. The k largest contracts span at most k
    distinct sizes, so the window processes at most k rows.
    """
    size_desc = desc_nulls_first("employee_count")
    histogram = size_histogram(Tables(spark, source).contracts)
    window = Window.orderBy(size_desc)
    preceding_contracts = F.sum("contracts").over(window) - col("contracts")
    included_contracts = least("contracts", rules.top_contracts - preceding_contracts)
    totals = (
        histogram.orderBy(size_desc)
        .limit(rules.top_contracts)
        .select(
            F.sum("employees").over(window).alias("total"),
            included_contracts.alias("places"),
        )
        .where(col("places") > 0)
    )
    repeated_totals = array_repeat("total", col("places").cast("int"))
    exploded = totals.select(explode(repeated_totals).alias("running_employees"))
    return exploded.orderBy(desc_nulls_first("running_employees"))


def coverage_cutoff(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the minimum number of contracts needed to cover the target share of eligible employees.

    Contracts are taken largest first. The result is empty unless the employee total is positive.
    """
    size = col("employee_count")
    preceding_total = col("running_employees") - col("employees")
    shortfall = (
        ceil_percent_of(col("total_employees"), rules.target_percent) - preceding_total
    )
    num_needed = integer_divide(shortfall + size - 1, size)
    covered = preceding_total + num_needed * size
    return (
        cumulative_size_histogram(Tables(spark, source).contracts)
        .where((col("total_employees") > 0) & shortfall.between(1, col("employees")))
        .select(
            (col("running_contracts") - col("contracts") + num_needed).alias(
                "contracts_needed"
            ),
            size.alias("smallest_count"),
            covered.alias("covered_employees"),
            "total_employees",
            safe_ratio(covered, "total_employees").alias("covered_share"),
        )
    )


def employee_coverage_curve(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contract's size rank with running totals of all and of converted employees.

    Contracts of equal size get the same values. Contracts with a null employee count are excluded.
    """
    contracts = Tables(spark, source).contracts
    converted_employees = when(
        is_on_new_version(rules), col("employee_count")
    ).otherwise(0)
    curve = cumulative_size_histogram(contracts, converted=converted_employees).select(
        "employee_count",
        (col("running_contracts") - col("contracts") + 1).alias("size_rank"),
        "running_employees",
        "running_converted",
        safe_ratio("running_employees", "total_employees").alias("running_share"),
    )
    ranked = join_skewed(contracts, curve, ["employee_count"], "contract_id")
    return ranked.select("contract_id", *curve.columns)


def conversion_target_list(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the fewest contracts to convert to reach the target employee share, largest first.

    Employers that have opted out are excluded. The result is empty if the target is already met,
    and contains every candidate if the target is unreachable.
    """
    tables = Tables(spark, source)
    eligible = tables.contracts.where(is_running(rules) & has_employees())
    employee_totals = struct(
        F.sum("employee_count").alias("total"),
        sum_or_zero("employee_count", where=is_on_new_version(rules)).alias(
            "converted"
        ),
    )
    candidates = eligible.where(
        is_on_legacy_version(rules) & ~holds(has_opted_out(rules))
    )

    covered = col("base.converted") + col("running_employees")
    target = ceil_percent_of(col("base.total"), rules.target_percent)
    selected = (
        rank_by_size(candidates.select("contract_id", "partner_id", "employee_count"))
        .withColumn("base", eligible.agg(employee_totals).scalar())
        .where(covered - col("employee_count") < target)
    )
    joined = join_skewed(
        selected, tables.employers, ["partner_id"], "place", "left", like=candidates
    )
    return joined.select(
        "contract_id",
        col("place").alias("priority"),
        "employer",
        "employee_count",
        covered.alias("covered_after"),
        safe_ratio(covered, "base.total").alias("share_after"),
    )


def rollout_by_size_decile(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count conversions and opt-outs of running existing contracts by size decile (1 = largest)."""
    contracts = (
        Tables(spark, source)
        .contracts.where(is_existing(rules) & is_running(rules) & has_employees())
        .select(
            "contract_id",
            "employee_count",
            is_on_new_version(rules).alias("is_converted"),
            has_opted_out(rules).alias("has_opted_out"),
        )
    )
    decile = integer_divide((col("place") - 1) * 10, col("total_contracts")) + 1
    employees = F.sum("employee_count")
    converted_employees = sum_or_zero("employee_count", where=col("is_converted"))
    return (
        rank_by_size(contracts)
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            row_count().alias("contracts"),
            F.min("employee_count").alias("smallest"),
            F.max("employee_count").alias("largest"),
            employees.alias("employees"),
            count_if("is_converted").alias("converted"),
            count_if("has_opted_out").alias("opted_out"),
            safe_ratio(converted_employees, employees).alias(
                "converted_employee_share"
            ),
        )
    )
