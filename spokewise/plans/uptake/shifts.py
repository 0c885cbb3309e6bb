"""Drivers of uptake changes: package migration and per-contract rate and mix effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spokewise.functions.dates import start_month
from spokewise.functions.labels import first_matching_label
from spokewise.functions.measures import row_count, share_within_group
from spokewise.functions.packages import (
    is_new_compatible,
    has_no_service,
    legacy_package_conditions,
    tier_conditions,
)
from spokewise.functions.predicates import (
    has_start,
    holds,
    is_countable,
    is_existing,
    is_free_choice,
    is_on_new_version,
    is_since_consent,
)
from spokewise.operators.leases import (
    select_contract_terms,
    get_new_version_leases,
    join_contracts,
    with_package_names,
)
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.scratch import materialize
from spokewise.sources.tables import Source, Tables


def package_migration_matrix(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count post-conversion leases by package and by the contract's most common prior package.

    Ties are broken by package name, and contracts without prior leases are labelled `no_history`.
    Leases are pre-aggregated by package, so a contract's window partition has at most 14 rows.
    """
    tables = Tables(spark, source)
    contracts = select_contract_terms(tables, "sign_date", "is_mandatory").where(
        is_on_new_version(rules) & is_existing(rules)
    )
    leases = tables.leases.where(is_countable(rules) & isnotnull("create_date"))
    conditions = {
        "none": has_no_service(),
        **legacy_package_conditions(rules),
        **tier_conditions(rules),
    }
    prior_sort_key = when(~col("is_later"), struct(-col("leases"), "package"))
    top_prior_package = F.min(prior_sort_key).over(Window.partitionBy("contract_id"))[
        "package"
    ]
    return (
        with_package_names(join_contracts(leases, contracts), tables)
        .groupBy(
            "contract_id",
            holds(is_free_choice()).alias("is_foc"),
            is_since_consent(rules).alias("is_later"),
            first_matching_label(conditions, otherwise="other").alias("package"),
        )
        .agg(row_count().alias("leases"))
        .withColumn("from_package", coalesce(top_prior_package, lit("no_history")))
        .where("is_later")
        .groupBy("is_foc", "from_package", col("package").alias("to_package"))
        .agg(F.sum("leases").alias("leases"), row_count().alias("contracts"))
        .withColumn("share", share_within_group("leases", "is_foc", "from_package"))
    )


def uptake_change_drivers(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose the month-over-month change in the new-version uptake rate by contract.

    `rate_effect` captures the change in the contract's own uptake rate. `mix_effect` captures the
    change in its share of leases, weighted by how far its rate is above or below the overall rate.
    Each month's effects sum to the change in the overall rate.
    """
    contract_counts = materialize(
        get_new_version_leases(Tables(spark, source), rules)
        .where(has_start() & is_new_compatible(rules))
        .groupBy(start_month(), "contract_id")
        .agg(row_count().alias("leases"), count("config_id").alias("with_service"))
    )
    totals = contract_counts.groupBy("start_month").agg(
        F.sum("leases").alias("leases"), F.sum("with_service").alias("with_service")
    )
    monthly_stats = _join_previous_month(totals).where(
        "earlier IS NOT NULL AND later IS NOT NULL"
    )
    monthly_stats = monthly_stats.select(
        "start_month",
        _mean_rate().alias("overall_rate"),
        col("earlier.leases").alias("earlier_total"),
        col("later.leases").alias("later_total"),
    )

    previous_share, current_share = (
        coalesce(col(f"{period}.leases") / col(f"{period}_total"), lit(0.0))
        for period in ("earlier", "later")
    )
    rate_change = coalesce(col("later.rate") - col("earlier.rate"), lit(0.0))
    presence_conditions = {"entered": isnull("earlier"), "left": isnull("later")}
    rate_deviation = _mean_rate() - col("overall_rate")
    contract_stats = _join_previous_month(contract_counts, "contract_id")
    # Safe to broadcast: there is at most one row per calendar month.
    return contract_stats.join(broadcast(monthly_stats), "start_month").select(
        "start_month",
        "contract_id",
        first_matching_label(presence_conditions, otherwise="both").alias("presence"),
        ((previous_share + current_share) / 2 * rate_change).alias("rate_effect"),
        ((current_share - previous_share) * rate_deviation).alias("mix_effect"),
    )


def _join_previous_month(counts: DataFrame, *keys: str) -> DataFrame:
    """Pair each `start_month`'s `leases` and `rate` (`later`) with the prior month's (`earlier`)."""
    metrics = struct("leases", (col("with_service") / col("leases")).alias("rate"))
    month_offset = col("ahead")
    return (
        counts.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(add_months("start_month", month_offset).alias("start_month"), *keys)
        .agg(
            F.max(when(month_offset == 1, metrics)).alias("earlier"),
            F.max(when(month_offset == 0, metrics)).alias("later"),
        )
    )


def _mean_rate() -> Column:
    """Return the mean of the previous and current month's rates, ignoring nulls."""
    previous_rate = col("earlier.rate")
    current_rate = col("later.rate")
    return coalesce((previous_rate + current_rate) / 2, previous_rate, current_rate)
