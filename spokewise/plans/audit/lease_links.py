"""Audit leases that refer to the same bike: duplicates and chains of lease changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from spokewise.functions.dates import start_month
from spokewise.functions.labels import first_matching_label
from spokewise.functions.measures import safe_ratio, row_count
from spokewise.functions.packages import is_in_dataset_total
from spokewise.functions.parsing import lower_ascii
from spokewise.functions.predicates import (
    is_distinct_from,
    holds,
    is_countable,
    is_on_known_version,
    is_ordinary,
    is_since_consent,
)
from spokewise.operators.joins import join_skewed
from spokewise.operators.leases import select_contract_terms
from spokewise.operators.paths import follow_links
from spokewise.operators.windows import with_group_aggregates
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def duplicate_leases(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate leases by contract and lease number, and return each with its original's id.

    Lease numbers are compared ignoring surrounding spaces and ASCII case. The lease with the
    smallest id is the original. A duplicate is `double_counted` if both it and an earlier entry are
    live and ordinary.
    """
    numbered_leases = Tables(spark, source).leases.where(_has_lease_number())
    duplicates = _with_entries(numbered_leases, rules).where(
        col("lease_id") != col("original_id")
    )
    return duplicates.select(
        "lease_id", "original_id", "contract_id", "entries", "double_counted"
    )


def _has_lease_number() -> Column:
    return isnotnull("contract_id") & (trim("lease_name") != "")


def _with_entries(leases: DataFrame, rules: Rules) -> DataFrame:
    """Add `entries`, `original_id` and `double_counted`, treating unnumbered leases as unique."""
    lease_id = col("lease_id")
    countable = col("counts")
    # The leading space prevents collisions with real lease numbers, which are trimmed.
    fallback_key = concat(lit(" "), lease_id.cast("string"))
    dedup_key = when(_has_lease_number(), lower_ascii(trim("lease_name"))).otherwise(
        fallback_key
    )
    leases_with_stats = with_group_aggregates(
        leases.withColumns({"number": dedup_key, "counts": is_countable(rules)}),
        ["contract_id", "number"],
        entries=row_count(),
        original_id=F.min(lease_id),
        first_counted_id=F.min(when(countable, lease_id)),
    )
    double_counted = holds(countable & (lease_id > col("first_counted_id")))
    return leases_with_stats.withColumn("double_counted", double_counted)


def duplicate_impact_by_month(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how many dashboard leases are double-counted, per service version and start month."""
    tables = Tables(spark, source)
    leases = tables.leases.where(is_countable(rules) & isnotnull("contract_id"))
    contracts = select_contract_terms(tables).where(is_on_known_version(rules))
    flagged_leases = _with_entries(leases, rules)
    return (
        join_skewed(flagged_leases, contracts, ["contract_id"], "lease_id", like=leases)
        .where(is_since_consent(rules) & is_in_dataset_total(rules))
        .groupBy("service_version", start_month())
        .agg(
            row_count().alias("leases"),
            count_if("double_counted").alias("double_entries"),
        )
        .withColumn("double_share", safe_ratio("double_entries", "leases"))
    )


def lease_change_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each changed lease back to the ordinary lease it originated from.

    The `outcome` is `found`, `broken` (missing link) or `loop` (cycle). The columns that compare
    a lease with its origin are null unless the origin is found.
    """
    leasing = Tables(spark, source)["leasing"]
    compare_columns = ["config_id", "contract_id"]
    chains = follow_links(
        leasing.where(~is_ordinary()).select(
            "id", col("previous_id").alias("next_id"), *compare_columns
        )
    )
    origins = leasing.where(is_ordinary()).select(
        col("id").alias("next_id"),
        struct("start_date", *compare_columns).alias("origin"),
    )

    has_origin = col("origin").isNotNull()
    return join_skewed(chains, origins, ["next_id"], "id", "left").select(
        col("id").alias("lease_id"),
        first_matching_label(
            {"found": has_origin, "loop": col("in_loop")}, "broken"
        ).alias("outcome"),
        when(has_origin, col("next_id")).alias("origin_id"),
        when(has_origin, col("hops").cast("int")).alias("hops"),
        col("origin.start_date").alias("origin_start_date"),
        when(has_origin, is_distinct_from("config_id", "origin.config_id")).alias(
            "package_changed"
        ),
        when(has_origin, is_distinct_from("contract_id", "origin.contract_id")).alias(
            "contract_changed"
        ),
    )
