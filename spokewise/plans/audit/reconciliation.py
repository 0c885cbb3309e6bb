"""Reconcile dashboard totals with the source and measure the impact of each counting rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spokewise.functions.dates import start_month
from spokewise.functions.labels import first_matching_label
from spokewise.functions.measures import (
    row_count,
    share_within_group,
    conditional_counts,
)
from spokewise.functions.packages import is_legacy_compatible, is_new_compatible
from spokewise.functions.predicates import (
    holds,
    is_live,
    is_not_on_service_start_day,
    is_on_known_version,
    is_on_legacy_version,
    is_on_new_version,
    is_ordinary,
    is_since_consent,
    starts_after_cutover,
)
from spokewise.operators.leases import (
    select_contract_terms,
    join_contracts,
    left_join_contracts,
)
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def lease_filter_waterfall(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count all leases by version and by the first rule that excludes them from the dashboard."""
    tables = Tables(spark, source)
    is_legacy = is_on_legacy_version(rules)
    compatible = when(is_legacy, is_legacy_compatible(rules)).otherwise(
        is_new_compatible(rules)
    )
    exclusions = {
        "no_contract": ~col("has_contract"),
        "other_version": ~holds(is_on_known_version(rules)),
        "not_live": ~holds(is_live(rules)),
        "changed": ~is_ordinary(),
        "before_consent": ~holds(is_since_consent(rules)),
        "early_start": is_legacy & ~holds(starts_after_cutover(rules)),
        "foreign_package": ~compatible,
    }
    return (
        left_join_contracts(tables.leases, select_contract_terms(tables))
        .groupBy(
            "service_version",
            first_matching_label(exclusions, otherwise="counted").alias("outcome"),
        )
        .agg(row_count().alias("leases"))
        .withColumn("share", share_within_group("leases", "service_version"))
    )


def counting_rule_sensitivity(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count monthly new-version leases as published and with one rule at a time dropped or added."""
    tables = Tables(spark, source)
    live, ordinary = is_live(rules), is_ordinary()
    since_consent = is_since_consent(rules)
    compatible = is_new_compatible(rules)
    baseline = live & ordinary & since_consent & compatible
    variants = {
        "baseline": baseline,
        "any_state": ordinary & since_consent & compatible,
        "with_changes": live & since_consent & compatible,
        "any_create_date": live & ordinary & compatible,
        "with_legacy": live & ordinary & since_consent,
        "consent_required": baseline & col("consent_date").isNotNull(),
        "without_start_day": baseline & is_not_on_service_start_day(),
    }
    contracts = select_contract_terms(tables, "sign_date").where(
        is_on_new_version(rules)
    )
    return (
        join_contracts(tables.leases, contracts)
        .groupBy(start_month())
        .agg(*conditional_counts(variants))
    )
