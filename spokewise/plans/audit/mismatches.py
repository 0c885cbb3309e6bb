"""Audit leases whose package does not match their contract terms."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, when

from spokewise.functions.dates import micros_between, start_of_day
from spokewise.functions.measures import safe_ratio, row_count, conditional_counts
from spokewise.functions.packages import (
    has_any_tier,
    has_legacy_package,
    has_no_service,
)
from spokewise.functions.predicates import (
    days_since_service_start,
    is_countable,
    is_not_on_service_start_day,
    is_on_legacy_version,
    is_on_new_version,
    is_since_consent,
    service_start,
)
from spokewise.operators.joins import join_skewed
from spokewise.operators.leases import (
    select_contract_terms,
    get_counted_leases,
    get_new_version_leases,
    with_package_names,
)
from spokewise.operators.skew import fits_broadcast
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.scratch import materialize
from spokewise.sources.tables import Source, Tables


def find_legacy_package_mismatches(
    leases: DataFrame, tables: Tables, rules: Rules, row_id: str = "lease_id"
) -> DataFrame:
    """Return the leases with a legacy package on a new-version contract, joined to their employer.

    Leases booked on the service start day are excluded because they may precede the version switch.
    """
    candidates = leases.where(is_countable(rules) & has_legacy_package(rules))
    contracts = tables.contracts.where(is_on_new_version(rules)).select(
        "contract_id", "partner_id", "sign_date", "consent_date"
    )
    mismatches = (
        join_skewed(candidates, contracts, ["contract_id"], row_id)
        .where(is_since_consent(rules) & is_not_on_service_start_day())
        .withColumn("days_since_service_start", days_since_service_start())
    )
    if not fits_broadcast(tables.employers):
        # Mismatches are usually few. Materialize them so they can be broadcast instead of employers.
        mismatches = materialize(mismatches)
    return join_skewed(mismatches, tables.employers, ["partner_id"], row_id)


def legacy_package_on_new_contract(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List legacy-package leases on new-version contracts, with time since signing and service start.

    Only ordinary leases qualify, so the report's two change-type columns are always null.
    """
    tables = Tables(spark, source)
    mismatches = find_legacy_package_mismatches(tables.leases, tables, rules)
    return with_package_names(mismatches, tables).select(
        "lease_name",
        "change_type_id",
        lit(None).cast("string").alias("change_type_name"),
        "changed",
        col("config_name").alias("package_name"),
        "employer",
        "sign_date",
        "create_date",
        micros_between(start_of_day("sign_date"), "create_date").alias(
            "micros_since_sign"
        ),
        service_start().alias("service_start"),
        "days_since_service_start",
    )


def change_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lookup table of lease change types, as a reference for the audit reports."""
    return Tables(spark, source)["change_type"]


def package_mismatch_by_employer(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List employers with leases that violate their contract's version or mandatory service."""
    tables = Tables(spark, source)
    contracts = select_contract_terms(tables, "partner_id", "is_mandatory")
    mismatch_conditions = {
        "legacy_on_new": is_on_new_version(rules) & has_legacy_package(rules),
        "new_on_legacy": is_on_legacy_version(rules) & has_any_tier(rules),
        "mandatory_without_service": col("is_mandatory") & has_no_service(),
    }
    mismatch_at = when(reduce(or_, mismatch_conditions.values()), col("create_date"))
    total_mismatches = reduce(add, map(col, mismatch_conditions))
    return (
        with_package_names(get_counted_leases(tables.leases, contracts, rules), tables)
        .groupBy("partner_id")
        .agg(
            row_count().alias("leases"),
            *conditional_counts(mismatch_conditions),
            F.max(mismatch_at).alias("last_mismatch_at"),
        )
        .where(total_mismatches > 0)
        .join(tables.employers, "partner_id")
        .select(
            "partner_id",
            "employer",
            "leases",
            *mismatch_conditions,
            safe_ratio(total_mismatches, "leases").alias("mismatch_share"),
            "last_mismatch_at",
        )
    )


def legacy_package_lag_profile(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count legacy packages by weeks since the switch to the new version, to track their phase-out."""
    start_source = when(col("consent_date").isNotNull(), "consent").otherwise("sign")
    lag_week = floor(days_since_service_start() / 7).cast("int")
    weekly_counts = (
        get_new_version_leases(Tables(spark, source), rules, "sign_date")
        .where(service_start().isNotNull())
        .groupBy(start_source.alias("start_source"), lag_week.alias("lag_week"))
        .agg(
            row_count().alias("leases"),
            count_if(has_legacy_package(rules)).alias("legacy_leases"),
        )
    )
    window = Window.partitionBy("start_source")
    legacy_sum = F.sum("legacy_leases")
    cumulative_share = safe_ratio(
        legacy_sum.over(window.orderBy("lag_week")), legacy_sum.over(window)
    )
    return weekly_counts.withColumns(
        {
            "legacy_share": safe_ratio("legacy_leases", "leases"),
            "legacy_share_to_date": cumulative_share,
        }
    )
