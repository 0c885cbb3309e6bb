"""Data quality checks for the assumptions behind the dashboard metrics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spokewise.functions.dates import to_day
from spokewise.functions.labels import all_matching_labels
from spokewise.functions.measures import row_count, conditional_counts
from spokewise.functions.packages import (
    has_legacy_package,
    has_service,
    tier_conditions,
)
from spokewise.functions.predicates import (
    has_opted_out,
    has_start,
    holds,
    is_live,
    is_on_known_version,
    is_on_new_version,
    is_ordinary,
)
from spokewise.operators.joins import join_lookup, select_keys_with_marker
from spokewise.operators.leases import left_join_contracts, join_employers
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.schemas import LEASING_SCHEMA
from spokewise.sources.spreadsheet import publish_csv_file
from spokewise.sources.store import TableStore
from spokewise.sources.tables import Source, Tables

VALID = "valid_leases"
QUARANTINE = "lease_quarantine"


def _leases_with_links(tables: Tables) -> DataFrame:
    """Return all leases with their contract columns and a match flag for each foreign key."""
    leases = left_join_contracts(tables.leases, tables.contracts)
    leases = join_lookup(
        leases,
        select_keys_with_marker(tables.packages, "config_id", "has_config"),
        "config_id",
    )
    change_type_keys = select_keys_with_marker(
        tables.change_types, "change_type_id", "has_change_type"
    )
    return join_lookup(leases, change_type_keys, "change_type_id")


def _foreign_key_violations() -> dict[str, Column]:
    return {
        "no_contract": ~col("has_contract"),
        "unknown_config": has_service() & col("has_config").isNull(),
        "unknown_change_type": ~is_ordinary() & col("has_change_type").isNull(),
    }


def _count_violations(
    table_name: str, df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    conditions = {
        f"{table_name}_{name}": condition for name, condition in violations.items()
    }
    counts = df.agg(row_count().alias("checked"), *conditional_counts(conditions))
    return counts.unpivot("checked", list(conditions), "rule_name", "failed")


def source_quality_report(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count checked and failed rows per quality rule, evaluating each table's rules in one pass."""
    tables = Tables(spark, source)
    lease_violations = {
        **_foreign_key_violations(),
        "missing_date": col("create_date").isNull() | ~has_start(),
    }

    partner_keys = select_keys_with_marker(
        tables.employers, "partner_id", "has_partner"
    )
    contracts = join_employers(tables.contracts, partner_keys, "left")
    contract_violations = {
        "no_partner": col("has_partner").isNull(),
        "bad_version": ~holds(is_on_known_version(rules)),
        "bad_employees": ~holds(col("employee_count") >= 0),
        "consent_before_sign": col("consent_date") < col("sign_date"),
        "opt_out_on_new": has_opted_out(rules) & is_on_new_version(rules),
    }

    tier_match_count = reduce(
        add, (condition.cast("int") for condition in tier_conditions(rules).values())
    )
    package_violations = {
        "unclear_tier": ~has_legacy_package(rules) & ~holds(tier_match_count == 1)
    }

    return (
        _count_violations("leasing", _leases_with_links(tables), lease_violations)
        .unionByName(_count_violations("contract", contracts, contract_violations))
        .unionByName(_count_violations("config", tables.packages, package_violations))
        .select("rule_name", "checked", "failed")
    )


def publish_source_quality_report(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the source rows that violate each quality rule and publish the report as a CSV file."""
    report = source_quality_report(spark, source, rules)
    return publish_csv_file(report, output_dir, "source_quality_report")


def validate_leases(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Split leases into valid and quarantine tables, and return each quarantined lease's violations.

    Both tables are written in one pass and hold full records, so together they reproduce the input.
    """
    violations = {
        **_foreign_key_violations(),
        "no_create_date": col("create_date").isNull(),
        "no_start_date": is_live(rules) & ~has_start(),
        "before_signing": to_day("create_date") < col("sign_date"),
    }
    checked_leases = (
        _leases_with_links(Tables(spark, source))
        .withColumnsRenamed({"lease_id": "id", "lease_name": "name"})
        .select(*LEASING_SCHEMA.names, all_matching_labels(violations).alias("reasons"))
    )
    target_table = when(col("reasons") == "", VALID).otherwise(QUARANTINE)
    with TableStore(spark, output_dir).transaction() as txn:
        txn.clear(VALID, LEASING_SCHEMA)
        txn.clear(QUARANTINE, checked_leases.schema)
        txn.append_routed(
            checked_leases,
            target_table,
            {VALID: LEASING_SCHEMA.names, QUARANTINE: checked_leases.columns},
        )
    return txn[QUARANTINE].select(col("id").alias("lease_id"), "contract_id", "reasons")
