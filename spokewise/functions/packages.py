"""Classify a lease's service package by its `config_id` and the corresponding `config_name`."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from spokewise.functions.predicates import is_on_new_version, starts_after_cutover
from spokewise.rules import Rules

TIERS = ("basic", "comfort", "unlimited")


def has_service() -> Column:
    return col("config_id").isNotNull()


def has_no_service() -> Column:
    return col("config_id").isNull()


def has_legacy_package(rules: Rules) -> Column:
    return col("config_id").isin(*rules.legacy_package_ids)


def is_legacy_compatible(rules: Rules) -> Column:
    """Match leases with a legacy package or no package."""
    return has_no_service() | has_legacy_package(rules)


def is_new_compatible(rules: Rules) -> Column:
    """Match leases with a non-legacy package or no package."""
    return has_no_service() | ~has_legacy_package(rules)


def is_in_dataset_total(rules: Rules) -> Column:
    """Match counted leases that contribute to the `leases` column of their version's dataset."""
    in_legacy_dataset = is_legacy_compatible(rules) & starts_after_cutover(rules)
    return when(is_on_new_version(rules), is_new_compatible(rules)).otherwise(
        in_legacy_dataset
    )


def legacy_package_conditions(rules: Rules) -> dict[str, Column]:
    """Return one condition per legacy package, matched by ID."""
    config_id = col("config_id")
    return {
        "inspection": config_id == rules.inspection_id,
        "full_service": config_id == rules.full_service_id,
    }


def tier_conditions(rules: Rules) -> dict[str, Column]:
    """Return one condition per new tier, matched by name. A name may match several or none."""
    config_name = col("config_name")
    markers = (rules.basic_marker, rules.comfort_marker, rules.unlimited_marker)
    return {tier: config_name.contains(marker) for tier, marker in zip(TIERS, markers)}


def has_any_tier(rules: Rules) -> Column:
    return reduce(or_, tier_conditions(rules).values())


def legacy_split_conditions(rules: Rules) -> dict[str, Column]:
    """Return the conditions for the dashboard's legacy-version package columns."""
    return {**legacy_package_conditions(rules), "no_service": has_no_service()}


def tier_split_conditions(rules: Rules) -> dict[str, Column]:
    """Return the conditions for the dashboard's new-version package columns."""
    return {**tier_conditions(rules), "no_service": has_no_service()}
