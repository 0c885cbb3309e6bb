"""Joins between leases, contracts and employers, and filters for leases the dashboard counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from spokewise.functions.predicates import (
    is_countable,
    is_on_known_version,
    is_on_new_version,
    is_since_consent,
)
from spokewise.operators.joins import join_skewed, join_lookup
from spokewise.rules import Rules
from spokewise.sources.tables import Tables


def select_contract_terms(tables: Tables, *extra_cols: str) -> DataFrame:
    """Select the contract columns that determine whether a lease counts, plus `extra_cols`.

    Join size estimates depend on the selected columns, so request only those that are needed.
    """
    return tables.contracts.select(
        "contract_id", "service_version", "consent_date", *extra_cols
    )


def join_contracts(
    leases: DataFrame, contracts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join leases to contracts, handling skew on `contract_id`."""
    return join_skewed(leases, contracts, ["contract_id"], "lease_id", how)


def left_join_contracts(leases: DataFrame, contracts: DataFrame) -> DataFrame:
    """Left join leases to contracts and flag matches in `has_contract`."""
    joined = join_contracts(
        leases, contracts.withColumn("has_contract", lit(True)), "left"
    )
    return joined.withColumn("has_contract", isnotnull("has_contract"))


def join_employers(
    contracts: DataFrame, employers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join contracts to employers, handling skew on `partner_id`."""
    return join_skewed(contracts, employers, ["partner_id"], "contract_id", how)


def with_package_names(leases: DataFrame, tables: Tables) -> DataFrame:
    return join_lookup(leases, tables.packages, "config_id")


def filter_since_consent(
    leases: DataFrame, contracts: DataFrame, rules: Rules
) -> DataFrame:
    """Join leases to contracts and keep those created since the contract's consent date."""
    return join_contracts(leases, contracts).where(is_since_consent(rules))


def get_counted_leases(
    leases: DataFrame, contracts: DataFrame, rules: Rules
) -> DataFrame:
    """Return the live, ordinary leases on `contracts` that were created since the consent date."""
    return filter_since_consent(leases.where(is_countable(rules)), contracts, rules)


def get_new_version_leases(tables: Tables, rules: Rules, *extra_cols: str) -> DataFrame:
    contracts = select_contract_terms(tables, *extra_cols).where(
        is_on_new_version(rules)
    )
    return get_counted_leases(tables.leases, contracts, rules)


def get_known_version_leases(
    tables: Tables, rules: Rules, *extra_cols: str
) -> DataFrame:
    contracts = select_contract_terms(tables, *extra_cols).where(
        is_on_known_version(rules)
    )
    return get_counted_leases(tables.leases, contracts, rules)
