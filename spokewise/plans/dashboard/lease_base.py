"""Base lease data for all dashboard metrics, either row-level or pre-aggregated.

Both forms have the same columns, and `weight` is the number of leases a row represents. A single
dataset reads the row-level form, and Spark pushes that dataset's filters down to the scans. A full
refresh pre-aggregates the leases once so that all datasets share one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct

from spokewise.functions.dates import start_month
from spokewise.functions.predicates import (
    is_live,
    is_on_known_version,
    is_ordinary,
    starts_after_cutover,
)
from spokewise.operators.leases import select_contract_terms, filter_since_consent
from spokewise.rules import Rules
from spokewise.sources.tables import Tables

WEIGHT_COLUMN = "weight"


def dashboard_leases(tables: Tables, rules: Rules) -> DataFrame:
    """Return live leases, ordinary or changed, created since their contract's consent date."""
    contracts = select_contract_terms(tables, "is_mandatory").where(
        is_on_known_version(rules)
    )
    leases = filter_since_consent(tables.leases.where(is_live(rules)), contracts, rules)
    return leases.withColumn(WEIGHT_COLUMN, lit(1))


def preaggregate_leases(leases: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate leases to the grain required by the dashboard metrics.

    Where metrics use only an expression derived from a column, group by that expression and keep
    one representative value of the column.
    """
    derived_keys = {
        "start_date": struct(start_month(), starts_after_cutover(rules)),
        "change_type_id": is_ordinary(),
        "consent_date": isnull("consent_date"),
    }
    group_keys = ["service_version", "is_mandatory", "state", "config_id"]
    return (
        leases.groupBy(*group_keys, *derived_keys.values())
        .agg(
            *(F.max(name).alias(name) for name in derived_keys),
            F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
        )
        .select(*group_keys, *derived_keys, WEIGHT_COLUMN)
    )
