"""Denormalized lease fact table, so that dashboard queries need no joins or business rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokewise.functions.dates import start_month
from spokewise.functions.labels import first_matching_label
from spokewise.functions.packages import (
    has_no_service,
    legacy_package_conditions,
    tier_conditions,
)
from spokewise.functions.predicates import (
    holds,
    is_free_choice,
    is_live,
    is_ordinary,
    is_since_consent,
    starts_in,
)
from spokewise.operators.leases import (
    left_join_contracts,
    join_employers,
    with_package_names,
)
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.session import run_concurrently
from spokewise.sources.store import TableStore
from spokewise.sources.tables import Source, SourceError, Tables

TABLE = "lease_facts"


def store_lease_facts(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    months: Sequence[date | None] | None = None,
) -> DataFrame:
    """Write one fact row per lease with its employer, version, package class and filter flags.

    The table is partitioned by start month. If `months` is given (the first day of each month, or
    None for a null start date), only those partitions are rebuilt. Nothing is committed unless
    every lease has exactly one row.
    """
    tables = Tables(spark, source)
    leases = tables.leases if months is None else tables.leases.where(starts_in(months))
    with TableStore(spark, output_dir).transaction() as txn:
        facts = _build_lease_facts(leases, tables, rules)
        written_facts = txn.replace_partitions(TABLE, facts, "start_month", months)
        fact_count, lease_count = run_concurrently(
            spark, written_facts.count, leases.count
        )
        if fact_count != lease_count:
            raise SourceError(
                f"{fact_count} fact rows for {lease_count} leases: a joined id is repeated"
            )
    return written_facts if months is None else txn[TABLE]


def _build_lease_facts(leases: DataFrame, tables: Tables, rules: Rules) -> DataFrame:
    contracts = join_employers(tables.contracts, tables.employers, "left")
    package_conditions = {
        "none": has_no_service(),
        **legacy_package_conditions(rules),
        **tier_conditions(rules),
    }
    return with_package_names(left_join_contracts(leases, contracts), tables).select(
        "lease_id",
        "contract_id",
        "partner_id",
        "employer",
        "service_version",
        start_month(),
        first_matching_label(package_conditions, otherwise="other").alias("package"),
        holds(is_live(rules)).alias("is_live"),
        is_ordinary().alias("is_ordinary"),
        holds(is_free_choice()).alias("is_foc"),
        holds(col("has_contract") & is_since_consent(rules)).alias("since_consent"),
    )
