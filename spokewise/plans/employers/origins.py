"""Classify newly signed contracts as new business or as coming from a known employer."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spokewise.functions.labels import first_matching_label
from spokewise.functions.predicates import is_existing, is_on_new_version, is_running
from spokewise.operators.leases import join_employers
from spokewise.operators.windows import with_group_aggregates
from spokewise.plans.employers.groups import resolve_group_memberships
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.scratch import materialize
from spokewise.sources.tables import Source, Tables

# Match levels, strongest first. Each also names the column holding that level's earliest contract.
_ORIGINS = ("same_employer", "same_group", "same_name")


def new_employer_origin(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Identify which contracts that the dashboard counts as new come from a known employer.

    `origin` is the first match level (same employer, company group or name) with a contract signed
    on an earlier date, in any state or version. `first_contract_id` is the earliest such contract.
    Without a match, `origin` is `new`, or `unknown` if the contract has no employer record.
    """
    tables = Tables(spark, source)
    contracts = tables.contracts.where(
        is_on_new_version(rules) & is_running(rules) & ~is_existing(rules)
    )
    signed_earlier = {
        name: col(f"{name}.sign_date") < col("sign_date") for name in _ORIGINS
    }
    first_ids = [
        when(signed_earlier[name], col(f"{name}.contract_id")) for name in _ORIGINS
    ]
    origin = first_matching_label(
        {"unknown": isnull("same_employer"), **signed_earlier}, otherwise="new"
    )
    return join_employers(contracts, _first_contracts(tables), "left").select(
        "contract_id",
        "sign_date",
        "employee_count",
        origin.alias("origin"),
        coalesce(*first_ids).alias("first_contract_id"),
    )


def _first_contracts(tables: Tables) -> DataFrame:
    """Return the earliest contract at each match level for every employer with a signed contract.

    A missing group or name falls back to the employer's own id, so it adds no further matches.
    """
    first_by_employer = (
        tables.contracts.where(isnotnull("sign_date"))
        .groupBy("partner_id")
        .agg(F.min(struct("sign_date", "contract_id")).alias("same_employer"))
    )
    # Normalised names never start with a space, so this fallback cannot collide with one.
    fallback_name = concat(lit(" "), col("partner_id").cast("string"))
    employers = materialize(
        first_by_employer.join(tables.employers, "partner_id")
        .join(resolve_group_memberships(tables), "partner_id")
        .select(
            "partner_id",
            "same_employer",
            coalesce("main_id", "partner_id").alias("main_id"),
            coalesce(_normalize_name("employer"), fallback_name).alias("name"),
        )
    )
    first_contract = F.min("same_employer")
    with_group_match = with_group_aggregates(
        employers, ["main_id"], same_group=first_contract
    )
    with_name_match = with_group_aggregates(
        with_group_match, ["name"], like=employers, same_name=first_contract
    )
    return with_name_match.select("partner_id", *_ORIGINS)


def _normalize_name(column: str) -> Column:
    """NFC-normalise, lowercase and trim spaces from a name column; empty results become null."""

    # Spark has no built-in function for Unicode normalisation.
    @arrow_udf("string")
    def normalize_udf(names: pa.Array) -> pa.Array:
        nfc_names = (
            unicodedata.normalize("NFC", name or "") for name in names.to_pylist()
        )
        return pa.array(
            [name.lower().strip(" ") or None for name in nfc_names], pa.string()
        )

    return normalize_udf(column)
