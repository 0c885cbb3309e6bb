"""Company groups: employers that share a root (the main employer) in the `parent_id` hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from spokewise.functions.measures import row_count, sum_or_zero
from spokewise.functions.predicates import (
    is_countable,
    is_on_legacy_version,
    is_on_new_version,
    is_running,
)
from spokewise.operators.joins import join_skewed, select_keys_with_marker
from spokewise.operators.paths import follow_links
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def resolve_group_memberships(tables: Tables) -> DataFrame:
    """Return `partner_id`, `main_id`, `depth` and `in_loop` for every employer."""
    partners = tables["partner"].select("id", col("parent_id").alias("next_id"))
    roots = partners.where(isnull("next_id")).select(
        col("id").alias("partner_id"),
        col("id").alias("main_id"),
        lit(0).alias("depth"),
        lit(False).alias("in_loop"),
    )

    # A path ends at an employer with no parent, or at a dangling parent id one hop past the root.
    paths = follow_links(partners.where(isnotnull("next_id")))
    known_ids = select_keys_with_marker(
        partners.select("id").toDF("next_id"), "next_id", "is_known"
    )
    is_known = col("is_known")
    hops = col("hops").cast("int")
    children = join_skewed(paths, known_ids, ["next_id"], "id", "left").select(
        col("id").alias("partner_id"),
        when(is_known, col("next_id")).otherwise(col("last_id")).alias("main_id"),
        when(is_known, hops).otherwise(hops - 1).alias("depth"),
        "in_loop",
    )
    return children.unionByName(roots)


def main_employer_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve every employer to the main employer at the root of its hierarchy, at any depth.

    A main employer has a null or unknown parent. Employers in or below a cycle have no main
    employer.
    """
    tables = Tables(spark, source)
    names = tables.employers.toDF("main_id", "main_name")
    memberships = join_skewed(
        resolve_group_memberships(tables), names, ["main_id"], "partner_id", "left"
    )
    return memberships.select("partner_id", "main_id", "main_name", "depth", "in_loop")


def employer_group_rollout(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute conversion metrics for each company group with a running contract.

    `is_mixed` flags groups that run both versions. Metrics are rolled up from contract to employer
    to group, so that every join is one-to-one.
    """
    tables = Tables(spark, source)
    lease_counts = (
        tables.leases.where(is_countable(rules))
        .groupBy("contract_id")
        .agg(row_count().alias("leases"))
    )
    is_new = is_on_new_version(rules)
    agg_exprs = {
        "contracts": row_count(),
        "employees": sum_or_zero("employee_count"),
        "converted_employees": sum_or_zero("employee_count", where=is_new),
        "leases": sum_or_zero("leases"),
        "on_new": count_if(is_new),
        "on_legacy": count_if(is_on_legacy_version(rules)),
    }
    employer_metrics = (
        tables.contracts.where(is_running(rules))
        .join(lease_counts, "contract_id", "left")
        .groupBy("partner_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return (
        resolve_group_memberships(tables)
        .where(~col("in_loop"))
        .join(employer_metrics, "partner_id", "left")
        .groupBy("main_id")
        .agg(
            row_count().alias("partners"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
        .where(col("contracts") > 0)
        .withColumn("is_mixed", (col("on_new") > 0) & (col("on_legacy") > 0))
        .drop("on_new", "on_legacy")
    )
