"""Update monthly lease counts incrementally from the change feeds, without a full recompute."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokewise.functions.dates import start_month
from spokewise.functions.labels import first_matching_label
from spokewise.functions.measures import row_count
from spokewise.functions.predicates import (
    has_start,
    is_countable,
    is_on_known_version,
    is_on_new_version,
    starts_after_cutover,
)
from spokewise.operators.changes import get_modified_ids, apply_changes
from spokewise.operators.counts import add_counts, negate_counts
from spokewise.operators.joins import join_skewed, bloom_prefilter
from spokewise.operators.leases import get_counted_leases
from spokewise.operators.mirror import MirrorTable
from spokewise.operators.skew import fits_broadcast, materialize_unless_small
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.session import run_concurrently
from spokewise.sources.arrivals import read_unmerged_rows
from spokewise.sources.scratch import materialize
from spokewise.sources.store import Snapshot, TableStore, Transaction
from spokewise.sources.tables import Source, Tables

COUNTS_TABLE = "monthly_lease_counts"

_KEYS = ["service_version", "start_month"]
_LEASES = MirrorTable("counted_leasing")
_CONTRACTS = MirrorTable("contract_terms")


def update_monthly_counts(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge both change feeds into the stored monthly counts and return a per-month diff.

    The first run loads the counts and the source columns they depend on. Every run then reads only
    new feed files, retracts the affected leases' previous counts and adds their current counts.
    Unaffected leases are not shuffled, and nothing is written if there are no new files. Counts and
    merged changes are committed atomically, so an interrupted run leaves the store consistent.
    """
    tables = Tables(spark, source)
    store = TableStore(spark, output_dir)
    with store.transaction() as before:
        before.require_note("rules", rules.to_json())
        if COUNTS_TABLE not in before:
            _run_initial_load(before, tables, rules)
    with store.transaction() as after:
        _merge_changes(before, after, tables, rules)
    return _diff_counts(before[COUNTS_TABLE], after[COUNTS_TABLE])


def _monthly_counts(leasing: DataFrame, contract: DataFrame, rules: Rules) -> DataFrame:
    contracts = contract.withColumnRenamed("id", "contract_id").where(
        is_on_known_version(rules)
    )
    leases = leasing.withColumnRenamed("id", "lease_id").where(has_start())
    return (
        get_counted_leases(leases, contracts, rules)
        .where(is_on_new_version(rules) | starts_after_cutover(rules))
        .groupBy("service_version", start_month())
        .agg(row_count().alias("leases"))
    )


def _run_initial_load(txn: Transaction, tables: Tables, rules: Rules) -> None:
    # Only countable leases need to be mirrored, since every change record carries the full row.
    leasing = (
        tables["leasing"]
        .where(is_countable(rules))
        .select(
            "id", "contract_id", "create_date", "start_date", "state", "change_type_id"
        )
    )
    contract = tables["contract"].select("id", "service_version", "consent_date")
    run_concurrently(
        tables.spark,
        lambda: _LEASES.load(txn, leasing),
        lambda: _CONTRACTS.load(txn, contract),
        lambda: txn.replace(COUNTS_TABLE, _monthly_counts(leasing, contract, rules)),
    )


def _merge_changes(
    before: Snapshot, txn: Transaction, tables: Tables, rules: Rules
) -> None:
    def merge_feed(mirror: MirrorTable, feed_name: str) -> DataFrame | None:
        unmerged_rows = read_unmerged_rows(txn, tables, feed_name)
        changes = None if unmerged_rows is None else mirror.merge(txn, unmerged_rows)
        return None if changes is None or changes.isEmpty() else changes

    lease_changes, contract_changes = run_concurrently(
        tables.spark,
        lambda: merge_feed(_LEASES, "leasing_feed"),
        lambda: merge_feed(_CONTRACTS, "contract_feed"),
    )
    affected_id_dfs = [] if lease_changes is None else [lease_changes.select("id")]
    if contract_changes is not None:
        affected_id_dfs.append(_lease_ids_with_changed_terms(before, contract_changes))
    if not affected_id_dfs:
        return

    old_leases = materialize(
        _LEASES.read_ids(before, reduce(DataFrame.union, affected_id_dfs))
    )
    new_leases = (
        old_leases
        if lease_changes is None
        else apply_changes(old_leases, lease_changes)
    )
    contract_ids = old_leases.select("contract_id")
    if lease_changes is not None:
        contract_ids = contract_ids.union(lease_changes.select("contract_id"))
    contract_ids = contract_ids.distinct().toDF("id")

    old_counts = _monthly_counts(
        old_leases, _CONTRACTS.read_ids(before, contract_ids), rules
    )
    new_counts = _monthly_counts(
        new_leases, _CONTRACTS.read_ids(txn, contract_ids), rules
    )
    txn.replace(
        COUNTS_TABLE,
        add_counts(
            _KEYS, before[COUNTS_TABLE], negate_counts(old_counts, _KEYS), new_counts
        ),
    )


def _lease_ids_with_changed_terms(
    before: Snapshot, contract_changes: DataFrame
) -> DataFrame:
    """Return the ids of leases whose contract terms changed, possibly with a few false positives.

    Most contract changes only update the employee count, which does not affect lease counts.
    """
    old_contracts = _CONTRACTS.read_ids(before, contract_changes)
    modified_ids = materialize_unless_small(
        get_modified_ids(old_contracts, contract_changes).toDF("contract_id")
    )
    leases = _LEASES.versions(before).select("id", "contract_id")
    if not fits_broadcast(modified_ids):
        leases = materialize(bloom_prefilter(leases, modified_ids, "contract_id"))
    return materialize_unless_small(
        join_skewed(leases, modified_ids, ["contract_id"], "id", "left_semi").select(
            "id"
        )
    )


def _diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    old_count = col("leases_before")
    new_count = col("leases_after")
    actions = {
        "inserted": old_count.isNull(),
        "deleted": new_count.isNull(),
        "updated": old_count != new_count,
    }
    return (
        before.withColumnRenamed("leases", "leases_before")
        .join(after.withColumnRenamed("leases", "leases_after"), _KEYS, "full")
        .withColumn("action", first_matching_label(actions, otherwise="unchanged"))
    )
