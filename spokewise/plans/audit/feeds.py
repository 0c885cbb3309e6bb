"""Audit reports on event ordering in the change feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from spokewise.functions.dates import to_day, whole_seconds_between
from spokewise.functions.measures import row_count
from spokewise.functions.predicates import is_distinct_from, is_delete, is_insert
from spokewise.operators.changes import (
    change_order,
    get_latest_changes,
    deduplicate_by_key,
    with_change_day,
)
from spokewise.operators.joins import join_skewed
from spokewise.operators.windows import RunningAggregate, build_window
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables

_ABSENT, _NO_STATE = "(absent)", "(null)"


def feed_lateness_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report late, duplicate and out-of-order changes per feed and day.

    Use it to decide when a period can be closed. A change is late if it arrives on a later day, and
    out of order (`overtaken`) if a later change to the same id arrived before it.
    """
    tables = Tables(spark, source)
    return _summarize_lateness(tables, "contract_feed").unionByName(
        _summarize_lateness(tables, "leasing_feed")
    )


def _summarize_lateness(tables: Tables, feed_name: str) -> DataFrame:
    changes = (
        tables[feed_name]
        .groupBy("change_id", "id", "changed_at", "received_at")
        .agg(row_count().alias("deliveries"))
    )
    # Break event time ties by descending arrival, so tied changes never lower each other's minimum.
    newest_first = [desc("changed_at"), desc("received_at"), "change_id"]
    changes = (
        build_window(changes, ["id"], newest_first, like=tables[feed_name])
        .with_running(RunningAggregate("first_arrival", F.min, "received_at"))
        .rows()
        .transform(with_change_day)
    )
    return changes.groupBy(lit(feed_name).alias("feed"), "change_day").agg(
        F.sum("deliveries").alias("deliveries"),
        row_count().alias("changes"),
        count_if(to_day("received_at") > col("change_day")).alias("late_changes"),
        count_if(col("first_arrival") < col("received_at")).alias("overtaken"),
        F.max(whole_seconds_between("changed_at", "received_at")).alias(
            "max_delay_seconds"
        ),
    )


def lease_version_at_creation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each inserted lease's contract version at insert time with the current version.

    This is an as-of join. Lease inserts and contract changes are unioned into one timeline and the
    latest change is forward-filled, which avoids joining each lease to all its contract's changes.
    """
    tables = Tables(spark, source)
    metadata_cols = ["id", "changed_at", "change_id"]
    inserts = (
        tables["leasing_feed"].where(is_insert()).select(*metadata_cols, "contract_id")
    )
    first_inserts = deduplicate_by_key(inserts, ["id"], min_by, change_order()).select(
        "contract_id", "changed_at", col("id").alias("lease_id")
    )
    version = when(~is_delete(), col("service_version")).alias("version")
    changes = get_latest_changes(
        tables["contract_feed"].select(*metadata_cols, version), "changed_at"
    ).select(
        col("id").alias("contract_id"),
        "changed_at",
        struct("changed_at", "version").alias("change"),
    )

    # Contract changes have a null lease id, so they sort before inserts with the same timestamp.
    events = first_inserts.unionByName(changes, allowMissingColumns=True)
    contract_ids = inserts.select("contract_id").union(
        tables["contract_feed"].select("id")
    )
    leases = (
        build_window(
            events, ["contract_id"], ["changed_at", "lease_id"], like=contract_ids
        )
        .with_running(
            RunningAggregate("change_then", F.max, "change", overall="change_now")
        )
        .rows()
        .where(isnotnull("lease_id"))
    )
    return (
        join_skewed(
            leases, tables.contracts, ["contract_id"], "lease_id", "left", like=inserts
        )
        .select(
            "lease_id",
            "contract_id",
            col("changed_at").alias("entered_at"),
            _version_after("change_then").alias("version_then"),
            _version_after("change_now").alias("version_now"),
        )
        .withColumn("differs", is_distinct_from("version_then", "version_now"))
    )


def _version_after(change_col: str) -> Column:
    initial_version = when(col(change_col).isNull(), col("service_version"))
    return initial_version.otherwise(col(f"{change_col}.version"))


def lease_state_transitions(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count lease state transitions and their net effect on the number of live leases.

    A lease's state is `(absent)` before it is inserted and after it is deleted.
    """
    tables = Tables(spark, source)
    feed = tables["leasing_feed"]
    state = coalesce("state", lit(_NO_STATE))
    initial_states = (
        tables["leasing"]
        .join(feed.select("id").distinct(), "id", "left_semi")
        .select("id", state.alias("to_state"))
    )
    changes = feed.select(
        "id",
        "changed_at",
        "change_id",
        when(is_delete(), _ABSENT).otherwise(state).alias("to_state"),
    ).distinct()
    states = changes.unionByName(initial_states, allowMissingColumns=True)

    was_live, is_now_live = (
        col(name).isin(*rules.live_states).cast("int")
        for name in ("from_state", "to_state")
    )
    return (
        build_window(states, ["id"], ["changed_at", "change_id"], like=feed)
        .with_previous("to_state", "from_state")
        .rows()
        .fillna(_ABSENT, subset="from_state")
        .where(
            col("change_id").isNotNull() & is_distinct_from("from_state", "to_state")
        )
        .groupBy("from_state", "to_state")
        .agg(row_count().alias("transitions"), count_distinct("id").alias("leases"))
        .withColumn("live_effect", col("transitions") * (is_now_live - was_live))
    )
