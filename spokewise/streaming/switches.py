"""Track how often contracts switch between service versions.

The unit of aggregation is a segment: a run of one contract's consecutive version readings,
summarized by its first and last version and the switches within it. A single reading is a segment,
and `_merge_segments` combines adjacent segments. Readings are merged per hour, then per contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from spokewise.functions.predicates import is_delete, is_on_known_version
from spokewise.operators.changes import change_order, with_change_day
from spokewise.operators.joins import bloom_semi_join, join_skewed
from spokewise.operators.revisions import MergeOnReadTable
from spokewise.operators.skew import materialize_unless_small
from spokewise.operators.windows import build_window
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.store import Transaction
from spokewise.sources.tables import Source, Tables
from spokewise.streaming.history import BatchDayRange
from spokewise.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    run_stream,
    make_empty_table_initializer,
)

SWITCHES = MergeOnReadTable("version_switches", ["contract_id"])
_SWITCHES_SCHEMA = """contract_id bigint, to_new bigint, to_legacy bigint,
    first_switch_at timestamp_ntz, last_switch_at timestamp_ntz, last_version string"""

_READINGS = "version_readings"
_HOUR_KEYS = ["contract_id", "change_day", "hour"]
_HOURLY_SUMMARIES = MergeOnReadTable("version_hours", _HOUR_KEYS)
_SUMMARY_COLUMNS = [
    "to_new",
    "to_legacy",
    "first_switch_at",
    "last_switch_at",
    "last_version",
]


def stream_version_switches(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Track how often and when each contract switched to the new version and back.

    Deletes and unknown versions are ignored. A late-arriving change may fall anywhere in a
    contract's history, so each micro-batch recomputes the affected hours and then re-merges their
    contracts' hourly summaries. Only those contracts are written; other jobs read the result with
    `SWITCHES.read(TableStore(spark, output_dir).snapshot())`.
    """
    tables = Tables(spark, source)
    readings = (
        tables.stream("contract_feed", pace.files_per_batch)
        .where(~is_delete() & is_on_known_version(rules))
        .select(
            col("id").alias("contract_id"), "changed_at", "change_id", "service_version"
        )
        .withColumn("hour", hour("changed_at"))
        .transform(with_change_day)
    )
    initial_versions = tables.contracts.where(is_on_known_version(rules)).select(
        "contract_id", "service_version"
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        day_range = BatchDayRange.of(batch_df)
        new_readings = txn.append(_READINGS, day_range.unseen(batch_df, txn[_READINGS]))
        if not new_readings.isEmpty():
            _recompute_hourly_summaries(
                txn,
                new_readings,
                day_range.cut(txn[_READINGS]),
                initial_versions,
                rules,
            )
            _recompute_contract_summaries(txn, new_readings, rules)

    job_signature = f"{SWITCHES.name} in revisions {rules.to_json()}"
    initialize = make_empty_table_initializer(
        {_READINGS: readings.schema, SWITCHES.name: _SWITCHES_SCHEMA}
    )
    return SWITCHES.read(
        run_stream(readings, output_dir, pace, job_signature, initialize, process_batch)
    )


def _recompute_hourly_summaries(
    txn: Transaction,
    new_readings: DataFrame,
    readings: DataFrame,
    initial_versions: DataFrame,
    rules: Rules,
) -> None:
    """Upsert the summary of each contract and hour that appears in `new_readings`.

    On a contract's first change, its pre-feed version is stored as a row with a null day and hour.
    """
    affected_hours = new_readings.select(*_HOUR_KEYS).distinct()
    affected_readings = join_skewed(
        readings, affected_hours, _HOUR_KEYS, "change_id", "left_semi"
    )
    hourly_summaries = _merge_segments(
        _readings_to_segments(affected_readings), _HOUR_KEYS, rules, like=readings
    )

    new_ids = new_readings.select("contract_id").distinct()
    if _HOURLY_SUMMARIES.name in txn:
        existing_ids = bloom_semi_join(
            txn[_HOURLY_SUMMARIES.name].select("contract_id"), new_ids, "contract_id"
        ).distinct()
        new_ids = materialize_unless_small(
            new_ids.join(existing_ids, "contract_id", "left_anti")
        )
    if _HOURLY_SUMMARIES.name not in txn or not new_ids.isEmpty():
        initial_segments = _readings_to_segments(
            bloom_semi_join(initial_versions, new_ids, "contract_id")
        )
        hourly_summaries = hourly_summaries.unionByName(
            initial_segments.drop("service_version"), allowMissingColumns=True
        )
    _HOURLY_SUMMARIES.revise(txn, hourly_summaries)


def _recompute_contract_summaries(
    txn: Transaction, new_readings: DataFrame, rules: Rules
) -> None:
    """Upsert the result row of each contract that appears in `new_readings`.

    Adding a reading never reduces a contract's switch count to zero, so no deletes are needed.
    """
    hourly_summaries = materialize_unless_small(
        _HOURLY_SUMMARIES.read(txn, new_readings.select("contract_id").distinct())
    )
    switched = _merge_segments(
        hourly_summaries, ["contract_id"], rules, like=hourly_summaries
    ).where("last_switch_at IS NOT NULL")
    SWITCHES.revise(txn, switched.select("contract_id", *_SUMMARY_COLUMNS))


def _readings_to_segments(readings: DataFrame) -> DataFrame:
    version = col("service_version")
    null_timestamp = lit(None).cast("timestamp_ntz")
    return readings.withColumns(
        {
            "first_version": version,
            "last_version": version,
            "to_new": lit(0),
            "to_legacy": lit(0),
            "first_switch_at": null_timestamp,
            "last_switch_at": null_timestamp,
        }
    )


def _merge_segments(
    segments: DataFrame, keys: list[str], rules: Rules, like: DataFrame
) -> DataFrame:
    """Merge each key's segments into one. `changed_at` and `change_id` mark a segment's start."""
    first_version = col("first_version")
    boundary_switch_at = when(col("version_before") != first_version, col("changed_at"))
    target_versions = {"to_new": rules.new_version, "to_legacy": rules.legacy_version}
    switch_counts = [
        (F.sum(name) + count_if(isnotnull("seam") & (first_version == version))).alias(
            name
        )
        for name, version in target_versions.items()
    ]
    return (
        build_window(segments, keys, ["changed_at", "change_id"], like)
        .with_previous("last_version", "version_before")
        .rows()
        .withColumn("seam", boundary_switch_at)
        .groupBy(*keys)
        .agg(
            F.min(struct("changed_at", "change_id", "first_version")).alias(
                "beginning"
            ),
            max_by("last_version", change_order()).alias("last_version"),
            *switch_counts,
            F.min(least("seam", "first_switch_at")).alias("first_switch_at"),
            F.max(greatest("seam", "last_switch_at")).alias("last_switch_at"),
        )
        .select(*keys, "beginning.*", *_SUMMARY_COLUMNS)
    )
