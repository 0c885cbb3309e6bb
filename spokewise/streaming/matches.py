"""Stream-stream join of the two change feeds, matching consents to subsequent bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, isnull, sequence, unix_date

from spokewise.functions.dates import to_day, whole_seconds_between
from spokewise.functions.predicates import is_delete, is_insert, is_on_new_version
from spokewise.operators.changes import with_change_day
from spokewise.operators.joins import join_many_to_many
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

MATCHES = "consent_lease_matches"
_MATCHES_SCHEMA = """consent_change_id bigint, lease_change_id bigint, contract_id bigint,
    lease_id bigint, config_id bigint, seconds_after_consent bigint"""

_EVENTS = "consents_and_bookings"
_SECONDS_PER_DAY = 86_400


def stream_consent_lease_match(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    within_days: int = 30,
) -> DataFrame:
    """Match consent events to leases booked on the same contract in the next `within_days` days.

    Used to measure a campaign's effect. A consent event is a change to a new-version contract whose
    consent date equals the change date. Either side may arrive first, with unbounded delay: a match
    is appended in the micro-batch in which the second side arrives.
    """
    tables = Tables(spark, source)
    consents = (
        tables.stream("contract_feed", pace.files_per_batch)
        .where(~is_delete() & is_on_new_version(rules))
        .where(col("consent_date") == to_day("changed_at"))
        .select("change_id", "changed_at", col("id").alias("contract_id"))
    )
    bookings = (
        tables.stream("leasing_feed", pace.files_per_batch)
        .where(is_insert() & col("contract_id").isNotNull())
        .withColumnRenamed("id", "lease_id")
        .select("change_id", "changed_at", "contract_id", "lease_id", "config_id")
    )
    events = (
        consents.unionByName(bookings, allowMissingColumns=True)
        .withColumn("is_consent", isnull("lease_id"))
        .transform(with_change_day)
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        day_range = BatchDayRange.of(batch_df)
        history = day_range.cut(txn[_EVENTS], within_days)
        new_events = txn.append(
            _EVENTS, day_range.unseen(batch_df, txn[_EVENTS], "is_consent")
        )
        new_consent_matches = _matches(
            new_events, history.unionByName(new_events), within_days
        )
        txn.append(
            MATCHES,
            new_consent_matches.unionByName(_matches(history, new_events, within_days)),
        )

    job_signature = f"{MATCHES} {within_days} {rules.to_json()}"
    initialize = make_empty_table_initializer(
        {_EVENTS: events.schema, MATCHES: _MATCHES_SCHEMA}
    )
    return run_stream(
        events, output_dir, pace, job_signature, initialize, process_batch
    )[MATCHES]


def _matches(
    consent_source: DataFrame, booking_source: DataFrame, within_days: int
) -> DataFrame:
    """Range join on contract and week, exploding each consent into every week its window overlaps.

    Binning by week spreads out hot contracts and compares each booking only with nearby consents. A
    week that still has too many pairs is split across many tasks.
    """
    epoch_day = unix_date(to_day("changed_at"))
    week = floor(epoch_day / 7)
    last_week = floor((epoch_day + within_days) / 7)
    consents = consent_source.where("is_consent").select(
        col("change_id").alias("consent_change_id"),
        col("changed_at").alias("consented_at"),
        "contract_id",
        explode(sequence(week, last_week)).alias("week"),
    )
    elapsed_seconds = whole_seconds_between("consented_at", "changed_at")
    bookings = booking_source.where(~col("is_consent")).withColumn("week", week)
    join_keys = ["contract_id", "week"]
    return (
        join_many_to_many(
            bookings, consents, join_keys, "change_id", "consent_change_id"
        )
        .where(elapsed_seconds.between(0, within_days * _SECONDS_PER_DAY - 1))
        .select(
            "consent_change_id",
            col("change_id").alias("lease_change_id"),
            "contract_id",
            "lease_id",
            "config_id",
            elapsed_seconds.alias("seconds_after_consent"),
        )
    )
