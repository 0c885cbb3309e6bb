"""Streaming results match batch results regardless of arrival order, batching or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokewise import Rules, SourceError, TableStore
from spokewise.operators import mirror
from spokewise.sources.files import HadoopFileSystem
from spokewise.sources.tables import Tables
from spokewise.streaming import alerts, lease_counts, matches, switches, upserts
from spokewise.streaming.runner import TriggerConfig
from tests.support.compare import collect_sorted_rows
from tests.support.sources import add_file, make_change_row, contract, lease, moment

# Each job's streaming source tables and the last table it writes in a micro-batch.
STREAMS = {
    "stream_tier_split": (["leasing"], lease_counts.TIER_SPLIT),
    "stream_rolling_bookings": (["leasing"], lease_counts.ROLLING_BOOKINGS),
    "stream_lease_upsert": (["leasing_feed"], "leasing_recent"),
    "stream_conversions_by_week": (["contract_feed"], upserts.CONVERSIONS),
    "stream_legacy_package_alerts": (["leasing_feed"], alerts.ALERTS),
    "stream_consent_lease_match": (["contract_feed", "leasing_feed"], matches.MATCHES),
    "stream_version_switches": (["contract_feed"], switches.SWITCHES.name),
}


def test_batch_committed_before_crash_is_not_reapplied(
    spark, source_of, tmp_path, monkeypatch
):
    def commit_then_fail(self, path, text):
        create_text(self, path, text)
        if '"last_batch": 0' in text:
            raise InterruptedError("stopped by the test")

    source = source_of(contract=[contract(1)], leasing=[lease(1)])
    create_text = HadoopFileSystem.create_text
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFileSystem, "create_text", commit_then_fail)
        lease_counts.stream_tier_split(spark, source, output_dir=tmp_path)
    counts_df = lease_counts.stream_tier_split(spark, source, output_dir=tmp_path)
    assert collect_sorted_rows(counts_df, "leases") == [(1,)]


def test_restart_rejects_changed_rules_and_missing_checkpoint(
    spark, source_of, tmp_path
):
    source = source_of(contract=[contract(1)], leasing=[lease(1)])
    output_dir = tmp_path / "output"
    lease_counts.stream_tier_split(spark, source, output_dir=output_dir)
    with pytest.raises(ValueError, match="use a new folder"):
        lease_counts.stream_tier_split(
            spark, source, Rules(new_version="3.0"), output_dir
        )

    copy_dir = shutil.copytree(
        output_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(FileNotFoundError, match="cannot tell what is new"):
        lease_counts.stream_tier_split(spark, source, output_dir=copy_dir)


@pytest.mark.parametrize("fold_at_share, rewritten", [(0, True), (1000, False)])
def test_late_update_does_not_restore_deleted_lease(
    spark, source_of, tmp_path, monkeypatch, fold_at_share, rewritten
):
    monkeypatch.setattr(mirror, "FOLD_AT_SHARE", fold_at_share)
    source = source_of(
        leasing=[lease(1), lease(2)],
        leasing_feed=[make_change_row(2, "2026-12-01", lease(1), "delete")],
    )
    add_file(
        source,
        "leasing_feed",
        [make_change_row(3, "2026-09-20", lease(1, state="ending"))],
    )
    leases_df = upserts.stream_lease_upsert(
        spark, source, tmp_path, TriggerConfig(files_per_batch=1)
    )
    assert collect_sorted_rows(leases_df, "id") == [(2,)]
    assert bool(TableStore(spark, tmp_path).unused_folders()) == rewritten


def test_late_change_within_same_hour_adds_two_switches(spark, source_of, tmp_path):
    def make_version_change(change_id, time_of_day, version):
        return make_change_row(
            change_id, f"2026-10-01 {time_of_day}", contract(1, service_version=version)
        )

    source = source_of(
        contract=[contract(1, service_version="1.0")],
        contract_feed=[
            make_version_change(1, "09:10", "2.0"),
            make_version_change(2, "09:30", "2.0"),
        ],
    )
    first_ts = moment("2026-10-01 09:10")
    last_ts = moment("2026-10-01 09:30")
    result_df = switches.stream_version_switches(spark, source, output_dir=tmp_path)
    assert collect_sorted_rows(result_df) == [(1, 1, 0, first_ts, first_ts, "2.0")]

    add_file(source, "contract_feed", [make_version_change(3, "09:20", "1.0")])
    result_df = switches.stream_version_switches(spark, source, output_dir=tmp_path)
    assert collect_sorted_rows(result_df) == [(1, 2, 1, first_ts, last_ts, "2.0")]


def test_late_consent_matches_bookings_within_30_day_window(spark, source_of, tmp_path):
    event_times = ["01 11:59:59.9", "01 12:00", "31 11:59:59.9", "31 12:00"]
    bookings = [
        make_change_row(n, f"2026-10-{ts}", lease(n), "insert")
        for n, ts in enumerate(event_times)
    ]
    source = source_of(leasing_feed=bookings)
    assert matches.stream_consent_lease_match(
        spark, source, output_dir=tmp_path
    ).isEmpty()

    consent = make_change_row(
        1, "2026-10-01 12:00", contract(1, consent_date="2026-10-01")
    )
    add_file(source, "contract_feed", [consent, consent])
    result_df = matches.stream_consent_lease_match(spark, source, output_dir=tmp_path)
    assert collect_sorted_rows(result_df, "lease_id", "seconds_after_consent") == [
        (1, 0),
        (2, 30 * 86_400 - 1),
    ]


def test_running_job_consumes_caller_provided_stream(spark, source_of, tmp_path):
    def wait_for_count(expected_count):
        deadline = time.monotonic() + 120
        while lease_counts.TIER_SPLIT not in store.snapshot() or read_counts() != [
            (expected_count,)
        ]:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    def read_counts():
        return collect_sorted_rows(store.read(lease_counts.TIER_SPLIT), "leases")

    source_dir = source_of(contract=[contract(1)], leasing=[lease(1)])
    tables = Tables(spark, source_dir)
    store = TableStore(spark, tmp_path)
    source = {name: tables[name] for name in ("leasing", "contract", "config")}
    with pytest.raises(SourceError, match="streaming DataFrame"):
        lease_counts.stream_tier_split(spark, source)

    source["leasing"], trigger = tables.stream("leasing", 1), TriggerConfig(
        every="200 milliseconds"
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            lease_counts.stream_tier_split, spark, source, Rules(), tmp_path, trigger
        )
        try:
            wait_for_count(1)
            add_file(source_dir, "leasing", [lease(2)])
            wait_for_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result(), "leases") == [(2,)]
