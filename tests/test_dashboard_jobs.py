"""Tests for dashboard publish, refresh, update and backfill jobs, including reruns and failures."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokewise import Rules, SourceError, TableStore
from spokewise.operators import mirror
from spokewise.plans.dashboard import (
    backfill,
    incremental,
    legacy,
    new,
    refresh,
    totals,
)
from tests.support.compare import assert_matches_sql, collect_sorted_rows, sql_rows
from tests.support.sources import add_file, make_change_row, contract, day, lease
from tests.support.stops import stopped_after_writing


def test_published_dataset_has_header_and_is_sorted_by_month(
    spark, odd_source, tmp_path
):
    dataset_df = legacy.publish_legacy_conversion_dataset(
        spark, odd_source, output_dir=tmp_path
    )
    with open(tmp_path / "legacy_conversion_dataset.csv") as file:
        header, *rows = csv.reader(file)
    assert header == dataset_df.columns
    assert [(day(row[0]),) for row in rows] == collect_sorted_rows(
        dataset_df, "start_month"
    )


def test_rerun_overwrites_consent_listing_at_same_path(spark, source_of, tmp_path):
    for options in (["opt-in"] * 3, ["opt-out", "open"]):
        source = source_of(
            contract=[contract(n, consent_option=o) for n, o in enumerate(options)]
        )
        totals.publish_consent_listing(spark, source, output_dir=tmp_path)
        reader = spark.read.options(header=True, recursiveFileLookup=True)
        listing_df = reader.csv(str(tmp_path / "consent_listing"))
        assert collect_sorted_rows(listing_df, "consent_option") == sorted(zip(options))
    assert len(TableStore(spark, tmp_path).unused_folders()) == 1


def test_publish_fails_on_duplicate_package_id(spark, source_of, tmp_path):
    source = source_of(config=[{"id": 4, "name": "Tier Basic"}] * 2)
    with pytest.raises(SourceError, match="config: has the repeated id 4"):
        new.publish_new_conversion_dataset(spark, source, output_dir=tmp_path)
    assert not list(tmp_path.iterdir())


def test_interrupted_refresh_preserves_previous_snapshot_and_staged_tables(
    spark, source_of, tmp_path
):
    source = source_of(contract=[contract(1)], leasing=[lease(1)])
    store = TableStore(spark, tmp_path)
    initial_manifest = collect_sorted_rows(
        refresh.refresh_dashboard(spark, source, output_dir=tmp_path)
    )

    add_file(source, "leasing", [lease(2)])
    with stopped_after_writing("rollout_totals"):
        refresh.refresh_dashboard(spark, source, output_dir=tmp_path)
    assert collect_sorted_rows(store.read("manifest")) == initial_manifest
    assert collect_sorted_rows(store.read("leases_by_state")) == [("active", 1)]
    assert store.unused_folders() == []
    staged_dirs = [str(path) for path in tmp_path.glob("*/2-*")]

    manifest_df = refresh.refresh_dashboard(spark, source, output_dir=tmp_path)
    assert_matches_sql(manifest_df, "dashboard_refresh", source)
    snapshot = store.snapshot()
    with open(tmp_path / "index.csv") as file:
        index = dict(csv.reader(file))
    for dataset in refresh.CONTROL_TOTALS:
        assert snapshot.folders(dataset) == [f"{tmp_path}/{index[dataset]}"]
        assert snapshot.folders(dataset)[0] in staged_dirs
        assert_matches_sql(snapshot[dataset], dataset, source)

    refresh.refresh_dashboard(spark, source, output_dir=tmp_path)
    assert store.snapshot().number == snapshot.number
    refresh.refresh_dashboard(spark, source, Rules(live_states=("ending",)), tmp_path)
    assert collect_sorted_rows(store.read("leases_by_state")) == []


def test_refresh_validates_schema_before_writing(spark, source_of, tmp_path):
    source = source_of()
    pq.write_table(
        pa.table({"id": ["1"]}), source / "config.parquet" / "part-0000.parquet"
    )
    with pytest.raises(SourceError) as exc_info:
        refresh.refresh_dashboard(spark, source, output_dir=tmp_path)
    assert str(exc_info.value) == (
        "config.id: expected bigint, found string; "
        "config.name: expected string, found no such column"
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "fold_at_share", [0, 1000], ids=["always_folded", "never_folded"]
)
def test_incremental_updates_match_full_rebuild(
    spark, odd_tables, odd_source, source_of, tmp_path, monkeypatch, fold_at_share
):
    monkeypatch.setattr(mirror, "FOLD_AT_SHARE", fold_at_share)

    def run_update(rules=Rules()):
        return incremental.update_monthly_counts(spark, source, rules, tmp_path)

    feeds = {name: odd_tables[name] for name in ("contract_feed", "leasing_feed")}
    source = source_of(
        **{**odd_tables, **{name: rows[::2] for name, rows in feeds.items()}}
    )
    store = TableStore(spark, tmp_path)
    run_update()
    partial_counts = collect_sorted_rows(store.read(incremental.COUNTS_TABLE))

    for name, rows in feeds.items():
        add_file(source, name, rows[1::2])
    with stopped_after_writing(incremental.COUNTS_TABLE):
        run_update()
    assert collect_sorted_rows(store.read(incremental.COUNTS_TABLE)) == partial_counts

    run_update()
    rebuilt_counts = [
        (version, month, count_after)
        for version, month, _, count_after, _ in sql_rows(
            "dashboard_incremental_update", odd_source
        )
        if count_after
    ]
    assert (
        collect_sorted_rows(store.read(incremental.COUNTS_TABLE))
        == rebuilt_counts
        != partial_counts
    )
    assert set(collect_sorted_rows(run_update(), "action")) == {("unchanged",)}
    with pytest.raises(ValueError, match="use a new folder"):
        run_update(Rules(live_states=("ending",)))


def test_backfill_overwrites_only_requested_date_range(spark, source_of, tmp_path):
    def run_backfill(*date_range):
        counts_df = backfill.backfill_dashboard(
            spark, source, Rules(), tmp_path, *map(day, date_range)
        )
        return collect_sorted_rows(counts_df, "refresh_date", "leases")

    source = source_of(
        contract=[contract(1)],
        leasing=[lease(1)],
        leasing_feed=[make_change_row(1, "2026-09-21 00:00", lease(2), "insert")],
    )
    first_monday = day("2026-09-21")
    second_monday = day("2026-09-28")
    third_monday = day("2026-10-05")
    assert run_backfill("2026-09-18", "2026-10-06") == [
        (first_monday, 1),
        (second_monday, 2),
        (third_monday, 2),
    ]

    add_file(
        source,
        "contract_feed",
        [make_change_row(1, "2026-09-19 12:00", contract(1), "delete")],
    )
    assert run_backfill("2026-09-28", "2026-09-28") == [
        (first_monday, 1),
        (third_monday, 2),
    ]
    with pytest.raises(ValueError, match="no Monday"):
        run_backfill("2026-09-22", "2026-09-27")
