"""Tests for loading, ingesting, validating and merging warehouse tables."""

import pytest

from spokewise import SourceError, TableStore
from spokewise.plans.audit import quality
from spokewise.plans.dashboard.refresh import refresh_dashboard
from spokewise.plans.warehouse import contracts, facts, ingest, load
from spokewise.sources.schemas import BASE_TABLES
from spokewise.sources.tables import Tables
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.sources import (
    add_file,
    make_change_row,
    contract,
    day,
    lease,
    moment,
)
from tests.support.stops import stopped_after_writing


def test_loaded_tables_match_source_and_are_readable_by_jobs(
    spark, odd_source, tmp_path
):
    load_stats = collect_sorted_rows(
        load.load_source_tables(spark, odd_source, tmp_path)
    )
    assert (
        collect_sorted_rows(load.load_source_tables(spark, odd_source, tmp_path))
        == load_stats
    )

    warehouse = TableStore(spark, tmp_path).snapshot()
    for name in BASE_TABLES:
        assert collect_sorted_rows(warehouse[name]) == collect_sorted_rows(
            Tables(spark, odd_source)[name]
        )
    assert_matches_sql(
        refresh_dashboard(spark, warehouse), "dashboard_refresh", odd_source
    )


def test_load_rejects_null_and_duplicate_ids(spark, source_of, tmp_path):
    source = source_of(contract=[contract(None)], leasing=[lease(1), lease(1)])
    with pytest.raises(SourceError, match="contract, leasing: null or repeated ids"):
        load.load_source_tables(spark, source, tmp_path)
    assert not TableStore(spark, tmp_path).snapshot()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="partner: table is missing"):
        load.load_source_tables(spark, tmp_path)


def test_ingest_reports_first_error_and_stores_each_line_once(
    spark, source_of, tmp_path
):
    # Synthetic export lines mapped to their rejection reason (None if valid).
    expected_reasons = {
        '1;-007;0001-01-01;2024-02-29; "a" ;;2.0;5;-2147483648;t': None,
        "2;;;;;;;;;": None,
        "3;;;;;;;;": "field_count",
        ";x;;;;;;;;": "missing_id",
        "4;+1;31.12.2025;;;;;;;": "bad_integer",
        "5;;;;;;;;2147483648;": "bad_integer",
        "6;;2025-02-29;;;;;;;yes": "bad_date",
        "7;;0000-01-01;;;;;;;": "bad_date",
        "8;;;;;;;;;T": "bad_boolean",
    }
    lines = [*expected_reasons, "id;partner_id", "", None]
    rows = [
        {"line_id": n, "file_name": "a.csv", "line": line}
        for n, line in enumerate(lines)
    ]
    source = source_of(contract_export=rows[:2])
    store = TableStore(spark, tmp_path)
    ingest.ingest_contract_export(spark, source, tmp_path)
    add_file(source, "contract_export", rows[2:])
    result = collect_sorted_rows(ingest.ingest_contract_export(spark, source, tmp_path))

    assert [row[-1] for row in result] == list(expected_reasons.values())
    assert result[0][1:7] == (
        1,
        -7,
        day("0001-01-01"),
        day("2024-02-29"),
        ' "a" ',
        None,
    )
    assert collect_sorted_rows(store.read(ingest.ACCEPTED), "id") == [(1,), (2,)]
    assert collect_sorted_rows(store.read(ingest.QUARANTINE))[0] == (
        2,
        "a.csv",
        "3;;;;;;;;",
        "field_count",
    )


def test_union_of_valid_and_quarantined_leases_equals_input(
    spark, odd_source, tmp_path
):
    for _ in range(2):
        quality.validate_leases(spark, odd_source, output_dir=tmp_path)
    snapshot = TableStore(spark, tmp_path).snapshot()
    combined_df = snapshot[quality.VALID].unionByName(
        snapshot[quality.QUARANTINE].drop("reasons")
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        Tables(spark, odd_source)["leasing"]
    )


def test_fact_table_rebuilds_only_selected_months(spark, source_of, tmp_path):
    start_dates = ["2025-08-31", "2025-09-01", None]
    source = source_of(
        leasing=[lease(n, start_date=start) for n, start in enumerate(start_dates)]
    )
    facts.store_lease_facts(spark, source, output_dir=tmp_path)
    add_file(source, "contract", [contract(1)])
    months = [day("2025-08-01"), None]
    facts_df = facts.store_lease_facts(
        spark, source, output_dir=tmp_path, months=months
    )
    assert collect_sorted_rows(facts_df, "lease_id", "service_version") == [
        (0, "2.0"),
        (1, None),
        (2, "2.0"),
    ]


def test_fact_table_with_duplicate_leases_is_not_published(spark, source_of, tmp_path):
    source = source_of(contract=[contract(1), contract(1)], leasing=[lease(1)])
    with pytest.raises(SourceError, match="2 fact rows for 1 leases"):
        facts.store_lease_facts(spark, source, output_dir=tmp_path)
    assert not TableStore(spark, tmp_path).snapshot()


def test_upsert_recovers_from_interruption_and_ignores_stale_changes(
    spark, source_of, tmp_path
):
    def upsert(*changes):
        source = source_of(contract=[contract(1), contract(2)], contract_feed=changes)
        return collect_sorted_rows(
            contracts.upsert_contracts(spark, source, tmp_path), "id", "employee_count"
        )

    deletion = make_change_row(1, "2026-10-02", contract(1), "delete")
    headcount_update = make_change_row(
        3, "2026-10-02", contract(2, employee_count=None)
    )
    with stopped_after_writing("contract_stamps"):
        upsert(deletion, headcount_update)
    assert collect_sorted_rows(TableStore(spark, tmp_path).read("contract"), "id") == [
        (1,),
        (2,),
    ]

    assert upsert(deletion, headcount_update) == [(2, None)]
    stale_changes = [
        make_change_row(4, "2026-10-01", contract(1)),
        make_change_row(2, "2026-10-02", contract(2)),
    ]
    assert upsert(*stale_changes, headcount_update) == [(2, None)]
    assert upsert(make_change_row(5, "2026-10-03", contract(1), "insert")) == [
        (1, 10),
        (2, None),
    ]


def test_history_merges_unchanged_states_and_closes_interval_on_delete(
    spark, source_of, tmp_path
):
    source = source_of(
        contract=[contract(1), contract(2)],
        contract_feed=[
            make_change_row(1, "2026-10-01", contract(1, consent_status="expired")),
            make_change_row(2, "2026-10-02", contract(1, employee_count=99)),
            make_change_row(3, "2026-10-02", contract(1, employee_count=None)),
            make_change_row(4, "2026-10-03", contract(1), "delete"),
            make_change_row(
                5, "2026-10-04", contract(1, employee_count=None), "insert"
            ),
        ],
    )
    oct_2, oct_3, oct_4 = (
        moment(f"2026-10-0{day_of_month}") for day_of_month in (2, 3, 4)
    )
    for _ in range(2):
        history_df = contracts.store_contract_history(spark, source, tmp_path)
        assert [(*row[:4], row[-1]) for row in collect_sorted_rows(history_df)] == [
            (1, 1, None, oct_2, 10),
            (1, 2, oct_2, oct_3, None),
            (1, 3, oct_4, None, None),
            (2, 1, None, None, 10),
        ]
