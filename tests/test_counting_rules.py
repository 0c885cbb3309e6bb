"""Edge case tests for the counting rules, using hand-computed expected results."""

import pytest

from spokewise import Rules
from spokewise.plans.audit.mismatches import legacy_package_on_new_contract
from spokewise.plans.audit.reconciliation import lease_filter_waterfall
from spokewise.plans.dashboard import legacy, new, totals
from spokewise.plans.rollout import consent, old_packages
from spokewise.plans.uptake import cohorts, volumes
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.sources import (
    BASIC,
    FULL_SERVICE,
    INSPECTION,
    TWO_TIERS,
    UNKNOWN_PACKAGE,
    UNNAMED,
    contract,
    day,
    lease,
)

JULY = day("2025-07-01")
AUGUST = day("2025-08-01")
SEPTEMBER = day("2025-09-01")


def test_counts_leases_created_strictly_after_midnight_of_consent_or_cutover(
    spark, source_of
):
    source = source_of(
        contract=[contract(1), contract(2, consent_date=None)],
        leasing=[
            lease(1, create_date="2025-07-01 00:00", state="ending"),
            lease(2, create_date="2025-07-01 00:00:00.000001"),
            lease(3, contract_id=2, create_date="2025-06-25 00:00", state="ending"),
            lease(4, contract_id=2, create_date="2025-06-25 00:01"),
            lease(5, create_date=None, state="ending"),
        ],
    )
    assert collect_sorted_rows(totals.leases_by_state(spark, source)) == [("active", 2)]


def test_legacy_dataset_distinguishes_zero_from_null(spark, source_of):
    source = source_of(
        contract=[
            contract(1, service_version="1.0"),
            contract(2, service_version="1.0", is_mandatory=None),
        ],
        leasing=[
            lease(1, start_date="2025-06-25", config_id=INSPECTION),
            lease(2, start_date="2025-06-26", config_id=FULL_SERVICE),
            lease(3, start_date="2025-08-31", config_id=None, contract_id=2),
            lease(4, start_date="2025-09-01", config_id=BASIC),
        ],
    )
    assert collect_sorted_rows(legacy.legacy_conversion_dataset(spark, source)) == [
        (day("2025-06-01"), 1, 1, 0, 1, 0, 0, 1, 0),
        (AUGUST, 1, None, 0, 0, 1, None, None, None),
        (SEPTEMBER, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_tiers_match_on_package_name_and_may_overlap(spark, source_of):
    packages = [BASIC, TWO_TIERS, UNNAMED, UNKNOWN_PACKAGE, INSPECTION, None]
    leases = [
        lease(lease_id, config_id=package) for lease_id, package in enumerate(packages)
    ]
    source = source_of(contract=[contract(1)], leasing=leases)
    assert collect_sorted_rows(new.tier_split(spark, source)) == [(AUGUST, 2, 1, 0, 1)]
    assert collect_sorted_rows(new.new_leases_by_month(spark, source)) == [(AUGUST, 5)]


def test_new_dataset_splits_rows_for_months_without_signed_contracts(spark, source_of):
    source = source_of(
        contract=[contract(1, sign_date="2025-07-01"), contract(2, consent_date=None)],
        leasing=[
            lease(1, start_date="2025-07-20"),
            lease(2),
            lease(3),
            *(lease(lease_id, start_date=None) for lease_id in (4, 5, 6)),
        ],
    )
    metric_columns = ["consent_employees", "leases", "leases_foc", "basic", "basic_foc"]
    assert_same_rows(
        new.new_conversion_dataset(spark, source).select("sign_month", *metric_columns),
        [
            (JULY, 10, 1, 1, 1, 1),
            (None, None, 2, None, 2, None),
            (None, None, None, 2, None, 2),
            (None, 10, None, None, None, None),
            (None, None, 3, None, None, None),
            (None, None, None, 3, None, None),
            (None, None, None, None, 3, None),
            (None, None, None, None, None, 3),
        ],
    )
    assert collect_sorted_rows(
        new.new_conversion_dataset_aligned(spark, source),
        "report_month",
        *metric_columns,
    ) == [
        (JULY, 10, 1, 1, 1, 1),
        (AUGUST, None, 2, 2, 2, 2),
        (None, 10, 3, 3, 3, 3),
    ]


def test_contract_signed_on_cutover_date_counts_as_new_not_existing(spark, source_of):
    source = source_of(
        contract=[contract(1, sign_date="2025-06-25", consent_option="opt-out")]
    )
    assert collect_sorted_rows(new.new_contracts_by_month(spark, source)) == [
        (day("2025-06-01"), 1, 10)
    ]
    assert collect_sorted_rows(totals.opt_out_count(spark, source)) == [(0,)]
    assert collect_sorted_rows(totals.consent_listing(spark, source)) == []


def test_weeks_are_labelled_with_calendar_or_iso_year(spark, source_of):
    consent_dates = ["2025-12-31", "2025-01-02", None]
    source = source_of(
        contract=[
            contract(n, consent_date=date) for n, date in enumerate(consent_dates)
        ]
    )
    weekly_df = consent.conversions_by_iso_week(spark, source)
    assert weekly_df.collect() == [(2025, 1, 2), (None, None, 1)]
    weekly_df = consent.conversions_by_iso_week(spark, source, iso_year=True)
    assert weekly_df.collect() == [(2025, 1, 1), (2026, 1, 1), (None, None, 1)]


def test_mismatch_report_ignores_daylight_saving_and_excludes_service_start_day(
    spark, source_of
):
    source = source_of(
        contract=[
            contract(1, sign_date="2026-03-28", consent_date=None),
            contract(2, sign_date=None, consent_date=None),
        ],
        leasing=[
            lease(1, config_id=INSPECTION, create_date="2026-03-29 02:30"),
            lease(2, config_id=INSPECTION, create_date="2026-03-28 12:00"),
            lease(3, config_id=INSPECTION, contract_id=2),
        ],
    )
    mismatches_df = legacy_package_on_new_contract(spark, source)
    assert collect_sorted_rows(
        mismatches_df, "lease_name", "micros_since_sign", "days_since_service_start"
    ) == [("LS-1", 26.5 * 3600 * 1_000_000, 1)]


def test_counts_by_creation_timestamp_return_multiple_rows_per_month(spark, source_of):
    timestamps = ["2025-07-10 02:00", "2025-07-10 02:00", "2025-07-11 09:00"]
    source = source_of(
        contract=[contract(1, service_version="1.0")],
        leasing=[
            lease(n, config_id=INSPECTION, create_date=ts)
            for n, ts in enumerate(timestamps)
        ],
    )
    by_timestamp_df = old_packages.package_count_by_creation(spark, source)
    by_month_df = old_packages.package_count_by_month(spark, source)
    assert collect_sorted_rows(by_timestamp_df, "create_month", "leases") == [
        (JULY, 1),
        (JULY, 2),
    ]
    assert collect_sorted_rows(by_month_df) == [(JULY, INSPECTION, "Inspection", 3)]


def test_first_week_of_current_month_may_start_in_previous_month(spark, source_of):
    timestamps = ["2025-07-31 09:00", "2025-08-01 09:00", "2025-09-01 09:00"]
    source = source_of(
        contract=[contract(1)],
        leasing=[lease(n, create_date=ts) for n, ts in enumerate(timestamps)],
    )
    assert collect_sorted_rows(
        volumes.hybrid_period_bucket(spark, source, as_of=day("2025-08-20"))
    ) == [
        (JULY, "month", 1),
        (day("2025-07-28"), "week", 1),
        (SEPTEMBER, "month", 1),
    ]


def test_runoff_counts_contract_once_for_overlapping_leases(spark, source_of):
    start_dates = ["2025-07-31", "2025-08-01", "2025-11-01"]
    source = source_of(
        leasing=[
            lease(n, config_id=INSPECTION, start_date=date)
            for n, date in enumerate(start_dates)
        ]
    )
    runoff_df = old_packages.legacy_package_runoff(spark, source, term_months=2)
    assert collect_sorted_rows(runoff_df.drop("config_id")) == [
        (JULY, 1, 1, 0, 1),
        (AUGUST, 2, 1, 1, 1),
        (SEPTEMBER, 1, 0, 1, 1),
        (day("2025-11-01"), 1, 1, 0, 1),
        (day("2025-12-01"), 1, 0, 1, 1),
    ]


def test_contracts_without_lease_by_as_of_date_are_censored(spark, source_of):
    source = source_of(
        contract=[contract(1), contract(2), contract(3, consent_date="2025-07-16")],
        leasing=[lease(1), lease(2, contract_id=2, create_date="2025-07-22 00:00")],
    )
    survival_df = cohorts.time_to_first_lease(spark, source, as_of=day("2025-07-21"))
    assert collect_sorted_rows(survival_df) == [
        (5, 3, 0, 1, 1.0),
        (9, 2, 1, 0, 0.5),
        (20, 1, 0, 1, 0.5),
    ]


def test_waterfall_reconciles_with_both_datasets(spark, odd_source):
    waterfall_df = lease_filter_waterfall(spark, odd_source).where(
        "outcome = 'counted'"
    )
    datasets = {
        "1.0": legacy.legacy_conversion_dataset,
        "2.0": new.new_conversion_dataset,
    }
    assert dict(collect_sorted_rows(waterfall_df, "service_version", "leases")) == {
        version: build_dataset(spark, odd_source).groupBy().sum("leases").first()[0]
        for version, build_dataset in datasets.items()
    }


def test_custom_rules_configure_a_different_rollout(spark, source_of):
    cutover = day("2030-01-01")
    rules = Rules(cutover, legacy_version="A", inspection_id=BASIC, live_states=("on",))
    source = source_of(
        contract=[contract(1, service_version="A")],
        leasing=[
            lease(1, state="on", start_date="2030-01-02"),
            lease(2, state="on"),
            lease(3),
        ],
    )
    assert collect_sorted_rows(legacy.legacy_package_split(spark, source, rules)) == [
        (cutover, 1, 0, 0)
    ]
    assert Rules.from_json(rules.to_json()) == rules


@pytest.mark.parametrize(
    "wrong",
    [
        {"new_version": "1.0"},
        {"inspection_id": 3},
        {"top_contracts": 0},
        {"target_percent": 101},
    ],
)
def test_rejects_invalid_rules(wrong):
    with pytest.raises(ValueError):
        Rules(**wrong)
