from tests.support.sources import (
    FULL_SERVICE,
    INSPECTION,
    UNKNOWN_PACKAGE,
    make_change_row,
    contract,
    lease,
    leases,
    excluded_lease_fields,
)


def test_counts_all_three_package_mismatch_types(expect, source_of):
    source = source_of(
        partner=[{"id": 1, "name": "One"}, {"id": 2, "name": "Two"}],
        contract=[
            contract(1),
            contract(2, service_version="1.0"),
            contract(3, service_version=None, is_mandatory=True),
            contract(4, partner_id=2, is_mandatory=None),
            contract(5, partner_id=9),
        ],
        leasing=leases(
            *[dict(config_id=FULL_SERVICE)] * 2,
            dict(contract_id=2, create_date="2025-07-20 10:00"),
            dict(contract_id=3, config_id=None),
            dict(config_id=None, create_date="2026-01-01 10:00"),
            dict(contract_id=4, config_id=None),
            dict(contract_id=5, config_id=INSPECTION),
            *excluded_lease_fields(config_id=INSPECTION),
        ),
    )
    expect(
        "package_mismatch_by_employer",
        source,
        (1, "One", 5, 2, 1, 1, 0.8, "2025-07-20 10:00"),
    )


def test_positive_and_negative_lag_weeks_are_floored(expect, source_of):
    source = source_of(
        contract=[
            contract(1),
            contract(2, consent_date=None, sign_date="2025-07-11"),
            contract(3, consent_date=None, sign_date=None),
        ],
        leasing=leases(
            dict(create_date="2025-07-01 08:00", config_id=INSPECTION),
            dict(create_date="2025-07-07 23:00"),
            dict(create_date="2025-07-08 00:00", config_id=FULL_SERVICE),
            dict(contract_id=2),
            dict(contract_id=3),
            *excluded_lease_fields(),
        ),
    )
    expect(
        "legacy_package_lag_profile",
        source,
        ("consent", 0, 2, 1, 0.5, 0.5),
        ("consent", 1, 1, 1, 1.0, 1.0),
        ("sign", -1, 1, 0, 0.0, None),
    )


def test_each_variant_changes_one_counting_rule(expect, source_of):
    source = source_of(
        contract=[
            contract(1),
            contract(2, consent_date=None),
            contract(3, service_version="1.0"),
        ],
        leasing=leases(
            dict(),
            dict(contract_id=2),
            *[dict(create_date="2025-07-01 08:00")] * 2,
            dict(state="closed"),
            *[dict(change_type_id=1)] * 2,
            *[dict(create_date="2025-07-01 00:00")] * 3,
            *[dict(config_id=INSPECTION)] * 4,
            dict(start_date=None, state=None, change_type_id=1),
            dict(contract_id=3),
        ),
    )
    expected = ("2025-08", 4, 5, 6, 7, 8, 3, 2), (None, 0, 0, 0, 0, 0, 0, 0)
    expect("counting_rule_sensitivity", source, *expected)


def test_quality_report_counts_violations_per_rule(expect, source_of):
    source = source_of(
        change_type=[{"id": 1, "name": None}],
        contract=[
            contract(
                1, employee_count=0, consent_date="2020-01-15", consent_option="Opt-out"
            ),
            contract(2, partner_id=None, service_version=None, employee_count=None),
            contract(3, partner_id=9, service_version="2.0 ", consent_option="opt-out"),
            contract(
                4,
                employee_count=-1,
                consent_date="2020-01-14",
                consent_option="opt-out",
            ),
        ],
        leasing=leases(
            dict(config_id=None, change_type_id=1),
            dict(contract_id=None, create_date=None, config_id=UNKNOWN_PACKAGE),
            dict(contract_id=9, start_date=None, change_type_id=2),
        ),
    )
    expect(
        "source_quality_report",
        source,
        ("leasing_no_contract", 3, 2),
        ("leasing_unknown_config", 3, 1),
        ("leasing_unknown_change_type", 3, 1),
        ("leasing_missing_date", 3, 2),
        ("contract_no_partner", 4, 2),
        ("contract_bad_version", 4, 2),
        ("contract_bad_employees", 4, 2),
        ("contract_consent_before_sign", 4, 1),
        ("contract_opt_out_on_new", 4, 1),
        ("config_unclear_tier", 7, 2),
    )


def test_state_transitions_are_ordered_by_event_time(expect, source_of):
    feed = [
        make_change_row(2, "2026-10-01", lease(1, state="closed")),
        make_change_row(1, "2026-10-02", lease(1)),
        make_change_row(3, "2026-10-02", lease(1, state="closed")),
        make_change_row(4, "2026-10-03", lease(1, state="closed")),
        make_change_row(5, "2026-10-01", lease(2, state=None), "insert"),
        make_change_row(6, "2026-10-01", lease(3, state="ending")),
        make_change_row(7, "2026-10-02", lease(3), "delete"),
    ]
    expect(
        "lease_state_transitions",
        source_of(
            leasing=[lease(1), lease(3), lease(4)], leasing_feed=[*feed, feed[0]]
        ),
        ("active", "closed", 2, 1, -2),
        ("closed", "active", 1, 1, 1),
        ("(absent)", "(null)", 1, 1, 0),
        ("active", "ending", 1, 1, 0),
        ("ending", "(absent)", 1, 1, -1),
    )


def test_cases_open_and_close_on_lease_or_contract_changes(expect, source_of):
    def legacy_lease(lease_id, **overrides):
        return lease(lease_id, config_id=INSPECTION, **overrides)

    oct_1, oct_2, oct_3 = (
        f"2026-10-0{day_of_month} 12:00" for day_of_month in (1, 2, 3)
    )
    lease_feed = [
        make_change_row(1, oct_1, legacy_lease(2), "delete"),
        make_change_row(2, oct_1, lease(3, config_id=None, contract_id=2)),
        make_change_row(3, oct_1, legacy_lease(4, contract_id=3)),
        make_change_row(4, oct_1, legacy_lease(5, contract_id=4)),
        make_change_row(5, oct_1, lease(6)),
        make_change_row(6, oct_1, legacy_lease(6)),
        make_change_row(
            7, oct_2, legacy_lease(7, create_date="2025-07-01 10:00"), "insert"
        ),
    ]
    source = source_of(
        contract=[contract(1), contract(2), contract(3), contract(5, partner_id=9)],
        contract_feed=[
            make_change_row(1, oct_1, contract(2, service_version="1.0")),
            make_change_row(2, oct_3, contract(2)),
            make_change_row(3, oct_2, contract(4), "insert"),
            make_change_row(4, oct_2, contract(1, employee_count=11)),
        ],
        leasing=[
            legacy_lease(1, contract_id=2),
            *map(legacy_lease, range(2, 7)),
            legacy_lease(8, contract_id=5),
        ],
        leasing_feed=lease_feed * 2,
    )
    expect(
        "legacy_package_cases",
        source,
        (1, 1, 2, None, oct_1, "reverted"),
        (1, 2, 2, oct_3, None, "open"),
        (2, 1, 1, None, oct_1, "deleted"),
        (3, 1, 1, None, oct_1, "rebooked"),
        (4, 1, 1, None, None, "open"),
        (5, 1, 1, None, oct_1, "other"),
        (5, 2, 4, oct_2, None, "open"),
        (6, 1, 1, None, None, "open"),
    )
