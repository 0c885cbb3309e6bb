from tests.support.sources import (
    COMFORT,
    FULL_SERVICE,
    INSPECTION,
    TWO_TIERS,
    UNKNOWN_PACKAGE,
    contract,
    leases,
    uncountable_lease_fields,
    excluded_lease_fields,
)


def test_employees_are_eligible_from_service_start_month(expect, source_of):
    source = source_of(
        contract=[
            contract(1),
            contract(2, consent_date=None, sign_date="2025-08-31", employee_count=30),
            contract(3, consent_date="2025-09-01"),
            contract(4, consent_date=None, sign_date=None),
            contract(5, state_id=6),
            contract(6, service_version="1.0"),
        ],
        leasing=leases(
            dict(),
            dict(config_id=None),
            dict(start_date="2025-06-01"),
            dict(config_id=INSPECTION),
            dict(start_date=None),
            dict(contract_id=5),
            *excluded_lease_fields(),
        ),
    )
    expected_rows = ("2025-06", 1, 0, None), ("2025-08", 2, 40, 50.0)
    expect("leases_per_eligible_employee", source, *expected_rows)


def test_creation_start_matrix_groups_leases_by_creation_and_start_month(
    expect, source_of
):
    source = source_of(
        contract=[
            contract(n, service_version=v) for n, v in enumerate(["2.0", "1.0", "2"], 1)
        ],
        leasing=leases(
            dict(),
            dict(start_date="2025-08-04"),
            dict(start_date="2025-07-09"),
            dict(start_date=None),
            dict(contract_id=2),
            dict(contract_id=3),
            *excluded_lease_fields(),
        ),
    )
    expect(
        "creation_start_matrix",
        source,
        ("1.0", "2025-07", "2025-08", 1, 1.0, 22.0),
        ("2.0", "2025-07", "2025-07", 1, 0.25, -1.0),
        ("2.0", "2025-07", "2025-08", 2, 0.5, 23.5),
        ("2.0", "2025-07", None, 1, 0.25, None),
    )


def test_uptake_rate_uses_version_specific_packages(expect, source_of):
    source = source_of(
        contract=[
            contract(1),
            contract(2, is_mandatory=None),
            contract(3, service_version="1.0", is_mandatory=True),
        ],
        leasing=leases(
            dict(),
            dict(config_id=None),
            *[dict(contract_id=2)] * 2,
            dict(config_id=INSPECTION),
            dict(start_date=None),
            dict(contract_id=3, config_id=FULL_SERVICE),
            dict(contract_id=3),
            dict(contract_id=3, config_id=None, start_date="2025-06-25"),
            *excluded_lease_fields(),
        ),
    )
    expect(
        "service_uptake_rates",
        source,
        ("1.0", "2025-08", 1, 1, 1.0, 0, 0, None),
        ("2.0", "2025-08", 4, 3, 0.75, 2, 1, 0.5),
        ("2.0", None, 1, 1, 1.0, 1, 1, 1.0),
    )


def test_tier_mix_trend_uses_calendar_month_windows_across_gaps(expect, source_of):
    source = source_of(
        contract=[contract(1)],
        leasing=leases(
            dict(config_id=TWO_TIERS),
            dict(config_id=INSPECTION),
            dict(start_date="2025-10-01"),
            dict(start_date="2025-11-01", config_id=None),
            dict(start_date=None),
            *excluded_lease_fields(),
        ),
    )
    expect(
        "tier_mix_trend",
        source,
        ("2025-08", "basic", 1, 0.5, None, 0.5),
        ("2025-08", "comfort", 1, 0.5, None, 0.5),
        ("2025-08", "unlimited", 0, 0.0, None, 0.0),
        ("2025-08", "none", 0, 0.0, None, 0.0),
        ("2025-10", "basic", 1, 1.0, None, 2 / 3),
        ("2025-10", "comfort", 0, 0.0, None, 1 / 3),
        ("2025-10", "unlimited", 0, 0.0, None, 0.0),
        ("2025-10", "none", 0, 0.0, None, 0.0),
        ("2025-11", "basic", 0, 0.0, -1.0, 0.5),
        ("2025-11", "comfort", 0, 0.0, 0.0, 0.0),
        ("2025-11", "unlimited", 0, 0.0, 0.0, 0.0),
        ("2025-11", "none", 1, 1.0, 1.0, 0.5),
    )


def test_consent_cohort_includes_contracts_without_leases(expect, source_of):
    source = source_of(
        contract=[
            contract(1),
            contract(2, consent_date="2025-07-31", employee_count=None),
            contract(3, consent_date=None, sign_date="2024-12-31"),
            contract(4, state_id=6),
        ],
        leasing=leases(
            *[dict()] * 2,
            dict(contract_id=2, create_date="2025-09-01 00:00"),
            dict(contract_id=3, create_date="2025-01-01 00:00"),
            dict(contract_id=4),
            *excluded_lease_fields(),
        ),
    )
    expect(
        "consent_cohort_uptake",
        source,
        ("2024-12", 1, 1, 10, 1, 1, 1, 1.0),
        ("2025-07", 0, 2, 10, 2, 1, 2, 0.5),
        ("2025-07", 2, 2, 10, 1, 1, 3, 0.5),
    )


def test_pre_and_post_consent_windows_exclude_start_and_include_end(expect, source_of):
    source = source_of(
        contract=[
            contract(1),
            contract(2),
            contract(3, is_mandatory=None),
            contract(4, consent_date=None),
            contract(5, sign_date="2025-06-25"),
        ],
        leasing=leases(
            dict(create_date="2025-01-02 00:00"),
            dict(create_date="2025-01-02 00:00:01", config_id=None),
            dict(create_date="2025-07-01 00:00"),
            dict(create_date="2025-12-28 00:00"),
            dict(create_date="2025-12-28 00:00:01", config_id=None),
            dict(create_date=None),
            *uncountable_lease_fields(),
        ),
    )
    expect(
        "uptake_before_after_conversion",
        source,
        (1, "2025-07-01", 2, 1, 0.5, 1.0, 0.5),
        (2, "2025-07-01", 0, 0, None, None, None),
    )


def test_confidence_interval_is_null_for_single_contract(expect, source_of):
    source = source_of(
        contract=[contract(1), contract(2), contract(3, is_mandatory=None)],
        leasing=leases(
            *[dict()] * 3,
            dict(config_id=None),
            *[dict(contract_id=2)] * 4,
            dict(start_date="2025-09-01"),
            dict(contract_id=3),
            dict(start_date=None),
            *excluded_lease_fields(),
        ),
    )
    # At an uptake rate of 7/8, the two contracts have residuals of -0.5 and +0.5 leases,
    # so the clustered standard error is sqrt((1/4 + 1/4) * 2) / 8.
    expect(
        "uptake_rate_intervals",
        source,
        ("2.0", "2025-08", 8, 2, 0.875, 0.125, 0.63, 1.0),
        ("2.0", "2025-09", 1, 1, 1.0, None, None, None),
    )


def test_migration_source_is_most_frequent_prior_package(expect, source_of):
    pre_conversion_fields = dict(create_date="2025-07-01 00:00")
    source = source_of(
        contract=[
            contract(1),
            contract(2, state_id=1),
            contract(3, is_mandatory=None),
            contract(4, sign_date="2025-06-25"),
        ],
        leasing=leases(
            dict(pre_conversion_fields, config_id=INSPECTION),
            dict(pre_conversion_fields, config_id=FULL_SERVICE),
            dict(config_id=TWO_TIERS),
            dict(),
            dict(config_id=None),
            *[dict(pre_conversion_fields, contract_id=2, config_id=FULL_SERVICE)] * 2,
            dict(pre_conversion_fields, contract_id=2, config_id=COMFORT),
            dict(contract_id=2),
            dict(contract_id=3, config_id=UNKNOWN_PACKAGE),
            dict(contract_id=3, create_date=None),
            dict(contract_id=4),
            *uncountable_lease_fields(),
        ),
    )
    expect(
        "package_migration_matrix",
        source,
        (True, "full_service", "basic", 3, 2, 0.75),
        (True, "full_service", "none", 1, 1, 0.25),
        (False, "no_history", "other", 1, 1, 1.0),
    )


def test_rate_and_mix_effects_sum_to_uptake_rate_change(expect, source_of):
    september_fields = dict(start_date="2025-09-01")
    source = source_of(
        contract=[contract(1), contract(2), contract(3)],
        leasing=leases(
            dict(),
            dict(config_id=None),
            *[dict(contract_id=2, config_id=None)] * 2,
            september_fields,
            *[dict(september_fields, contract_id=3)] * 3,
            dict(september_fields, config_id=INSPECTION),
            dict(start_date="2025-11-01"),
            *excluded_lease_fields(),
        ),
    )
    # The uptake rate rises from 1/4 to 1, so its mean is 5/8 and the effects sum to 3/4.
    expect(
        "uptake_change_drivers",
        source,
        ("2025-09", 1, "both", 3 / 8 * 1 / 2, -1 / 4 * (3 / 4 - 5 / 8)),
        ("2025-09", 2, "left", 0.0, -1 / 2 * (0 - 5 / 8)),
        ("2025-09", 3, "entered", 0.0, 3 / 4 * (1 - 5 / 8)),
    )
