import pytest

from tests.support.sources import (
    COMFORT,
    FULL_SERVICE,
    INSPECTION,
    TWO_TIERS,
    UNLIMITED,
    contract,
    leases,
    uncountable_lease_fields,
    excluded_lease_fields,
)


@pytest.fixture
def old_version(source_of):
    cutover_fields = dict(create_date="2025-06-25 01:00", start_date="2025-06-26")
    return source_of(
        contract=[
            contract(1, service_version="1.0"),
            contract(
                2,
                service_version="1.0",
                is_mandatory=True,
                consent_date=None,
                state_id=1,
            ),
            contract(3, service_version="1.0", is_mandatory=None),
            contract(4),
        ],
        leasing=leases(
            dict(config_id=INSPECTION, create_date="2026-08-31 12:00"),
            dict(
                config_id=FULL_SERVICE, state="ending", create_date="2026-09-01 00:00"
            ),
            dict(config_id=None, create_date="2026-09-06 23:59"),
            dict(start_date="2025-09-30", create_date="2026-10-02 08:00"),
            dict(cutover_fields, contract_id=2, config_id=None),
            dict(contract_id=3, config_id=INSPECTION, create_date="2026-09-07 00:00"),
            dict(contract_id=4, config_id=INSPECTION),
            dict(config_id=INSPECTION, start_date="2025-06-25"),
            *excluded_lease_fields(config_id=INSPECTION),
        ),
    )


def test_legacy_leases_by_month(expect, old_version):
    expect(
        "legacy_leases_by_month",
        old_version,
        ("2025-06", 1),
        ("2025-08", 4),
        ("2025-09", 0),
    )


def test_legacy_leases_by_month_under_free_choice(expect, old_version):
    expect("legacy_leases_by_month_foc", old_version, ("2025-08", 3), ("2025-09", 0))


def test_legacy_package_split_under_free_choice(expect, old_version):
    expect(
        "legacy_package_split_foc",
        old_version,
        ("2025-08", 1, 1, 1),
        ("2025-09", 0, 0, 0),
    )


def test_legacy_dataset_week_can_start_in_previous_month(expect, old_version):
    expect(
        "legacy_conversion_dataset_by_period",
        old_version,
        ("2025-06-01", "month", 1, None, 0, 0, 1, None, None, None),
        ("2026-08-01", "month", 1, 1, 1, 0, 0, 1, 0, 0),
        ("2026-08-31", "week", 2, 2, 0, 1, 1, 0, 1, 1),
        ("2026-09-07", "week", 1, None, 1, 0, 0, None, None, None),
        ("2026-10-01", "month", 0, 0, 0, 0, 0, 0, 0, 0),
    )


@pytest.fixture
def new_version(source_of):
    return source_of(
        contract=[
            contract(1),
            contract(2, is_mandatory=True, sign_date="2025-06-25", employee_count=5),
            contract(3, is_mandatory=None, consent_date=None, employee_count=7),
            contract(4, service_version="1.0"),
            contract(5, state_id=6),
            contract(6, consent_date="2026-09-16", employee_count=None),
        ],
        leasing=leases(
            dict(config_id=TWO_TIERS),
            dict(config_id=UNLIMITED),
            dict(config_id=None, start_date=None),
            dict(
                config_id=INSPECTION,
                start_date="2025-09-01",
                create_date="2026-09-02 10:00",
            ),
            dict(contract_id=2, config_id=COMFORT, create_date="2026-08-31 10:00"),
            dict(contract_id=3),
            dict(contract_id=4),
            *excluded_lease_fields(),
        ),
    )


def test_eligible_employees_by_consent_month(expect, new_version):
    expected = ("2025-07", 15), ("2026-09", None), (None, 7)
    expect("eligible_employees_by_consent_month", new_version, *expected)


def test_new_leases_by_month_under_free_choice(expect, new_version):
    expect("new_leases_by_month_foc", new_version, ("2025-08", 2), (None, 1))


def test_tier_split_under_free_choice(expect, new_version):
    expected = ("2025-08", 1, 1, 1, 0), ("2025-09", 0, 0, 0, 0), (None, 0, 0, 0, 1)
    expect("tier_split_foc", new_version, *expected)


def test_new_dataset_by_period(expect, new_version):
    null_counts = (None,) * 4
    expect(
        "new_conversion_dataset_by_period",
        new_version,
        ("2025-06-01", "month", 1, 5, None, None, None, *null_counts, *null_counts),
        ("2025-07-01", "month", None, None, 15, 4, 3, 2, 1, 1, 1, 1, 1, 1, 1),
        ("2026-08-01", "month", None, None, None, 1, None, 0, 1, 0, 0, *null_counts),
        ("2026-08-31", "week", None, None, None, None, None, 0, 0, 0, 0, 0, 0, 0, 0),
        (
            "2026-09-14",
            "week",
            None,
            None,
            None,
            None,
            None,
            *null_counts,
            *null_counts,
        ),
        (None, "month", None, None, 7, None, None, *null_counts, *null_counts),
    )


def test_leases_without_service_require_consent_and_allow_change_types(
    expect, source_of
):
    source = source_of(
        contract=[
            contract(1),
            contract(2, consent_date=None),
            contract(3, service_version="1.0"),
        ],
        leasing=leases(
            dict(config_id=None),
            dict(config_id=None, change_type_id=1),
            *[dict(config_id=None, contract_id=2)] * 2,
            dict(config_id=None, contract_id=3),
            dict(config_id=None, state="closed"),
            dict(config_id=None, create_date="2025-07-01 00:00"),
            dict(),
        ),
    )
    expect("eligible_without_service", source, (2,))


def test_all_versions_split_includes_leases_without_contract(expect, source_of):
    source = source_of(
        leasing=leases(
            dict(contract_id=None, config_id=INSPECTION),
            dict(contract_id=99, config_id=FULL_SERVICE),
            *[dict(config_id=None, name="LS-1")] * 2,
            dict(start_date="2025-06-26"),
            dict(config_id=None, start_date="2025-06-25"),
            *uncountable_lease_fields(config_id=None),
        )
    )
    expect(
        "package_split_all_versions", source, ("2025-06", 0, 0, 0), ("2025-08", 1, 1, 2)
    )


def test_change_types_include_unused_and_unnamed_entries(expect, source_of):
    source = source_of(
        change_type=[{"id": 1, "name": " Takeover"}, {"id": 2, "name": None}]
    )
    expect("change_types", source, (1, " Takeover"), (2, None))
