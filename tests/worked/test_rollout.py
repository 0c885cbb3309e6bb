from tests.support.sources import contract, leases, uncountable_lease_fields


def test_undecided_contracts_exclude_empty_string_consent_option(expect, source_of):
    variants = [
        dict(),
        dict(state_id=None, consent_date=None),
        dict(sign_date="2025-06-25"),
        dict(sign_date=None),
        dict(service_version="2.0 "),
        dict(partner_id=9),
    ]
    contracts = [
        contract(n, consent_option=None, **overrides)
        for n, overrides in enumerate(variants)
    ]
    source = source_of(contract=[*contracts, contract(9, consent_option="")])
    expect("undecided_contracts", source, *[(1, None, "Example Works")] * 2)


def test_subtotals_are_distinguished_from_null_values(expect, source_of):
    source = source_of(
        contract=[
            contract(1),
            contract(2, consent_option=None, employee_count=None, state_id=1),
            contract(3, sign_date="2025-06-25"),
        ]
    )
    keys_by_level = {
        0: ("done", "2.0"),
        1: ("done", None),
        2: (None, "2.0"),
        3: (None, None),
    }
    expect(
        "consent_breakdown",
        source,
        *(
            (level, "opt-in", *keys, 1, 10, 0.5)
            for level, keys in keys_by_level.items()
        ),
        *((level, None, *keys, 1, None, 0.5) for level, keys in keys_by_level.items()),
        *(
            (level + 4, None, *keys, 2, 10, 1.0)
            for level, keys in keys_by_level.items()
        ),
    )


def test_progress_includes_weeks_without_conversions(expect, source_of):
    source = source_of(
        contract=[
            contract(1, consent_date=None),
            contract(2, consent_date="2025-07-07", employee_count=30),
            contract(3, consent_date="2025-07-13", employee_count=None),
            contract(4, service_version="1.0", employee_count=60),
            contract(5, state_id=6),
            contract(6, sign_date="2025-06-25"),
        ]
    )
    expect(
        "rollout_progress_by_week",
        source,
        ("2025-06-23", 1, 1, 10, 0.25, 0.1),
        ("2025-06-30", 0, 1, 10, 0.25, 0.1),
        ("2025-07-07", 2, 3, 40, 0.75, 0.4),
    )


def test_tied_contracts_share_rank_on_coverage_curve(expect, source_of):
    source = source_of(
        contract=[
            contract(1, employee_count=61, service_version="1.0", state_id=1),
            contract(2, employee_count=20),
            contract(3, employee_count=20, service_version="2"),
            contract(4, employee_count=-1),
            contract(5, employee_count=None),
        ]
    )
    expect(
        "employee_coverage_curve",
        source,
        (1, 61, 1, 61, 0, 0.61),
        (2, 20, 2, 101, 20, 1.01),
        (3, 20, 2, 101, 20, 1.01),
        (4, -1, 4, 100, 19, 1.0),
    )


def test_ties_at_decile_boundary_are_broken_by_id(expect, source_of):
    source = source_of(
        contract=[
            contract(1, service_version="1.0"),
            contract(2, consent_option="opt-out"),
            *(contract(contract_id) for contract_id in range(3, 11)),
            contract(11, employee_count=30),
            contract(12, employee_count=0),
            contract(13, state_id=6),
            contract(14, sign_date="2025-06-25"),
        ]
    )
    expect(
        "rollout_by_size_decile",
        source,
        (1, 2, 10, 30, 40, 1, 0, 0.75),
        (2, 1, 10, 10, 10, 1, 1, 1.0),
        *((decile, 1, 10, 10, 10, 1, 0, 1.0) for decile in range(3, 11)),
    )


def test_coverage_thresholds(expect, source_of):
    source = source_of(
        contract=[
            *(contract(size, employee_count=size) for size in (60, 25, 10, 5)),
            contract(1, employee_count=-1),
            contract(2, employee_count=900, state_id=6),
            contract(3, employee_count=7, service_version="1.0"),
            contract(4, service_version="2"),
        ]
    )
    expect(
        "approx_coverage_threshold",
        source,
        *(("1.0", percent, 7, 7) for percent in (50, 70, 90)),
        ("2.0", 50, 100, 60),
        ("2.0", 70, 100, 25),
        ("2.0", 90, 100, 10),
    )


def test_heavy_hitter_threshold_is_one_thousandth_of_leases(expect, source_of):
    contract_ids = [1] * 2996 + [2] * 3 + [3] + [None] * 5
    source = source_of(
        leasing=leases(
            *(dict(contract_id=c) for c in contract_ids), *uncountable_lease_fields()
        )
    )
    expect("approx_heavy_contracts", source, (1, 2996, 3000), (2, 3, 3000))
