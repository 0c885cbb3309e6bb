from tests.support.sources import (
    BASIC,
    COMFORT,
    INSPECTION,
    contract,
    leases,
    uncountable_lease_fields,
    excluded_lease_fields,
)


def partner(partner_id, name=None, parent_id=None):
    return {"id": partner_id, "name": name, "parent_id": parent_id}


def test_scorecard_counts_each_contract_once(expect, source_of):
    source = source_of(
        partner=[partner(1, " One"), partner(2), partner(3)],
        contract=[
            contract(1),
            contract(
                2, service_version="1.0", consent_option="opt-out", employee_count=30
            ),
            contract(3, state_id=6),
            contract(4, partner_id=2, employee_count=None),
            contract(5, partner_id=3, state_id=None),
            contract(6, partner_id=9),
        ],
        leasing=leases(
            dict(config_id=COMFORT, create_date="2020-01-01 00:00"),
            dict(contract_id=2),
            *[dict(config_id=None, create_date=None)] * 2,
            dict(contract_id=3, config_id=COMFORT),
            *uncountable_lease_fields(create_date="2026-01-01 00:00"),
        ),
    )
    expect(
        "employer_scorecard",
        source,
        (1, " One", 2, 1, 1, 40, 4, 2, 10.0, "2025-07-10 09:00", BASIC),
        (2, None, 1, 1, 0, None, 0, 0, None, None, None),
    )


def test_share_denominator_includes_employers_outside_top_ten(expect, source_of):
    source = source_of(
        partner=[partner(partner_id, "Same Name") for partner_id in range(1, 12)],
        contract=[
            *(contract(n, partner_id=n) for n in range(1, 13)),
            contract(13, partner_id=11),
        ],
        leasing=leases(
            *(dict(contract_id=contract_id) for contract_id in range(1, 14)),
            dict(config_id=INSPECTION),
            dict(start_date=None),
            *excluded_lease_fields(),
        ),
    )
    expect(
        "top_employers_per_month",
        source,
        ("2025-08", 1, 11, "Same Name", 2, 2 / 12),
        *(("2025-08", n + 1, n, "Same Name", 1, 1 / 12) for n in range(1, 10)),
    )


def test_groups_include_all_descendants_and_exclude_cycles(expect, source_of):
    parent_ids = {1: None, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 6, 8: None}
    source = source_of(
        partner=[
            partner(partner_id, parent_id=parent_id)
            for partner_id, parent_id in parent_ids.items()
        ],
        contract=[
            contract(1),
            contract(2, partner_id=3, service_version="1.0", employee_count=5),
            contract(3, partner_id=4, employee_count=None),
            contract(4, partner_id=4, service_version="1.0", state_id=6),
            contract(5, partner_id=7),
        ],
        leasing=leases(
            dict(),
            dict(contract_id=2),
            dict(contract_id=4),
            *uncountable_lease_fields(),
        ),
    )
    expect(
        "employer_group_rollout",
        source,
        (1, 3, 2, 15, 10, 2, True),
        (4, 1, 1, 0, 0, 0, False),
    )


def test_origin_uses_best_matching_prior_contract(expect, source_of):
    def prior_contract(contract_id, partner_id, sign_date="2020-01-15"):
        return contract(
            contract_id,
            partner_id=partner_id,
            sign_date=sign_date,
            service_version=None,
        )

    source = source_of(
        partner=[
            partner(1, "Müller Straße"),
            partner(2, parent_id=1),
            partner(3, " MU\u0308LLER STRAßE "),
            partner(4, "Müller Strasse"),
            partner(5, " ", parent_id=6),
            partner(6, "", parent_id=5),
            partner(7, parent_id=2),
        ],
        contract=[
            prior_contract(21, 1),
            prior_contract(20, 1),
            prior_contract(22, 7, "2019-01-01"),
            prior_contract(23, 6),
            prior_contract(24, 4, "2025-06-25"),
            prior_contract(25, 4, None),
            *(
                contract(n, partner_id=n, sign_date="2025-06-25")
                for n in (1, 2, 3, 4, 5, 9)
            ),
            contract(10, sign_date="2025-06-25", state_id=6),
        ],
    )
    origins = {
        1: ("same_employer", 20),
        2: ("same_group", 22),
        3: ("same_name", 20),
        4: ("new", None),
        5: ("new", None),
        9: ("unknown", None),
    }
    expected = [
        (contract_id, "2025-06-25", 10, *origin)
        for contract_id, origin in origins.items()
    ]
    expect("new_employer_origin", source, *expected)
