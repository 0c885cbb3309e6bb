"""Tests for the link and change feed audits, using hand-computed expected results."""

from spokewise.plans.audit import feeds, lease_links
from spokewise.plans.employers.groups import main_employer_resolution
from spokewise.plans.rollout.movements import coverage_movements
from tests.support.compare import collect_sorted_rows
from tests.support.sources import make_change_row, contract, lease


def test_duplicate_detection_ignores_only_surrounding_spaces_and_ascii_case(
    spark, source_of
):
    names = ["LS-ä", " ls-ä  ", "Ls-ä", "LS-Ä", "LS-ä\t", " ", " "]
    leases = [lease(lease_id, name=name) for lease_id, name in enumerate(names)]
    leases[0]["state"] = "cancelled"
    source = source_of(contract=[contract(1)], leasing=leases)
    assert collect_sorted_rows(lease_links.duplicate_leases(spark, source)) == [
        (1, 0, 1, 3, False),
        (2, 0, 1, 3, True),
    ]
    impact_df = lease_links.duplicate_impact_by_month(spark, source)
    assert collect_sorted_rows(impact_df, "leases", "double_entries") == [(6, 1)]


def test_change_chains_resolve_to_first_ordinary_lease_unless_broken_or_cyclic(
    spark, source_of
):
    previous_ids = {2: 1, 3: 2, 4: 404, 5: None, 6: 6, 7: 6}
    changed_leases = [
        lease(n, change_type_id=1, previous_id=previous_id)
        for n, previous_id in previous_ids.items()
    ]
    source = source_of(
        leasing=[lease(1, previous_id=3, config_id=None), *changed_leases]
    )
    chains_df = lease_links.lease_change_chains(spark, source)
    assert collect_sorted_rows(
        chains_df, "lease_id", "outcome", "origin_id", "hops", "package_changed"
    ) == [
        (2, "found", 1, 1, True),
        (3, "found", 1, 2, True),
        (4, "broken", None, None, None),
        (5, "broken", None, None, None),
        (6, "loop", None, None, None),
        (7, "loop", None, None, None),
    ]


def test_employer_with_unknown_parent_is_group_root(spark, source_of):
    parent_ids = {1: None, 2: 1, 3: 404, 4: 3, 5: 5, 6: 5}
    partners = [
        {"id": n, "name": f"Firm {n}", "parent_id": parent_id}
        for n, parent_id in parent_ids.items()
    ]
    assert collect_sorted_rows(
        main_employer_resolution(spark, source_of(partner=partners))
    ) == [
        (1, 1, "Firm 1", 0, False),
        (2, 1, "Firm 1", 1, False),
        (3, 3, "Firm 3", 0, False),
        (4, 3, "Firm 3", 1, False),
        (5, None, None, None, True),
        (6, None, None, None, True),
    ]


def test_change_is_out_of_order_only_if_strictly_later_change_arrived_first(
    spark, source_of
):
    day_late_change = make_change_row(
        1, "2026-10-01 09:00", lease(1), received_at="2026-10-02 09:00:00.9"
    )
    hour_late_change = make_change_row(
        2, "2026-10-01 10:00", lease(1), received_at="2026-10-01 11:00"
    )
    source = source_of(
        leasing_feed=[
            day_late_change,
            day_late_change,
            hour_late_change,
            make_change_row(3, "2026-10-01 10:00", lease(1)),
        ]
    )
    report_df = feeds.feed_lateness_report(spark, source).drop("change_day")
    assert collect_sorted_rows(report_df) == [("leasing_feed", 4, 3, 1, 1, 86_400)]


def test_version_at_creation_includes_contract_change_with_same_timestamp(
    spark, source_of
):
    source = source_of(
        contract=[contract(1, service_version="1.0")],
        contract_feed=[
            make_change_row(1, "2026-10-02", contract(1)),
            make_change_row(2, "2026-10-03", contract(1), "delete"),
        ],
        leasing_feed=[
            make_change_row(n, f"2026-10-0{n}", lease(n), "insert") for n in (1, 2, 3)
        ],
    )
    versions_df = feeds.lease_version_at_creation(spark, source)
    assert collect_sorted_rows(
        versions_df, "lease_id", "version_then", "version_now", "differs"
    ) == [
        (1, "1.0", None, True),
        (2, "2.0", None, True),
        (3, None, None, False),
    ]


def test_coverage_movements_account_for_all_covered_employees(spark, source_of):
    source = source_of(
        contract=[contract(1, service_version="1.0"), contract(2, employee_count=4)],
        contract_feed=[
            make_change_row(1, "2026-10-01", contract(1)),
            make_change_row(2, "2026-10-01", contract(1, employee_count=13)),
            make_change_row(3, "2026-10-02", contract(1, state_id=1)),
            make_change_row(4, "2026-10-02", contract(2), "delete"),
            make_change_row(5, "2026-10-02", contract(3, employee_count=7), "insert"),
        ],
    )
    assert dict(
        collect_sorted_rows(coverage_movements(spark, source), "movement", "employees")
    ) == {
        "converted": 10,
        "recounted": 3,
        "ended": -13,
        "deleted": -4,
        "signed": 7,
    }
