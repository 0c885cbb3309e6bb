"""Tests that compare estimates with exact, brute-force results."""

import numpy as np
import pytest

from spokewise.plans.estimates import effect, summaries
from tests.support.compare import query_rows, collect_sorted_rows
from tests.support.sources import BASIC, contract, lease

STARTED_LEASES_SQL = (
    "counted_leases WHERE service_version IN ('1.0', '2.0') AND start_date IS NOT NULL"
)


@pytest.fixture(params=["sample", "odd"])
def source(request, sample_data, odd_source):
    return odd_source if request.param == "odd" else sample_data / "sf0.1"


def test_employer_counts_are_within_five_percent(spark, source):
    exact_rows = query_rows(
        f"""
        WITH starts AS (
            SELECT service_version, start_month, partner_id, count(*) AS leases
            FROM {STARTED_LEASES_SQL} AND partner_id IS NOT NULL
            GROUP BY ALL
        )
        SELECT m.service_version, m.start_month,
               sum(leases) FILTER (s.start_month = m.start_month),
               count(partner_id) FILTER (s.start_month = m.start_month),
               count(DISTINCT partner_id) FILTER (s.start_month > m.start_month - INTERVAL 1 YEAR),
               count(DISTINCT partner_id)
        FROM (SELECT DISTINCT service_version, start_month FROM starts) m
        JOIN starts s ON s.service_version = m.service_version AND s.start_month <= m.start_month
        GROUP BY ALL
        """,
        source,
    )
    approx_rows = collect_sorted_rows(summaries.approx_active_employers(spark, source))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_lead_time_quantile_rank_error_is_within_half_a_percent(spark, source):
    exact_rows = query_rows(
        f"""SELECT service_version, create_month, count(*), list(start_date - create_date::DATE)
        FROM {STARTED_LEASES_SQL} GROUP BY ALL""",
        source,
    )
    approx_rows = collect_sorted_rows(
        summaries.approx_lead_time_quantiles(spark, source)
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for row, (*_, lease_count, lead_times) in zip(approx_rows, exact_rows):
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in lead_times
            assert (
                sum(days <= estimate for days in lead_times)
                >= (quantile - 0.005) * lease_count - 1
            )
            assert (
                sum(days < estimate for days in lead_times)
                <= (quantile + 0.005) * lease_count + 1
            )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_effect_matches_ols_with_fixed_effect_dummies(
    spark, configure, sample_data, odd_source, tables
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    source = odd_source if tables == "odd" else sample_data / "sf0.001"
    rows = query_rows(
        """SELECT config_id IS NOT NULL, service_version = '2.0' AND since_consent,
                  contract_id, create_month
        FROM lease_terms
        WHERE is_live AND is_ordinary AND is_foc AND create_date IS NOT NULL
          AND service_version IN ('1.0', '2.0')""",
        source,
    )
    booked, treated, contract_ids, months = map(np.array, zip(*rows))
    dummies = [
        values[:, None] == np.unique(values) for values in (contract_ids, months)
    ]
    design_matrix = np.column_stack([treated, *dummies]).astype(float)
    coefficient = np.linalg.lstsq(design_matrix, booked.astype(float))[0][0]

    assert collect_sorted_rows(effect.conversion_effect_on_uptake(spark, source)) == [
        (
            len(rows),
            treated.sum(),
            len(set(contract_ids)),
            pytest.approx(coefficient, rel=1e-9),
        )
    ]


@pytest.mark.parametrize(
    "other_version, expected", [("2.0", None), ("1.0", pytest.approx(1.0))]
)
def test_effect_requires_control_contract_not_converted_in_same_month(
    spark, source_of, other_version, expected
):
    source = source_of(
        contract=[contract(1), contract(2, service_version=other_version)],
        leasing=[
            lease(1, create_date="2025-06-10", config_id=None),
            lease(2, create_date="2025-07-10", config_id=BASIC),
            lease(3, create_date="2025-06-10", config_id=None, contract_id=2),
            lease(4, create_date="2025-07-10", config_id=None, contract_id=2),
        ],
    )
    assert effect.conversion_effect_on_uptake(spark, source).first().effect == expected


def test_estimates_handle_empty_tables(spark, empty_source):
    assert collect_sorted_rows(
        effect.conversion_effect_on_uptake(spark, empty_source)
    ) == [(0, 0, 0, None)]
    assert summaries.approx_active_employers(spark, empty_source).isEmpty()
    assert summaries.approx_lead_time_quantiles(spark, empty_source).isEmpty()
