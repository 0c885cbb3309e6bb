"""Tests for model accuracy on holdout data and for data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from spokewise import Rules
from spokewise.operators.clustering import k_means
from spokewise.plans.models.lease_volume import lease_volume_forecast
from spokewise.plans.models.opt_out import opt_out_propensity, score_opt_out
from spokewise.plans.models.package_choice import package_choice_model
from spokewise.plans.models.rollout_target import rollout_target_forecast
from spokewise.plans.models.segments import employer_segments
from spokewise.sources.tables import Tables
from tests.support.compare import assert_same_rows, query_rows, collect_sorted_rows
from tests.support.sources import (
    BASIC,
    UNLIMITED,
    make_change_row,
    contract,
    day,
    lease,
    moment,
)

CHOICES = ["none", "basic", "comfort", "unlimited"]
SHARE_COLUMNS = [f"p_{choice}" for choice in CHOICES]
FEATURE_COLUMNS = ["log_employees", "log_intensity", "uptake_rate"]


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(df.columns[:2], ignore_index=True)


def is_held_out(row) -> bool:
    return row["create_date"] is not None and row["create_date"] >= moment("2026-06-01")


def test_opt_out_scores_meet_holdout_auc_and_calibration_thresholds(
    spark, sample_data, tmp_path
):
    source = sample_data / "sf0.01"
    scores_df = opt_out_propensity(spark, source, output_dir=tmp_path)
    scores_pdf = to_sorted_pandas(scores_df)
    expected = query_rows(
        """SELECT id, consent_option = 'opt-out',
                  CASE WHEN consent_option IN ('opt-in', 'opt-out') AND consent_date IS NOT NULL
                       THEN if(year(consent_date) < 2026, 'train', 'test') ELSE 'open' END
        FROM existing_contracts""",
        source,
    )
    ids, scores_pdf["opted_out"], splits = map(list, zip(*expected))
    assert (scores_pdf.contract_id.tolist(), scores_pdf.data_role.tolist()) == (
        ids,
        splits,
    )

    test_pdf = scores_pdf[scores_pdf.data_role == "test"]
    probability = test_pdf.opt_out_probability.to_numpy()
    opted_out = test_pdf.opted_out.to_numpy(bool)
    assert (
        np.greater.outer(probability[opted_out], probability[~opted_out]).mean() >= 0.70
    )
    assert probability.mean() == pytest.approx(opted_out.mean(), abs=0.05)

    existing_contracts_df = Tables(spark, source).contracts.where(
        "sign_date < '2025-06-25'"
    )
    columns = ["contract_id", "opt_out_probability"]
    assert collect_sorted_rows(
        score_opt_out(existing_contracts_df, tmp_path), *columns
    ) == collect_sorted_rows(scores_df, *columns)


def test_holdout_labels_do_not_leak_into_opt_out_scores(
    spark, odd_tables, odd_source, source_of
):
    def flip_holdout_label(row):
        in_test_period = row["consent_date"] and row["consent_date"].year >= 2026
        flipped_label = {"opt-in": "opt-out", "opt-out": "opt-in"}.get(
            row["consent_option"]
        )
        return {**row, "consent_option": flipped_label} if in_test_period else row

    scores = collect_sorted_rows(opt_out_propensity(spark, odd_source))
    assert all(0 < probability < 1 for *_, probability in scores)
    modified_source = source_of(
        contract=map(flip_holdout_label, odd_tables["contract"])
    )
    assert_same_rows(opt_out_propensity(spark, modified_source), scores)


@pytest.mark.parametrize(
    "option, probability", [(None, 0.5), ("opt-in", 0.0), ("opt-out", 1.0)]
)
def test_opt_out_scores_with_empty_or_single_class_training_set(
    spark, source_of, option, probability
):
    source = source_of(contract=[contract(1, consent_option=option)])
    assert opt_out_propensity(spark, source).first().opt_out_probability == probability


def test_package_model_log_loss_beats_class_prior_baseline(spark, sample_data):
    source = sample_data / "sf0.01"
    labelled_rows = query_rows(
        """SELECT id, CASE WHEN config_id IS NULL THEN 'none' WHEN is_basic THEN 'basic'
                           WHEN is_comfort THEN 'comfort' WHEN is_unlimited THEN 'unlimited'
                      END AS booked, create_date < DATE '2026-06-01'
        FROM new_leases WHERE booked IS NOT NULL""",
        source,
    )
    predictions_pdf = to_sorted_pandas(package_choice_model(spark, source))
    assert list(zip(predictions_pdf.lease_id, predictions_pdf.booked)) == [
        (lease_id, label) for lease_id, label, is_train in labelled_rows if not is_train
    ]

    class_priors = pd.Series(
        [label for _, label, is_train in labelled_rows if is_train]
    ).value_counts(True)
    true_class_probs = predictions_pdf[SHARE_COLUMNS].to_numpy()[
        predictions_pdf.index, predictions_pdf.booked.map(CHOICES.index)
    ]
    assert (
        -np.log(true_class_probs).mean()
        <= 0.97 * -np.log(predictions_pdf.booked.map(class_priors)).mean()
    )


def test_holdout_labels_do_not_leak_into_package_predictions(
    spark, odd_tables, odd_source, source_of
):
    predictions = collect_sorted_rows(
        package_choice_model(spark, odd_source), "lease_id", *SHARE_COLUMNS
    )
    assert predictions
    assert all(
        min(row[1:]) > 0 and sum(row[1:]) == pytest.approx(1) for row in predictions
    )

    modified_leases = [
        (
            {**row, "config_id": UNLIMITED}
            if is_held_out(row) and not row["config_id"]
            else row
        )
        for row in odd_tables["leasing"]
    ]
    modified_source = source_of(**{**odd_tables, "leasing": modified_leases})
    assert_same_rows(
        package_choice_model(spark, modified_source).drop("booked"), predictions
    )


def test_package_probabilities_are_uniform_without_training_data(spark, source_of):
    source = source_of(
        contract=[contract(1)], leasing=[lease(1, create_date="2026-06-01")]
    )
    assert_same_rows(
        package_choice_model(spark, source), [(1, "basic", 0.25, 0.25, 0.25, 0.25)]
    )


def test_volume_forecast_halves_squared_error_of_trailing_year_mean(spark, sample_data):
    source = sample_data / "sf0.1"
    expected = query_rows(
        """SELECT c.id, forecast_month,
                  count(*) FILTER (date_trunc('month', create_date) = forecast_month),
                  count(*) FILTER (create_date >= '2025-06-01' AND create_date < '2026-06-01') / 12
        FROM contract c
        LEFT JOIN leasing ON contract_id = c.id AND change_type_id IS NULL,
        unnest(['2026-06-01', '2026-07-01', '2026-08-01']::DATE[]) AS months(forecast_month)
        WHERE sign_date < DATE '2026-06-01'
        GROUP BY ALL""",
        source,
    )
    forecast_pdf = to_sorted_pandas(lease_volume_forecast(spark, source))
    assert list(forecast_pdf.iloc[:, :3].itertuples(index=False)) == [
        row[:3] for row in expected
    ]

    actual = forecast_pdf.actual_leases
    baseline = np.array([row[3] for row in expected])
    assert forecast_pdf.expected_leases.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert ((forecast_pdf.expected_leases - actual) ** 2).sum() <= (
        (baseline - actual) ** 2
    ).sum() / 2


def test_holdout_leases_do_not_leak_into_volume_forecast(
    spark, odd_tables, odd_source, source_of
):
    forecast = collect_sorted_rows(
        lease_volume_forecast(spark, odd_source).drop("actual_leases")
    )
    assert all(0 <= predicted < float("inf") for *_, predicted in forecast)
    training_leases = [row for row in odd_tables["leasing"] if not is_held_out(row)]
    modified_source = source_of(
        contract=odd_tables["contract"], leasing=training_leases
    )
    assert_same_rows(
        lease_volume_forecast(spark, modified_source).drop("actual_leases"), forecast
    )


@pytest.mark.parametrize("leases", [0, 6])
def test_volume_forecast_carries_short_history_forward(spark, source_of, leases):
    lease_rows = [
        lease(lease_id, create_date="2026-05-10") for lease_id in range(leases)
    ]
    forecast_df = lease_volume_forecast(
        spark, source_of(contract=[contract(1)], leasing=lease_rows)
    )
    assert_same_rows(forecast_df.select("expected_leases"), [(float(leases),)] * 3)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segments_converge_with_low_within_cluster_variance(spark, sample_data, size):
    segments_df = employer_segments(spark, sample_data / size)
    expected = query_rows(
        """SELECT contract_id, ln(employee_count), ln(count(*) / employee_count),
                  count(config_id) / count(*)
        FROM lease_terms WHERE is_live AND is_ordinary AND employee_count > 0
        GROUP BY contract_id, employee_count""",
        sample_data / size,
    )
    assert_same_rows(segments_df.drop("segment"), expected)

    pdf = to_sorted_pandas(segments_df)
    points = (pdf[FEATURE_COLUMNS] - pdf[FEATURE_COLUMNS].mean()) / pdf[
        FEATURE_COLUMNS
    ].std(ddof=0)
    centroids = points.groupby(pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.4 * (points.to_numpy() ** 2).sum()
    )


def test_segments_with_fewer_distinct_points_than_clusters(spark, source_of):
    sizes = [10, 10, 500]
    source = source_of(
        contract=[contract(n, employee_count=size) for n, size in enumerate(sizes)],
        leasing=[lease(n, contract_id=n, config_id=BASIC) for n in range(3)],
    )
    first, second, third = to_sorted_pandas(employer_segments(spark, source)).segment
    assert first == second != third


def test_outlier_does_not_cause_empty_segments(spark, source_of):
    sizes = [1, *range(1_000_000, 1_000_300)]
    source = source_of(
        contract=[contract(n, employee_count=size) for n, size in enumerate(sizes)],
        leasing=[lease(n, contract_id=n) for n in range(len(sizes))],
    )
    assert set(to_sorted_pandas(employer_segments(spark, source)).segment) == {
        0,
        1,
        2,
        3,
        4,
    }


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(100).selectExpr("id / 100 AS x")
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(points_df, ["x"], 3, max_passes=1)


@pytest.mark.parametrize(
    ("made_on", "percent"),
    [("2026-04-30", 55), ("2026-01-31", 45), ("2026-02-28", 50), ("2026-06-30", 55)],
)
def test_backtested_rollout_forecast_interval_contains_actual_date(
    spark, sample_data, made_on, percent
):
    def run_forecast(as_of):
        rules = Rules(target_percent=percent)
        return rollout_target_forecast(
            spark, sample_data / "sf0.1", rules, as_of
        ).first()

    forecast = run_forecast(day(made_on))
    assert forecast.earliest_date < forecast.expected_date < forecast.latest_date
    assert run_forecast(forecast.earliest_date).status == "forecast"
    assert (
        run_forecast(min(forecast.latest_date, day("2026-12-17"))).status == "reached"
    )


def test_rollout_forecast_extrapolates_exponential_gap_decay_exactly(spark, source_of):
    as_of = day("2026-09-17")
    converted_contracts = [
        contract(
            weeks,
            employee_count=100 * 2**weeks,
            consent_date=as_of - timedelta(weeks=weeks),
        )
        for weeks in range(3)
    ]
    legacy_contract = contract(9, employee_count=100, service_version="1.0")
    source = source_of(contract=[*converted_contracts, legacy_contract])
    row = rollout_target_forecast(
        spark, source, Rules(target_percent=97), as_of, 3
    ).first()
    assert (row.covered_share, row.weekly_rate) == (0.875, pytest.approx(0.5))
    assert (
        row.earliest_date
        == row.expected_date
        == row.latest_date
        == as_of + timedelta(days=15)
    )


def test_reverted_conversion_in_feed_marks_rollout_as_stalled(spark, source_of):
    reversal = make_change_row(1, "2026-10-01", contract(1, service_version="1.0"))
    source = source_of(contract=[contract(1), contract(2)], contract_feed=[reversal])
    row = rollout_target_forecast(spark, source).first()
    assert (row.as_of, row.covered_share) == (day("2026-10-01"), 0.5)
    assert row.status == "stalled"
    assert row.earliest_date is row.expected_date is row.latest_date is None


@pytest.mark.parametrize(
    ("waiting", "has_date"), [(100_000, True), (2_000_000_000, False)]
)
def test_slow_growth_does_not_mark_rollout_as_stalled(
    spark, source_of, waiting, has_date
):
    source = source_of(
        contract=[
            contract(1, service_version="1.0", employee_count=waiting),
            contract(2, consent_date="2026-08-01", employee_count=1000),
        ]
    )
    row = rollout_target_forecast(spark, source).first()
    assert row.status == "forecast" and row.weekly_rate > 0
    assert (
        row.expected_date > day("2080-01-01") if has_date else row.expected_date is None
    )


def test_models_handle_empty_tables(spark, empty_source):
    models = (
        opt_out_propensity,
        package_choice_model,
        lease_volume_forecast,
        employer_segments,
    )
    assert all(model(spark, empty_source).isEmpty() for model in models)
    assert rollout_target_forecast(spark, empty_source).first().status == "stalled"
