"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from spokewise import TableStore
from spokewise.operators.changes import with_change_day
from spokewise.operators.skew import HOT_KEY_ROWS_SETTING
from spokewise.plans.audit.lease_links import duplicate_impact_by_month
from spokewise.plans.dashboard.legacy import (
    legacy_conversion_dataset,
    legacy_conversion_dataset_by_period,
)
from spokewise.plans.dashboard.new import new_conversion_dataset
from spokewise.plans.employers.accounts import top_employers_per_month
from spokewise.plans.rollout.coverage import (
    cumulative_employees_top_k,
    top_employers_by_version,
)
from spokewise.plans.warehouse.facts import store_lease_facts
from spokewise.sources.tables import Tables
from spokewise.streaming.history import BatchDayRange
from tests.support.sources import make_change_row, lease


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.mark.parametrize(
    "dataset",
    [
        legacy_conversion_dataset,
        legacy_conversion_dataset_by_period,
        new_conversion_dataset,
    ],
)
def test_dataset_uses_one_pruned_lease_scan_and_one_shuffle(
    spark, odd_source, plan_of, dataset
):
    plan = plan_of(dataset(spark, odd_source))
    (scan,) = find_table_scans(plan, "leasing")
    assert "In(state, [active,ending])" in scan and "IsNull(change_type_id)" in scan
    assert "name:string" not in scan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "FullOuter" not in plan


def test_duplicates_are_counted_in_one_scan(spark, odd_source, plan_of):
    assert (
        len(
            find_table_scans(
                plan_of(duplicate_impact_by_month(spark, odd_source)), "leasing"
            )
        )
        == 1
    )


def test_broadcast_decision_uses_contract_size_after_column_pruning(
    spark, configure, sample_data, plan_of
):
    file_size = (sample_data / "sf0.1" / "contract.parquet").stat().st_size
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": file_size // 2,
            HOT_KEY_ROWS_SETTING: 5,
        }
    )
    plan = plan_of(legacy_conversion_dataset(spark, sample_data / "sf0.1"))
    assert "_salt" not in plan and "BroadcastHashJoin" in plan


def test_large_contract_table_is_salted_and_not_broadcast(
    spark, as_if_large, odd_source, plan_of
):
    plan = plan_of(legacy_conversion_dataset(spark, odd_source))
    assert "_salt" in plan and "Broadcast" not in plan
    assert "EqualTo(service_version,1.0)" in find_table_scans(plan, "contract")[0]


@pytest.mark.parametrize(
    "report", [top_employers_by_version, cumulative_employees_top_k]
)
def test_top_k_reports_avoid_global_sort(spark, odd_source, plan_of, report):
    plan = plan_of(report(spark, odd_source))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_monthly_rank_limit_is_applied_before_shuffle(spark, odd_source, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        top_employers_per_month(spark, odd_source)
    )


def test_month_filter_prunes_fact_table_partitions(spark, odd_source, plan_of):
    plan = plan_of(
        store_lease_facts(spark, odd_source).where("start_month = '2025-07-01'")
    )
    assert re.search(r"PartitionFilters: .*start_month#\d+ = 2025-07-01", plan)


def test_history_scan_is_pruned_to_batch_date_range(spark, source_of, tmp_path):
    changes = [make_change_row(n, f"2026-10-0{n} 23:59", lease(n)) for n in (1, 2, 3)]
    feed_df = with_change_day(
        Tables(spark, source_of(leasing_feed=changes))["leasing_feed"]
    )
    with TableStore(spark, tmp_path).transaction() as txn:
        for change_id in (1, 2, 3):
            txn.append("history", feed_df.where(f"change_id = {change_id}"))

    pruned_df = BatchDayRange.of(feed_df.where("change_id = 2")).cut(txn["history"])
    assert [row.change_id for row in pruned_df.collect()] == [2]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1
