"""Small or replayed batches stay cheap regardless of the size of the stored tables."""

from functools import partial
from pathlib import Path

from spokewise import TableStore
from spokewise.plans.warehouse.contracts import upsert_contracts
from spokewise.sources.schemas import SCHEMAS
from spokewise.sources.scratch import get_shared_dir
from spokewise.streaming.alerts import stream_legacy_package_alerts
from spokewise.streaming.runner import TriggerConfig
from spokewise.streaming.switches import SWITCHES, stream_version_switches
from tests.support.compare import assert_matches_sql, collect_sorted_rows, sql_rows
from tests.support.sources import INSPECTION, add_file, make_change_row, contract, lease
from tests.support.task_loads import JobRun, measure_task_loads


def test_incremental_update_shuffles_only_affected_rows(spark, sample_data, tmp_path):
    source = tmp_path / "source"
    output_dir = tmp_path / "output"
    for table in SCHEMAS:
        table_dir = source / f"{table}.parquet"
        table_dir.mkdir(parents=True)
        (table_dir / "first.parquet").symlink_to(sample_data / "sf0.1" / table_dir.name)

    def make_run_with_changes(table, make_row):
        changes = [
            make_change_row(10**9 + n, "2026-12-18 10:00", make_row(n))
            for n in range(100, 150)
        ]
        return update_run._replace(before=partial(add_file, source, table, changes))

    update_run = JobRun(
        "dashboard_incremental_update", source, options={"output_dir": output_dir}
    )
    runs = {
        "first": update_run,
        "idle": update_run,
        "leases": make_run_with_changes("leasing_feed", lease),
        "contracts": make_run_with_changes("contract_feed", contract),
    }
    loads = {
        name: sum(stages, [])
        for name, stages in measure_task_loads(runs, tmp_path).items()
    }
    rows_shuffled = {
        name: sum(task.shuffled for task in tasks) for name, tasks in loads.items()
    }
    assert (
        sum(task.stored for task in loads["idle"]) == 0 and rows_shuffled["idle"] < 1000
    )
    assert (
        max(rows_shuffled["leases"], rows_shuffled["contracts"])
        < rows_shuffled["first"] / 100
    )

    expected = [
        (*row[:2], row[3]) for row in sql_rows(update_run.job, source) if row[3]
    ]
    assert (
        collect_sorted_rows(TableStore(spark, output_dir).read("monthly_lease_counts"))
        == expected
    )


def test_replayed_feed_does_not_rewrite_contract_table(
    spark, odd_tables, source_of, tmp_path
):
    def upsert_and_list_dirs():
        upsert_contracts(spark, source, tmp_path)
        snapshot = TableStore(spark, tmp_path).snapshot()
        return {name: snapshot.folders(name) for name in snapshot}

    source = source_of(**odd_tables)
    initial_dirs = upsert_and_list_dirs()
    initial_files = set(tmp_path.rglob("*"))
    assert (
        upsert_and_list_dirs() == initial_dirs
        and set(tmp_path.rglob("*")) == initial_files
    )
    add_file(source, "contract_feed", odd_tables["contract_feed"])
    assert upsert_and_list_dirs() == initial_dirs


def test_single_contract_batch_writes_one_switch_row(spark, source_of, tmp_path):
    def make_version_change(change_id, contract_id, version):
        changed_at = f"2026-10-01 10:00:{change_id // 1000:02d}.{change_id % 1000:03d}"
        return make_change_row(
            change_id, changed_at, contract(contract_id, service_version=version)
        )

    def run_and_list_dirs():
        switches_df = stream_version_switches(spark, source, output_dir=tmp_path)
        assert_matches_sql(switches_df, "stream_version_switches", source)
        return TableStore(spark, tmp_path).snapshot().folders(SWITCHES.name)

    source = source_of(
        contract=map(contract, range(5000)),
        contract_feed=[make_version_change(n, n, "1.0") for n in range(5000)],
    )
    (base_dir,) = run_and_list_dirs()
    add_file(source, "contract_feed", [make_version_change(5000, 7, "2.0")])
    retained_dir, appended_dir = run_and_list_dirs()
    assert retained_dir == base_dir and spark.read.parquet(appended_dir).count() == 1

    for start_id, version in ((10_000, "2.0"), (20_000, "1.0")):
        add_file(
            source,
            "contract_feed",
            [make_version_change(start_id + n, n, version) for n in range(5000)],
        )
        current_dirs = run_and_list_dirs()
    assert (
        base_dir not in current_dirs
        and spark.read.parquet(*current_dirs).count() <= 10_000
    )


def test_micro_batches_clean_up_intermediate_tables(spark, as_if_large, source_of):
    source = source_of(contract=[contract(1)])
    shared_dir = Path(get_shared_dir(spark))
    for n in range(10):
        booking = make_change_row(
            n, "2026-10-01", lease(n, config_id=INSPECTION), "insert"
        )
        add_file(source, "leasing_feed", [booking])
    initial_dirs = set(shared_dir.glob("*/rows"))
    assert (
        stream_legacy_package_alerts(
            spark, source, pace=TriggerConfig(files_per_batch=1)
        ).count()
        == 10
    )
    assert set(shared_dir.glob("*/rows")) == initial_dirs
