"""Tasks stay balanced under data skew, with one hot key holding a third of each table."""

import pytest

from spokewise.operators.skew import HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from spokewise.sources.schemas import SCHEMAS
from tests.support.compare import connect
from tests.support.sources import make_change_row, contract, lease
from tests.support.task_loads import JobRun, measure_task_loads

# One job for each join, ranking or ordering pattern in the library.
MEASURED_JOBS = """
    new_conversion_dataset dashboard_incremental_update dashboard_backfill employee_coverage_curve
    conversion_target_list legacy_package_runoff time_to_first_lease duplicate_leases
    feed_lateness_report lease_version_at_creation lease_state_transitions employer_scorecard
    main_employer_resolution source_quality_report lease_fact_table contract_history
    stream_tier_split stream_consent_lease_match stream_version_switches package_choice_model
    stream_legacy_package_alerts legacy_package_cases new_employer_origin package_migration_matrix
    uptake_change_drivers
""".split()

_HOT_CONTRACT = """(SELECT min(id) FROM contract
    WHERE service_version = '2.0' AND state_id = 5 AND consent_date < '2025-07-01')"""
_HOT_PARTNER = "(SELECT min(id) FROM partner WHERE parent_id IS NULL)"
_HOT_VALUES = {
    "leasing": {"contract_id": _HOT_CONTRACT, "name": "'LS-1'"},
    "contract": {"partner_id": _HOT_PARTNER, "employee_count": "10"},
    "partner": {"parent_id": f"nullif({_HOT_PARTNER}, id)"},
    "contract_feed": {"id": _HOT_CONTRACT},
    "leasing_feed": {"contract_id": _HOT_CONTRACT, "id": "if(op = 'insert', id, 1)"},
}

# One change record per feed is duplicated until its copies make up a third of the feed.
_REPEATED_CHANGE = {
    "contract_feed": "service_version = '2.0' AND consent_date = changed_at::DATE",
    "leasing_feed": "state = 'active' AND change_type_id IS NULL AND config_id = 1",
}


@pytest.fixture(scope="module")
def loads(request, sample_data, tmp_path_factory):
    source = tmp_path_factory.mktemp("skewed")
    with connect(sample_data / "sf0.1") as database:
        for table, schema in SCHEMAS.items():
            hot_values, is_hot = (
                _HOT_VALUES.get(table, {}),
                f"{schema.names[0]} % 3 = 0",
            )
            columns = [
                (
                    f"if({is_hot}, {hot_values[name]}, {name}) AS {name}"
                    if name in hot_values
                    else name
                )
                for name in schema.names
            ]
            rows = database.sql(f"SELECT {', '.join(columns)} FROM {table}")
            if table in _REPEATED_CHANGE:
                duplicate_row = (
                    rows.filter(_REPEATED_CHANGE[table]).order("change_id").limit(1)
                )
                copies = database.sql(f"FROM range({len(rows) // 2})").set_alias(
                    "copies"
                )
                rows = rows.union(duplicate_row.cross(copies).select(*schema.names))
            rows.write_parquet(str(source / f"{table}.parquet"))
    selected_tests = [
        test for test in request.session.items if "loads" in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    runs = {name: JobRun(name, source) for name in job_names}
    return measure_task_loads(runs, tmp_path_factory.mktemp("loads"))


def max_task_shares(stages):
    return [
        max(row_counts) / sum(row_counts)
        for row_counts in stages
        if sum(row_counts) >= 10_000
    ]


@pytest.mark.parametrize("name", MEASURED_JOBS)
def test_large_shuffle_reads_are_balanced_across_tasks(loads, name):
    shares = max_task_shares([task.read for task in tasks] for tasks in loads[name])
    assert shares and max(shares) < 0.2


@pytest.mark.parametrize("name", MEASURED_JOBS)
def test_post_shuffle_output_is_balanced_across_tasks(loads, name):
    stages = [tasks for tasks in loads[name] if all(task.read for task in tasks)]
    shares = max_task_shares(
        [task.shuffled + task.stored for task in tasks] for tasks in stages
    )
    assert max(shares, default=0) < 0.2


def test_join_output_for_hot_contract_week_is_balanced(source_of, tmp_path):
    consent = contract(1, consent_date="2026-10-02")
    source = source_of(
        contract_feed=[
            make_change_row(change_id, "2026-10-02 08:00", consent)
            for change_id in range(500)
        ],
        leasing_feed=[
            make_change_row(n, "2026-10-03 08:00", lease(n), "insert")
            for n in range(20_000)
        ],
    )
    default_conf = {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        HOT_KEY_ROWS_SETTING: HOT_KEY_ROWS,
    }
    job = "stream_consent_lease_match"
    runs = {
        "shuffled": JobRun(job, source),
        "broadcast": JobRun(job, source, default_conf),
    }
    for stages in measure_task_loads(runs, tmp_path).values():
        rows_written = max(
            ([task.stored for task in tasks] for tasks in stages), key=sum
        )
        assert sum(rows_written) == 10_000_000 and max(rows_written) < 2_000_000
