"""Tests for the command-line interface."""

import pytest

from spokewise.cli import main
from tests.support.compare import collect_sorted_rows
from tests.support.sources import contract, day, lease


@pytest.fixture
def source(spark, source_of):
    return source_of(contract=[contract(1, service_version="3.0")], leasing=[lease(1)])


def run(*args):
    main([str(arg) for arg in args])


def test_passes_rules_and_parameters_to_job(spark, source, tmp_path):
    rules_path = tmp_path / "rules.json"
    output_path = tmp_path / "saved"
    rules_path.write_text('{"new_version": "3.0"}')
    options = [
        "--source",
        source,
        "--rules",
        rules_path,
        "--as-of",
        "2025-07-31",
        "--save",
        output_path,
    ]
    run("hybrid_period_bucket", *options)
    assert collect_sorted_rows(spark.read.parquet(str(output_path))) == [
        (day("2025-07-07"), "week", 1)
    ]


def test_job_reads_tables_loaded_into_warehouse(source, tmp_path, capsys):
    run("source_table_load", "--source", source, "--output-dir", tmp_path)
    capsys.readouterr()
    run("total_eligible_employees", "--warehouse", tmp_path)
    assert " 10|" in capsys.readouterr().out
    run("folders", tmp_path)
    assert f"leasing\t{tmp_path}/leasing/" in capsys.readouterr().out


def test_streaming_job_accepts_files_per_batch(source, tmp_path, capsys):
    run(
        "stream_lease_upsert",
        "--source",
        source,
        "--output-dir",
        tmp_path,
        "--files-per-batch",
        1,
    )
    assert "LS-1" in capsys.readouterr().out


def test_write_job_requires_output_dir(source, capsys):
    with pytest.raises(SystemExit):
        run("dashboard_refresh", "--source", source)
    assert "required: --output-dir" in capsys.readouterr().err


def test_invalid_source_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="contract: table is missing"):
        run("dashboard_refresh", "--source", tmp_path, "--output-dir", tmp_path)
