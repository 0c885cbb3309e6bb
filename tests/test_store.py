"""Stored and published output is written atomically and reads back unchanged."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from spokewise import TableStore
from spokewise.sources import store as store_module
from spokewise.sources.scratch import materialize, get_shared_dir
from spokewise.sources.spreadsheet import publish_csv_file
from tests.support.compare import collect_sorted_rows
from tests.support.sources import day


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "output [1]")


def test_uncommitted_writes_are_invisible_to_readers(spark, store):
    with store.transaction() as txn:
        txn.replace("first", spark.range(1))
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace("first", spark.range(2))
        txn.append("second", spark.range(3))
        assert (txn["first"].count(), list(store.snapshot())) == (2, ["first"])
    assert (store.read("first").count(), store.read("second").count()) == (2, 3)
    assert old_snapshot["first"].count() == 1
    assert store.unused_folders() == old_snapshot.folders("first")


def test_failed_transaction_rolls_back(spark, store):
    with store.transaction() as txn:
        txn.replace("numbers", spark.range(1))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace("numbers", spark.range(5))
        raise InterruptedError
    assert collect_sorted_rows(store.read("numbers")) == [(0,)]


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.replace("numbers", spark.range(5))
        with store.transaction() as fast_txn:
            fast_txn.replace("numbers", spark.range(1))
    assert collect_sorted_rows(store.read("numbers")) == [(0,)]


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 3)
    for number in range(6):
        with store.transaction() as txn:
            txn.append("numbers", spark.range(number, number + 1, numPartitions=1))
    assert collect_sorted_rows(store.read("numbers")) == [
        (number,) for number in range(6)
    ]
    assert len(store.snapshot().folders("numbers")) <= 3


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, store):
    may, june = day("2026-05-01"), day("2026-06-01")
    df = spark.createDataFrame(
        pa.table({"month": [may, june, None], "value": [1, 2, 3]})
    )
    with store.transaction() as txn:
        txn.replace_partitions("months", df, "month")
        null_month_df = df.where("month IS NULL").withColumn("value", col("value") * 10)
        txn.replace_partitions("months", null_month_df, "month", [june, None])
        with pytest.raises(ValueError, match="outside"):
            txn.replace_partitions("months", df, "month", [may])
    assert collect_sorted_rows(store.read("months")) == [(may, 1), (None, 30)]


def test_csv_round_trip_is_lossless(spark, store):
    # Synthetic edge cases for CSV quoting, escaping and null handling.
    values = [
        None,
        "",
        " ",
        " a ",
        '"',
        'a"b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "\\N",
        "#",
        "😀",
    ]
    columns = {"first": values * 2, "second": values + [None] * len(values)}
    df = spark.createDataFrame(pa.table(columns))
    with store.transaction() as txn:
        txn.replace("texts", df, "csv")
    assert collect_sorted_rows(store.read("texts")) == collect_sorted_rows(df)


def test_published_csv_is_single_sorted_file_overwritten_on_rerun(spark, tmp_path):
    publish_csv_file(spark.range(9), tmp_path, "sheet")
    publish_csv_file(
        spark.range(3).selectExpr("nullif(2 - id, 0) AS month", "id"), tmp_path, "sheet"
    )
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["sheet.csv"]
    with open(tmp_path / "sheet.csv") as file:
        assert list(csv.reader(file)) == [
            ["month", "id"],
            ["1", "1"],
            ["2", "0"],
            ["", "2"],
        ]


def test_materialize_writes_to_configured_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(shared_dir.as_uri()) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
