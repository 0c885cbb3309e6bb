"""Tests that compare the operators with naive, non-scalable reference implementations."""

import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, spark_partition_id, when

from spokewise.operators.joins import (
    bloom_semi_join,
    join_many_to_many,
    join_skewed,
    bloom_prefilter,
)
from spokewise.operators.paths import follow_links
from spokewise.operators.ranking import rank_by_size
from spokewise.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from spokewise.operators.windows import RunningAggregate, build_window, slice_count
from tests.support.compare import assert_same_rows, collect_sorted_rows


def create_numeric_df(spark, **columns):
    arrays = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third a null key."""
    key = when(col("id") < 1000, 7).when(col("id") < 2000, col("id"))
    return spark.range(3000).withColumn("key", key)


def test_detects_hot_keys_from_sample(as_if_large, configure, skewed_rows):
    configure({HOT_KEY_ROWS_SETTING: 500})
    hot_rows_df = skewed_rows.where(find_hot_keys(skewed_rows, ["key"]).is_hot)
    assert set(collect_sorted_rows(hot_rows_df, "key")) == {(7,), (None,)}
    assert not find_hot_keys(skewed_rows, ["id"])


def test_detects_hot_keys_concentrated_in_few_files(
    spark, as_if_large, configure, tmp_path
):
    configure(
        {
            HOT_KEY_ROWS_SETTING: 500,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.enabled": False,
        }
    )
    for file_index in range(1100):
        ids = range(
            1000 * file_index, 1000 * file_index + (1000 if file_index < 30 else 10)
        )
        keys = [-1 - file_index // 3] * len(ids) if file_index < 30 else ids
        pq.write_table(
            pa.table({"id": ids, "key": keys}), tmp_path / f"{file_index}.parquet"
        )
    df = spark.read.parquet(str(tmp_path))

    hot_keys_df = df.where(find_hot_keys(df, ["key"]).is_hot).select("key").distinct()
    assert sorted(collect_sorted_rows(hot_keys_df)) == [(key,) for key in range(-10, 0)]
    windowed_df = build_window(df, ["key"], ["id"]).with_previous("id", "before").rows()
    partition_counts_df = windowed_df.groupBy("key", spark_partition_id()).agg(
        F.count("before").alias("rows")
    )
    assert partition_counts_df.agg(F.max("rows")).first()[0] < 1500


def test_salt_bucket_count_scales_with_rows_per_key(spark, as_if_large, configure):
    configure({HOT_KEY_ROWS_SETTING: 50, "spark.sql.shuffle.partitions": 200})
    df = create_numeric_df(spark, key=[1] * 49 + [2] * 51 + [3] * 3200)
    bucket_counts_df = df.select("key", find_hot_keys(df, ["key"]).pieces).distinct()
    assert dict(collect_sorted_rows(bucket_counts_df)) == {1: 1, 2: 4, 3: 128}


def test_number_of_hot_keys_is_not_capped(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": 1000})
    df = spark.range(12_000, numPartitions=1).select((col("id") % 1200).alias("key"))
    assert len(find_hot_keys(df, ["key"]).pieces_by_hash) == 1200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_keys_and_matches_plain_join(
    spark, as_if_large, configure, skewed_rows, how
):
    configure({"spark.sql.adaptive.enabled": False})
    keys = [7, 7, None, *range(1000, 1900)]
    right_df = create_numeric_df(spark, key=keys, label=range(len(keys)))
    joined_df = join_skewed(skewed_rows, right_df, ["key"], "id", how)
    assert_same_rows(
        joined_df, collect_sorted_rows(skewed_rows.join(right_df, "key", how))
    )

    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_many_to_many_join_preserves_all_matching_pairs(
    spark, as_if_large, skewed_rows
):
    keys = [*[7] * 20, None, *range(1000, 1100)]
    right_df = create_numeric_df(spark, key=keys, label=range(len(keys)))
    joined_df = join_many_to_many(skewed_rows, right_df, ["key"], "id", "label")
    assert_same_rows(joined_df, collect_sorted_rows(skewed_rows.join(right_df, "key")))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    df = spark.range(300_000)
    keys_df = spark.range(0, 300_000, 3)
    assert 100_000 <= bloom_prefilter(df, keys_df, "id").count() < 100_100
    assert bloom_semi_join(df, keys_df, "id").count() == 100_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(spark, as_if_large, keys):
    sample = random.Random(0).choices
    df = create_numeric_df(
        spark,
        id=range(300),
        key=sample([None, 1], k=200) + sample(range(2, 30), k=100),
        time=sample([None, 1, 1, 1, 2], k=300),
        value=[None] * 60 + sample([None, *range(-50, 50)], k=240),
    )
    order_by = [desc("time"), "id"]
    sliced_window = (
        build_window(df, keys, order_by)
        .with_previous("value", "before")
        .with_next("value", "after")
        .with_running(
            RunningAggregate("low", F.min, "value"),
            RunningAggregate("high", F.max, "value"),
            RunningAggregate("sum", F.sum, "value", overall="total"),
        )
    )
    assert len(set(collect_sorted_rows(sliced_window.sliced, "_slice"))) == slice_count(
        df
    )

    window = Window.partitionBy(*keys)
    native_columns = [
        f("value").over(window.orderBy(*order_by))
        for f in (lag, lead, F.min, F.max, F.sum)
    ]
    expected_df = df.select("*", *native_columns, F.sum("value").over(window))
    assert_same_rows(sliced_window.rows(), collect_sorted_rows(expected_df))


def test_ranks_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sizes = random.Random(0).choices([1, 2, 10, 10, 10, 2**31 - 1], k=500)
    ranked_df = rank_by_size(
        create_numeric_df(spark, contract_id=range(500), employee_count=sizes)
    )

    ids = sorted(range(500), key=lambda contract_id: -sizes[contract_id])
    running_totals = accumulate(sizes[contract_id] for contract_id in ids)
    actual = collect_sorted_rows(
        ranked_df, "place", "contract_id", "running_employees", "total_contracts"
    )
    assert actual == list(zip(range(1, 501), ids, running_totals, [500] * 500))


def assert_paths_match_reference(spark, links):
    def traverse(start_id):
        visited = [start_id]
        while (next_id := links[visited[-1]]) in links:
            if next_id in visited:
                return start_id, None, None, None, True
            visited.append(next_id)
        return start_id, next_id, visited[-1], len(visited), False

    paths_df = follow_links(
        create_numeric_df(spark, id=list(links), next_id=list(links.values()))
    )
    assert_same_rows(
        paths_df.select("id", "next_id", "last_id", "hops", "in_loop"),
        map(traverse, links),
    )


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.dictionaries(st.integers(0, 40), st.none() | st.integers(0, 45), min_size=25))
def test_follow_links_handles_random_graphs(spark, links):
    assert_paths_match_reference(spark, links)


@pytest.mark.parametrize("length", [7, 8, 64, 300])
def test_follow_links_handles_long_chain_and_cycle(spark, length):
    chain = {n: n + 1 for n in range(length)}
    cycle = {1000 + n: 1000 + (n + 1) % length for n in range(length)}
    assert_paths_match_reference(spark, {**chain, **cycle, 2000: 1000})
