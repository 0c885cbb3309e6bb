from collections import Counter

import pytest

from spokewise.llm.mixing import mix_sources
from tests.llm.samples import documents, prose, with_conflicting_columns
from tests.support.compare import collect_sorted_rows


def sum_by_key(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 60, "ä": 830, None: 100}
    rows = [
        (n, prose(n, size), None, source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    # Uncapped targets are 385, 154, 77 and 385. "a" exceeds its cap only after redistribution.
    assert collect_sorted_rows(
        mix_sources(documents(spark, rows), (5, 2, 1)).shares()
    ) == [
        (0, 10, 10, 30.0, 30, "B"),
        (1, 60, 60, 180.0, 180, "a"),
        (2, 830, 830, 490.0, 490, "ä"),
        (3, 100, 100, 300.0, 300, None),
    ]


def test_truncates_each_source_at_its_budget_across_range_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        (n, f"\n{prose(n, n % 23)} ", None, f"s{min(n % 6, 3)}") for n in range(600)
    ]
    mix = mix_sources(documents(spark, rows), (5, 2, 1))
    allocations = mix.shares().collect()
    assert sum_by_key((row.source, row.taken) for row in allocations) == {
        row.source: round(row.target) for row in allocations
    }
    assert sum(row.taken % row.size > 0 for row in allocations if row.size) <= 4
    for row in allocations:
        epochs = row.target // row.source_size
        assert epochs * row.size <= row.taken <= (epochs + 1) * row.size

    mixed_docs = collect_sorted_rows(mix.documents(), "doc_id", "text")
    assert all(rows[doc_id][1].startswith(text) for doc_id, text in mixed_docs)
    assert sum_by_key((doc_id, len(text.split())) for doc_id, text in mixed_docs) == {
        row.doc_id: row.taken for row in allocations if row.taken
    }

    reordered = documents(spark, reversed(rows)).repartition(3)
    assert collect_sorted_rows(mix_sources(reordered, (5, 2, 1)).shares()) == sorted(
        map(tuple, allocations)
    )
    assert collect_sorted_rows(
        mix_sources(reordered, (5, 2, 1), seed=1).shares()
    ) != sorted(map(tuple, allocations))


def test_handles_named_weights_and_edge_case_rows(spark):
    rows = [
        (1, None, None, "empty"),
        (2, " ", None, "a"),
        *[(3, "a b c d e", None, "a")] * 2,
    ]
    rows += [(None, prose(1, 50_000)), (4, "left out", None, "b")]
    docs = with_conflicting_columns(documents(spark, rows), "epoch", "target")
    mix = mix_sources(docs, {"a": 1, None: 3, "empty": 9}, share=20 / 50_012)
    assert collect_sorted_rows(mix.shares(), "doc_id", "size", "taken") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 5, 2),
        (3, 5, 2),
        (4, 2, 0),
        (None, 50_000, 15),
    ]
    assert collect_sorted_rows(
        mix.documents(), "doc_id", "text", "epoch", "target"
    ) == [
        *[(3, "a b", 0, "extra")] * 2,
        (None, prose(1, 15), 0, "extra"),
    ]


def test_caps_every_source_when_budget_exceeds_combined_caps(spark):
    mix = mix_sources(
        documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")]), [1], share=9
    )
    assert collect_sorted_rows(mix.shares(), "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 3.0, 3),
    ]


def test_accepts_empty_corpus_and_rejects_empty_weights(spark):
    mix = mix_sources(documents(spark, []), (5, 2, 1))
    assert mix.shares().isEmpty() and mix.documents().isEmpty()
    with pytest.raises(ValueError, match="Weights are needed"):
        mix_sources(documents(spark, []), ())
