from collections import Counter

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from spokewise.llm.queries import read_corpus_table
from spokewise.sources.scratch import materialize
from tests.llm.samples import documents, prose, with_conflicting_columns
from tests.support.compare import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, sample_data):
    corpus = str(sample_data / "sf0.01")
    results = [read_corpus_table(spark, corpus, "documents")]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], corpus)))
    *doc_dfs, placements = results
    assert all(docs.dtypes == doc_dfs[0].dtypes for docs in doc_dfs)
    assert all(docs.where("n_chars != length(text)").isEmpty() for docs in doc_dfs)
    raw, filtered, cleaned, deduped, mixed = (
        collect_sorted_rows(docs, "doc_id", "text") for docs in doc_dfs
    )

    labels = dict(
        collect_sorted_rows(
            read_corpus_table(spark, corpus, "labels"), "doc_id", "quality"
        )
    )
    retained_counts = Counter(labels.get(doc_id) for doc_id, _ in filtered)
    label_counts = Counter(labels.values())
    assert set(filtered) < set(raw)
    assert (
        retained_counts[1] >= 0.99 * label_counts[1]
        and retained_counts[0] <= 0.05 * label_counts[0]
    )

    line_counts = Counter(
        line for _, text in cleaned for line in set(text.split("\n")) if len(line) > 20
    )
    assert (
        len(cleaned) == len(filtered)
        and cleaned != filtered
        and max(line_counts.values()) == 2
    )

    assert set(deduped) < set(cleaned)
    assert len({text for _, text in deduped}) == len(deduped)

    word_counts, packed_counts = Counter(), Counter()
    for doc_id, text in mixed:
        word_counts[doc_id] += len(text.split())
    for doc_id, length in collect_sorted_rows(placements, "doc_id", "length"):
        packed_counts[doc_id] += length
    assert word_counts.total() == pytest.approx(
        sum(len(text.split()) for _, text in deduped), abs=10
    )
    assert len(word_counts) < min(len(mixed), len(deduped))
    assert packed_counts == word_counts
    assert (
        max(Counter(collect_sorted_rows(placements, "sequence_id", "doc_id")).values())
        == 1
    )
    assert collect_sorted_rows(run(spark, corpus)) == collect_sorted_rows(placements)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_data, name, stage):
    corpus = str(sample_data / "sf0.001")
    sample_rows = collect_sorted_rows(read_corpus_table(spark, corpus, "documents"))[
        :20
    ]
    rows = [
        (900, None),
        (901, ""),
        (None, "No id."),
        (902, prose(1, 100_000)),
        *sample_rows,
        *sample_rows,
    ]
    result = stage(
        spark,
        with_conflicting_columns(documents(spark, rows), "score", "epoch", "n_lines"),
        corpus,
    )
    assert len(result.collect()) >= 10
    assert name == "sequence_packing" or tuple(result.columns) == DOCUMENT_COLUMNS

    empty_result = stage(spark, documents(spark, []), corpus)
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
