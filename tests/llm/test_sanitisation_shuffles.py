"""Shuffle volume tests for PII sanitisation. All names and addresses are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokewise.llm.queries import pii_sanitisation
from tests.llm.samples import prose
from tests.support.task_loads import JobRun, measure_task_loads

CORPORA = {
    "long texts": [f"name{n} 10.0.0.{n}" + " and so on" * 1000 for n in range(20)],
    "common terms": [f"name{n} 10.0.0.{n} {prose(0, 300)}" for n in range(200)],
    "few entities": ["name 10.0.0.1", *["room 101"] * 5000],
}


@pytest.fixture(scope="module")
def shuffled_rows(tmp_path_factory):
    runs = {}
    for name, texts in CORPORA.items():
        corpus = tmp_path_factory.mktemp("corpus")
        docs = pa.table({"doc_id": range(len(texts)), "text": texts})
        pq.write_table(docs, corpus / "documents.parquet")
        runs[name] = JobRun(
            pii_sanitisation, corpus, {"spark.sql.shuffle.partitions": 2}
        )
    return {
        name: sum(load.shuffled for stage in stages for load in stage)
        for name, stages in measure_task_loads(
            runs, tmp_path_factory.mktemp("loads")
        ).items()
    }


def count_corpus_words(name):
    return sum(len(text.split()) for text in CORPORA[name])


def test_does_not_shuffle_one_row_per_word(shuffled_rows):
    assert shuffled_rows["long texts"] < count_corpus_words("long texts") / 4


def test_common_terms_are_filtered_before_shuffle(shuffled_rows):
    assert shuffled_rows["common terms"] < count_corpus_words("common terms") / 4


def test_documents_without_entities_are_shuffled_only_once(shuffled_rows):
    assert shuffled_rows["few entities"] < 1.5 * len(CORPORA["few entities"])
