import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from spokewise.llm import language
from spokewise.llm.language import count_phrases, fit_language_model, identify_language
from spokewise.llm.queries import read_corpus_table, held_out, language_id
from tests.llm.samples import documents, with_conflicting_columns
from tests.support.compare import collect_sorted_rows


def reference_phrases(text, sample):
    num_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text, num_phrases = text[length:], num_phrases + 1
    return num_phrases


def build_language_model(sample):
    return language._build_language_row(
        pa.table({"lang": ["x"], "place": [1], "passage": [sample]})
    )


@settings(deadline=None, max_examples=60)
@given(
    st.text("abc", min_size=1, max_size=80),
    st.lists(st.text("abcd ", max_size=60), max_size=4),
)
def test_automaton_finds_longest_matches(sample, texts):
    texts = [text.encode() * 9 for text in texts]
    expected = [reference_phrases(text, f" {sample} ".encode()) for text in texts]
    assert count_phrases(texts, build_language_model(sample))[:, 0].tolist() == expected


@pytest.mark.parametrize(
    "sample", ["a" * 7, "a" * 1000, "ab" * 150, "abc" * 33 + "a"], ids=len
)
def test_phrase_counts_match_reference_when_parses_never_synchronize(
    sample, monkeypatch
):
    monkeypatch.setattr(language, "_LANES_AT_ONCE", 5)
    texts = [b"a" * 9001, b"", b"ab" * 2048, b"abc" * 1500, sample.encode(), b"a" * 256]
    expected = [reference_phrases(text, f" {sample} ".encode()) for text in texts]
    assert count_phrases(texts, build_language_model(sample))[:, 0].tolist() == expected


def test_predicts_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = read_corpus_table(spark, sample_data / "sf0.01", "documents")
    predictions = language_id(spark, sample_data / "sf0.01")
    pairs = collect_sorted_rows(
        predictions.where("held_out").join(docs, "doc_id"), "lang", "lang_pred"
    )
    assert (
        sum(lang == lang_pred for lang, lang_pred in pairs) >= 0.98 * len(pairs) > 200
    )

    masked_docs = docs.withColumn("lang", when(held_out(), "xx").otherwise(col("lang")))
    masked_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(language_id(spark, tmp_path)) == collect_sorted_rows(
        predictions
    )


def test_handles_edge_case_rows(spark):
    english = "the cat sat on the mat and the dog"
    greek = "η γάτα"
    train_rows = [
        (1, english, "en"),
        (2, english, "twin"),
        (3, greek, "el"),
        (4, "zzz", None),
    ]
    train_rows += [(5, None, "a"), (6, "1", "b")]
    model = fit_language_model(with_conflicting_columns(documents(spark, train_rows)))
    assert model["lang"].to_pylist() == ["el", "en", "twin"]

    rows = [(1, None), (2, ""), (3, "12 !? \U0001f600"), *[(4, english.upper())] * 2]
    rows += [(None, f"{english} " * 2000 + f"{greek} " * 50_000, "en")]
    result = identify_language(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), model
    )
    assert collect_sorted_rows(result, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        *[(4, "en", pytest.approx(0.5))] * 2,
        (None, "el", 1.0),
    ]
    assert identify_language(documents(spark, []), model).isEmpty()


def test_empty_model_predicts_undetermined_language(spark):
    model = fit_language_model(documents(spark, []))
    result = identify_language(documents(spark, [(1, "words")]), model)
    assert collect_sorted_rows(result, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 256"):
        fit_language_model(documents(spark, [(n, "a", str(n)) for n in range(300)]))
