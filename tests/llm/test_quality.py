import numpy as np
import pytest
from pyspark.sql.functions import col, struct, when

from spokewise.llm.quality import fit_quality_model, score_quality, text_statistics
from spokewise.llm.queries import (
    read_corpus_table,
    held_out,
    quality_classifier,
    quality_model,
)
from spokewise.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from tests.llm.samples import documents, prose, create_df, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_for_short_text(spark):
    docs = documents(spark, [(1, "Go go 7 é!\n\nend\nend")])
    assert docs.select(text_statistics("text")).first()[0].asDict() == pytest.approx(
        {
            "small_share": 10 / 19,
            "capital_share": 1 / 19,
            "digit_share": 1 / 19,
            "blank_share": 6 / 19,
            "punctuation_share": 0,
            "symbol_share": 1 / 19,
            "byte_entropy": sum(
                n / 20 * np.log2(20 / n) for n in [3] * 2 + [2] * 4 + [1] * 6
            ),
            "words": 6,
            "short_word_share": 1,
            "word_length": 13 / 6,
            "distinct_word_share": 4 / 6,
            "top_word_share": 2 / 6,
            "doubled_word_share": 2 / 6,
            "repeated_pair_share": 0,
            "words_per_line": 2,
            "repeated_line_share": 1 / 3,
            "ended_line_share": 1 / 3,
        }
    )


def test_sparse_ensemble_learns_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = rng.random((3000, 4))
    true_labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(int)
    model = fit_rule_ensemble(
        features[:2000], "abcd", noisy_labels[:2000], penalty=0.01
    )
    assert len(model.weights) <= 15
    assert " if " in str(model)

    test_df = create_df(
        spark, "a double, b double, c double, d double", features[2000:].tolist()
    )
    probabilities = (
        test_df.select(model.probability(struct("*"))).toArrow()[0].to_numpy()
    )
    assert ((probabilities > 0.5) == true_labels[2000:]).mean() > 0.98
    assert 0.85 < probabilities[true_labels[2000:]].mean() < 0.97


def test_does_not_split_on_floating_point_rounding_error():
    base_value = np.nextafter(1.0, 2)
    features = np.repeat(
        [[base_value], [np.nextafter(base_value, 2)], [5.0]], 10, axis=0
    )
    model = fit_rule_ensemble(features, "a", np.repeat([0, 1, 1], 10), penalty=0.002)
    assert np.isfinite([model.intercept, *model.weights.values()]).all()
    assert all(condition.threshold > 2 for rule in model.weights for condition in rule)


def test_large_ensemble_evaluates_as_single_expression(spark):
    model = RuleEnsemble(-4.0, {(Condition("id", True, n),): 0.01 for n in range(1000)})
    scored = spark.range(399, 401).select(
        model.probability(struct("id")).alias("score")
    )
    assert collect_sorted_rows(scored.where("score > 0.499")) == [(pytest.approx(0.5),)]


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    corpus = sample_data / "sf0.01"
    labels = read_corpus_table(spark, corpus, "labels")
    predictions = (
        quality_classifier(spark, corpus).where("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(
        collect_sorted_rows(predictions.groupBy("quality").avg("predicted"))
    )
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.1

    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).repartition(3).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(corpus / "documents.parquet")
    assert quality_model(spark, tmp_path) == quality_model(spark, corpus)


def test_handles_edge_case_rows(spark):
    rows = [
        (n, prose(n, 40) + "." if n % 2 else "$$$ ### " * (n + 1)) for n in range(40)
    ]
    rows += [(50, None), (51, ""), rows[1], (None, prose(1, 100_000) + ".")]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (99, 0),
        (5, 7),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "quality")
    model = fit_quality_model(
        docs, with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels), "text")
    )
    scored = collect_sorted_rows(score_quality(docs, model), "doc_id", "score")
    scores = dict(scored)
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[n] >= 0.7 for n in range(40)] == [False, True] * 20
    assert scores[50] == scores[51] == 0
    assert score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.75), ([(1, 1)], 0.8), ([(1, 0)], 0.6)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [(1, "a")])
    model = fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert score_quality(docs, model).first().score == pytest.approx(score)
