"""Propensity model for existing contracts opting out of the new version."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    isnull,
    lit,
    log1p,
    zeroifnull,
)

from spokewise.functions.dates import month_number
from spokewise.functions.labels import first_matching_label
from spokewise.functions.measures import clamp
from spokewise.functions.predicates import has_opted_out, holds, is_existing, is_running
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.scratch import materialize
from spokewise.sources.store import TableStore
from spokewise.sources.tables import Source, Tables

MODEL = "opt_out_model"

# L2 regularisation keeps the weights finite when a small training set is perfectly separable.
_RIDGE_PENALTY = 1e-3

# Cap tenure, because older signing dates are data entry errors that would distort the fit.
_MAX_TENURE_YEARS = 30


def opt_out_propensity(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    train_before: date = date(2026, 1, 1),
) -> DataFrame:
    """Train the opt-out model and score every existing contract for campaign targeting.

    A logistic regression is fitted on decisions before `train_before` and saved for
    `score_opt_out`. `data_role` is `test` for later decisions and `open` for undecided contracts.
    """
    is_decided = col("consent_option").isin(rules.opt_in, rules.opt_out)
    is_before_cutoff = col("consent_date") < train_before
    splits = {
        "train": is_decided & is_before_cutoff,
        "test": is_decided & ~is_before_cutoff,
    }
    contracts = Tables(spark, source).contracts.where(is_existing(rules))

    weights = _fit_model(contracts.where(splits["train"]), rules)
    model_df = spark.range(1, numPartitions=1).select(
        *(lit(weight).alias(name) for name, weight in weights.items())
    )
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace(MODEL, model_df)
        txn.notes[MODEL] = rules.to_json()
    return contracts.select(
        "contract_id",
        first_matching_label(splits, otherwise="open").alias("data_role"),
        _predict_probability(weights, rules).alias("opt_out_probability"),
    )


def score_opt_out(contracts: DataFrame, model_dir: str) -> DataFrame:
    """Add `opt_out_probability` to `contracts` using the model saved in `model_dir`."""
    snapshot = TableStore(contracts.sparkSession, model_dir).snapshot()
    weights = snapshot[MODEL].first().asDict()
    rules = Rules.from_json(snapshot.notes[MODEL])
    return contracts.withColumn(
        "opt_out_probability", _predict_probability(weights, rules)
    )


def _build_features(rules: Rules) -> dict[str, Column]:
    """Build non-null, low-cardinality features so that contracts share few distinct vectors."""
    tenure = (month_number(lit(rules.cutover)) - month_number("sign_date")) / 12
    features = {
        "tenure_years": zeroifnull(clamp(tenure, 0, _MAX_TENURE_YEARS)),
        "log_employees": F.round(log1p(greatest("employee_count", lit(0))), 1),
        "size_unknown": ~holds(col("employee_count") >= 0),
        "mandatory": holds(col("is_mandatory")),
        "mandatory_unknown": isnull("is_mandatory"),
        "running": holds(is_running(rules)),
    }
    return {name: expr.cast("double") for name, expr in features.items()}


def _fit_model(train_df: DataFrame, rules: Rules) -> dict[str, float]:
    """Fit on distinct rows weighted by count, so iteration cost does not grow with the table."""
    features = _build_features(rules)
    label = has_opted_out(rules).cast("double").alias("label")
    weighted_df = materialize(
        train_df.groupBy(label, *(expr.alias(name) for name, expr in features.items()))
        .count()
        .select("label", "count", array_to_vector(array(*features)).alias("features"))
    )
    weight_names = ["intercept", *features]
    if weighted_df.isEmpty():
        return dict.fromkeys(weight_names, 0.0)
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=_RIDGE_PENALTY
    )
    model = estimator.fit(weighted_df)
    return dict(
        zip(weight_names, [model.intercept, *model.coefficients.toArray().tolist()])
    )


def _predict_probability(weights: Mapping[str, float], rules: Rules) -> Column:
    terms = (expr * weights[name] for name, expr in _build_features(rules).items())
    return 1 / (1 + exp(-sum(terms, lit(weights["intercept"]))))
