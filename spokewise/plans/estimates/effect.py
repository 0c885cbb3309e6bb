"""Estimate the effect of the new version on uptake with a two-way fixed effects regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, size, struct

from spokewise.functions.dates import month_number
from spokewise.functions.measures import row_count, sum_or_zero
from spokewise.functions.predicates import (
    is_countable,
    is_free_choice,
    is_on_known_version,
    is_on_new_version,
    is_since_consent,
)
from spokewise.operators.leases import select_contract_terms, join_contracts
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.scratch import materialize
from spokewise.sources.tables import Source, Tables

# Below this share of residual variation, the treatment counts as collinear with the fixed effects.
_COLLINEARITY_TOLERANCE = 1e-10


def conversion_effect_on_uptake(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the new version's effect on free-choice uptake, controlling for contract and month.

    `effect` is the OLS coefficient of "created under the new version" with contract and creation
    month fixed effects. It is null if the treatment is collinear with the fixed effects. The
    contract effects are absorbed in Spark, which leaves one equation per month.
    """
    contracts = materialize(_period_counts_by_contract(Tables(spark, source), rules))
    effect = _estimate_treatment_effect(_within_contract_moments(contracts).toArrow())
    return contracts.agg(
        sum_or_zero("leases").alias("leases"),
        sum_or_zero("treated_leases").alias("treated_leases"),
        row_count().alias("contracts"),
        lit(effect).cast("double").alias("effect"),
    )


def _period_counts_by_contract(tables: Tables, rules: Rules) -> DataFrame:
    """Collect each contract's lease counts by period, encoded as `2 * month_number + treated`."""
    leases = tables.leases.where(is_countable(rules) & col("create_date").isNotNull())
    is_in_sample = is_on_known_version(rules) & is_free_choice()
    contracts = select_contract_terms(tables, "is_mandatory").where(is_in_sample)
    is_treated = is_on_new_version(rules) & is_since_consent(rules)
    period = (month_number("create_date") * 2 + is_treated.cast("int")).alias("period")
    return (
        join_contracts(leases, contracts)
        .groupBy("contract_id", period, is_treated.alias("treated"))
        .agg(row_count().alias("leases"), count("config_id").alias("with_service"))
        .groupBy("contract_id")
        .agg(
            collect_list(struct("period", "leases", "with_service")).alias("cells"),
            F.sum("leases").alias("leases"),
            sum_or_zero("leases", where=col("treated")).alias("treated_leases"),
        )
    )


def _within_contract_moments(contracts: DataFrame) -> DataFrame:
    """Compute the period-by-period moments after demeaning within each contract.

    `overlap` is the product of two periods' lease counts divided by the contract's total, summed
    over contracts. `surplus`, set on the diagonal, is a period's residual sum: booked packages
    minus those predicted by the contract means.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cells"]
            contract_idx = cells.value_parent_indices().to_numpy()
            period, leases, booked = (
                field.to_numpy() for field in cells.flatten().flatten()
            )
            periods, period_idx = np.unique(period, return_inverse=True)
            contract_sizes = np.bincount(contract_idx, leases)
            contract_means = np.bincount(contract_idx, booked) / contract_sizes
            residual_sums = np.bincount(
                period_idx, booked - leases * contract_means[contract_idx]
            )

            scaled_counts = np.zeros((len(contract_sizes), len(periods)))
            scaled_counts[contract_idx, period_idx] = leases / np.sqrt(
                contract_sizes[contract_idx]
            )
            overlap = scaled_counts.T @ scaled_counts
            row_idx, col_idx = np.nonzero(overlap)
            yield pa.record_batch(
                {
                    "period": periods[row_idx],
                    "other": periods[col_idx],
                    "overlap": overlap[row_idx, col_idx],
                    "surplus": np.where(
                        row_idx == col_idx, residual_sums[row_idx], 0.0
                    ),
                }
            )

    return (
        contracts.where(size("cells") > 1)
        .select("cells")
        .mapInArrow(
            compute_moments, "period int, other int, overlap double, surplus double"
        )
        .groupBy("period", "other")
        .agg(F.sum("overlap").alias("overlap"), F.sum("surplus").alias("surplus"))
    )


def _estimate_treatment_effect(moments: pa.Table) -> float | None:
    if not moments.num_rows:
        return None
    period, other, overlap, residual_sums = (
        column.to_numpy() for column in moments.columns
    )
    periods, row_idx = np.unique(period, return_inverse=True)
    adjacency = np.zeros((len(periods), len(periods)))
    adjacency[row_idx, np.searchsorted(periods, other)] = np.where(
        period == other, 0.0, overlap
    )
    scatter_matrix = np.diag(adjacency.sum(axis=1)) - adjacency

    # Frisch-Waugh-Lovell: partial out the month effects, then regress on the treatment residual.
    treated = (periods % 2).astype(float)
    month_dummies = (periods[:, None] // 2 == np.unique(periods // 2)).astype(float)
    weighted = month_dummies.T @ scatter_matrix
    treatment_resid = (
        treated
        - month_dummies
        @ np.linalg.lstsq(weighted @ month_dummies, weighted @ treated)[0]
    )
    treatment_rss = _within_sum_of_squares(treatment_resid, adjacency)
    if treatment_rss <= _COLLINEARITY_TOLERANCE * max(
        _within_sum_of_squares(treated, adjacency), 1.0
    ):
        return None
    return float(treatment_resid @ np.bincount(row_idx, residual_sums) / treatment_rss)


def _within_sum_of_squares(values: np.ndarray, adjacency: np.ndarray) -> float:
    """Return the within-contract sum of squares of the per-period `values`."""
    return (adjacency * np.subtract.outer(values, values) ** 2).sum() / 2
