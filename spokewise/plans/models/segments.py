"""Contract segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, ln

from spokewise.functions.measures import safe_ratio, row_count
from spokewise.functions.predicates import has_employees, is_countable
from spokewise.operators.clustering import k_means, standardize
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.scratch import materialize
from spokewise.sources.tables import Source, Tables


def employer_segments(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES, segments: int = 5
) -> DataFrame:
    """Cluster the contracts that have leases by size, leasing intensity and service uptake."""
    tables = Tables(spark, source)
    lease_counts = (
        tables.leases.where(is_countable(rules))
        .groupBy("contract_id")
        .agg(row_count().alias("leases"), count("config_id").alias("with_service"))
    )
    features = {
        "log_employees": ln("employee_count"),
        "log_intensity": ln(safe_ratio("leases", "employee_count")),
        "uptake_rate": safe_ratio("with_service", "leases"),
    }
    contracts = materialize(
        tables.contracts.where(has_employees())
        .join(lease_counts, "contract_id")
        .select(
            "contract_id", *(feature.alias(name) for name, feature in features.items())
        )
    )

    scaled_cols = [f"scaled_{name}" for name in features]
    scaled = contracts.withColumns(
        dict(zip(scaled_cols, standardize(contracts, list(features))))
    )
    return scaled.withColumn("segment", k_means(scaled, scaled_cols, segments)).drop(
        *scaled_cols
    )
