"""Arithmetic on count tables, for incremental updates without a full recompute."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def negate_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.withColumns(
        {name: -col(name) for name in counts.columns if name not in keys}
    )


def add_counts(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Sum the tables by key, dropping keys whose first measure (the row count) sums to 0."""
    measure_cols = [name for name in tables[0].columns if name not in keys]
    sums = [F.sum(name).alias(name) for name in measure_cols]
    totals = reduce(DataFrame.unionByName, tables).groupBy(*keys).agg(*sums)
    return totals.where(col(measure_cols[0]) != 0)
