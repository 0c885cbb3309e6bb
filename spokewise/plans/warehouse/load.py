"""Load the source tables into a store that the other jobs can use as their source."""

from __future__ import annotations

from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, isnull, lit, shiftright

from spokewise.functions.measures import row_count, sum_or_zero
from spokewise.session import run_concurrently
from spokewise.sources.schemas import BASE_TABLES
from spokewise.sources.store import TableStore
from spokewise.sources.tables import Source, SourceError, Tables

CONTROL_FIGURES = "control_figures"


def load_source_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store validated copies of the five base tables and return control totals for the copies.

    Nothing is committed if a column is missing or has the wrong type, or if an id is null or
    duplicated. Use `TableStore(spark, output_dir).snapshot()` to read the loaded tables by name.
    """
    tables = Tables(spark, source)
    tables.check_schemas(*BASE_TABLES)
    with TableStore(spark, output_dir).transaction() as txn:
        run_concurrently(
            spark, *(partial(txn.replace, name, tables[name]) for name in BASE_TABLES)
        )
        control_totals = [
            _compute_control_figures(name, txn[name]) for name in BASE_TABLES
        ]
        txn.replace(CONTROL_FIGURES, reduce(DataFrame.unionByName, control_totals))

        invalid_tables = txn[CONTROL_FIGURES].where(
            col("distinct_ids") != col("row_count")
        )
        if names := sorted(row.table_name for row in invalid_tables.collect()):
            raise SourceError(f"{', '.join(names)}: null or repeated ids")
    return txn[CONTROL_FIGURES]


def _compute_control_figures(table_name: str, df: DataFrame) -> DataFrame:
    """Compute a table's row count, distinct id count, null count and id range.

    Distinct ids are counted exactly, using one bitmap per bucket of 64 ids. Ids are mostly stored
    in insertion order, so this shuffles far fewer rows than one per id.
    """
    nulls_per_row = reduce(add, (isnull(column).cast("int") for column in df.columns))
    bucket_stats = df.groupBy(shiftright("id", 6)).agg(
        row_count().alias("rows"),
        bit_or(expr("shiftleft(1L, int(id & 63))")).alias("id_bits"),
        F.sum(nulls_per_row).alias("nulls"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return bucket_stats.agg(
        lit(table_name).alias("table_name"),
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(bit_count("id_bits")).alias("distinct_ids"),
        sum_or_zero("nulls").alias("null_cells"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
    )
