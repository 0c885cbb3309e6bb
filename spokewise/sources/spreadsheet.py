"""CSV exports for the dashboard, in a dialect that round-trips losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from spokewise.sources.files import HadoopFileSystem, literal_glob
from spokewise.sources.scratch import resolve_output_dir

# Archive location for previous versions of a published folder.
REPLACED = "_replaced"

# RFC 4180 quoting. A null is an empty field, and an empty string is a pair of quotes.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless `nullValue` is a sentinel that never occurs.
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": uuid.uuid4().hex,
}


def to_sorted_single_partition(summary: DataFrame) -> DataFrame:
    """Repartition a summary to one partition, sorted by all columns in order with nulls last.

    Intended for small results bounded by a date range, such as one row per month.
    """
    sort_cols = [asc_nulls_last(name) for name in summary.columns]
    return summary.repartition(1).sortWithinPartitions(*sort_cols)


def publish_csv_file(
    summary: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Write a summary to `<output_dir>/<name>.csv` and return that file's rows.

    The file is staged and then renamed, so the dashboard never reads a partial file.
    """
    spark = summary.sparkSession
    folder = resolve_output_dir(spark, output_dir)
    fs = HadoopFileSystem(spark, folder)
    target = f"{folder}/{name}.csv"
    with fs.staging_folder(folder) as staging_dir:
        temp_dir = f"{staging_dir}/{name}"
        to_sorted_single_partition(summary).write.options(
            **CSV_WRITE_OPTIONS, maxRecordsPerFile=0
        ).csv(temp_dir)
        (part_file,) = fs.names(temp_dir, "part-*")
        fs.move_into_place(f"{temp_dir}/{part_file}", target)
    return (
        spark.read.schema(summary.schema)
        .options(**CSV_READ_OPTIONS)
        .csv(literal_glob(target))
    )


def publish_csv_dir(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write `df` in parallel to CSV files in `<output_dir>/<name>` and return that folder's rows.

    The folder is staged and then renamed, so it never mixes rows from different runs. The previous
    version is archived in `<output_dir>/_replaced`, from where it can be restored.
    """
    spark = df.sparkSession
    folder = resolve_output_dir(spark, output_dir)
    fs = HadoopFileSystem(spark, folder)
    target = f"{folder}/{name}"
    with fs.staging_folder(folder) as staging_dir:
        df.write.options(**CSV_WRITE_OPTIONS).csv(f"{staging_dir}/{name}")
        if fs.exists(target):
            fs.move_folder(target, f"{folder}/{REPLACED}/{name}-{uuid.uuid4().hex}")
        fs.move_folder(f"{staging_dir}/{name}", target)
    return (
        spark.read.schema(df.schema)
        .options(**CSV_READ_OPTIONS)
        .csv(literal_glob(target))
    )
