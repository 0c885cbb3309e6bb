"""Access to the source tables, from a folder of Parquet files or caller-provided DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, xxhash64

from spokewise.session import run_concurrently
from spokewise.sources.files import HadoopFileSystem, literal_glob
from spokewise.sources.schemas import SCHEMAS

# A folder with one file or subfolder `<table>.parquet` per table, or DataFrames by table name.
Source = str | PathLike | Mapping[str, DataFrame]


class SourceError(ValueError):
    """Raised when a source table is missing or violates a constraint that the jobs rely on."""


class Tables:
    """The source tables with their declared schemas.

    A table's files are listed once, so all plans built from one instance read the same files.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._given = source if isinstance(source, Mapping) else None
        self._folder = str(source).rstrip("/") if self._given is None else None
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None:
                self._frames[name] = self._as_found(name).select(*SCHEMAS[name].names)
            else:
                reader = self.spark.read.schema(SCHEMAS[name])
                self._frames[name] = reader.parquet(self._path(name))
        return self._frames[name]

    # The tables share the column names `id` and `name`. These views rename them so join keys match.

    @property
    def leases(self) -> DataFrame:
        return self["leasing"].withColumnsRenamed(
            {"id": "lease_id", "name": "lease_name"}
        )

    @property
    def contracts(self) -> DataFrame:
        return self["contract"].withColumnRenamed("id", "contract_id")

    @property
    def employers(self) -> DataFrame:
        return self["partner"].select("id", "name").toDF("partner_id", "employer")

    @property
    def packages(self) -> DataFrame:
        return self["config"].toDF("config_id", "config_name")

    @property
    def change_types(self) -> DataFrame:
        return self["change_type"].toDF("change_type_id", "change_type_name")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream, or return the caller-provided streaming DataFrame."""
        if self._folder is None:
            if not self[name].isStreaming:
                raise SourceError(f"{name}: a streaming DataFrame is needed")
            return self[name]
        # The file source accepts a single file only as a glob pattern, hence the braces.
        is_file = HadoopFileSystem(self.spark, self._folder).is_file(
            f"{self._folder}/{name}.parquet"
        )
        path = self._path("{" + name + "}" if is_file else name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The default `maxFileAge` would skip files more than a week older than the newest one.
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        ).parquet(path)

    def check_schemas(self, *names: str) -> None:
        """Raise one error listing all missing tables, missing columns and type mismatches.

        Reading with a declared schema alone would turn a missing column into nulls.
        """
        results = run_concurrently(
            self.spark, *(partial(self._schema_faults, name) for name in names)
        )
        if errors := [error for table_errors in results for error in table_errors]:
            raise SourceError("; ".join(errors))

    def check_ids(self, name: str) -> None:
        """Fail if a table has a null or duplicate id, which would make joined counts wrong."""
        id_counts = self[name].groupBy("id").count()
        if invalid_row := id_counts.where(
            col("id").isNull() | (col("count") > 1)
        ).first():
            reason = (
                "a null id"
                if invalid_row.id is None
                else f"the repeated id {invalid_row.id}"
            )
            raise SourceError(f"{name}: has {reason}")

    def listing(self, *names: str) -> DataFrame | None:
        """List the tables' files (`path`, `length`, `modified`); None for a DataFrame source."""
        if self._folder is None:
            return None
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self._path(name) for name in names])
        return files.select(
            "path", "length", unix_micros("modificationTime").alias("modified")
        )

    def read_files(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read the given files from a table's `listing`, including their partition columns."""
        reader = self.spark.read.schema(SCHEMAS[name])
        table_path = f"{self._folder}/{name}.parquet"
        if not HadoopFileSystem(self.spark, self._folder).is_file(table_path):
            reader = reader.option("basePath", table_path)
        return reader.parquet(*map(literal_glob, paths))

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes whenever one of these tables changes.

        Hashes file paths, sizes and modification times for a folder, or the rows for DataFrames.
        """
        if self._folder is None:
            hashes = [
                self[name].select(xxhash64(struct("*").cast("string")))
                for name in names
            ]
        else:
            hashes = [self.listing(*names).select(xxhash64("*"))]
        all_hashes = reduce(DataFrame.union, hashes).toDF("hash")
        return str(all_hashes.agg(F.sum(col("hash").cast("decimal(38,0)"))).first()[0])

    def _path(self, name: str) -> str:
        return f"{literal_glob(self._folder)}/{name}.parquet"

    def _as_found(self, name: str) -> DataFrame:
        try:
            if self._folder is None:
                return self._given[name]
            return self.spark.read.option("mergeSchema", True).parquet(self._path(name))
        except (KeyError, AnalysisException) as error:
            raise SourceError(f"{name}: table is missing") from error

    def _schema_faults(self, name: str) -> list[str]:
        try:
            actual_types = dict(self._as_found(name).dtypes)
        except SourceError as error:
            return [str(error)]
        expected_types = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[name]
        }
        return [
            f"{name}.{column}: expected {expected}, found {actual_types.get(column, 'no such column')}"
            for column, expected in expected_types.items()
            if actual_types.get(column) != expected
        ]
