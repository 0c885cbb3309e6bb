"""Output table storage with atomic multi-table commits.

Spark's overwrite mode deletes a table before it writes the new one, so an interrupted job leaves
readers with no data. Here every write goes to a new folder, and a small numbered JSON manifest in
`_commits` then lists the folders that make up each table. Readers use the latest manifest.
No rows are ever deleted: `TableStore.unused_folders` lists what a retention job can remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from itertools import groupby
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spokewise.sources.files import HadoopFileSystem, literal_glob
from spokewise.sources.scratch import resolve_output_dir
from spokewise.sources.spreadsheet import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, REPLACED

# When appends take a table past this many folders, the smaller half is compacted into one.
MAX_APPENDED_FOLDERS = 32

_READ_OPTIONS = {"parquet": {}, "csv": CSV_READ_OPTIONS}
_WRITE_OPTIONS = {"parquet": {}, "csv": CSV_WRITE_OPTIONS}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_DIR_PATTERN = re.compile(r"(?P<commit>\d+)-[0-9a-f]{32}")


@dataclass(frozen=True)
class _Table:
    schema: dict[str, Any]
    folders: list[str]
    file_format: str = "parquet"
    partitioned: bool = False


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames as of one commit, usable as the source of any job.

    `notes` holds the metadata that the writing job committed along with the tables.
    """

    def __init__(
        self, store: TableStore, number: int, tables: dict[str, _Table], notes: dict
    ):
        self.store = store
        self.number = number
        self.notes = notes
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(self._tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name].schema)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, for readers other than Spark."""
        return [self.store.path(folder) for folder in self._tables[name].folders]

    def size(self, name: str) -> int:
        """Return a table's size on disk in bytes."""
        return sum(map(self.store.files.size, self.folders(name)))

    def publish_index(self) -> None:
        """List each table's folders in `index.csv`, giving spreadsheets a stable path to read."""
        lines = [
            f"{name},{folder}" for name in self for folder in self._tables[name].folders
        ]
        text = "\n".join(["table,folder", *sorted(lines), ""])
        self.store.files.replace_text(self.store.path("index.csv"), text)

    def _read(self, table: _Table) -> DataFrame:
        spark = self.store.spark
        schema = StructType.fromJson(table.schema)
        paths = sorted(map(self.store.path, table.folders))

        def load(folders: Iterable[str], **options: str) -> DataFrame:
            reader = spark.read.options(**options, **_READ_OPTIONS[table.file_format])
            return reader.load([*map(literal_glob, folders)], table.file_format, schema)

        if not paths:
            # limit(0) tells the optimizer that the table is empty, so it can eliminate joins to it.
            empty_df = (
                spark.range(0).limit(0).select(lit(None).cast(schema).alias("row"))
            )
            return empty_df.select("row.*")
        if not table.partitioned:
            return load(paths)
        dfs = [
            load(folders, basePath=base)
            for base, folders in groupby(paths, key=dirname)
        ]
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after commit."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        resume_key: str = "",
    ) -> None:
        """Overwrite a table with `df`.

        If given, `resume_key` must uniquely identify the content. When an earlier attempt completed
        a write with the same key, that write is reused and `df` is not computed.
        """
        folder = self._finished_folder(name, resume_key) if resume_key else None
        folder = folder or self._write(name, df, file_format, resume_key=resume_key)
        self._tables[name] = _Table(df.schema.jsonValue(), [folder], file_format)

    def clear(self, name: str, schema: StructType) -> None:
        """Truncate a table, creating it if needed."""
        self._tables[name] = _Table(schema.jsonValue(), [])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating it if needed, and return the written rows.

        If `df` is empty, no folder is added to the table.
        """
        folder = self._write(name, df)
        appended = _Table(df.schema.jsonValue(), [folder])
        if self._read(appended).isEmpty():
            self.store.files.discard(self.store.path(folder))
            appended = replace(appended, folders=[])
        self._extend(name, appended)
        return self._read(appended)

    def append_routed(
        self,
        df: DataFrame,
        route: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named by `route`, computing `df` only once.

        `columns_by_table` maps each target table to its columns.
        """
        folder = self._write(
            "routed", df.withColumn("route", route), partition_by="route"
        )
        partitions = self.store.files.names(self.store.path(folder), "route=*")
        for name, columns in columns_by_table.items():
            folders = (
                [f"{folder}/route={name}"] if f"route={name}" in partitions else []
            )
            self._extend(name, _Table(df.select(*columns).schema.jsonValue(), folders))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        days: Iterable[date | None] | None = None,
    ) -> DataFrame:
        """Write `df` partitioned by a date column, and return the written rows.

        Overwrites the whole table or, if `days` is given, only those partitions, including any for
        which `df` has no rows. Rebalancing writes a small partition as one file and splits a large
        one across many tasks.
        """
        folder = self._write(
            name, df.hint("rebalance", partition_col), partition_by=partition_col
        )
        partitions = self.store.files.names(
            self.store.path(folder), f"{partition_col}=*"
        )
        folders = [f"{folder}/{partition}" for partition in partitions]
        written_table = _Table(df.schema.jsonValue(), folders, partitioned=True)
        retained_folders = []
        if days is not None:
            replaced = {f"{partition_col}={day or _NULL_PARTITION}" for day in days}
            if unexpected := set(partitions) - replaced:
                raise ValueError(
                    f"Rows lie outside the replaced partitions: {sorted(unexpected)}"
                )
            retained_folders = [
                path for path in self._folders(name) if basename(path) not in replaced
            ]
        self._tables[name] = replace(written_table, folders=retained_folders + folders)
        return self._read(written_table)

    def require_note(self, key: str, value: str) -> None:
        """Record a setting that the stored tables depend on, or fail if it has changed."""
        if self.notes.setdefault(key, value) != value:
            raise ValueError(
                f"{self.store.folder} was built with {key} {self.notes[key]}; use a new folder"
            )

    def _folders(self, name: str) -> list[str]:
        return self._tables[name].folders if name in self else []

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
        resume_key: str = "",
    ) -> str:
        folder = f"{name}/{self.number}-{uuid.uuid4().hex}{resume_key}"
        options = _WRITE_OPTIONS[file_format]
        df.write.save(
            self.store.path(folder), file_format, partitionBy=partition_by, **options
        )
        return folder

    def _finished_folder(self, name: str, resume_key: str) -> str | None:
        """Find a completed write for `resume_key` in the current table or an interrupted run."""
        fs = self.store.files
        resolve_path = self.store.path
        attempts = [
            f"{name}/{write_dir}"
            for write_dir in fs.names(resolve_path(name), f"{self.number}-*")
        ]
        for folder in self._folders(name) + attempts:
            if folder.endswith(resume_key) and fs.exists(
                resolve_path(f"{folder}/_SUCCESS")
            ):
                return folder
        return None

    def _extend(self, name: str, appended: _Table) -> None:
        folders = self._folders(name) + appended.folders
        if len(folders) > MAX_APPENDED_FOLDERS:
            folders.sort(
                key=lambda folder: -self.store.files.size(self.store.path(folder))
            )
            to_keep = folders[: len(folders) // 2]
            to_compact = folders[len(folders) // 2 :]
            folders = [
                *to_keep,
                self._write(name, self._read(replace(appended, folders=to_compact))),
            ]
        self._tables[name] = replace(appended, folders=folders)


class TableStore:
    """A transactional store for the tables in one output folder. Supports one writer at a time.

    If `folder` is omitted, the store uses a new one under the session's shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, folder)
        self.files = HadoopFileSystem(spark, self.folder)
        latest_manifest = self.files.last_name(self.path("_commits"), "[0-9]*.json")
        self._last_seen = (
            int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
        )

    def path(self, relative_path: str) -> str:
        return f"{self.folder}/{relative_path}"

    def snapshot(self) -> Snapshot:
        """Return a snapshot as of the latest commit. Later commits do not affect it."""
        commit_number = self._last_seen
        while self.files.exists(self._commit_path(commit_number + 1)):
            commit_number += 1
        self._last_seen = commit_number
        if commit_number == 0:
            return Snapshot(self, commit_number, {}, {})
        manifest = json.loads(self.files.read_text(self._commit_path(commit_number)))
        tables = {name: _Table(**table) for name, table in manifest["tables"].items()}
        return Snapshot(self, commit_number, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit. If the block raises, the store is unchanged."""
        base = self.snapshot()
        txn = Transaction(self, base.number + 1, dict(base._tables), dict(base.notes))
        yield txn
        if (txn._tables, txn.notes) != (base._tables, base.notes):
            tables = {name: asdict(table) for name, table in txn._tables.items()}
            manifest = json.dumps(
                {"tables": tables, "notes": txn.notes}, sort_keys=True
            )
            self.files.create_text(self._commit_path(txn.number), manifest)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded versions and abandoned writes that are safe to delete.

        Each write folder's name starts with its commit number, which is used to exclude those of a
        job that is still running or may be resumed.
        """
        snapshot = self.snapshot()
        folders = (
            folder for table in snapshot._tables.values() for folder in table.folders
        )
        referenced_folders = {"/".join(folder.split("/")[:2]) for folder in folders}
        archived_folders = self.files.names(self.path(REPLACED))
        return [self.path(f"{REPLACED}/{name}") for name in archived_folders] + [
            self.path(f"{name}/{write_dir}")
            for name in self.files.names(self.folder, "[a-z]*")
            for write_dir in self.files.names(self.path(name))
            if (match := _WRITE_DIR_PATTERN.match(write_dir))
            and int(match["commit"]) <= snapshot.number
            and f"{name}/{write_dir}" not in referenced_folders
        ]

    def _commit_path(self, number: int) -> str:
        return self.path(f"_commits/{number:012d}.json")
