"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob characters in `path`, because Spark treats every input path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing `folder`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, folder: str):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("Path")
        self._system = self._path(folder).getFileSystem(self._settings)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _matches(self, folder: str, pattern: str) -> list[JavaObject]:
        return (
            self._system.globStatus(self._path(f"{literal_glob(folder)}/{pattern}"))
            or []
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in `folder` that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(folder, pattern)]

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._matches(folder, pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Fails if the path already exists."""
        if not self._move_if_free(self._draft_of(path, text), path):
            raise FileExistsError(path)

    def replace_text(self, path: str, text: str) -> None:
        self.move_into_place(self._draft_of(path, text), path)

    def _draft_of(self, path: str, text: str) -> str:
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def move_into_place(self, source: str, target: str) -> None:
        """Rename a fully written file to its final path, overwriting any existing file."""
        if self._move_if_free(source, target):
            return
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    def move_folder(self, source: str, target: str) -> None:
        """Rename a folder. Fails if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if not self._move_if_free(source, target):
            raise FileExistsError(target)

    def _move_if_free(self, source: str, target: str) -> bool:
        if self.exists(target):
            return False
        return self._system.rename(self._path(source), self._path(target))

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder in `parent` and delete it when the `with` block exits."""
        folder = self._new_folder(parent, "_staging")
        try:
            yield folder
        finally:
            self.discard(folder)

    def discard(self, folder: str) -> None:
        """Recursively delete a uniquely named folder that the caller itself has just created."""
        self._system.delete(self._path(folder), True)

    def application_folder(self, parent: str) -> str:
        """Create a uniquely named folder in `parent` that is deleted when the application exits."""
        folder = self._new_folder(parent, "scratch")
        self._system.deleteOnExit(self._path(folder))
        return folder

    def _new_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(folder))
        return folder
