"""Shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.files import HadoopFileSystem, literal_glob

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is not None:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique path under the shared folder."""
    if output_dir is None:
        return f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    return str(output_dir).rstrip("/")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created inside the `with` block."""
    with ExitStack() as stack:
        stack.callback(_SCOPE.reset, _SCOPE.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared folder, where it survives executor loss.

    Unlike a checkpoint, the table gives later joins accurate size statistics and supports column
    pruning. It is deleted when the enclosing `scratch_scope`, or else the application, exits.
    """
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    fs = HadoopFileSystem(spark, shared_dir)
    scope = _SCOPE.get()
    if scope is None:
        table_path = f"{fs.application_folder(shared_dir)}/rows"
    else:
        table_path = f"{scope.enter_context(fs.staging_folder(shared_dir))}/rows"
    df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(literal_glob(table_path))
