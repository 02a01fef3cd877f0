"""Persist intermediate results to shared storage so that they survive executor loss.

All scratch data is stored under the directory configured in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from portledger.files import Folder, TemporaryFolder, literal

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="portledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` or the application ends."""
    folder = Folder(spark, shared_root(spark)).create_temporary()
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so that they do not accumulate in long-running jobs."""
    scratch_folders: list[TemporaryFolder] = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to truncate their lineage. Cheaper than `materialize` when all columns are read again."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, enabling column pruning and accurate size statistics for joins."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark)
    rows.write.mode("append").parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(literal(path))
