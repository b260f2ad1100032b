"""Folders that every machine of the cluster can reach."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for ``name`` below the session's checkpoint folder.

    A local session without a checkpoint folder gets one in the temporary directory; on a
    cluster the setting ``spark.checkpoint.dir`` is required.
    """
    path = f"{ensure_checkpoints(spark)}/{name}-{uuid.uuid4().hex}"
    if (made := _MADE.get()) is not None:
        made.append(path)
    return path


@contextmanager
def passing_folders(spark: SparkSession) -> Iterator[None]:
    """Remove at the end all folders that :func:`shared_folder` names meanwhile.

    For steps whose result is written elsewhere before the end.
    """
    token = _MADE.set([])
    try:
        yield
    finally:
        made = _MADE.get()
        _MADE.reset(token)
        for path in made:
            remove(spark, path)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`shared_folder` has named."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def ensure_checkpoints(spark: SparkSession) -> str:
    """The session's checkpoint folder, set for a local session that has none."""
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        folder = context.getCheckpointDir()
    return folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once as Parquet to a shared folder and read it from there."""
    spark = frame.sparkSession
    path = shared_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
