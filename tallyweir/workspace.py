"""Intermediate data that must survive executor loss, stored in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyweir.filesystem import FileSystem

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

# Directories registered for cleanup in the innermost ``temporary_tables`` block.
_TEMPORARY_FOLDERS: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "temporary_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweir-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/tallyweir/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, cleaned up by the enclosing ``temporary_tables`` block, if any."""
    path = work_folder(spark, label)
    if (temp_dirs := _TEMPORARY_FOLDERS.get()) is not None:
        temp_dirs.append((spark, path))
    return path


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the intermediate tables written inside the ``with`` block when it exits.

    Results are read lazily from these tables, so write or collect them inside the block. Stores and outputs are kept.
    Cleanup is skipped if the block raises, since a streaming query it started may still be reading the tables.
    """
    temp_dirs: list[tuple[SparkSession, str]] = []
    token = _TEMPORARY_FOLDERS.set(temp_dirs)
    try:
        yield
    finally:
        _TEMPORARY_FOLDERS.reset(token)
    for spark, path in temp_dirs:
        FileSystem(spark, path).remove(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage, freezes the contents, and gives Spark accurate size statistics for join planning.
    """
    return write_and_read(df, temporary_folder(df.sparkSession, label))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
