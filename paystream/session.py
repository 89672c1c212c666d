"""Session-level helpers: where jobs keep their checkpoints and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write stream checkpoints, stream sinks and lineage-cutting tables below it, so it must be
    visible to every executor (HDFS, object storage or a shared mount). It is read from
    ``SparkContext.getCheckpointDir()`` or from ``spark.checkpoint.dir``; nothing is invented here.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir() before running stream or table jobs."
        )
    return folder.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/paystream/{name}-{uuid.uuid4().hex[:12]}"


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def existing(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Those of ``paths`` that exist."""
    folders = [(p, spark._jvm.org.apache.hadoop.fs.Path(p)) for p in paths]
    return [p for p, folder in folders if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)]


_written: ContextVar[list[str] | None] = ContextVar("_written", default=None)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes inside the block when it ends.

    A stream runs for months, so each of its batches works in such a block.
    """
    token = _written.set([])
    try:
        yield
    finally:
        for path in _written.get():
            delete_own(spark, path)
        _written.reset(token)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Used where one intermediate result feeds two branches of a plan: without it Spark would
    recompute (and re-parse) the input for each branch. It also cuts the lineage, so a lost
    executor only recomputes from this table. The table is removed when the application ends, or the
    block of :func:`intermediate_tables` around the call.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    if _written.get() is None:
        _delete_on_exit(spark, path)
    else:
        _written.get().append(path)
    return spark.read.parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Hold a session setting inside the block; afterwards it is as before, unset if it was not set."""
    before = spark.conf.getAll.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
