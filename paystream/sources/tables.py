"""Stored tables: one Parquet file or folder per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Fan a small input out over the cluster's cores.

    A table stored as one small file scans as one task, which would then parse every message on
    one core. When the scan has fewer than half as many partitions as the cluster has cores, the
    rows are redistributed round-robin; large inputs already scan as many splits and are left as
    they are, so no extra shuffle is added at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the plan as it is
        return df
    return df.repartition(cores) if splits * 2 < cores else df
