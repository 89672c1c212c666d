"""Keyed aggregates. All of them combine map-side before the shuffle, so a hot key costs one
partial row per input split, not one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_per_key(df: DataFrame, keys: list[str], value: str, out: str = "sum") -> DataFrame:
    """Sum ``value`` per key; null keys form one group; NaN makes the sum NaN."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out))


def count_per_element(df: DataFrame, *columns: str, out: str = "count") -> DataFrame:
    """Count the occurrences of each distinct element."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(out))


def approx_distinct(df: DataFrame, keys: list[str], value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per key (relative std. error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quantiles(
    df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Greenwald-Khanna quantile sketches per key; each result is an input value whose rank is
    within ``n / accuracy`` of the exact rank. Null and NaN values are left out."""
    values = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    probs = list(quantiles.values())
    agg = values.groupBy(*keys).agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
