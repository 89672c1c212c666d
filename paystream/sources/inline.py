"""Small lookup tables given in code, as DataFrames.

Lookups such as a rate table or a country table are often kept as a mapping in a job's
configuration; these helpers turn them into typed DataFrames that the join operators accept
(and broadcast, since they are small by construction).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


def rate_table(spark: SparkSession, rates: Mapping[str, float], currency: str = "currency",
               rate: str = "rate_to_usd") -> DataFrame:
    """``{currency: US dollars per unit}`` as a two-column table."""
    schema = StructType([StructField(currency, StringType(), False), StructField(rate, DoubleType(), False)])
    return spark.createDataFrame([(k, float(v)) for k, v in rates.items()], schema)


def lookup_table(spark: SparkSession, entries: Mapping[str, Mapping[str, str]], key: str = "country") -> DataFrame:
    """``{key: {attribute: value}}`` as a table with the key and one string column per attribute."""
    attributes = sorted({a for values in entries.values() for a in values})
    schema = StructType([StructField(key, StringType(), False)] + [StructField(a, StringType()) for a in attributes])
    return spark.createDataFrame([(k, *[v.get(a) for a in attributes]) for k, v in entries.items()], schema)
