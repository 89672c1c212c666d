"""Co-grouping: one row per key found in any input, with one list per input.

All inputs are tagged with their list name and stacked, then grouped once on the key, so the whole
co-group costs a single shuffle (with map-side partial collection). Grouping treats a null key as
one group. Lists keep repeats and nulls (values travel inside a struct, which ``collect_list``
keeps even when the value is null), are sorted by code point with nulls first, and are empty when
an input lacks the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_side(name: str):
    return lambda item: item["_side"] == F.lit(name)


def cogroup(key: str, inputs: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """``inputs`` maps an output list name to ``(frame, key column, value column)``.

    Values are carried as text so that the inputs stack into one frame; each list is
    ``array<string>``.
    """
    stacked = None
    for name, (df, k, v) in inputs.items():
        part = df.select(F.col(k).alias("_k"), F.lit(name).alias("_side"), F.col(v).cast("string").alias("_v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    grouped = stacked.groupBy("_k").agg(F.collect_list(F.struct("_side", "_v")).alias("_items"))
    lists = []
    for name in inputs:
        mine = F.filter(F.col("_items"), _is_side(name))
        values = F.transform(F.sort_array(F.transform(mine, lambda item: F.struct(item["_v"].alias("v")))), lambda s: s["v"])
        lists.append(values.alias(name))
    return grouped.select(F.col("_k").alias(key), *lists)
