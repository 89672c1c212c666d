"""Activity sessions per key: events in time order form a session until a silence of ``gap``.

Two events exactly ``gap`` apart start separate sessions. A session spans
``[first event, last event + gap)``.

Batch sessions are computed without sending a whole key to one task, so a key that holds a third
of all rows does not become one straggler:

1. Rows are range-partitioned on (key, time), so every partition holds about the same number of
   rows and a key's rows run through consecutive partitions in time order; the partition is the
   row's bucket. A key holding a third of all rows simply spans a third of the partitions. Within
   each (key, bucket) the rows are ordered and split at gaps, giving local sessions.
2. A per-(key, bucket) summary (first start, last event, number of local sessions) is small: one
   row per key and bucket. An ordered pass over it finds, for every bucket whose first local
   session continues the previous bucket's last one, the bucket where that chain began.
3. Local sessions are relabelled with their chain's root and summed again.

Streams do the same with the messages of each batch and then merge the few sessions that this gives with those
still open (:func:`merge_sessions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.session import materialize

_MICROS = 1_000_000


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def sessions(
    df: DataFrame,
    keys: list[str],
    gap_s: int = 15,
    value: str | None = None,
    time_col: str = "event_time",
    buckets: int | None = None,
) -> DataFrame:
    """One row per session: ``keys..., session_start, session_end, messages[, amount_sum]``.

    ``value`` (a double column) is summed per session as ``amount_sum``; NaN makes it NaN.
    Rows with a null time are left out. ``buckets`` is the number of balanced time buckets
    (default: ``spark.sql.shuffle.partitions``).
    """
    gap = gap_s * _MICROS
    events = df.where(F.col(time_col).isNotNull()).select(
        *keys,
        F.unix_micros(F.col(time_col)).alias("_t"),
        *([F.col(value).alias("_v")] if value else []),
    )
    # events of one key at the same instant are always in the same session: combine them first
    # (map-side), so any number of them is one row from here on
    rows = events.groupBy(*keys, "_t").agg(
        F.count(F.lit(1)).alias("_c"), *([F.sum("_v").alias("_v")] if value else [])
    )
    ranged = rows.repartitionByRange(buckets, *keys, "_t") if buckets else rows.repartitionByRange(*keys, "_t")
    rows = ranged.withColumn("_b", F.spark_partition_id())
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    prev = F.lag("_t").over(in_bucket)
    starts = F.when(prev.isNull() | (F.col("_t") - prev >= F.lit(gap)), 1).otherwise(0)
    numbered = rows.withColumn("_new", starts).withColumn(
        "_ls", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    value_aggs = [F.sum("_v").alias("_sum")] if value else []
    local = numbered.groupBy(*keys, "_b", "_ls").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_last"), F.sum("_c").alias("_n"), *value_aggs
    )
    local = materialize(local, "local_sessions")

    buckets = local.groupBy(*keys, "_b").agg(
        F.min("_start").alias("_first"), F.max("_last").alias("_end"), F.max("_ls").alias("_nloc")
    )
    by_key = Window.partitionBy(*keys).orderBy("_b")
    prev_end = F.lag("_end").over(by_key)
    buckets = buckets.withColumn(
        "_joins", prev_end.isNotNull() & (F.col("_first") - prev_end < F.lit(gap))
    ).withColumn("_breaks", ~F.col("_joins") | (F.col("_nloc") > 1))
    root = F.max(F.when(F.col("_breaks"), F.struct(F.col("_b").alias("b"), F.col("_nloc").alias("ls")))).over(
        by_key.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = buckets.withColumn("_root", F.when(F.col("_joins"), root)).select(*keys, "_b", "_root")

    labelled = local.alias("l").join(
        buckets.alias("r"), _null_safe_on(local, buckets, keys) & (local["_b"] == buckets["_b"]), "left"
    )
    chained = (F.col("l._ls") == 1) & F.col("r._root").isNotNull()
    labelled = labelled.select(
        *[F.col(f"l.{k}").alias(k) for k in keys],
        F.when(chained, F.col("r._root.b")).otherwise(F.col("l._b")).alias("_sb"),
        F.when(chained, F.col("r._root.ls")).otherwise(F.col("l._ls")).alias("_sl"),
        "l._start", "l._last", "l._n", *(["l._sum"] if value else []),
    )
    final_aggs = [F.sum("_sum").alias("amount_sum")] if value else []
    out = labelled.groupBy(*keys, "_sb", "_sl").agg(
        F.min("_start").alias("_s"), F.max("_last").alias("_e"), F.sum("_n").alias("messages"), *final_aggs
    )
    return out.select(
        *keys,
        F.timestamp_micros(F.col("_s")).alias("session_start"),
        F.timestamp_micros(F.col("_e") + F.lit(gap)).alias("session_end"),
        F.col("messages").cast("long").alias("messages"),
        *(["amount_sum"] if value else []),
    )


def merge_sessions(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Join sessions that lie less than their gap apart or overlap; rows are as :func:`sessions` returns them, with a sum.

    The sessions of a key meet in one task. They are few, however many messages they stand for.
    """
    by_key = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    # An end already includes the gap, so a session that starts at an earlier end, or later, is a new one.
    reached = F.max("session_end").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("session_start") < reached, 0).otherwise(1)
    number = F.sum("_starts").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = parts.withColumn("_starts", starts).withColumn("_session", number).groupBy(*keys, "_session")
    return joined.agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"), F.sum("amount_sum").alias("amount_sum"),
    ).drop("_session")
