"""Windowed counts that accept late messages, with updated totals while they arrive.

Spark's own watermark moves once per micro-batch, so which late messages it drops depends on how the
stream is cut into batches. Here each message is judged by the watermark it met when it arrived (see
:mod:`paystream.operators.lateness`), and the greatest event time seen is handed from batch to batch. The
totals are thus the same for any cut, as long as batches hold the messages in order of arrival.

From batch to batch the job keeps the messages of windows that may still change, and no others: once the
watermark has passed a window, a redelivery of its messages is too late as well.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystream.operators.lateness import with_watermark_at_arrival
from paystream.operators.messages import parsed_fields
from paystream.session import intermediate_tables, materialize
from paystream.sources.messages import one_per_message
from paystream.streaming.batch_state import BatchState
from paystream.streaming.control import start, with_trigger
from paystream.streaming.jobs import Outputs

_log = logging.getLogger("paystream.streaming")

TOTALS_SCHEMA = "window_start timestamp, window_end timestamp, country string, count bigint, batch_id int"
_OPEN = "message_id string, window_start timestamp, window_end timestamp, country string"
_LATE = "message_id string, event_time timestamp, arrived_at timestamp, watermark timestamp, window_end timestamp"


def count_with_lateness(envelopes: DataFrame, out: Outputs, size_s: int = 10, lateness_s: int = 10,
                        until_caught_up: bool = False, every: str = "10 seconds",
                        after_write: Callable[[str, int], None] | None = None):
    """Count messages per country and window until the watermark passes the window end by ``lateness_s``.

    Each micro-batch writes the new totals of the windows it changed below ``batch_id=<n>`` in the sink;
    the largest batch id of a window and country holds its current total
    (:func:`paystream.streaming.jobs.latest_totals`). Messages that came too late are kept beside the sink
    (:func:`dropped_messages`), and their number is logged as a warning. A batch that is tried again after a
    crash replaces its own output. ``after_write(name, batch_id)``, when given, runs after each table that a batch
    writes (to exercise a failure at that point).
    """
    out.schema = StructType.fromDDL(TOTALS_SCHEMA)
    rows = parsed_fields(envelopes, ["country"])
    still_open = BatchState(f"{out.sink}-open", _OPEN)
    progress = BatchState(f"{out.sink}-progress", "seen bigint, too_late bigint")
    written = after_write or (lambda name, batch_id: None)

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with intermediate_tables(spark):
            first = one_per_message(batch, "event_time", "parses", "country", earliest="received_at").where("parses")
            known = still_open.before(spark, batch_id)
            seen = (progress.before(spark, batch_id).first() or [None])[0]
            first = first.join(known.select("message_id"), "message_id", "left_anti")
            judged = materialize(with_watermark_at_arrival(first, lateness_s, size_s, seen=seen), "judged")
            accepted = judged.where(~F.col("too_late")).select("message_id", "window_start", "window_end", "country")

            both = known.withColumn("new", F.lit(False)).unionByName(accepted.withColumn("new", F.lit(True)))
            totals = both.groupBy("window_start", "window_end", "country").agg(F.count("*").alias("count"), F.max("new").alias("new"))
            totals.where("new").drop("new").write.mode("overwrite").parquet(f"{out.sink}/batch_id={batch_id}")
            written("totals", batch_id)
            accepted.select("message_id").write.mode("overwrite").parquet(f"{_counted(out)}/batch_id={batch_id}")
            written("counted", batch_id)
            late = judged.where("too_late").select("message_id", "event_time", "arrived_at", "watermark", "window_end")
            late.write.mode("overwrite").parquet(f"{_late(out)}/batch_id={batch_id}")
            written("late", batch_id)

            now = judged.agg(F.max(F.unix_micros("event_time")), F.count_if("too_late")).first()
            seen = max((t for t in (seen, now[0]) if t is not None), default=None)
            closed = F.unix_micros("window_end") <= F.lit(None if seen is None else seen - lateness_s * 1_000_000).cast("bigint")
            still_open.leave(both.where(~F.coalesce(closed, F.lit(False))).drop("new"), batch_id)
            written("open", batch_id)
            progress.leave(spark.createDataFrame([(seen, now[1])], progress.schema), batch_id)
            written("progress", batch_id)
            if now[1]:
                _log.warning("batch %d: %d deliveries came too late", batch_id, now[1])

    writer = rows.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(count)
    return start(with_trigger(writer, until_caught_up, every), envelopes.sparkSession)


def _counted(out: Outputs) -> str:
    return f"{out.sink}-counted"


def _late(out: Outputs) -> str:
    return f"{out.sink}-late"


def dropped_messages(spark: SparkSession, out: Outputs) -> DataFrame:
    """The messages that :func:`count_with_lateness` dropped, each once, with the watermark it met at first.

    A late redelivery of a message that was counted in time is not among them.
    """
    late = spark.read.schema(_LATE).parquet(_late(out))
    first = late.groupBy("message_id").agg(F.min(F.struct("arrived_at", "event_time", "watermark", "window_end")).alias("f"))
    counted = spark.read.schema("message_id string").parquet(_counted(out))
    return first.select("message_id", "f.event_time", "f.arrived_at", "f.watermark", "f.window_end").join(counted, "message_id", "left_anti")
