"""What a stream job carries from one micro-batch to the next, as small tables.

A job that handles its batches itself (``foreachBatch``) keeps here what is still open: each batch reads the
table that the batch before it left and writes its own. A batch that is tried again after a crash finds the
same table as the first time, wherever it had stopped. The cost follows from what is open, not from how long
the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators.enrich import bounded_broadcast
from paystream.session import delete_own, existing, setting

_HOUR = 3_600_000_000


class BatchState:
    """A table with one version for each micro-batch, below ``path``."""

    def __init__(self, path: str, schema: str):
        self.path, self.schema, self._own = path, schema, set()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left; the first batch finds an empty table."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id - 1}")

    def latest(self, spark: SparkSession) -> DataFrame:
        """What the last batch left; an empty table if none has run."""
        if not existing(spark, [self.path]):
            return spark.createDataFrame([], self.schema)
        kept = spark.read.schema(f"{self.schema}, batch_id bigint").parquet(self.path)
        return kept.where(F.col("batch_id") == kept.agg(F.max("batch_id")).first()[0]).drop("batch_id")

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        """Write the version of this batch, and drop the one before the last if this run wrote it."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        self._own.add(batch_id)
        if batch_id - 2 in self._own:
            delete_own(rows.sparkSession, f"{self.path}/batch_id={batch_id - 2}")
            self._own.remove(batch_id - 2)


class MessageLedger:
    """The ids of all messages that a stream has taken, by the hour in which they were published.

    A redelivery has its message's event time, so a batch reads only the hours of its own messages: the latest
    ones and a few of late messages. No message is ever too late for it, and nothing is kept in executors.
    """

    def __init__(self, path: str):
        self.path = path

    def untaken(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``messages`` that no earlier batch took; they are taken now.

        ``messages`` has one row per ``message_id``, with its ``event_time``, and is read more than once, so pass a
        stored table. A batch that is tried again takes the same rows again.
        """
        spark = messages.sparkSession
        hour = F.floor(F.unix_micros("event_time") / F.lit(_HOUR))
        hours = [r[0] for r in messages.select(hour).distinct().collect()]
        known = existing(spark, [f"{self.path}/hour={h}" for h in hours])
        fresh = messages
        if known:
            taken = spark.read.schema("message_id string, hour bigint, batch bigint").option("basePath", self.path).parquet(*known)
            # Only ids that come again leave the scan of the ledger.
            again = taken.where(F.col("batch") < batch_id).join(bounded_broadcast(messages.select("message_id")), "message_id", "left_semi")
            fresh = messages.join(again.select("message_id"), "message_id", "left_anti")
        with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            ids = fresh.select("message_id", hour.alias("hour"), F.lit(batch_id).alias("batch"))
            ids.write.mode("overwrite").partitionBy("hour", "batch").parquet(self.path)
        return fresh
