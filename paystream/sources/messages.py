"""The broker message stream.

Every delivery is a row of the envelope ``message_id, event_time, received_at, delivery_attempt,
value``. A redelivered message keeps its id, body and ``event_time``, so all rows that share a
``message_id`` are one message. Batch jobs collapse them with :func:`one_per_message`; stream jobs
use :func:`paystream.streaming.jobs.drop_redeliveries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paystream.sources.tables import read_table, spread, table_path

MESSAGES_TABLE = "txn_messages"

ENVELOPE_SCHEMA = StructType(
    [
        StructField("message_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("delivery_attempt", IntegerType()),
        StructField("value", BinaryType()),
    ]
)


MAX_BATCH_BYTES = 64 << 30  # of files in one micro-batch, so that a long backlog is replayed in steps


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored deliveries as a batch DataFrame, spread over the cores when the input is small."""
    return spread(read_table(spark, data_dir, MESSAGES_TABLE))


def message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = f"{MESSAGES_TABLE}.parquet",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
    schema: StructType = ENVELOPE_SCHEMA,
) -> DataFrame:
    """Deliveries as a stream: Parquet files of envelopes (or rows of ``schema``) that land in ``folder``.

    The file source is replayable and its offsets are checkpointed, so a restarted query neither
    skips nor repeats a file. A micro-batch takes ``max_files_per_trigger`` files, or
    files of up to ``MAX_BATCH_BYTES`` together if that is not given.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:  # Spark takes one of the two limits
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.parquet(folder)


def stored_message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored ``txn_messages`` table replayed through the streaming file source."""
    return stored_stream(spark, data_dir, MESSAGES_TABLE, ENVELOPE_SCHEMA, max_files_per_trigger)


def stored_stream(spark: SparkSession, data_dir: str, table: str, schema: StructType | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table replayed through the streaming file source.

    The table may be one Parquet file or a folder of part files. The file source only takes
    folders, so a single file is read from its parent folder through a file-name filter.
    """
    path = table_path(data_dir, table)
    stored = spark.read.parquet(path)
    files = stored.inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    folder, names = (data_dir, f"{table}.parquet") if single else (path, "*.parquet")
    return message_stream(spark, folder, names, max_files_per_trigger, recursive=not single, schema=schema or stored.schema)


def one_per_message(df: DataFrame, *columns: str, earliest: str | None = None) -> DataFrame:
    """Collapse deliveries to one row per ``message_id``, taking the earliest delivery.

    A message's columns come from its first delivery (smallest ``received_at``, then smallest
    ``delivery_attempt``), so a redelivery never changes what the message says, and the result is
    deterministic even if a reused id carried another body. With ``earliest`` the output also keeps
    that first ``received_at`` under the given name. Project before calling this: only the listed
    columns cross the shuffle, which is keyed by message id and so cannot be skewed by a hot
    account or country.
    """
    first = F.min(F.struct("received_at", "delivery_attempt", *columns)).alias("_first")
    out = [F.col(f"_first.{c}").alias(c) for c in columns]
    if earliest:
        out.append(F.col("_first.received_at").alias(earliest))
    return df.groupBy("message_id").agg(first).select("message_id", *out)


def first_received(envelopes: DataFrame) -> DataFrame:
    """Each message as ``message_id, received_at, event_time, value``, from the delivery received first.

    Of deliveries received at the same moment, the one with the smallest event time and body counts.
    """
    first = F.min(F.struct("received_at", "event_time", "value")).alias("first")
    return envelopes.groupBy("message_id").agg(first).select("message_id", "first.*")


def envelopes_from_kafka(records: DataFrame, id_header: str | None = None) -> DataFrame:
    """Project Kafka records (batch or stream, from the ``kafka`` source) to the envelope.

    The record timestamp is the publish time. The message id is a header named ``id_header`` when
    the producer sets one (so a re-sent message keeps its id), else ``topic/partition/offset``.
    Kafka has no separate receive time or delivery attempt, so ``received_at`` is the read time and
    ``delivery_attempt`` is 1.
    """
    position = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    message_id = position
    if id_header is not None:
        header = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(id_header))
        message_id = F.coalesce(F.try_element_at(header, F.lit(1))["value"].cast("string"), position)
    return records.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("event_time"),
        F.current_timestamp().alias("received_at"),
        F.lit(1).alias("delivery_attempt"),
        F.col("value").cast("binary").alias("value"),
    )
