"""Streaming jobs over message envelopes.

Each job takes a streaming DataFrame of envelopes (see :func:`paystream.sources.message_stream`)
and writes to a sink with its own checkpoint, so a restarted job resumes where it stopped.
Redeliveries are dropped by ``message_id``. Jobs without windows look ids up in a ledger on shared storage
(:mod:`paystream.streaming.batch_state`), so a message is kept however late it arrives, and executors hold no
state. Windowed jobs forget an id once the watermark has passed its message by ``delay``: their windows are final
by then, and Spark reports what comes later as dropped rows.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystream.functions import payload as P
from paystream.functions.timefmt import utc_date
from paystream.operators.enrich import lookup_enrich
from paystream.operators.messages import parsed_fields, with_fields, with_payload
from paystream.operators.sessions import merge_sessions, sessions
from paystream.operators.validation import labelled
from paystream.operators.windows import window_aggregate
from paystream.session import intermediate_tables, materialize, setting
from paystream.sinks.tables import ENRICHED_COLUMNS, append_load, require_table
from paystream.sources.messages import one_per_message
from paystream.streaming.batch_state import BatchState, MessageLedger
from paystream.streaming.control import finish, foreach_partition_print, start, with_trigger
from paystream.streaming.drain import open_windows

_log = logging.getLogger("paystream.streaming")

DEFAULT_DELAY = "6 hours"


@dataclass
class Outputs:
    """Where a job writes: the sink folder and the checkpoint folder, and the sink's row schema
    (recorded when the job is built, so an empty sink still reads as an empty table)."""

    sink: str
    checkpoint: str
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows the sink has committed (none when no micro-batch wrote anything)."""
        try:
            rows = spark.read.parquet(self.sink)
            return rows if self.schema is None else rows.select(*self.schema.names)
        except AnalysisException as missing:
            if self.schema is None or missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return spark.createDataFrame([], self.schema)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a provider itself.

    The id-deduplication state holds every message id seen within the watermark delay, which is
    far more than executor memory holds at scale; RocksDB keeps it on local disk and checkpoints
    it to the shared folder. A query keeps the provider it first started with.
    """
    current = spark.conf.get(_STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, ROCKSDB)


def drop_redeliveries(rows: DataFrame, delay: str | None = None) -> DataFrame:
    """Keep one delivery per ``message_id``.

    Without ``delay`` no message is ever too late; the ids stay in the state store, about 50 bytes
    each. With it, the stream gets a watermark of ``delay`` on ``event_time``: older messages are
    dropped and older ids forgotten. Use that only where windows drop late messages anyway.
    """
    keep_state_on_disk(rows.sparkSession)
    if delay is None:
        return rows.dropDuplicates(["message_id"])
    return rows.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["message_id"])


def parsed_stream(envelopes: DataFrame, fields: list[str], envelope: tuple[str, ...] = ("event_time",),
                  delay: str | None = None) -> DataFrame:
    """One delivery per message, kept when its body parses, with the typed ``fields``."""
    rows = drop_redeliveries(parsed_fields(envelopes, fields, envelope), delay)
    return rows.where("parses").drop("parses")


def _to_parquet(df: DataFrame, out: Outputs, mode: str, until_caught_up: bool, every: str,
                partition_by: list[str] | None = None, state_partitions: int | None = None):
    out.schema = df.schema
    writer = (
        df.writeStream.format("parquet")
        .option("path", out.sink)
        .option("checkpointLocation", out.checkpoint)
        .outputMode(mode)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(with_trigger(writer, until_caught_up, every), df.sparkSession, state_partitions)


def _load_token(spark: SparkSession, checkpoint: str) -> str:
    """A load id prefix that stays the same across restarts from the same checkpoint.

    It comes from the query id that Spark stores in the checkpoint, so a new checkpoint at an old
    path starts a series of loads of its own and never replaces earlier rows.
    """
    stored = spark.read.text(f"{checkpoint}/metadata").first()[0]
    return hashlib.sha1(stored.encode()).hexdigest()[:12]


def _each_message(deliveries: DataFrame, columns: list[str], checkpoint: str, handle: Callable[[DataFrame, int], None]):
    """A writer that hands each message to ``handle(messages, batch_id)`` once, by its earliest delivery in its batch.

    ``messages`` has ``message_id``, ``event_time``, ``received_at`` and ``columns``. They are stored before ``handle`` runs, so
    bodies are parsed once whatever it does. A batch that is tried again holds the same messages.
    """
    ledger = MessageLedger(f"{checkpoint}/ledger")

    def take(batch: DataFrame, batch_id: int) -> None:
        with intermediate_tables(batch.sparkSession):
            first = materialize(one_per_message(batch, "event_time", *columns, earliest="received_at"), "messages")
            handle(ledger.untaken(first, batch_id), batch_id)

    return deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)


def _append_batch(rows: DataFrame, path: str, batch_id: int, file_format: str = "parquet", partition_by: tuple[str, ...] = (), **options) -> None:
    """Write a batch's rows into partitions of its own, which it replaces when it is tried again."""
    with setting(rows.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        writer = rows.withColumn("batch_id", F.lit(batch_id)).write.format(file_format).options(**options)
        writer.mode("overwrite").partitionBy(*partition_by, "batch_id").save(path)


# ----------------------------------------------------------------------------- stateless jobs


def stream_rows(envelopes: DataFrame, out: Outputs, build: Callable[[DataFrame], DataFrame], fields: list[str],
                until_caught_up: bool = False, every: str = "10 seconds", state_partitions: int | None = None):
    """Parse, drop redeliveries, apply ``build`` (a DataFrame -> DataFrame step) and append the
    rows to a Parquet sink, each once across restarts."""
    deliveries = parsed_fields(envelopes, fields)
    typed = deliveries.select("message_id", "event_time", *fields, "received_at")
    out.schema = build(envelopes.sparkSession.createDataFrame([], typed.schema)).schema

    def append(messages: DataFrame, batch_id: int) -> None:
        _append_batch(build(messages.where("parses").drop("parses")), out.sink, batch_id)

    writer = _each_message(deliveries, ["parses", *fields], out.checkpoint, append)
    return start(with_trigger(writer, until_caught_up, every), envelopes.sparkSession, state_partitions)


def strict_decode(envelopes: DataFrame, out: Outputs, until_caught_up: bool = False,
                  every: str = "10 seconds", state_partitions: int | None = None):
    """Decode every delivery as UTF-8 JSON and write ``message_id, body``.

    The first body that is not UTF-8, or not exactly one JSON value, fails the micro-batch and
    stops the query with an error; nothing of that batch is committed. Repeated keys are no error.
    """
    body = F.validate_utf8(F.col("value").cast("string"))
    values = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<string>",
                         {**P.STRICT_JSON, "mode": "FAILFAST"})
    member = F.from_json(F.concat(F.lit('{"o":'), F.col("body"), F.lit("}")), "map<string,string>",
                         {**P.STRICT_JSON, "mode": "FAILFAST"})
    closes_early = (F.instr(F.col("body"), "]") > 0) & member.isNull()
    checked = F.when((F.size(values) != 1) | closes_early,
                     F.raise_error(F.concat(F.lit("not one JSON value in message "), F.col("message_id"))))
    rows = envelopes.select("message_id", body.alias("body")).withColumn("_check", checked)
    kept = rows.where(F.col("_check").isNull()).select("message_id", "body")
    return _to_parquet(kept, out, "append", until_caught_up, every, state_partitions=state_partitions)


# ----------------------------------------------------------------------------- windowed jobs


def window_job(envelopes: DataFrame, out: Outputs, fields: list[str], keys: list[str],
               aggs: dict[str, Column], size_s: int = 10, slide_s: int | None = None,
               delay: str = DEFAULT_DELAY, prepare=None, until_caught_up: bool = False,
               every: str = "10 seconds", state_partitions: int | None = None):
    """Per-window aggregates of parsed messages, appended once each window is complete.

    ``fields`` are read from the payload, ``prepare`` may add columns (for example a lookup),
    ``aggs`` maps output names to single-buffer aggregates (count, sum of doubles).
    """
    rows = parsed_stream(envelopes, fields, delay=delay)
    if prepare is not None:
        rows = prepare(rows)
    result = window_aggregate(rows, keys, [c.alias(n) for n, c in aggs.items()], size_s, slide_s)
    return _to_parquet(result, out, "append", until_caught_up, every, state_partitions=state_partitions)


def hourly_totals(enriched: DataFrame, out: Outputs, wait: str = DEFAULT_DELAY, until_caught_up: bool = False,
                  every: str = "1 minute", state_partitions: int | None = None):
    """Rows and amount of the enriched table per hour and country name, appended once an hour is complete.

    An hour closes when a row ``wait`` later than its end has come; rows that come even later are
    dropped and counted in the query's progress.
    """
    keep_state_on_disk(enriched.sparkSession)
    rows = enriched.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", wait)
    totals = window_aggregate(rows, ["country_full_name"], [F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("amount_sum")],
                              3600, time_col="timestamp")
    return _to_parquet(totals, out, "append", until_caught_up, every, state_partitions=state_partitions)


def window_result(spark: SparkSession, out: Outputs, keys: list[str], aggs: list[str]) -> DataFrame:
    """Final windows of a finished bounded replay: emitted windows plus those still open."""
    emitted = out.read(spark).select("window_start", "window_end", *keys, *aggs)
    pending = open_windows(spark, out.checkpoint, keys, aggs)
    return emitted if pending is None else emitted.unionByName(pending)


def _open_sessions(out: Outputs, key: str) -> BatchState:
    return BatchState(f"{out.sink}-open", f"{key} string, session_start timestamp, session_end timestamp, messages bigint, amount_sum double")


def session_job(envelopes: DataFrame, out: Outputs, key: str, gap_s: int = 15, value: str = "amount_or_zero",
                delay: str = DEFAULT_DELAY, until_caught_up: bool = False, every: str = "10 seconds",
                state_partitions: int | None = None):
    """Sessions per ``key`` ending after ``gap_s`` seconds of silence, with message count and sum.

    The messages of a batch are made into sessions first, in parallel even within one key, and these are
    merged with the sessions still open. A session is final, and appended to the sink, once a message ``delay``
    later than its end has come; messages that come even later are left out, and their number is logged.
    """
    still_open = _open_sessions(out, key)
    progress = BatchState(f"{out.sink}-progress", "seen timestamp")

    def extend(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        seen = F.lit((progress.before(spark, batch_id).first() or [None])[0]).cast("timestamp")
        too_late = F.coalesce(F.col("event_time") <= seen - F.expr(f"interval {delay}"), F.lit(False))
        parsed = messages.where("parses")
        own = sessions(parsed.where(~too_late), [key], gap_s, value)
        merged = materialize(merge_sessions(still_open.before(spark, batch_id).unionByName(own), [key]), "sessions")
        now = parsed.agg(F.greatest(seen, F.max("event_time")).alias("seen"), F.count_if(too_late).alias("late")).first()
        final = F.coalesce(F.col("session_end") <= F.lit(now["seen"]).cast("timestamp") - F.expr(f"interval {delay}"), F.lit(False))
        _append_batch(merged.where(final), out.sink, batch_id)
        still_open.leave(merged.where(~final), batch_id)
        progress.leave(spark.createDataFrame([(now["seen"],)], progress.schema), batch_id)
        if now["late"]:
            _log.warning("batch %d: %d messages came too late for their sessions", batch_id, now["late"])

    writer = _each_message(parsed_fields(envelopes, [key, value]), ["parses", key, value], out.checkpoint, extend)
    return start(with_trigger(writer, until_caught_up, every), envelopes.sparkSession, state_partitions)


def session_result(spark: SparkSession, out: Outputs, key: str) -> DataFrame:
    """All sessions of a finished replay: the final ones and those still open."""
    pending = _open_sessions(out, key).latest(spark)
    out.schema = pending.schema
    return out.read(spark).unionByName(pending)


def late_count_job(envelopes: DataFrame, out: Outputs, size_s: int = 10, lateness: str = "10 seconds",
                   until_caught_up: bool = False, every: str = "10 seconds",
                   state_partitions: int | None = None):
    """Counts per country and window that accept late messages until the watermark passes the
    window end by ``lateness``; running totals are emitted as they change (update mode).

    Each micro-batch's updated totals are written under ``batch_id=<n>``; the row of a
    (window, country) with the largest batch id is its current total (see :func:`latest_totals`). Messages dropped as too late are reported by Spark
    as ``numRowsDroppedByWatermark`` in the query progress.
    """
    rows = parsed_stream(envelopes, ["country"]).withWatermark("event_time", lateness)
    counts = window_aggregate(rows, ["country"], [F.count(F.lit(1)).alias("count")], size_s)

    def upsert_log(batch: DataFrame, batch_id: int) -> None:
        # one folder per batch, replaced when a batch is retried
        batch.write.mode("overwrite").parquet(f"{out.sink}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", out.checkpoint).foreachBatch(upsert_log)
    return start(with_trigger(writer, until_caught_up, every), envelopes.sparkSession, state_partitions)


def _clean_countries(envelopes: DataFrame, delay: str) -> DataFrame:
    """One delivery per message, kept when the message is clean, with its country."""
    labels = with_payload(envelopes).withColumn("clean", P.error_reason().isNull())
    rows = with_fields(labels, ["country"], ["message_id", "event_time", "clean"])
    return drop_redeliveries(rows, delay).where("clean").drop("clean")


def clean_window_counts(envelopes: DataFrame, out: Outputs, size_s: int = 10, delay: str = DEFAULT_DELAY,
                        until_caught_up: bool = False, every: str = "10 seconds",
                        state_partitions: int | None = None):
    """Clean messages (valid, with ``txn_id`` and ``country`` keys) per country and window."""
    counts = window_aggregate(_clean_countries(envelopes, delay), ["country"], [F.count(F.lit(1)).alias("count")], size_s)
    return _to_parquet(counts, out, "append", until_caught_up, every, state_partitions=state_partitions)


def reject_window_counts(envelopes: DataFrame, out: Outputs, size_s: int = 10, delay: str = DEFAULT_DELAY,
                         until_caught_up: bool = False, every: str = "10 seconds",
                         state_partitions: int | None = None):
    """Rejected messages per reason and window, to watch reject volume."""
    counts = window_aggregate(dead_letter_stream(envelopes, delay), ["error_reason"],
                              [F.count(F.lit(1)).alias("count")], size_s)
    return _to_parquet(counts, out, "append", until_caught_up, every, state_partitions=state_partitions)


def latest_totals(spark: SparkSession, out: Outputs, keys: list[str]) -> DataFrame:
    """Current total per window and key from a log of updated totals (one ``batch_id`` folder per micro-batch)."""
    log = out.read(spark)
    latest = F.max_by(F.struct(*[c for c in log.columns if c not in ("window_start", "batch_id", *keys)]), "batch_id")
    return log.groupBy("window_start", *keys).agg(latest.alias("_t")).select("window_start", *keys, "_t.*")


# ----------------------------------------------------------------------------- dead letters


def dead_letter_stream(envelopes: DataFrame, delay: str | None = None) -> DataFrame:
    """Rejected messages, one per message id: ``message_id, event_time, raw_payload, error_reason``."""
    rows = labelled(envelopes).select("message_id", "event_time", "raw_payload", "error_reason")
    return drop_redeliveries(rows, delay).where(F.col("error_reason").isNotNull())


def _each_reject(envelopes: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]):
    """Hand each rejected message to ``handle`` once; only rejects carry their payload along."""
    reason = F.col("error_reason")
    judged = labelled(envelopes).withColumn("raw_payload", F.when(reason.isNotNull(), F.col("raw_payload")))
    judged = judged.select("message_id", "event_time", "received_at", "delivery_attempt", "raw_payload", "error_reason")
    return _each_message(judged, ["raw_payload", "error_reason"], checkpoint, lambda rows, batch_id: handle(rows.where(reason.isNotNull()), batch_id))


def dead_letter_files(envelopes: DataFrame, out: Outputs, until_caught_up: bool = False, flush_every: str = "10 seconds",
                      state_partitions: int | None = None):
    """Write rejects as JSON lines (every key, nulls included) in files grouped by UTC day.

    Files are written every ``flush_every``. A batch replaces its own files when it is tried again, so no
    reject is written twice.
    """

    def write(dead: DataFrame, batch_id: int) -> None:
        lines = dead.select("raw_payload", "error_reason", F.window("event_time", "10 seconds").start.alias("window_start"),
                            utc_date(F.col("event_time")).alias("event_date"))
        _append_batch(lines, out.sink, batch_id, "json", ("event_date",), ignoreNullFields="false")

    return start(with_trigger(_each_reject(envelopes, out.checkpoint, write), until_caught_up, flush_every), envelopes.sparkSession, state_partitions)


def dead_letter_alerts(envelopes: DataFrame, out: Outputs, until_caught_up: bool = False, every: str = "10 seconds",
                       state_partitions: int | None = None):
    """One alert line per reject, printed by the executor that holds it, and kept in Parquet."""
    out.schema = StructType.fromDDL("message_id string, error_reason string, raw_payload string")

    def emit(dead: DataFrame, batch_id: int) -> None:
        _append_batch(dead.select(*out.schema.names), out.sink, batch_id)
        line = F.format_string("DEAD LETTER %s [%s]: %s", "message_id", "error_reason", "raw_payload")
        foreach_partition_print(dead.select(line.alias("alert")), "alert")

    return start(with_trigger(_each_reject(envelopes, out.checkpoint, emit), until_caught_up, every), envelopes.sparkSession, state_partitions)


def print_clean_counts(counts: DataFrame) -> None:
    """Print one line per window and country, on the executors that hold the counts."""
    line = F.format_string("CLEAN %s %s: %d", F.col("window_start").cast("string"), "country", "count")
    foreach_partition_print(counts.select(line.alias("line")), "line")


def print_open_counts(spark: SparkSession, checkpoint: str) -> None:
    """Print the counts of the windows that are still open when a replay by :func:`console_window_counts` has ended."""
    pending = open_windows(spark, checkpoint, ["country"], ["count"])
    if pending is not None:
        print_clean_counts(pending)


def console_window_counts(envelopes: DataFrame, checkpoint: str, delay: str = DEFAULT_DELAY,
                          until_caught_up: bool = False, every: str = "10 seconds",
                          state_partitions: int | None = None):
    """Clean messages per country and 10-second window, printed by the executors when complete."""
    counts = window_aggregate(_clean_countries(envelopes, delay), ["country"], [F.count(F.lit(1)).alias("count")], 10)

    writer = counts.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(lambda batch, _: print_clean_counts(batch))
    return start(with_trigger(writer, until_caught_up, every), envelopes.sparkSession, state_partitions)


# ----------------------------------------------------------------------------- enrichment


def enrich_to_table(spark: SparkSession, envelopes: DataFrame, dim: DataFrame, table: str, checkpoint: str,
                    until_caught_up: bool = False, every: str = "10 seconds", state_partitions: int | None = None,
                    after_write: Callable[[int], None] | None = None):
    """The main stream job: append enriched messages to the existing table ``table``.

    Messages without a ``txn_id`` are left out. Fails before starting when the table does not exist. Each
    micro-batch is written as its own load (``load_id`` = checkpoint token + batch id) with dynamic partition
    overwrite, so a batch that is retried after a crash replaces its own partial files and never touches earlier rows.
    ``after_write(batch_id)``, when given, runs after a batch's rows are written and before Spark
    commits the batch (for auditing, or to exercise a failure at that point).
    """
    require_table(spark, table)
    fields = ["txn_id", "country", "amount", "payload_time", "has_txn_id"]

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        kept = messages.where(F.col("parses") & F.col("has_txn_id") & F.col("txn_id").isNotNull())
        rows = lookup_enrich(kept, dim).withColumnRenamed("payload_time", "timestamp").select(*ENRICHED_COLUMNS)
        append_load(rows, table, f"{_load_token(spark, checkpoint)}-{batch_id:010d}")
        if after_write is not None:
            after_write(batch_id)

    writer = _each_message(parsed_fields(envelopes, fields), ["parses", *fields], checkpoint, write_batch)
    return start(with_trigger(writer, until_caught_up, every), envelopes.sparkSession, state_partitions)


_STAGES = "received bigint, enriched bigint, failed bigint"


def enrich_stage_counts(envelopes: DataFrame, dim: DataFrame, checkpoint: str, until_caught_up: bool = False,
                        every: str = "10 seconds", state_partitions: int | None = None,
                        after_write: Callable[[int], None] | None = None):
    """Enrichment without a sink, which reports how many messages were received, enriched and failed.

    The running totals are logged with each batch and stored with it (:func:`stage_totals`), so a restarted job
    goes on from them, and a batch that is tried again counts once. ``after_write`` is as in :func:`enrich_to_table`.
    """
    totals = BatchState(f"{checkpoint}/totals", _STAGES)
    fields = ["txn_id", "country", "amount"]

    def count(messages: DataFrame, batch_id: int) -> None:
        enriched = lookup_enrich(messages.where("parses").select("message_id", *fields), dim)
        enriched.write.format("noop").mode("overwrite").save()
        own = messages.agg(F.count("*").alias("received"), F.count_if("parses").alias("enriched"), F.count_if(~F.col("parses")).alias("failed"))
        both = totals.before(own.sparkSession, batch_id).unionByName(own)
        totals.leave(both.agg(*[F.sum(c).alias(c) for c in own.columns]), batch_id)
        if after_write is not None:
            after_write(batch_id)
        _log.info("after batch %d: %s", batch_id, stage_totals(own.sparkSession, checkpoint).first())

    writer = _each_message(parsed_fields(envelopes, fields), ["parses", *fields], checkpoint, count)
    return start(with_trigger(writer, until_caught_up, every), envelopes.sparkSession, state_partitions)


def stage_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The totals of :func:`enrich_stage_counts` over all its runs."""
    return BatchState(f"{checkpoint}/totals", _STAGES).latest(spark)


def ingest_typed(envelopes: DataFrame, out: Outputs, until_caught_up: bool = False, every: str = "10 seconds",
                 state_partitions: int | None = None):
    """Land parsed messages as a typed table of the declared fields plus the raw body text, stored by UTC day.

    Each message is landed once, with the earliest ``received_at`` of the batch that brought it.
    """
    fields = ["txn_id", "country", "status", "currency", "account_id", "amount", "payload_time"]
    rows = with_fields(
        with_payload(envelopes).withColumn("parses", F.col("payload").isNotNull()).withColumn("raw", F.col("body")),
        fields, ["message_id", "event_time", "received_at", "delivery_attempt", "parses", "raw"],
    )

    def land(messages: DataFrame, batch_id: int) -> None:
        typed = messages.where("parses").drop("parses").withColumn("event_date", utc_date(F.col("event_time")))
        _append_batch(typed, out.sink, batch_id, partition_by=("event_date",))

    writer = _each_message(rows, ["parses", *fields, "raw"], out.checkpoint, land)
    return start(with_trigger(writer, until_caught_up, every), envelopes.sparkSession, state_partitions)


__all__ = [
    "Outputs", "dead_letter_alerts", "dead_letter_files", "drop_redeliveries", "enrich_stage_counts",
    "enrich_to_table", "finish", "ingest_typed", "late_count_job", "session_job", "session_result",
    "stage_totals", "stream_rows", "strict_decode", "window_job", "window_result", "console_window_counts",
]
