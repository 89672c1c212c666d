"""Stream jobs run as bounded replays of the stored message stream.

Each job reads ``txn_messages`` through the streaming file source, runs the streaming plan until
the stored data is consumed (``availableNow``), and returns what its sink holds. Checkpoints and
sinks go below the cluster's shared checkpoint folder. Windowed jobs append each window once it is
complete; at the end of the replay the windows still open are flushed from the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.text import strip_space
from paystream.operators import enrich, routing, sessions
from paystream.operators.messages import parsed_messages
from paystream.session import job_dir
from paystream.sinks.files import read_json_lines
from paystream.sources import read_messages, read_table
from paystream.sources.messages import stored_message_stream, stored_stream
from paystream.streaming import jobs, late_counts
from paystream.streaming.control import finish

DEAD_LETTER_SCHEMA = "raw_payload string, error_reason string, window_start timestamp, event_date date"


def _outputs(spark: SparkSession, name: str) -> jobs.Outputs:
    base = job_dir(spark, name)
    return jobs.Outputs(sink=f"{base}/sink", checkpoint=f"{base}/checkpoint")


def _state_partitions(spark: SparkSession) -> int:
    """Shuffle and state partitions for a replay: what the session sets, else one per core.

    Each stateful partition opens its own state store in every micro-batch, so a replay does not
    take Spark's built-in number for batch shuffles.
    """
    chosen = spark.conf.getAll.get("spark.sql.shuffle.partitions")
    return int(chosen or spark.sparkContext.defaultParallelism)


def _bounded(spark: SparkSession) -> dict:
    """Options that run a stream job as a bounded replay: all stored data now, then stop."""
    return {"until_caught_up": True, "state_partitions": _state_partitions(spark)}


def _replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_message_stream(spark, data_dir)


# ---------------------------------------------------------------- stateless streams


def stream_filter_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose status is exactly SUCCESS."""
    out = _outputs(spark, "stream_filter_success")
    def build(rows: DataFrame) -> DataFrame:
        return routing.filter_status(rows).select("message_id", "txn_id", "country", "amount", "status")

    finish(jobs.stream_rows(_replay(spark, data_dir), out, build, ["txn_id", "country", "amount", "status"],
                            **_bounded(spark)))
    return out.read(spark)


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful transactions above 50000, flagged as they arrive."""
    out = _outputs(spark, "stream_high_value_alerts")

    def build(rows: DataFrame) -> DataFrame:
        ok = strip_space(F.col("status")) == F.lit("SUCCESS")
        return rows.where(ok & routing.above(F.col("amount"), routing.HIGH_VALUE_LIMIT)).select(
            "message_id", "txn_id", "country", "amount", "event_time")

    finish(jobs.stream_rows(_replay(spark, data_dir), out, build, ["txn_id", "country", "amount", "status"],
                            **_bounded(spark)))
    return out.read(spark)


def lookup_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed messages with country full name and currency from the lookup."""
    out = _outputs(spark, "lookup_enrich_stream")
    dim = read_table(spark, data_dir, "country_dim")
    def build(rows: DataFrame) -> DataFrame:
        return enrich.lookup_enrich(rows, dim).select(
            "message_id", "txn_id", "country", "amount", "country_full_name", "currency")

    finish(jobs.stream_rows(_replay(spark, data_dir), out, build, ["txn_id", "country", "amount"],
                            **_bounded(spark)))
    return out.read(spark)


def message_ingest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream landed as a typed table of the declared fields plus the raw body."""
    out = _outputs(spark, "message_ingest_typed")
    finish(jobs.ingest_typed(_replay(spark, data_dir), out, **_bounded(spark)))
    return out.read(spark).select(
        "message_id", "event_time", "received_at", "txn_id", "country", "status", "currency",
        "account_id", "amount", "payload_time", "raw")


def message_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery decoded as UTF-8 JSON; a bad message stops the job with an error."""
    out = _outputs(spark, "message_decode_strict")
    finish(jobs.strict_decode(_replay(spark, data_dir), out, **_bounded(spark)))
    return out.read(spark)


def enrich_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received, enriched and failed by the sinkless enrichment stream."""
    ck = job_dir(spark, "enrich_stage_counts")
    finish(jobs.enrich_stage_counts(_replay(spark, data_dir), read_table(spark, data_dir, "country_dim"), ck, **_bounded(spark)))
    return jobs.stage_totals(spark, ck)


# ---------------------------------------------------------------- dead letters


def dead_letter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages written as day-grouped JSON-line files, read back."""
    out = _outputs(spark, "dead_letter_files")
    finish(jobs.dead_letter_files(_replay(spark, data_dir), out, **_bounded(spark)))
    return read_json_lines(spark, out.sink, DEAD_LETTER_SCHEMA).select("raw_payload", "error_reason", "window_start")


def dead_letter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per rejected message (printed), with clean counts per window on the console."""
    out = _outputs(spark, "dead_letter_alerts")
    counts_ck = job_dir(spark, "dead_letter_alert_counts")
    alerts = jobs.dead_letter_alerts(_replay(spark, data_dir), out, **_bounded(spark))
    counts = jobs.console_window_counts(_replay(spark, data_dir), counts_ck, **_bounded(spark))
    finish(alerts)
    finish(counts)
    jobs.print_open_counts(spark, counts_ck)
    return out.read(spark).select("message_id", "error_reason", "raw_payload")


# ---------------------------------------------------------------- windows


def _window_query(spark: SparkSession, data_dir: str, name: str, fields: list[str], keys: list[str],
                  aggs: dict, size_s: int = 10, slide_s: int | None = None, prepare=None,
                  envelopes: DataFrame | None = None) -> DataFrame:
    out = _outputs(spark, name)
    source = envelopes if envelopes is not None else _replay(spark, data_dir)
    finish(jobs.window_job(source, out, fields, keys, aggs, size_s, slide_s,
                           prepare=prepare, **_bounded(spark)))
    return jobs.window_result(spark, out, keys, list(aggs))


def stream_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per country in 10-second tumbling windows."""
    return _window_query(spark, data_dir, "stream_tumbling_count", ["country"], ["country"],
                         {"count": F.count(F.lit(1))})


def stream_late_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per country in 10-second windows that accept late ones for 10 seconds more."""
    out = _outputs(spark, "stream_late_count")
    finish(late_counts.count_with_lateness(_replay(spark, data_dir), out, 10, 10, until_caught_up=True))
    return jobs.latest_totals(spark, out, ["country"]).select("window_start", "window_end", "country", "count")


def stream_sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per country in 30-second windows starting every 5 seconds."""
    return _window_query(spark, data_dir, "stream_sliding_count", ["country"], ["country"],
                         {"count": F.count(F.lit(1))}, 30, 5)


def account_velocity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per account in 10-second tumbling windows."""
    return _window_query(spark, data_dir, "account_velocity_count", ["account_id"], ["account_id"],
                         {"count": F.count(F.lit(1))})


def stream_enriched_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and amount per country name in 10-second windows, after the lookup."""
    dim = read_table(spark, data_dir, "country_dim")

    def prepare(rows: DataFrame) -> DataFrame:
        return enrich.lookup_enrich(rows, dim)

    return _window_query(spark, data_dir, "stream_enriched_window_sum", ["country", "amount_or_zero"],
                         ["country_full_name"],
                         {"messages": F.count(F.lit(1)), "amount_sum": F.sum("amount_or_zero")}, prepare=prepare)


def validated_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages per country in 10-second windows; rejects go to dead-letter files."""
    dead_out = _outputs(spark, "validated_dead_letters")
    dead = jobs.dead_letter_files(_replay(spark, data_dir), dead_out, **_bounded(spark))
    out = _outputs(spark, "validated_window_counts")
    finish(jobs.clean_window_counts(_replay(spark, data_dir), out, **_bounded(spark)))
    finish(dead)
    return jobs.window_result(spark, out, ["country"], ["count"])


def dead_letter_reason_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per reason in 10-second windows."""
    out = _outputs(spark, "dead_letter_reason_per_window")
    finish(jobs.reject_window_counts(_replay(spark, data_dir), out, **_bounded(spark)))
    return jobs.window_result(spark, out, ["error_reason"], ["count"])


def stream_country_hourly_totals(spark: SparkSession, data_dir: str, wait: str = "36500 days") -> DataFrame:
    """Rows and amount per hour and country name of the enriched table.

    Its files are in no order of time, so the replay keeps every hour open to its end; a live
    stream takes a ``wait`` of hours.
    """
    out = _outputs(spark, "stream_country_hourly_totals")
    finish(jobs.hourly_totals(stored_stream(spark, data_dir, "enriched_txn"), out, wait, **_bounded(spark)))
    totals = jobs.window_result(spark, out, ["country_full_name"], ["txn_count", "amount_sum"])
    return totals.withColumnRenamed("window_start", "hour_start").drop("window_end")


# ---------------------------------------------------------------- sessions


def _session_query(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    out = _outputs(spark, name)
    finish(jobs.session_job(_replay(spark, data_dir), out, key, **_bounded(spark)))
    return jobs.session_result(spark, out, key)


def stream_session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount per country session ending after 15 seconds without a message."""
    return _session_query(spark, data_dir, "stream_session_sum", "country").drop("messages")


def account_session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and amount per account session ending after 15 idle seconds."""
    return _session_query(spark, data_dir, "account_session_sum", "account_id")


def stored_sessions(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """The same sessions in batch, for backfills: a key that holds most messages is split over tasks."""
    msgs = parsed_messages(read_messages(spark, data_dir), [key, "amount_or_zero"])
    return sessions.sessions(msgs, [key], 15, "amount_or_zero")
