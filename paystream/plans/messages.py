"""Batch jobs over the stored message stream (``txn_messages``).

Unless a job says otherwise, all deliveries of one ``message_id`` count as one message, and only
messages whose body is UTF-8 holding one strict JSON object are used.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.functions.timefmt import utc_clock, utc_hour
from paystream.operators import aggregates, enrich, lateness, routing, udfs, validation, windows, words
from paystream.operators.messages import parsed_messages
from paystream.sources import read_messages, read_table


def _parsed(spark: SparkSession, data_dir: str, *fields: str, arrival: bool = False) -> DataFrame:
    return parsed_messages(read_messages(spark, data_dir), fields, arrival=arrival)


# ---------------------------------------------------------------- validation and envelopes


def message_validation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message labelled clean (null) or with its reject reason."""
    return validation.message_labels(read_messages(spark, data_dir))


def message_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broker message with its delivery history (the body is not parsed)."""
    return read_messages(spark, data_dir).groupBy("message_id").agg(
        F.min_by("event_time", F.struct("received_at", "delivery_attempt")).alias("event_time"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("delivery_attempt").alias("max_attempt"),
    )


def redelivery_latency_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of event time: messages, redelivered ones, and how long their last delivery took.

    Percentiles are delays that occur. They come from the number of messages per distinct delay, so
    only those counts are sorted within an hour.
    """
    per_message = read_messages(spark, data_dir).groupBy("message_id").agg(
        F.min(F.struct("received_at", "event_time")).alias("first"), F.max("received_at").alias("last"))
    delay = F.unix_micros("last") - F.unix_micros("first.received_at")
    counts = per_message.groupBy(utc_hour(F.col("first.event_time")).alias("hour_start"), delay.alias("delay")).agg(
        F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("hour_start")
    late = F.when(F.col("delay") > 0, F.col("n")).otherwise(0)
    ranked = counts.withColumn("upto", F.sum(late).over(hour.orderBy("delay"))).withColumn("late", F.sum(late).over(hour))

    def percentile(p: int) -> Column:
        reached = (F.col("delay") > 0) & (F.col("upto") * 100 >= F.col("late") * p)
        return (F.min(F.when(reached, F.col("delay"))) / 1e6).alias(f"p{p}_seconds")

    return ranked.groupBy("hour_start").agg(
        F.sum("n").alias("messages"), F.max("late").alias("redelivered"), percentile(50), percentile(90), percentile(99),
        (F.max(F.when(F.col("delay") > 0, F.col("delay"))) / 1e6).alias("max_seconds"))


def ingest_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery unchanged, stamped with the processing time as ``ingest_time``."""
    return read_messages(spark, data_dir).withColumn("ingest_time", F.current_timestamp())


def event_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's event time as UTC ``HH:MM:SS.mmm`` (milliseconds truncated)."""
    msgs = read_messages(spark, data_dir)
    return msgs.select("message_id", utc_clock(F.col("event_time"), millis=True).alias("time_of_day"))


def event_time_from_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload epoch-seconds timestamp as a timestamp, and its skew from the publish time."""
    msgs = _parsed(spark, data_dir, "payload_time")
    skew = (F.unix_micros("event_time") - F.unix_micros("payload_time")) / F.lit(1_000_000.0)
    return msgs.select("message_id", "event_time", "payload_time", skew.alias("skew_seconds"))


# ---------------------------------------------------------------- windows


def window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery with the bounds of its 10-second window."""
    rows = read_messages(spark, data_dir).select("message_id", "event_time")
    return windows.assign_window(rows, 10)


def batch_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per raw status value and 10-second window."""
    return windows.window_counts(_parsed(spark, data_dir, "status"), ["status"], 10)


def window_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each per-window status count rendered with the window bounds as UTC clock times."""
    counts = batch_window_count(spark, data_dir)
    line = F.format_string(
        "Time Window [%s to %s] ──> Result: %s happened %d times",
        utc_clock(F.col("window_start")), utc_clock(F.col("window_end")),
        F.coalesce(F.col("status"), F.lit("None")), F.col("count"),
    )
    return counts.select(line.alias("line"))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that a 10-second window count with 10 seconds of allowed lateness drops."""
    msgs = lateness.with_watermark_at_arrival(_parsed(spark, data_dir, arrival=True), 10, 10)
    return msgs.where("too_late").select("message_id", "event_time", "arrived_at", "watermark", "window_end")


# ---------------------------------------------------------------- projections and filters


def country_amount_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message as a ``(country, amount)`` pair; a missing amount is 0, a null country kept."""
    return _parsed(spark, data_dir, "country", "amount_or_zero").select(
        "message_id", "country", F.col("amount_or_zero").alias("amount")
    )


def branch_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages fanned out to the SUCCESS, FAILED and PENDING branches, as one labelled frame."""
    msgs = _parsed(spark, data_dir, "txn_id", "status")
    return routing.label_branches(msgs, "status", ["SUCCESS", "FAILED", "PENDING"]).select(
        "message_id", "txn_id", "branch"
    )


def status_branches(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The same branches as separate frames, each usable as its own output."""
    msgs = _parsed(spark, data_dir, "txn_id", "status")
    return routing.branch_by_value(msgs, "status", ["SUCCESS", "FAILED", "PENDING"])


def clean_and_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful messages above 100 after defaulting and upper-casing status and amount."""
    msgs = _parsed(spark, data_dir, "txn_id", "status", "amount")
    return routing.clean_and_filter(msgs).select("message_id", F.col("txn_id").alias("id"), "amount", "status")


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's amount in US dollars by its payload currency."""
    msgs = _parsed(spark, data_dir, "amount", "currency")
    rates = read_table(spark, data_dir, "fx_rates")
    return enrich.convert_currency(msgs, rates).select("message_id", "amount", "currency", "amount_usd")


def enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed message with its country's full name and currency from the lookup."""
    msgs = _parsed(spark, data_dir, "txn_id", "country", "amount")
    dim = read_table(spark, data_dir, "country_dim")
    return enrich.lookup_enrich(msgs, dim).select(
        "message_id", "txn_id", "country", "amount", "country_full_name", "currency"
    )


# ---------------------------------------------------------------- aggregates


def account_amount_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per account (missing or non-numeric amounts count as 0)."""
    msgs = _parsed(spark, data_dir, "account_id", "amount_or_zero")
    return aggregates.sum_per_key(msgs, ["account_id"], "amount_or_zero", "amount_sum")


def usd_amount_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and total US-dollar value per country."""
    msgs = enrich.convert_currency(_parsed(spark, data_dir, "country", "amount", "currency"),
                                   read_table(spark, data_dir, "fx_rates"))
    return msgs.groupBy("country").agg(F.count(F.lit(1)).alias("messages"), F.sum("amount_usd").alias("usd_sum"))


def lookup_miss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per raw country value, and whether the lookup has that exact key."""
    counts = aggregates.count_per_element(_parsed(spark, data_dir, "country"), "country", out="messages")
    return enrich.lookup_match(counts, read_table(spark, data_dir, "country_dim"))


def payload_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages carrying each top-level payload key (a repeated key counts once)."""
    keys = _parsed(spark, data_dir, "key_names").select(F.explode("key_names").alias("key_name"))
    return aggregates.count_per_element(keys, "key_name", out="messages")


def duplicate_txn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids sent in several messages, or already present in the enriched table."""
    sent = _parsed(spark, data_dir, "txn_id").where(F.col("txn_id").isNotNull()).select(
        "txn_id", F.lit(1).alias("_m"), F.lit(False).alias("_s"))
    stored = read_table(spark, data_dir, "enriched_txn").select("txn_id", F.lit(0).alias("_m"), F.lit(True).alias("_s"))
    # one shuffle for both sources: stack them and group once on the id
    per_id = sent.unionByName(stored).groupBy("txn_id").agg(
        F.sum("_m").cast("long").alias("messages"), F.max("_s").alias("in_table"))
    return per_id.where((F.col("messages") >= 2) | ((F.col("messages") >= 1) & F.col("in_table")))


def approx_distinct_accounts_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per country (HyperLogLog++, about 1% standard error)."""
    msgs = _parsed(spark, data_dir, "country", "account_id")
    return aggregates.approx_distinct(msgs, ["country"], "account_id", "distinct_accounts", rsd=0.01)


def approx_amount_quantiles_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amounts per country."""
    msgs = _parsed(spark, data_dir, "country", "amount")
    return aggregates.approx_quantiles(msgs, ["country"], "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


# ---------------------------------------------------------------- memo tokens


def memo_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated memo token."""
    return words.explode_words(_parsed(spark, data_dir, "memo")).select("message_id", "word")


def memo_long_words_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memo tokens longer than three characters, upper-cased."""
    return words.long_words_upper(memo_words(spark, data_dir))


def memo_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct memo token."""
    return aggregates.count_per_element(memo_words(spark, data_dir).select("word"), "word")


# ---------------------------------------------------------------- user hooks


def multiply(x, factor):
    """Example row function: ``x * factor``."""
    return x * factor


def clean_and_filter_processor(element: dict) -> Iterator[dict]:
    """Example generator: default and upper-case status, default amount to 0, and yield
    ``(id, amount, status)`` for successful transactions above 100."""
    status = element.get("status")
    status = ("UNKNOWN" if status is None else status).upper()
    amount = element.get("amount")
    amount = 0.0 if amount is None else amount
    if status == "SUCCESS" and amount > 100:
        yield {"message_id": element["message_id"], "id": element.get("txn_id"), "amount": amount, "status": status}


def user_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's row function applied to the stored amounts (``multiply`` with factor 2)."""
    stored = read_table(spark, data_dir, "enriched_txn")
    return udfs.map_rows(stored, multiply, "amount", "result", keep=["txn_id"], factor=2)


def user_process_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's generator applied to every parsed message (``clean_and_filter_processor``)."""
    msgs = _parsed(spark, data_dir, "txn_id", "status", "amount")
    return udfs.process_rows(msgs, clean_and_filter_processor,
                             "message_id string, id string, amount double, status string")


def user_combine_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's combining function (``sum``) reducing each country's amounts."""
    pairs = country_amount_pairs(spark, data_dir)
    return udfs.combine_per_key(pairs, "country", "amount", sum, out="total")


class MeanAndLargest:
    """An accumulator of the mean and the three largest values: ``(count, sum, largest)``; NaN is above every number."""

    @staticmethod
    def create() -> tuple:
        return 0, 0.0, ()

    @staticmethod
    def add(total: tuple, value: float) -> tuple:
        return MeanAndLargest.merge(total, (1, value, (value,)))

    @staticmethod
    def merge(a: tuple, b: tuple) -> tuple:
        largest = sorted(a[2] + b[2], key=lambda x: (x != x, x), reverse=True)
        return a[0] + b[0], a[1] + b[1], tuple(largest[:3])

    @staticmethod
    def finish(total: tuple) -> dict:
        return {"mean": total[1] / total[0], "largest": list(total[2])}


def user_accumulate_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's accumulator (:class:`MeanAndLargest`) over each country's amounts."""
    own = MeanAndLargest
    return udfs.accumulate_per_key(country_amount_pairs(spark, data_dir), "country", "amount", own.create, own.add, own.merge, own.finish,
                                   "mean double, largest array<double>")


def country_changes(messages: Iterator[dict]) -> Iterator[dict]:
    """Tag each message of one account by how its country compares with the one before."""
    previous = None
    for m in messages:
        country = m["country"]
        tag = "unknown" if country is None else "first" if previous is None else "same" if country == previous else "moved"
        yield {**m, "previous_country": previous, "tag": tag}
        previous = previous if country is None else country


def user_process_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's generator (:func:`country_changes`) over all messages of each account, in order of time."""
    sent = _parsed(spark, data_dir, "account_id", "country").where(F.col("account_id").isNotNull())
    return udfs.process_groups(sent, "account_id", ["event_time", "message_id"], country_changes,
                               "message_id string, account_id string, country string, previous_country string, tag string")


DECLARED_KEYS = ("txn_id", "country", "amount", "timestamp", "status", "currency", "account_id")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload key with each JSON type it occurs with: in how many messages, since when and until when.

    ``declared`` tells the keys that jobs read from those that senders have added.
    """
    found = _parsed(spark, data_dir, "key_types").select("event_time", F.explode("key_types").alias("k"))
    return found.groupBy("k.key_name", "k.json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
    ).select("key_name", "json_type", F.col("key_name").isin(*DECLARED_KEYS).alias("declared"), "messages", "first_seen", "last_seen")


# DuckDB statements of what the envelope-only jobs return (bodies are not parsed).
MESSAGE_REDELIVERIES_SQL = """
SELECT message_id, arg_min(event_time, received_at) AS event_time,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS deliveries, max(delivery_attempt) AS max_attempt
FROM txn_messages GROUP BY message_id
"""

EVENT_TIME_OF_DAY_SQL = """
SELECT message_id, printf('%02d:%02d:%02d.%03d',
    (epoch_us(event_time) % 86400000000) // 3600000000,
    (epoch_us(event_time) % 3600000000) // 60000000,
    (epoch_us(event_time) % 60000000) // 1000000,
    (epoch_us(event_time) % 1000000) // 1000) AS time_of_day
FROM txn_messages
"""

WINDOW_ASSIGN_SQL = """
SELECT message_id, event_time,
       to_timestamp((epoch_us(event_time) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(event_time) // 10000000) * 10 + 10) AS window_end
FROM txn_messages
"""

REDELIVERY_LATENCY_SQL = """
WITH m AS (
    SELECT min({'r': received_at, 'e': event_time}).e AS event_time,
           epoch_us(max(received_at)) - epoch_us(min(received_at)) AS delay
    FROM txn_messages GROUP BY message_id
)
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS messages, count(*) FILTER (delay > 0) AS redelivered,
       quantile_disc(delay, 0.5) FILTER (delay > 0) / 1e6 AS p50_seconds,
       quantile_disc(delay, 0.9) FILTER (delay > 0) / 1e6 AS p90_seconds,
       quantile_disc(delay, 0.99) FILTER (delay > 0) / 1e6 AS p99_seconds,
       max(delay) FILTER (delay > 0) / 1e6 AS max_seconds
FROM m GROUP BY ALL
"""
