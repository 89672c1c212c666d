"""Batch reports that bring the CSV landing files, the messages and the account master together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.text import numeric_value
from paystream.functions.timefmt import utc_date
from paystream.operators.activity import with_trailing_activity
from paystream.operators.enrich import UNKNOWN_COUNTRY, convert_currency, lookup_enrich
from paystream.operators.messages import parsed_messages, with_fields, with_payload
from paystream.operators.routing import filter_status
from paystream.plans.landing import routed_transactions
from paystream.session import materialize
from paystream.sources import read_messages, read_table, transactions
from paystream.sources.messages import first_received


def _sent(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """The parsed messages with ``message_id``, ``event_time`` and ``fields``, each as it was first received."""
    messages = with_payload(first_received(read_messages(spark, data_dir))).where(F.col("payload").isNotNull())
    return with_fields(messages, fields, ["message_id", "event_time"])


def csv_message_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that only the landing files or only the messages hold, with their number of records.

    Both sides are counted per id in one shuffle. Of deliveries received at the same moment, the one
    with the smallest event time and body is the message.
    """
    lines = transactions(read_table(spark, data_dir, "message_files"), keep=()).select("transaction_id", F.lit("csv").alias("found_in"))
    sent = _sent(spark, data_dir, "txn_id").where(F.col("txn_id").isNotNull())
    records = lines.unionByName(sent.select(F.col("txn_id").alias("transaction_id"), F.lit("stream").alias("found_in")))
    sides = records.groupBy("transaction_id").agg(
        F.min("found_in").alias("found_in"), F.max("found_in").alias("other"), F.count(F.lit(1)).alias("records"))
    return sides.where(F.col("found_in") == F.col("other")).drop("other")


def account_kyc_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful CSV and message payments per KYC status of the paying account, and currency.

    An account listed with differing statuses counts as ``conflicting``, one not listed as
    ``unlisted``. Payments are summed per account before the join, so a busy account is one row there.
    """
    none = F.lit(None).cast("double")
    csv = routed_transactions(spark, data_dir).where(F.col("route").isin("normal", "high_value"))
    csv = csv.select("account_id", "currency", numeric_value(F.col("amount")).alias("csv"), none.alias("message"))
    sent = parsed_messages(read_messages(spark, data_dir), ["account_id", "currency", "status", "amount"])
    sent = filter_status(sent).where(F.col("amount").isNotNull()).select("account_id", "currency", none.alias("csv"), F.col("amount").alias("message"))
    payments = csv.unionByName(sent).groupBy("account_id", "currency").agg(
        *[f(c).alias(f"{c}_{n}") for c in ("csv", "message") for f, n in ((F.count, "count"), (F.sum, "amount"))])

    status = F.col("kyc_status")
    listed = read_table(spark, data_dir, "accounts").groupBy("account_id").agg(
        F.min(status).alias("kyc_status"),
        (F.min(status).eqNullSafe(F.max(status)) & F.count(status).isin(F.lit(0), F.count(F.lit(1)))).alias("agree"))
    listing = F.when(F.col("agree"), "single").when(~F.col("agree"), "conflicting").otherwise("unlisted")
    found = payments.join(listed, "account_id", "left").withColumn("listing", listing)
    return found.groupBy("listing", F.when(F.col("agree"), status).alias("kyc_status"), "currency").agg(
        *[F.sum(c).alias(c) for c in ("csv_count", "csv_amount", "message_count", "message_amount")])


def csv_message_value_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that the landing files and the messages both hold, but not with the same values.

    Each side has its set of distinct accounts, amounts, currencies and statuses, so repeated lines and retries make no
    difference. Both sides are collected per id in one shuffle.
    """
    csv = transactions(read_table(spark, data_dir, "message_files"), keep=()).select(
        F.col("transaction_id"), F.lit("csv").alias("side"), "account_id", numeric_value(F.col("amount")).alias("amount"), "currency", "status")
    sent = _sent(spark, data_dir, "txn_id", "account_id", "amount", "currency", "status").where(F.col("txn_id").isNotNull())
    empty = F.lit("")
    sent = sent.select(
        F.col("txn_id").alias("transaction_id"), F.lit("stream").alias("side"), F.coalesce("account_id", empty).alias("account_id"), "amount",
        F.coalesce("currency", empty).alias("currency"), F.coalesce("status", empty).alias("status"))
    sides = {"csv": F.col("side") == "csv", "stream": F.col("side") == "stream"}
    fields = {"accounts": "account_id", "amounts": "amount", "currencies": "currency", "statuses": "status"}

    sets, missing = [], []
    for side, here in sides.items():
        for name, field in fields.items():
            value = F.col(field) + 0.0 if name == "amounts" else F.col(field)  # -0.0 becomes 0.0
            sets.append(F.collect_set(F.when(here, value)).alias(f"{side}_{name}"))
        missing.append(F.coalesce(F.max(here & F.col("amount").isNull()), F.lit(False)).alias(f"{side}_null"))
    found = csv.unionByName(sent).groupBy("transaction_id").agg(*sets, *missing)
    found = found.where((F.size("csv_accounts") > 0) & (F.size("stream_accounts") > 0))

    null = F.array(F.lit(None).cast("double"))
    for side in sides:
        amounts = F.array_distinct(f"{side}_amounts")  # a set holds each NaN by itself
        found = found.withColumn(f"{side}_amounts", F.when(F.col(f"{side}_null"), F.concat(null, amounts)).otherwise(amounts))
    columns = [f"{side}_{name}" for name in fields for side in sides]
    found = found.select("transaction_id", *[F.sort_array(c).alias(c) for c in columns])
    same = [F.col(f"csv_{name}").eqNullSafe(F.col(f"stream_{name}")) for name in fields]
    return found.where(~(same[0] & same[1] & same[2] & same[3]))


def payment_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, active accounts and US-dollar value per day, country and status, with subtotals and a grand total.

    ``level`` tells how many of the three a row is for. An account counts once on each row, however many groups below
    it is active in: messages are first summed per account and row, so distinct accounts are then only counted.
    """
    sent = convert_currency(_sent(spark, data_dir, "country", "status", "account_id", "amount", "currency"), read_table(spark, data_dir, "fx_rates"))
    named = lookup_enrich(sent, read_table(spark, data_dir, "country_dim"), attributes={"full_name": ("country_full_name", UNKNOWN_COUNTRY)})
    groups = ["event_date", "country_full_name", "status"]
    per_status = named.groupBy(utc_date(F.col("event_time")).alias("event_date"), *groups[1:], "account_id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("amount_usd").alias("usd_sum"))
    level = (3 - sum((F.grouping(g) for g in groups), F.lit(0))).cast("int").alias("level")
    totals = [F.sum("messages").alias("messages"), F.sum("usd_sum").alias("usd_sum")]
    per_account = per_status.groupingSets([["account_id", *groups[:n]] for n in range(4)], "account_id", *groups).agg(level, *totals)
    report = per_account.groupBy("level", *groups).agg(F.count("account_id").alias("active_accounts"), *totals)
    return report.select("level", *groups, "messages", "active_accounts", "usd_sum")


def account_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment message: how often and how much its account paid in the hour before, and how long ago it last paid."""
    sent = _sent(spark, data_dir, "account_id", "amount", "currency").where(F.col("account_id").isNotNull())
    paid = convert_currency(sent, read_table(spark, data_dir, "fx_rates")).select("message_id", "account_id", "event_time", "amount_usd")
    paid = materialize(paid, "account-payments")  # it is read three times, and parsed only once
    found = with_trailing_activity(paid, "account_id", "event_time", "amount_usd")
    return found.drop("amount_usd").withColumnsRenamed({"prior_count": "prior_messages", "prior_sum": "prior_usd"})
