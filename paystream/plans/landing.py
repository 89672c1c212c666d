"""Batch jobs over the CSV landing files (stored as raw lines in ``txn_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.text import numeric_value, strip_space
from paystream.functions.timefmt import landing_time, utc_date
from paystream.operators import routing
from paystream.operators.cogroup import cogroup
from paystream.session import job_dir
from paystream.sinks.files import read_json_lines, write_json_lines, write_routes
from paystream.sources import CSV_COLUMNS, bad_lines, csv_lines, read_table, split_lines, transactions

_CSV_SCHEMA = ", ".join(f"{c} string" for c in CSV_COLUMNS)


def csv_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction lines as ten named raw string fields, with file and line of origin."""
    return transactions(csv_lines(spark, data_dir))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines that split into fewer than ten fields."""
    return bad_lines(csv_lines(spark, data_dir))


def routed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a numeric amount, status stripped, and their route."""
    return routing.route_transactions(transactions(csv_lines(spark, data_dir), keep=()))


def csv_success_to_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write transactions whose raw status is exactly SUCCESS as JSON lines; return them read back."""
    out = out or job_dir(spark, "csv_success_text")
    kept = routing.filter_status(transactions(csv_lines(spark, data_dir), keep=()))
    write_json_lines(kept, out)
    return read_json_lines(spark, out, _CSV_SCHEMA)


def csv_route_to_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write normal, high_value and failed transactions to three file sets in one pass; return
    them read back with their route."""
    out = out or job_dir(spark, "csv_routes")
    write_routes(routed_transactions(spark, data_dir), out)
    return read_json_lines(spark, out, f"{_CSV_SCHEMA}, route string").select(*CSV_COLUMNS, "route")


def csv_ingest_typed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every transaction line as a typed row of a table stored by UTC day; return the table.

    Text fields stay as they are except for the stripped status. An amount that is no number and a
    time in none of the known forms are null; neither drops the row.
    """
    out = out or job_dir(spark, "csv_typed")
    lines = transactions(csv_lines(spark, data_dir))
    typed = lines.select(
        "file_name", "line_no", "transaction_id", "account_id", "customer_id", "transaction_type",
        numeric_value(F.col("amount")).alias("amount"), "currency",
        landing_time(F.col("transaction_timestamp")).alias("transaction_time"),
        "merchant_name", "branch_code", strip_space(F.col("status")).alias("status"),
    ).withColumn("event_date", utc_date(F.col("transaction_time")))
    typed.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(out)
    return spark.read.schema(typed.schema).parquet(out)


def csv_status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction lines per raw status value (exact text)."""
    txns = transactions(csv_lines(spark, data_dir), keep=())
    return txns.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def csv_branch_success_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, count and total of successful transactions with a numeric amount."""
    ok = routed_transactions(spark, data_dir).where(F.col("route").isin("normal", "high_value"))
    return ok.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(numeric_value(F.col("amount"))).alias("amount_sum")
    )


def csv_high_value_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, count and total of high-value transactions."""
    high = routed_transactions(spark, data_dir).where(F.col("route") == "high_value")
    return high.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("high_value_count"), F.sum(numeric_value(F.col("amount"))).alias("amount_sum")
    )


def route_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file, lines per outcome: quarantined, dropped, normal, high_value, failed."""
    lines = split_lines(csv_lines(spark, data_dir))
    ok = F.col("field_count") >= len(CSV_COLUMNS)
    outcome = routing.line_outcome(ok, F.get(F.col("fields"), 4), F.get(F.col("fields"), 9))
    return lines.groupBy("file_name", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))


def customer_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, all account-master names and all CSV transaction ids."""
    accounts = read_table(spark, data_dir, "accounts")
    txns = transactions(csv_lines(spark, data_dir), keep=())
    return cogroup("customer_id", {
        "names": (accounts, "customer_id", "customer_name"),
        "transaction_ids": (txns, "customer_id", "transaction_id"),
    })


# DuckDB statements of what the landing jobs return, over views named after the stored tables.
_SQL_LINES = r"""
WITH body AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS f
    FROM txn_files WHERE line_no <> 1 AND length(line) > 0
), txn AS (
    SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS account_id, f[3] AS customer_id,
           f[4] AS transaction_type, f[5] AS amount, f[6] AS currency, f[7] AS transaction_timestamp,
           f[8] AS merchant_name, f[9] AS branch_code, f[10] AS status
    FROM body WHERE len(f) >= 10
), stripped AS (
    SELECT *,
        regexp_replace(status, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS status_s,
        regexp_replace(amount, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS amount_s
    FROM txn
), valued AS (
    SELECT *,
        regexp_matches(amount_s, '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$') AS numeric,
        CASE WHEN lower(amount_s) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE ELSE TRY_CAST(amount_s AS DOUBLE) END AS amount_v
    FROM stripped
), routed AS (
    SELECT *, CASE WHEN status_s <> 'SUCCESS' THEN 'failed'
                   WHEN amount_v > 50000 AND NOT isnan(amount_v) THEN 'high_value'
                   ELSE 'normal' END AS route
    FROM valued WHERE numeric
)
"""

CSV_PARSE_LINES_SQL = _SQL_LINES + "SELECT * EXCLUDE (status_s, amount_s) FROM stripped"

CSV_BAD_LINES_SQL = _SQL_LINES + (
    "SELECT file_name, line_no, line, CAST(len(f) AS INTEGER) AS field_count FROM body WHERE len(f) < 10"
)

CSV_TYPED_ROWS_SQL = _SQL_LINES + r"""
, timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(transaction_timestamp, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ| \d\d:\d\d:\d\d)')
            THEN epoch_us(try_strptime(replace(rtrim(transaction_timestamp, 'Z'), 'T', ' '), '%Y-%m-%d %H:%M:%S'))
        WHEN regexp_full_match(transaction_timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d')
            THEN epoch_us(try_strptime(transaction_timestamp, '%d/%m/%Y %H:%M'))
        WHEN regexp_full_match(transaction_timestamp, '-?\d+') THEN TRY_CAST(transaction_timestamp AS BIGINT) * 1000000
        END AS micros
    FROM stripped
)
SELECT file_name, line_no, transaction_id, account_id, customer_id, transaction_type,
       CASE WHEN regexp_matches(amount_s, '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$')
            THEN CASE WHEN lower(amount_s) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE ELSE TRY_CAST(amount_s AS DOUBLE) END
            END AS amount,
       currency, make_timestamp(micros) AS transaction_time, merchant_name, branch_code, status_s AS status,
       CAST(make_timestamp(micros) AS DATE) AS event_date
FROM timed
"""

CSV_SUCCESS_ROWS_SQL = _SQL_LINES + (
    "SELECT transaction_id, account_id, customer_id, transaction_type, amount, currency, "
    "transaction_timestamp, merchant_name, branch_code, status FROM txn WHERE status = 'SUCCESS'"
)

CSV_ROUTED_ROWS_SQL = _SQL_LINES + (
    "SELECT transaction_id, account_id, customer_id, transaction_type, amount, currency, "
    "transaction_timestamp, merchant_name, branch_code, status_s AS status, route FROM routed"
)

CSV_STATUS_VALUE_COUNTS_SQL = _SQL_LINES + "SELECT status, count(*) AS lines FROM txn GROUP BY status"

CSV_BRANCH_SUCCESS_TOTALS_SQL = _SQL_LINES + (
    "SELECT branch_code, count(*) AS txn_count, sum(amount_v) AS amount_sum FROM routed "
    "WHERE route IN ('normal', 'high_value') GROUP BY branch_code"
)

CSV_HIGH_VALUE_PER_ACCOUNT_SQL = _SQL_LINES + (
    "SELECT account_id, count(*) AS high_value_count, sum(amount_v) AS amount_sum FROM routed "
    "WHERE route = 'high_value' GROUP BY account_id"
)

ROUTE_COUNTS_PER_FILE_SQL = _SQL_LINES + """
SELECT file_name, outcome, count(*) AS lines FROM (
    SELECT b.file_name,
           CASE WHEN len(b.f) < 10 THEN 'quarantined'
                WHEN NOT v.numeric THEN 'dropped'
                WHEN v.status_s <> 'SUCCESS' THEN 'failed'
                WHEN v.amount_v > 50000 AND NOT isnan(v.amount_v) THEN 'high_value'
                ELSE 'normal' END AS outcome
    FROM body b LEFT JOIN valued v ON b.file_name = v.file_name AND b.line_no = v.line_no
) GROUP BY file_name, outcome
"""

CUSTOMER_COGROUP_SQL = _SQL_LINES + """
, l AS (SELECT customer_id, list_sort(list(customer_name), 'ASC', 'NULLS FIRST') AS names
        FROM accounts GROUP BY customer_id)
, r AS (SELECT customer_id, list_sort(list(transaction_id), 'ASC', 'NULLS FIRST') AS transaction_ids
        FROM txn GROUP BY customer_id)
SELECT coalesce(l.customer_id, r.customer_id) AS customer_id,
       coalesce(l.names, []::VARCHAR[]) AS names,
       coalesce(r.transaction_ids, []::VARCHAR[]) AS transaction_ids
FROM l FULL JOIN r ON l.customer_id = r.customer_id
"""


def csv_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids that land on more than one CSV line, with their first and last place.

    Landing files repeat some transactions on a later line or in a later file; this lists each
    repeated ``transaction_id`` (raw text) with its number of lines and the first and last
    ``(file_name, line_no)`` in file-name then line order. Quarantined lines are not counted.
    """
    txns = transactions(csv_lines(spark, data_dir), keep=("file_name", "line_no"))
    place = F.struct("file_name", "line_no")
    per_id = txns.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min(place).alias("_first"), F.max(place).alias("_last")
    )
    return per_id.where(F.col("lines") > 1).select(
        "transaction_id", "lines",
        F.col("_first.file_name").alias("first_file"), F.col("_first.line_no").alias("first_line"),
        F.col("_last.file_name").alias("last_file"), F.col("_last.line_no").alias("last_line"),
    )


CSV_DUPLICATE_TRANSACTIONS_SQL = _SQL_LINES + """
SELECT transaction_id, count(*) AS lines,
       min({'f': file_name, 'l': line_no}).f AS first_file, min({'f': file_name, 'l': line_no}).l AS first_line,
       max({'f': file_name, 'l': line_no}).f AS last_file, max({'f': file_name, 'l': line_no}).l AS last_line
FROM txn GROUP BY transaction_id HAVING count(*) > 1
"""
