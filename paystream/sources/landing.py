"""CSV landing files, stored as their raw lines (``file_name, line_no, line``).

Each file starts with a header line. Fields are split at every comma with no quoting, fields past
the tenth are ignored, empty fields stay ``''``, and a line with fewer than ten fields cannot be
parsed and goes to quarantine. Blank (empty) lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.sources.tables import read_table

FILES_TABLE = "txn_files"

# The ten positional fields of a transaction line, in file order (the header of every file).
CSV_COLUMNS = [
    "transaction_id",
    "account_id",
    "customer_id",
    "transaction_type",
    "amount",
    "currency",
    "transaction_timestamp",
    "merchant_name",
    "branch_code",
    "status",
]


#: A separator that no line holds, so that the reader leaves lines whole.
_NO_SEPARATOR = "\x01\x02\x01"


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of CSV landing text files as ``file_name, line``, without the first line of each file.

    The header is told by its place, so it may change, and a later line that repeats it stays. Files are split
    into ranges, and large ones are read by many tasks. Empty lines, and lines of white space only, are skipped. Text
    files carry no line numbers; jobs that report them read the stored ``txn_files`` table instead.
    """
    whole = {"header": True, "sep": _NO_SEPARATOR, "quote": "", "escape": "", "maxCharsPerColumn": -1}
    return spark.read.schema("line string").options(**whole).csv(path).select(F.col("_metadata.file_path").alias("file_name"), "line")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw lines of all landing files."""
    return read_table(spark, data_dir, FILES_TABLE)


def split_lines(lines: DataFrame) -> DataFrame:
    """Body lines (not the header, not empty) with their comma-split ``fields`` and ``field_count``.

    With a ``line_no`` column, line 1 of each file is the header; without one (lines read from
    text files) headers were already left out by :func:`read_landing_files`.
    """
    body = lines.where(F.length("line") > 0)
    if "line_no" in lines.columns:
        body = body.where(F.col("line_no") != 1)
    fields = F.split(F.col("line"), ",", -1)
    return body.withColumn("fields", fields).withColumn("field_count", F.size("fields"))


def transactions(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parse body lines into the ten named string fields; short lines are left out."""
    parsed = split_lines(lines).where(F.col("field_count") >= len(CSV_COLUMNS))
    named = [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(CSV_COLUMNS)]
    return parsed.select(*keep, *named)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: body lines with fewer than ten comma-separated fields."""
    return (
        split_lines(lines)
        .where(F.col("field_count") < len(CSV_COLUMNS))
        .select("file_name", "line_no", "line", F.col("field_count").cast("int").alias("field_count"))
    )
