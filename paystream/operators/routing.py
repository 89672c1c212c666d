"""Filters, projections, fan-out branches and tagged routing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions.text import is_numeric_text, numeric_value, strip_space

HIGH_VALUE_LIMIT = 50000.0
CLEAN_MIN_AMOUNT = 100.0


def filter_status(df: DataFrame, value: str = "SUCCESS", column: str = "status") -> DataFrame:
    """Rows whose status equals ``value`` exactly; null or other values are dropped, never raise."""
    return df.where(F.col(column) == F.lit(value))


def scale(df: DataFrame, column: str, factor: float, out: str) -> DataFrame:
    """One-to-one arithmetic projection ``column * factor``; null stays null, NaN stays NaN."""
    return df.withColumn(out, F.col(column) * F.lit(factor))


def branch_by_value(df: DataFrame, column: str, values: Iterable[str]) -> dict[str, DataFrame]:
    """Fan one input out to one filtered frame per value; other values reach no branch.

    Each branch is an independent plan over the same input; persist the input when several
    branches are consumed by separate actions.
    """
    return {v: df.where(F.col(column) == F.lit(v)) for v in values}


def label_branches(df: DataFrame, column: str, values: Iterable[str], label: str = "branch") -> DataFrame:
    """All branches as one frame with a ``label`` column, in a single pass over the input."""
    values = list(values)
    return df.where(F.col(column).isin(values)).withColumn(label, F.col(column))


def clean_and_filter(df: DataFrame, min_amount: float = CLEAN_MIN_AMOUNT) -> DataFrame:
    """Default and normalise status and amount, then keep successful rows above ``min_amount``.

    Expects ``status`` (text or null) and ``amount`` (double or null). Status defaults to
    ``UNKNOWN`` and is upper-cased with white space kept; amount defaults to 0. NaN is not above
    the limit.
    """
    status = F.upper(F.coalesce(F.col("status"), F.lit("UNKNOWN")))
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    return (
        df.withColumn("status", status)
        .withColumn("amount", amount)
        .where((F.col("status") == "SUCCESS") & (F.col("amount") > F.lit(min_amount)) & ~F.isnan("amount"))
    )


def above(amount: Column, limit: float) -> Column:
    """``amount > limit`` with NaN never above (Spark orders NaN above every number)."""
    return (amount > F.lit(limit)) & ~F.isnan(amount)


def route_column(status: Column, amount: Column, limit: float = HIGH_VALUE_LIMIT) -> Column:
    """``failed`` unless status is exactly SUCCESS; else ``high_value`` above ``limit``; else ``normal``."""
    return (
        F.when(~status.eqNullSafe(F.lit("SUCCESS")), F.lit("failed"))
        .when(above(amount, limit), F.lit("high_value"))
        .otherwise(F.lit("normal"))
    )


def route_transactions(txns: DataFrame, limit: float = HIGH_VALUE_LIMIT) -> DataFrame:
    """Route parsed CSV transactions to ``normal``, ``high_value`` or ``failed``.

    Status is stripped of white space; rows whose amount is not a numeric literal are dropped
    first, so a failed row with a bad amount reaches no route. Currency is ignored.
    """
    numeric = is_numeric_text(F.col("amount"))
    status = strip_space(F.col("status"))
    return (
        txns.where(numeric)
        .withColumn("status", status)
        .withColumn("route", route_column(F.col("status"), numeric_value(F.col("amount")), limit))
    )


def line_outcome(fields_ok: Column, amount: Column, status: Column, limit: float = HIGH_VALUE_LIMIT) -> Column:
    """Outcome of one CSV body line: quarantined, dropped, or its route."""
    return (
        F.when(~fields_ok, F.lit("quarantined"))
        .when(~is_numeric_text(amount), F.lit("dropped"))
        .otherwise(route_column(strip_space(status), numeric_value(amount), limit))
    )
