"""Lookup enrichment and currency conversion.

Lookups are small dimension tables. They are broadcast only after their size is checked
against a bound; a larger lookup falls back to a shuffled join, which stays correct. Keys must be
unique, since a join would multiply a row where a dictionary lookup cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20

UNKNOWN_COUNTRY = "Unknown Country"  # full name written on a lookup miss
DEFAULT_CURRENCY = "USD"  # currency written on a lookup miss, and the rate-1.0 currency


def bounded_broadcast(dim: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast when its rows, written as JSON, take at most ``max_bytes``; otherwise leave it as is."""
    size = dim.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(dim) if size <= max_bytes else dim


def lookup_enrich(
    df: DataFrame,
    dim: DataFrame,
    key: str = "country",
    attributes: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Left lookup of ``df`` on ``key``; set attributes from the lookup, with defaults on a miss.

    ``attributes`` maps a lookup column to ``(output column, default)``. The match is exact (case
    and spaces count) and a null key never matches. Existing output columns are overwritten, even
    on a miss; the key column itself is never changed. Works on a stream (stream-static join).
    """
    if attributes is None:
        attributes = {"full_name": ("country_full_name", UNKNOWN_COUNTRY), "currency": ("currency", DEFAULT_CURRENCY)}
    hit = "_lookup_hit"
    lookup = dim.select(
        F.col(key).alias("_lookup_key"),
        *[F.col(src).alias(f"_lookup_{src}") for src in attributes],
        F.lit(True).alias(hit),
    ).dropDuplicates(["_lookup_key"])
    out_names = {out for out, _ in attributes.values()}
    base = df.drop(*[c for c in df.columns if c in out_names])
    joined = base.join(bounded_broadcast(lookup), F.col(key) == F.col("_lookup_key"), "left")
    for src, (out, default) in attributes.items():
        joined = joined.withColumn(
            out, F.when(F.col(hit), F.col(f"_lookup_{src}")).otherwise(F.lit(default))
        )
    return joined.drop("_lookup_key", hit, *[f"_lookup_{src}" for src in attributes])


def lookup_match(df: DataFrame, dim: DataFrame, key: str = "country", out: str = "matched") -> DataFrame:
    """Add ``out``: whether ``dim`` has the row's key exactly (false for null)."""
    keys = dim.select(F.col(key).alias("_match_key")).dropDuplicates()
    joined = df.join(bounded_broadcast(keys), F.col(key) == F.col("_match_key"), "left")
    return joined.withColumn(out, F.col("_match_key").isNotNull()).drop("_match_key")


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    amount: str = "amount",
    currency: str = "currency",
    out: str = "amount_usd",
    rate_col: str = "rate_to_usd",
) -> DataFrame:
    """Add ``out = amount * rate``; an unlisted or null currency gets rate 1.0; no rounding."""
    table = rates.select(F.col(currency).alias("_rate_ccy"), F.col(rate_col).alias("_rate")).dropDuplicates(["_rate_ccy"])
    joined = df.join(bounded_broadcast(table), F.col(currency) == F.col("_rate_ccy"), "left")
    rate = F.coalesce(F.col("_rate"), F.lit(1.0))
    return joined.withColumn(out, F.col(amount) * rate).drop("_rate_ccy", "_rate")
