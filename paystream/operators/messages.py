"""Message parsing: decode, validate and read typed fields from envelope rows.

Works on batch and streaming frames alike: every step here is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions import payload as P
from paystream.sources.messages import one_per_message

# How each declared message field is read: (payload key, conversion of its value and JSON kind).
FIELDS: dict[str, tuple[str, Callable[[Column, Column], Column]]] = {
    "txn_id": ("txn_id", P.as_text),
    "country": ("country", P.as_text),
    "status": ("status", P.as_text),
    "currency": ("currency", P.as_text),
    "account_id": ("account_id", P.as_text),
    "channel": ("channel", P.as_text),
    "memo": ("memo", P.as_string),
    "amount": ("amount", P.as_number),
    "amount_or_zero": ("amount", lambda v, k: F.coalesce(P.as_number(v, k), F.lit(0.0))),
    "payload_time": ("timestamp", lambda v, k: P.epoch_seconds_to_timestamp(P.as_json_number(v, k))),
}
# Fields read from the whole object rather than one value.
OBJECT_FIELDS: dict[str, Callable[[Column], Column]] = {
    "has_txn_id": lambda p: P.has_key(p, "txn_id"),
    "key_types": P.key_types,
    "key_names": lambda p: F.array_distinct(F.map_keys(p)),
}


def with_payload(envelopes: DataFrame) -> DataFrame:
    """Add ``body`` (text, or null when not UTF-8) and ``payload`` (the object, or null).

    Parsing and picking the single object are separate projections, so the JSON parse runs once
    per row.
    """
    return (
        envelopes.withColumn("body", P.decoded_body("value"))
        .withColumn("_values", P.json_values("body"))
        .withColumn("payload", P.single_object("_values", "body"))
        .drop("_values")
    )


def with_error_reason(envelopes: DataFrame, required: tuple[str, ...] = ("txn_id", "country")) -> DataFrame:
    """Add ``error_reason``: invalid_utf8, malformed_json, missing_required or null (clean)."""
    return with_payload(envelopes).withColumn("error_reason", P.error_reason("body", "payload", required))


def with_fields(rows: DataFrame, fields: Iterable[str], keep: Iterable[str], payload: str = "payload") -> DataFrame:
    """Project ``keep`` columns and the typed ``fields`` read from the ``payload`` and ``body`` columns.

    Each payload value is looked up once and its JSON kind computed once, in separate
    projections, before the conversions that reference them several times.
    """
    fields = list(fields)
    keep = list(keep)
    keys = sorted({FIELDS[f][0] for f in fields if f in FIELDS})
    p = F.col(payload)
    step0 = rows.select(*keep, payload, F.col("body").alias("_body"), P.has_repeated_keys(p).alias("_repeated"))
    step1 = step0.select(
        *keep,
        "_body",
        *[P.json_value(p, k, F.col("_repeated")).alias(f"_v_{k}") for k in keys],
        *[OBJECT_FIELDS[f](p).alias(f) for f in fields if f in OBJECT_FIELDS],
    )
    step2 = step1.select("*", *[P.json_kind(F.col(f"_v_{k}")).alias(f"_k_{k}") for k in keys])
    out = []
    for f in fields:
        if f in FIELDS:
            key, conv = FIELDS[f]
            value, kind = F.col(f"_v_{key}"), F.col(f"_k_{key}")
            read = conv(value, kind)
            if conv is P.as_text:
                read = F.coalesce(P.written_number(F.col("_body"), key, value, kind), read)
            out.append(read.alias(f))
        else:
            out.append(F.col(f))
    return step2.select(*keep, *out)


def parsed_fields(envelopes: DataFrame, fields: Iterable[str], envelope: Iterable[str] = ("event_time",)) -> DataFrame:
    """Every delivery projected to ``message_id``, envelope columns, ``parses`` and typed fields.

    Narrow only, so it serves streams as well as batches. Deduplicate before filtering on
    ``parses``, so that a message is judged by the delivery that is kept.
    """
    fields = list(fields)
    envelope = list(envelope)
    order = [c for c in ("received_at", "delivery_attempt") if c not in envelope]
    rows = with_payload(envelopes).withColumn("parses", F.col("payload").isNotNull())
    return with_fields(rows, fields, ["message_id", *envelope, *order, "parses"])


def parsed_messages(envelopes: DataFrame, fields: Iterable[str], arrival: bool = False) -> DataFrame:
    """One row per message that parses: ``message_id, event_time[, received_at], fields...``.

    A message is its earliest delivery; it is kept when that delivery's body parses. Fields are
    read before the deduplicating shuffle, so only the projected columns move. With ``arrival``
    the earliest ``received_at`` of the message is kept.
    """
    fields = list(fields)
    rows = parsed_fields(envelopes, fields)
    first = one_per_message(rows, "event_time", "parses", *fields, earliest="received_at" if arrival else None)
    return first.where("parses").drop("parses")
