"""Readers for the stored tables, the broker message stream and the CSV landing lines."""

from paystream.sources.tables import read_table
from paystream.sources.messages import (
    ENVELOPE_SCHEMA,
    envelopes_from_kafka,
    message_stream,
    one_per_message,
    read_messages,
    stored_message_stream,
)
from paystream.sources.inline import lookup_table, rate_table
from paystream.sources.landing import (
    CSV_COLUMNS,
    csv_lines,
    split_lines,
    transactions,
    bad_lines,
    read_landing_files,
)

__all__ = [
    "CSV_COLUMNS",
    "ENVELOPE_SCHEMA",
    "envelopes_from_kafka",
    "read_landing_files",
    "bad_lines",
    "csv_lines",
    "message_stream",
    "one_per_message",
    "read_messages",
    "read_table",
    "lookup_table",
    "rate_table",
    "stored_message_stream",
    "split_lines",
    "transactions",
]
