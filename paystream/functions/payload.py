"""Strict JSON message bodies, parsed inside the JVM.

A body is accepted when it is valid UTF-8 holding exactly one JSON object: double-quoted strings,
no trailing comma or text, white space around allowed, ``NaN`` and ``Infinity`` allowed. A key
that appears twice keeps its last value. Values keep their JSON type, so a field can be read as
text, as a number, or only when it is a JSON number or a JSON string.

How: the body is wrapped in ``[`` ... ``]`` and parsed by ``from_json`` as an array of
``map<string, variant>``. The array must hold exactly one non-null object; a second value or text
after the object makes the parse fail or yields two elements. Text after the object that starts
with ``]`` would close the wrapper early, so bodies containing ``]`` are also parsed wrapped as an
object member, where that same text fails. The map keeps repeated keys in order, and the field
accessors below take the last one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystream.functions.text import numeric_value
from paystream.functions.timefmt import in_calendar

PAYLOAD_TYPE = "array<map<string,variant>>"

# Jackson options: strict JSON except the non-numeric numbers NaN and Infinity.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
}

NUMBER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def decoded_body(value: Column | str = "value") -> Column:
    """The body as text, or null when its bytes are not valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(value.cast("string"))


def json_values(body: Column | str = "body") -> Column:
    """The JSON values of the body wrapped in an array (see the module notes); null when invalid."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), PAYLOAD_TYPE, STRICT_JSON)


def single_object(values: Column | str = "_values", body: Column | str = "body") -> Column:
    """The one object of :func:`json_values`, or null when there is not exactly one object."""
    values = F.col(values) if isinstance(values, str) else values
    body = F.col(body) if isinstance(body, str) else body
    as_member = F.from_json(F.concat(F.lit('{"o":'), body, F.lit("}")), "map<string,variant>", STRICT_JSON)
    closes_early = (F.instr(body, "]") > 0) & as_member.isNull()
    return F.when((F.size(values) == 1) & ~closes_early, F.try_element_at(values, F.lit(1)))


def payload_object(body: Column | str = "body") -> Column:
    """``map<string, variant>`` of the body's one JSON object, or null when it is not one.

    A single expression; in projections prefer :func:`json_values` then :func:`single_object` in
    two steps, so the parse is not repeated for each reference.
    """
    return single_object(json_values(body), body)


def _entry(payload: Column, key: str) -> Column:
    """The last ``(key, value)`` entry named ``key``, or null when the key is absent."""
    named = F.filter(F.map_entries(payload), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(named, F.lit(-1))


def has_key(payload: Column, key: str) -> Column:
    """Whether the object has ``key``, whatever its value (JSON null included)."""
    return F.array_contains(F.map_keys(payload), F.lit(key))


def has_repeated_keys(payload: Column) -> Column:
    """Whether some key appears more than once in the object."""
    return F.size(F.array_distinct(F.map_keys(payload))) < F.size(payload)


def json_value(payload: Column, key: str, repeated: Column | None = None) -> Column:
    """The variant value of ``key`` (the last one when the key repeats); null when absent.

    ``repeated`` (see :func:`has_repeated_keys`) lets the common case use a plain map lookup,
    which returns the first match without copying entries.
    """
    last = _entry(payload, key)["value"]
    if repeated is None:
        return last
    return F.when(repeated, last).otherwise(F.try_element_at(payload, F.lit(key)))


def json_kind(value: Column) -> Column:
    """The JSON type of a variant value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID, ..."""
    return F.schema_of_variant(value)


def key_types(payload: Column) -> Column:
    """``(key_name, json_type)`` of each key of the object; a repeated key has the type of its last value."""
    keys = F.map_keys(payload)
    last = F.filter(F.map_entries(payload), lambda e, i: i == F.size(keys) - F.array_position(F.reverse(keys), e["key"]))

    def json_type(kind: Column) -> Column:
        named = F.when(_is_number(kind), "number").when(kind == "VOID", "null")
        return named.otherwise(F.lower(F.regexp_extract(kind, "^[A-Z]+", 0)))

    return F.transform(last, lambda e: F.struct(e["key"].alias("key_name"), json_type(json_kind(e["value"])).alias("json_type")))


def _is_number(kind: Column) -> Column:
    return kind.isin(NUMBER_KINDS) | kind.startswith("DECIMAL")


def as_text(value: Column, kind: Column) -> Column:
    """Strings as is, numbers (and other values) as their JSON text, null for null."""
    return (
        F.when(kind == "VOID", F.lit(None).cast("string"))
        .when((kind == "STRING") | _is_number(kind), F.try_variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )


def written_number(body: Column, key: str, value: Column, kind: Column) -> Column:
    """A number with a fraction, an exponent or very many digits as the body spells it (``12.50``), else null.

    The parser keeps such a number's value, not its digits. They are taken from the last number that
    follows ``key`` in the body and has this value.
    """
    spelled = F.regexp_extract_all(body, F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda n: n.try_cast("double") == F.try_variant_get(value, "$", "double"))
    return F.when(kind.isin("FLOAT", "DOUBLE") | kind.startswith("DECIMAL"), F.try_element_at(same, F.lit(-1)))


def as_string(value: Column, kind: Column) -> Column:
    """The value only when it is a JSON string."""
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def as_number(value: Column, kind: Column) -> Column:
    """A JSON number, or a string holding one, as double (NaN kept); ``"1d"`` and ``"0x1p3"`` hold none."""
    return F.when(_is_number(kind), F.try_variant_get(value, "$", "double")).when(
        kind == "STRING", numeric_value(F.try_variant_get(value, "$", "string"))
    )


def as_json_number(value: Column, kind: Column) -> Column:
    """The value as double only when it is a JSON number."""
    return F.when(_is_number(kind), F.try_variant_get(value, "$", "double"))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds times 10^6, truncated toward zero to whole microseconds.

    A time outside the years 1 to 9999 is null, so milliseconds taken for seconds give no time.
    """
    return in_calendar(F.timestamp_micros((seconds * F.lit(1_000_000.0)).try_cast("long")))


def error_reason(body: Column | str = "body", payload: Column | str = "payload",
                 required: tuple[str, ...] = ("txn_id", "country")) -> Column:
    """Why a message is rejected, checked in order, or null for a clean message.

    ``invalid_utf8`` when the bytes are not UTF-8, else ``malformed_json`` when the text is not
    exactly one JSON object, else ``missing_required`` when a required key is absent (a null value
    counts as present; values are not checked).
    """
    body = F.col(body) if isinstance(body, str) else body
    payload = F.col(payload) if isinstance(payload, str) else payload
    present = F.lit(True)
    for key in required:
        present = present & has_key(payload, key)
    return (
        F.when(body.isNull(), F.lit("invalid_utf8"))
        .when(payload.isNull(), F.lit("malformed_json"))
        .when(~present, F.lit("missing_required"))
    )
