"""Conversations as training text, with the spans that a model is to learn.

Turns are marked by control strings. A control string inside somebody's text would forge a turn, so it
is escaped, reversibly: a backslash goes behind its first character, one more than there already are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.templates import compile_template

#: Strings with a meaning of their own: this template's marks and those of common chat formats.
CONTROL = ("<|turn|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
    "<|end|>{% endfor %}"
)

_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escaping(control: tuple[str, ...] = CONTROL) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that escape and unescape control strings. No control string may contain the first
    character of another one further in, or a backslash."""
    if any(c[0] in other[1:] or "\\" in other for c in control for other in control):
        raise ValueError("control strings overlap")
    found = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in control))
    escaped = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in control))
    return lambda text: found.sub(r"\\", text), lambda text: escaped.sub("", text)


escape, unescape = escaping()


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a text made by ``TEMPLATE``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def renderer(template: str = TEMPLATE) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that writes ``turns`` as text and gives the start and end of each span to learn, in code points."""
    return compile_template(template, {"escape": escape})


def gather_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, turns)`` per conversation; each turn has its ``role`` and ``text``.

    Rows are ordered by turn, null first. Of rows with the same turn, those of the system come first, then those of
    users, and the assistant's come last, so no answer precedes its question; the rest is ordered by role and text. Repeated
    rows stay. A null role or text is empty. Rows without a conversation id make up one conversation.
    """
    empty = F.lit("")
    place = F.when(F.col(role) == "system", 0).when(F.col(role) == "user", 1).when(F.col(role) == "assistant", 3).otherwise(2)
    said = F.struct(F.col(turn).alias("turn"), place.alias("place"), F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))
    return rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))


def format_conversations(rows: DataFrame, template: str = TEMPLATE, **columns: str) -> DataFrame:
    """``(conv_id, formatted, learned)`` per conversation; ``learned`` has the start and end of each span.

    ``columns`` and the order of turns are those of :func:`gather_turns`. Other columns are not read. A conversation
    becomes one value and so has to fit in a task.
    """

    @F.arrow_udf("struct<formatted string, learned array<struct<start int, end int>>>")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        write = renderer(template)
        kind = pa.struct([("formatted", pa.string()), ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            out = []
            for turns in batch:
                formatted, spans = write(turns=turns.as_py())
                out.append({"formatted": formatted, "learned": [{"start": a, "end": b} for a, b in spans]})
            yield pa.array(out, kind)

    once = render.asNondeterministic()  # else each field read from the result may render again
    return gather_turns(rows, **columns).select("conv_id", once("turns").alias("r")).select("conv_id", "r.*")
