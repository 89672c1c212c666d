"""Document fingerprints as threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Whether a shingle is kept
does not depend on the text around it, so sketches of texts of very different length stay comparable,
and the sketch of several texts together is the union of theirs. The share of one sketch found in
another estimates how much of the one text is contained in the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paystream.llm.shingles import shingle_set, space_words, word_hashes

FRACTION = 8  # one hash in so many is kept
LEAST = 16  # a text with fewer hashes below the threshold keeps this many of its smallest ones
DIGITS = 12  # hexadecimal, per hash
_END = 16**DIGITS
_THRESHOLD = _END // FRACTION


def _encode(hashes: np.ndarray) -> str:
    """Sorted distinct hashes as a string, cut to what a sketch keeps."""
    keep = max(LEAST, int(np.searchsorted(hashes, _THRESHOLD)))
    return "".join(f"{h:0{DIGITS}x}" for h in hashes[:keep].tolist())


def _decode(sketch: str) -> tuple[set[int], int]:
    """The hashes, and the limit below which the sketch has all hashes of its text."""
    hashes = {int(sketch[i : i + DIGITS], 16) for i in range(0, len(sketch), DIGITS)}
    if len(hashes) < LEAST:
        return hashes, _END
    return hashes, max(_THRESHOLD, max(hashes) + 1)


def sketch(text: bytes | None, shingle_words: int = 5) -> str:
    """The sketch of a whole text; empty for a null text or one without words."""
    return _encode(np.unique(shingle_set(word_hashes(space_words(text)), shingle_words) >> np.uint64(64 - 4 * DIGITS)))


def merge(one: str, other: str) -> str:
    """The sketch of two texts taken together."""
    (a, limit_a), (b, limit_b) = _decode(one), _decode(other)
    limit = min(limit_a, limit_b)
    return _encode(np.array(sorted(h for h in a | b if h < limit), np.uint64))


def containment(one: str, other: str) -> float:
    """The estimated share of the first text's shingles that the second has, from 0 to 1.

    Equal sketches give 1, empty ones included; an empty sketch shares nothing with any other.
    """
    if one == other:
        return 1.0
    (a, limit_a), (b, limit_b) = _decode(one), _decode(other)
    limit = min(limit_a, limit_b)
    own = {h for h in a if h < limit}
    return len(own & b) / len(own) if own else 0.0


def fingerprint(text: Column) -> Column:
    """The sketch of each text, as a column; a null text counts as empty."""

    @F.arrow_udf("string")
    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sketch(t.as_py()) for t in batch.cast(pa.binary())], pa.string())

    return make(text)


def compared(text: Column, *others: Column) -> Column:
    """The fingerprint of ``text`` and, for each other text, its fingerprint and how much of ``text`` it has.

    A struct of ``fingerprint`` and ``others``, an array of (fingerprint, near). All sketches of a row are
    made in one pass, so a task keeps one Python worker however many texts are compared.
    """

    @F.arrow_udf("struct<fingerprint string, others array<struct<fingerprint string, near double>>>")
    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        pair = pa.struct([("fingerprint", pa.string()), ("near", pa.float64())])
        kind = pa.struct([("fingerprint", pa.string()), ("others", pa.list_(pair))])
        for columns in batches:
            out = []
            for texts in zip(*[c.cast(pa.binary()) for c in columns]):
                own, *rest = (sketch(t.as_py()) for t in texts)
                out.append({"fingerprint": own, "others": [{"fingerprint": r, "near": containment(own, r)} for r in rest]})
            yield pa.array(out, kind)

    return compare(text, *others)
