"""Language identification by compression.

For each language a raw-content zstandard dictionary is cut from labelled texts. A text is encoded
once with each dictionary, and the language whose dictionary makes it smallest is the prediction:
text compresses best against text of its own language. Where the runner-up comes close, the margin
is narrow and the document is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"  # the ISO 639 code for text whose language cannot be told
PIECE_BYTES = 4096  # encoded at a time, so that a long text is not matched against its own beginning
SHORT_BYTES = 1500  # texts up to this size hold few matches and get the more thorough encoder
FULL_MARGIN = 0.2  # a runner-up this much larger, or more, gives the full score of 1

_LETTER = re.compile(r"[^\W\d_]")
_ASCII_LETTERS_ONLY = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def plain(text: str) -> bytes:
    """Lower-case letters with single spaces: what tells languages apart, without digits and marks."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_ASCII_LETTERS_ONLY).split())


def learn_dictionaries(
    labelled: DataFrame, text: str = "text", lang: str = "lang", dictionary_bytes: int = 128 * 1024, samples: int = 256
) -> dict[str, bytes]:
    """One dictionary per language, of at most ``dictionary_bytes``, from labelled texts.

    The sample is bounded and does not depend on row order: texts are spread over ``samples``
    buckets by hash, and the text with the smallest hash of each language and bucket is taken. The
    first pass moves hashes only; the second fetches the chosen texts. Rows without a text, a
    letter or a label are left out. No labelled row gives no dictionaries.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    rows = rows.withColumn("order", F.xxhash64("text"))
    chosen = rows.groupBy("lang", F.pmod("order", F.lit(samples)).alias("bucket")).agg(F.min("order").alias("order"))
    share = max(256, dictionary_bytes // 16)
    picked = (
        rows.join(F.broadcast(chosen.select("lang", "order")), ["lang", "order"])
        .select("lang", "order", F.substring("text", 1, share).alias("text"))
        .dropDuplicates(["lang", "order"])
    )
    by_language: dict[str, list[tuple[int, bytes]]] = {}
    for row in picked.collect():
        if _LETTER.search(row["text"]):
            by_language.setdefault(row["lang"], []).append((row["order"], plain(row["text"])))
    out = {}
    for language, texts in by_language.items():
        each = max(1, dictionary_bytes // len(texts))
        out[language] = b" ".join(t[:each] for _, t in sorted(texts))[:dictionary_bytes]
    return out


class Classifier:
    """The encoders of one task: one for each language, in the order of their names."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 6, short_level: int = 12) -> None:
        self.languages = sorted(dictionaries)
        self.encoders, self.short_encoders = ([self._encoder(dictionaries[x], n) for x in self.languages] for n in (level, short_level))

    @staticmethod
    def _encoder(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
        raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False)

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 (a tie) to 1 (the runner-up is larger by a wide margin)."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        body = plain(text)
        pieces = [body[i : i + PIECE_BYTES] for i in range(0, len(body), PIECE_BYTES)] or [b""]
        encoders = self.encoders if len(body) > SHORT_BYTES else self.short_encoders
        sizes = sorted((sum(len(e.compress(p)) for p in pieces), name) for e, name in zip(encoders, self.languages))
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        (best, name), (second, _) = sizes[:2]
        return name, min(1.0, (second - best) / second / FULL_MARGIN)


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_score: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_rejected`` to every row of ``docs``.

    The whole text decides. A null text, or one without a letter, gets ``und``, score 0 and is
    rejected; so does everything if there are no dictionaries. A score under ``min_score`` is a
    narrow margin: the best language is still named and the row is marked as rejected. Of equal
    sizes the language first in the alphabet is taken, with score 0. Existing columns of these
    names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def label(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(shared.value)
        for batch in texts:
            found = [classifier.classify(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang_pred", "score"]
            )

    found = label(F.col(text))
    return (
        docs.withColumn("_language", found)
        .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
        .withColumn("lang_rejected", F.col("score") < min_score)
        .drop("_language")
    )
