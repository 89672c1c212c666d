"""Passages of benchmark items inside documents, by a prefix-filtered set join.

An item is cut into windows of consecutive words, and a window into shingles. A document contains a
window only if it contains every shingle of it, so one necessary shingle is enough to find all
candidates: the rarest, by its number of occurrences in all documents. Windows with a shingle that no
document has are dropped. Candidates are confirmed on all shingles of the window, in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.shingles import runs, word_hashes
from paystream.operators.enrich import bounded_broadcast
from paystream.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Up to this many item shingles (8 bytes each) are sent to every task, where they keep all others
#: from leaving it; with more, the shuffled join alone finds the matches.
MAX_SENT_SHINGLES = 4_000_000

#: Digits, letters and everything beyond ASCII make words; A-Z count as a-z.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(item_id, length, shingles)`` for each distinct window of each item.

    An item with fewer words than a window is one window; one without words, or a null text, has none.
    """

    @F.arrow_udf("array<struct<length int, shingles array<bigint>>>")
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("length", pa.int32()), ("shingles", pa.list_(pa.int64()))]))
        for batch in texts:
            out = []
            for value in batch.cast(pa.binary()):
                hashes = word_hashes(words(value.as_py()))
                length = min(window_words, len(hashes))
                size = min(SHINGLE_WORDS, length)
                each = runs(hashes, size).view(np.int64)
                span = length - size + 1
                out.append([{"length": length, "shingles": each[i : i + span].tolist()} for i in range(len(hashes) - length + 1)] if length else [])
            yield pa.array(out, kind)

    return items.select(F.col(item_id).alias("item_id"), F.explode(cut(F.col(text))).alias("w")).select("item_id", "w.*").distinct()


def _marks(docs: DataFrame, text: str, sizes: list[int], wanted: np.ndarray | None, reach: int) -> DataFrame:
    """Per row: the number of words, and each place where a wanted shingle starts, with the shingles of
    the same size up to ``reach`` places before and after it."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    @F.arrow_udf("struct<n_words bigint, marks array<struct<at int, shingle bigint, around array<bigint>>>>")
    def mark(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = pa.struct([("at", pa.int32()), ("shingle", pa.int64()), ("around", pa.list_(pa.int64()))])
        kind = pa.struct([("n_words", pa.int64()), ("marks", pa.list_(place))])
        for batch in texts:
            out = []
            for value in batch.cast(pa.binary()):
                hashes, marks = word_hashes(words(value.as_py())), []
                for size in sizes:
                    each = runs(hashes, size).view(np.int64)
                    found = np.arange(len(each))
                    if known.value is not None and len(each):
                        slot = np.searchsorted(known.value, each)
                        found = np.flatnonzero(known.value[np.minimum(slot, len(known.value) - 1)] == each)
                    if len(found):
                        padded = np.pad(each, reach)
                        marks += [{"at": i, "shingle": each[i], "around": padded[i : i + 2 * reach + 1]} for i in found.tolist()]
                out.append({"n_words": len(hashes), "marks": marks})
            yield pa.array(out, kind)

    return docs.withColumn("_marks", mark(F.col(text)))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``item_ids`` and ``text_key``.

    A document word is hit if it lies inside any occurrence of a window; ``item_ids`` are the items
    with a window that occurs, as strings in order. A null text has no words, and a document without
    hits an empty list. Equal texts, however many, are matched once. Repeated items count once. Other
    columns are not read.
    """
    windows = materialize(item_windows(items, item_id, item_text, window_words), "windows")
    shingles = windows.select("length", F.explode("shingles").alias("shingle"))
    sizes = sorted({min(SHINGLE_WORDS, r["length"]) for r in windows.select("length").distinct().collect()})
    distinct = shingles.select("shingle").distinct()
    wanted = None
    if distinct.count() <= MAX_SENT_SHINGLES:
        wanted = np.sort(np.array([r[0] for r in distinct.collect()], np.int64))
        sizes = sizes if len(wanted) else []
    reach = max(0, window_words - SHINGLE_WORDS)
    marked = _marks(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", sizes, wanted, reach)
    marked = materialize(marked.select("doc_id", F.xxhash64("text").alias("text_key"), "_marks.*"), "marks")

    marks = (
        marked.where(F.size("marks") > 0)
        .dropDuplicates(["text_key"])
        .select("text_key", "n_words", F.explode("marks").alias("m"))
        .select("text_key", "n_words", "m.*")
    )
    counts = marks.groupBy("shingle").agg(F.count("*").alias("occurrences"))
    texts = windows.select("length", "shingles").distinct()
    rarest = (
        texts.select("length", "shingles", F.posexplode("shingles").alias("offset", "shingle"))
        .join(counts, "shingle", "left")
        .groupBy("length", "shingles")
        .agg(F.min(F.struct(F.coalesce("occurrences", F.lit(0)).alias("occurrences"), "offset", "shingle")).alias("rare"))
        .where("rare.occurrences > 0")
        .select("length", "shingles", "rare.offset", "rare.shingle")
    )
    start = F.col("at") - F.col("offset")
    found = materialize(
        marks.join(rarest, "shingle")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .where(F.slice("around", F.lit(reach + 1) - F.col("offset"), F.size("shingles")) == F.col("shingles"))
        .select("text_key", start.alias("start"), "length", "shingles"),
        "found",
    )
    hits = (
        found.select("text_key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
        .distinct()
        .groupBy("text_key")
        .agg(F.count("*").alias("n_hit"))
    )
    named = (
        found.select("text_key", "length", "shingles").distinct().join(windows, ["length", "shingles"]).select("text_key", F.col("item_id").cast("string").alias("item_id"))
    )
    named = named.groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    none = F.array().cast("array<string>")
    return (
        marked.select("doc_id", "text_key", "n_words")
        .join(hits.join(named, "text_key"), "text_key", "left")
        .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))
        .withColumn("n_items", F.size("item_ids").cast("bigint"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` that have no word in common passages with ``items``; all columns stay."""
    found = find_contamination(docs.withColumn("_id", F.lit(None).cast("bigint")), items, "_id", text, **how)
    hit = found.where("n_hit > 0").select(F.col("text_key").alias("_key")).distinct()
    return docs.join(bounded_broadcast(materialize(hit, "hit")), F.xxhash64(text) == F.col("_key"), "left_anti")
