"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Every distinct text gets a MinHash signature over its word shingles. The text is posted under each
of its coordinate-value pairs. Two texts as alike as the threshold agree on a known share of all
coordinates, so

* values that only one text has are skipped, and so is a text with too few shared values;
* only a prefix of each text's list is joined, rarest values first: of ``s`` shared values of which
  ``m`` must agree, two texts always meet within the first ``s - m + 1`` (prefix filtering).

Texts that meet under a value are not expanded into pairs: each is tied to one hub of the value, and
the texts tied together form a family. Families are then dealt into blocks of bounded size, where
collisions of coordinates are counted by merging posting lists, and the pairs above the match
threshold are confirmed on their full shingle sets. A family too large for one block is cut into
chunks, and every two chunks meet in a block of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.components import components
from paystream.llm.shingles import shingle_set, space_words, word_hashes
from paystream.session import materialize

COORDINATES = 32
#: How often two texts just as alike as the threshold may agree on too few coordinates to be compared.
MISSED = 1 / 250_000
BLOCK_SHINGLES = 1_000_000

_COLUMN = np.arange(1, COORDINATES + 1, dtype=np.uint64)[:, None]
_SEEDS = _COLUMN * np.uint64(0xC2B2AE3D27D4EB4F)
_FACTORS = (_COLUMN * np.uint64(0x9FB21C651E98DF25)) | np.uint64(1)


def least_matches(least_similarity: tuple[int, int]) -> int:
    """Coordinates on which near duplicates agree, but for a share of ``MISSED`` of the pairs at the threshold.

    Each coordinate agrees with the similarity as its probability: at 0.85 this gives 17 of 32, at 0.8 it
    gives 14. Pairs that agree on as many by chance are confirmed exactly.
    """
    p, missed = least_similarity[0] / least_similarity[1], 0.0
    for matches in range(COORDINATES):
        missed += math.comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if missed > MISSED:
            return max(matches, 1)
    return COORDINATES


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``COORDINATES`` permutations of the shingles' hashes."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 16_384):
        mixed = (shingles[None, at : at + 16_384] ^ _SEEDS) * _FACTORS
        mixed ^= mixed >> np.uint64(31)
        least = np.minimum(least, (mixed * np.uint64(0x9E3779B97F4A7C15)).min(axis=1))
    return least


def signatures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5) -> DataFrame:
    """``(doc_id, text_key, n_shingles, signature)`` per row; ``text_key`` is a hash of the whole text."""

    @F.arrow_udf("struct<n_shingles bigint, signature array<bigint>>")
    def sign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sizes, rows = [], []
            for value in batch.cast(pa.binary()):
                own = shingle_set(word_hashes(space_words(value.as_py())), shingle_words)
                sizes.append(len(own))
                rows.append(signature(own).view(np.int64))
            flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * COORDINATES), pa.array(flat))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists], ["n_shingles", "signature"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), sign(F.col(text)).alias("s")).select("doc_id", "text_key", "s.*")


def families(signed: DataFrame, matches: int) -> DataFrame:
    """``(text_key, family)`` of all distinct texts that may have a near duplicate among the others."""
    posts = signed.where("n_shingles > 0").dropDuplicates(["text_key"]).select("text_key", F.explode("signature").alias("value"))
    lists = posts.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = (
        posts.join(lists, "value")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("posts"), F.sum("texts").alias("weight"))
        .where(F.size("posts") >= matches)
    )
    prefix = materialize(
        ranked.select("text_key", "weight", F.explode(F.slice("posts", F.lit(1), F.size("posts") - (matches - 1))).alias("p")).select(
            "text_key", "weight", "p.value"
        ),
        "posts",
    )
    # The hub is the text that shares most with all others, so that few hubs serve a group of copies.
    hubs = prefix.groupBy("value").agg(F.max(F.struct("weight", "text_key")).alias("hub"))
    ties = prefix.join(hubs, "value").select(F.col("text_key").alias("a"), F.col("hub.text_key").alias("b"))
    return components(ties).select(F.col("id").alias("text_key"), F.col("component").alias("family"))


def _merged(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An inverted index over rows of values: the number of each row's values, where the rows of a
    value start, and the rows, value by value."""
    sizes = np.array([len(x) for x in lists])
    _, value = np.unique(np.concatenate(lists), return_inverse=True)
    rows = np.repeat(np.arange(len(lists)), sizes)[np.argsort(value, kind="stable")]
    return value, np.concatenate([[0], np.cumsum(np.bincount(value))]), rows


def _collisions(own: np.ndarray, starts: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """How many of the values ``own`` each of the ``n`` rows has; values of one row alone are skipped."""
    shared = own[starts[own + 1] - starts[own] > 1]
    if not len(shared):
        return np.zeros(n, np.int64)
    return np.bincount(np.concatenate([rows[starts[v] : starts[v + 1]] for v in shared]), minlength=n)


def linked(texts: list[bytes], least_similarity: tuple[int, int], shingle_words: int = 5) -> list[tuple[int, int]]:
    """Links that connect the near duplicates among ``texts``, by position.

    Two texts are near duplicates if their shingle sets' common part is at least ``least_similarity``
    (a fraction) of the union. Pairs that earlier links connect already are left out.
    """
    sets = [shingle_set(word_hashes(space_words(t)), shingle_words) for t in texts]
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    value, starts, rows = _merged(sets)
    coordinate, first, holders = _merged([signature(s) for s in sets])
    group, links = np.arange(n), []
    over, under = least_similarity
    matches = least_matches(least_similarity)
    for i in range(n):
        near = _collisions(coordinate[i * COORDINATES : (i + 1) * COORDINATES], first, holders, n) >= matches
        near &= group != group[i]
        if near.any():
            common = _collisions(value[ends[i] : ends[i + 1]], starts, rows, n)
            for j in np.flatnonzero(near & (under * common >= over * (sizes + sizes[i] - common))):
                if group[j] != group[i]:
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return links


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_similarity: tuple[int, int] = (85, 100), shingle_words: int = 5
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key``.

    Documents are linked when the common part of their shingle sets is at least
    ``least_similarity`` of the union; ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that has it. A text without words, or a null text, is linked with
    nothing. Equal texts, however many, are compared once. Rows that repeat an id keep the same
    component. A null id is never the smallest of a group with other ids. Other columns are not read.
    """
    signed = materialize(signatures(docs, doc_id, text, shingle_words), "signatures")
    family = materialize(families(signed, least_matches(least_similarity)), "families")
    # One document stands for each distinct text; its text is fetched once.
    chosen = (
        signed.join(family, "text_key")
        .groupBy("text_key", "family")
        .agg(F.min("doc_id").alias("chosen"), F.first("n_shingles").alias("n_shingles"))
    )
    totals = chosen.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    small = (totals.where(F.col("total") < BLOCK_SHINGLES).agg(F.sum("total")).first()[0] or 0) // BLOCK_SHINGLES + 1
    small = max(small, docs.sparkSession.sparkContext.defaultParallelism)
    chunks = F.ceil(F.col("total") / BLOCK_SHINGLES)
    placed = chosen.join(totals, "family").select(
        "text_key",
        "chosen",
        F.when(chunks > 1, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(small))).alias("place"),
        chunks.alias("chunks"),
        F.pmod(F.xxhash64("text_key"), chunks).alias("chunk"),
    )
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(doc_id).alias("chosen"), F.col(text).alias("text"))
    met = (
        texts.join(placed, (texts.text_key == placed.text_key) & texts.chosen.eqNullSafe(placed.chosen))
        .select(placed.text_key, "text", "place", "chunks", "chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("other"))
        .where("chunks = 1 or chunk <> other")
        .select("text_key", "text", "place", "chunks", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
    )

    def confirm(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("text_key")
        keys = block["text_key"].to_numpy()
        found = linked([t.encode() for t in block["text"]], least_similarity, shingle_words=shingle_words)
        return pd.DataFrame({"a": [keys[i] for i, _ in found], "b": [keys[j] for _, j in found]}, dtype="int64")

    links = met.groupBy("place", "chunks", "low", "high").applyInPandas(confirm, "a bigint, b bigint")
    groups = materialize(components(links), "groups")
    group = F.coalesce("component", "text_key")
    ids = signed.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    ids = ids.join(groups.withColumnRenamed("id", "text_key"), "text_key", "left").select("text_key", group.alias("group"), "doc_id")
    least = ids.join(ids.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group").select("text_key", "component_id")
    alone = F.col("n_shingles") == 0
    return (
        signed.select("doc_id", "text_key", "n_shingles")
        .join(least, "text_key", "left")
        .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key")
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Of rows that repeat an id and a text one stays; rows that share an id but not a text are told apart.
    """
    found = near_duplicates(docs, doc_id, text, **how).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64(text))
    kept = keyed.join(found, (F.col("_text_key") == F.col("_key")) & F.col(doc_id).eqNullSafe(F.col("_id")), "left_semi")
    return kept.dropDuplicates(["_text_key", doc_id]).drop("_text_key")
