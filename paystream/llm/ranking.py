"""Ranked lexical search: the best documents for each item of a query set, with exact integer scores.

Items are taken in blocks of bounded size, each with its own small vocabulary. One pass over the documents
counts the block's terms in every text; all other words only count towards the text's length. Scores are
then products of two dense matrices: what the terms are worth to a tile of items, times the impacts that the
same terms have on a tile of documents. The products run in 64-bit floating point, where sums of whole
numbers are exact below 2^53. Terms are therefore split into tiles whose sums stay below that, and the
tiles are added up as integers. Each task keeps its best documents for each item, ties included, and the
best of those are the result.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.session import materialize

#: Text of the items that are ranked in one pass over the documents, in bytes.
BLOCK_BYTES = 1 << 20
ITEM_TILE = 64
DOCUMENT_TILE = 256
#: The impact of a term on a document is below this.
MOST_IMPACT = 1_000_000
EXACT = 2**53

#: Digits, letters and everything beyond ASCII make terms; A-Z count as a-z.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return text.translate(_TERM_BYTES).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """What a term is worth that ``holding`` of ``documents`` have: the fewer, the more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """How much ``counts`` occurrences of a term say about a text of ``lengths`` terms: ever less with each
    occurrence, and less in texts that are long against the mean, ``words`` / ``documents``."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * (25 + 75 * lengths * documents // words))


def worth_tiles(worth: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut ``worth`` (items by terms) into tiles of columns whose products with impacts are exact.

    Yields the terms of each tile and their worth. A term that is worth too much for one tile, because an item
    repeats it very often, is dealt out over several.
    """
    room, rest = (EXACT - 1) // MOST_IMPACT, worth.copy()
    while (used := np.flatnonzero(rest.any(axis=0))).size:
        part = np.minimum(rest[:, used], room)
        fits = max(1, int(np.searchsorted(np.cumsum(part.max(axis=0)), room, side="right")))
        yield used[:fits], part[:, :fits].astype(np.float64)
        rest[:, used[:fits]] -= part[:, :fits]


def item_tiles(wanted: list[Counter], weight: dict[bytes, int], place: dict[bytes, int]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(first item, terms, worth)`` of all tiles; each has only the terms of its own items."""
    tiles = []
    for first in range(0, len(wanted), ITEM_TILE):
        own = wanted[first : first + ITEM_TILE]
        held = sorted(set().union(*own) & weight.keys())
        worth = np.array([[times[t] * weight[t] for t in held] for times in own], np.int64).reshape(len(own), len(held))
        places = np.array([place[t] for t in held], np.int64)
        tiles += [(first, places[columns], part) for columns, part in worth_tiles(worth)]
    return tiles


def count_terms(docs: DataFrame, vocabulary: list[bytes], doc_id: str, text: str) -> DataFrame:
    """``(doc_id, n_terms, found)`` per row; ``found`` holds the places in ``vocabulary`` of the terms that the text has, with their counts."""
    places = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    @F.arrow_udf("struct<n_terms bigint, found array<struct<term int, count int>>>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = places.value.get
        for batch in texts:
            lengths, ends, known, counts = [], [0], [], []
            for value in batch.cast(pa.binary()):
                own = terms(value.as_py())
                term, times = np.unique(np.array([i for i in map(place, own) if i is not None], np.int32), return_counts=True)
                lengths.append(len(own))
                ends.append(ends[-1] + len(term))
                known.append(term)
                counts.append(times.astype(np.int32))
            pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int32()) for x in (known, counts)], ["term", "count"])
            yield pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], ["n_terms", "found"])

    return docs.select(F.col(doc_id).alias("doc_id"), count(F.col(text)).alias("c")).select("doc_id", "c.*")


def _best(rows: list[tuple], most: int) -> list[tuple]:
    """The first ``most`` of ``(score, doc_id)``: highest score, then smallest id, null ids last."""
    return heapq.nsmallest(most, rows, key=lambda r: (-r[0], r[1] is None, r[1]))


def best_documents(counted: DataFrame, tiles: list, n_items: int, n_terms: int, documents: int, words: int, most: int) -> DataFrame:
    """``(item, score, doc_id)``: from each task, the ``most`` best documents for each item of ``tiles``."""
    sent = counted.sparkSession.sparkContext.broadcast(tiles)
    kind = counted.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in range(n_items)]
        least = np.ones(n_items, np.int64)  # a document needs this score to matter
        id_type = pa.null()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for at in range(0, len(batch), DOCUMENT_TILE):
                part = batch.slice(at, DOCUMENT_TILE)
                found = part["found"]
                row = np.repeat(np.arange(len(part)), np.diff(np.asarray(found.offsets)))
                term, count = (np.asarray(x).astype(np.int64) for x in found.flatten().flatten())
                impact = np.zeros((n_terms, len(part)))
                impact[term, row] = impacts(count, np.asarray(part["n_terms"])[row], documents, words)
                scores = np.zeros((n_items, len(part)), np.int64)
                for first, columns, value in sent.value:
                    scores[first : first + len(value)] += (value @ impact[columns]).astype(np.int64)
                matter = scores >= least[:, None]
                for item in np.flatnonzero(matter.any(axis=1)):
                    own = np.flatnonzero(matter[item])
                    ids = part["doc_id"].take(pa.array(own)).to_pylist()
                    best[item] = _best(best[item] + list(zip(scores[item, own].tolist(), ids)), most)
                    if len(best[item]) == most:
                        least[item] = best[item][-1][0]
        flat = [(item, *r) for item, rows in enumerate(best) for r in rows]
        if flat:
            columns = [pa.array(c, t) for c, t in zip(zip(*flat), (pa.int32(), pa.int64(), id_type))]
            yield pa.RecordBatch.from_arrays(columns, ["item", "score", "doc_id"])

    return counted.where(F.size("found") > 0).mapInArrow(score, f"item int, score bigint, doc_id {kind}")


def rank_documents(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", most: int = 10
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` highest-scoring documents for each item, from rank 1.

    A document's score sums, over the item's terms with repeats, the term's weight times its impact. Scores are
    above 0; equal scores are ranked by ascending id. An item without terms, or whose terms no document has,
    gets no rows. A null text has no terms. Items that repeat an id and a text are ranked once; those that
    repeat an id only are ranked each on its own. Other columns are not read.
    """
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where(F.length("text") > 0).distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    ranked = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = [Counter(terms(r["text"].encode())) for r in own]
        vocabulary = sorted(set().union(*wanted))
        counted = materialize(count_terms(docs, vocabulary, doc_id, text), "terms")
        total = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        place = {term: i for i, term in enumerate(vocabulary)}
        holding = counted.select(F.explode("found.term").alias("term")).groupBy("term").count().collect()
        weight = {vocabulary[r["term"]]: term_weight(total[0], r["count"]) for r in holding}
        tiles = item_tiles(wanted, weight, place)
        best = best_documents(counted, tiles, len(own), len(vocabulary), total[0], total[1] or 1, most)
        names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(own)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        best = best.join(names, "item").select("item_id", "rank", "doc_id", "score")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked
