"""Alignment of two tokenizers over a corpus: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. A token-byte incidence matrix says which bytes each token covers; the
product of one tokenizer's matrix and the other's transpose gives the overlap links, the pairs of tokens that
share bytes. Where tokens of both end at the same byte, the text is cut into groups, and the product of the two
group incidence matrices gives the shared-group links. Matrices are in compressed rows, and a product is taken row
by row: each row of the result sums the rows of the right matrix that the left row names (Gustavson's method).

Neither tokenizer joins a space to the character before it, so a text is cut into units that begin with a
space, and each distinct unit is encoded and multiplied only once in a task. Links of id pairs are
counted over the whole corpus: documents are taken in chunks, a chunk sends each of its pairs once, and the
totals come back to the chunk.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.operators.enrich import bounded_broadcast
from paystream.session import materialize

#: Text that is cut into units at a time.
BLOCK_BYTES = 512 << 10
#: Blocks of documents that share a table of id pairs.
CHUNK_BLOCKS = 8
#: Distinct units that a task remembers between chunks.
UNITS_KEPT = 250_000

_UNITS = re.compile(r"(?<=\S)(?= )")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")


class Csr(NamedTuple):
    """A sparse matrix in compressed rows: row ``r`` has ``values`` in ``columns`` from ``starts[r]`` to ``starts[r + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start``, ``start + 1``, ... of each range, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def matrix(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Csr:
    """Entries in any order as compressed rows; entries of one place are added up."""
    width = int(columns.max(initial=0)) + 1
    place = rows * width + columns
    if (place[1:] < place[:-1]).any():
        order = np.argsort(place, kind="stable")
        place, values = place[order], values[order]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    place, summed = place[first], np.add.reduceat(values, first) if len(first) else values
    return Csr(np.searchsorted(place // width, np.arange(n_rows + 1)), place % width, summed)


def product(left: Csr, right: Csr) -> Csr:
    """Row by row: the rows of ``right`` that a row of ``left`` names, times its values, added up."""
    sizes = np.diff(right.starts)[left.columns]
    at = ranges(right.starts[left.columns], sizes)
    return matrix(np.repeat(left.rows(), sizes), right.columns[at], np.repeat(left.values, sizes) * right.values[at], len(left.starts) - 1)


def byte_incidence(lengths: np.ndarray) -> Csr:
    """Tokens by bytes, for tokens that follow each other."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return Csr(ends, np.arange(ends[-1]), np.ones(ends[-1], np.int64))


def transposed_incidence(lengths: np.ndarray) -> Csr:
    """Bytes by tokens, for the same tokens: each byte belongs to one of them."""
    total = int(lengths.sum())
    return Csr(np.arange(total + 1), np.repeat(np.arange(len(lengths)), lengths), np.ones(total, np.int64))


def shared_groups(overlaps: Csr) -> tuple[np.ndarray, np.ndarray]:
    """The group of each left and each right token. Overlap links run down both sequences like stairs; where
    both move on to their next token at once, both have ended at the same byte."""
    left, right = overlaps.rows(), overlaps.columns
    group = np.concatenate([[0], np.cumsum((np.diff(left) > 0) & (np.diff(right) > 0))]) if len(left) else left
    return group[np.unique(left, return_index=True)[1]], group[np.unique(right, return_index=True)[1]]


def _byte_table() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, and
    the others, in order, for the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizers(NamedTuple):
    """The files of a byte-level tokenizer (JSON) and a sentence-piece model, as read by the driver."""

    byte_level: bytes
    pieces: bytes

    @staticmethod
    def read(spark, folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> Tokenizers:
        """Read both files from ``folder``, by default the one that ``TOKENIZER_DIR`` names on the driver's machine."""
        paths = [f"{folder or os.environ['TOKENIZER_DIR']}/{name}" for name in (byte_level, pieces)]
        if "://" in paths[0]:
            return Tokenizers(*[bytes(spark.read.format("binaryFile").load(p).select("content").first()[0]) for p in paths])
        return Tokenizers(*[Path(p).read_bytes() for p in paths])


class Spelling:
    """The bytes of each token of a vocabulary, as one array, so that many tokens are spelled out at once."""

    def __init__(self, tokens: dict[int, bytes]):
        every = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in every])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(every), np.uint8)
        # Written ids, each with what may follow it in a list of groups.
        self.written = [f"{i}{after}" for i in range(len(every)) for after in ",|;\n"]

    def same(self, ids: np.ndarray, unit: np.ndarray, whole: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the tokens of each unit spell its text; ``whole`` holds all texts, one after another."""
        right = np.bincount(unit, self.sizes[ids], len(lengths)) == lengths
        ids = ids[right[unit]]
        spelled = self.letters[ranges(self.starts[ids], self.sizes[ids])]
        wrong = spelled != whole[np.repeat(right, lengths)]
        right[np.repeat(np.flatnonzero(right), lengths[right])[wrong]] = False
        return right


class Units:
    """Aligned units of text, learned as they come up."""

    def __init__(self, files: Tokenizers):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread would keep memory of its own
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(files.byte_level.decode())
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        table, pieces = _byte_table(), range(self.second.get_piece_size())
        vocabulary = self.first.get_vocab(with_added_tokens=False).items()
        self.spellings = (
            Spelling({i: bytes(table[c] for c in token) for token, i in vocabulary if all(c in table for c in token)}),
            Spelling({i: self._piece(i) for i in pieces if not self.second.is_control(i) and not self.second.is_unknown(i)}),
        )
        self.forget()

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []  # empty: the tokens don't give back the unit's bytes
        self.counts = np.zeros((0, len(_COUNTS)), np.int64)
        self.pairs = Csr(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _encode(self, units: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The tokens of all units by either tokenizer, and the unit of each token."""
        # The second model puts a space before each text, so a full stop takes it; its tokens are left out.
        stop = len(self.second.encode("."))
        for first in (True, False):
            sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for at in range(0, len(units), 4096):
                part = units[at : at + 4096]
                if first:
                    own = [e.ids for e in self.first.encode_batch_fast(part, add_special_tokens=False)]
                else:
                    own = self.second.encode([f".{u}" for u in part], num_threads=1)
                sizes.append(np.fromiter(map(len, own), np.int64, len(own)))
                ids.append(np.fromiter(chain.from_iterable(own), np.int64, sizes[-1].sum()))
            sizes, ids = np.concatenate(sizes), np.concatenate(ids)
            unit = np.repeat(np.arange(len(units)), sizes)
            kept = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= (0 if first else stop)
            yield ids[kept], unit[kept]

    def learn(self, units: list[str]) -> None:
        """Encode and align units that are not known yet."""
        encoded = list(self._encode(units))
        texts = [u.encode() for u in units]
        whole, sizes = np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))
        right = np.logical_and(*[s.same(*e, whole, sizes) for s, e in zip(self.spellings, encoded)])
        tokens, unit_of = zip(*[(ids[right[unit]], unit[right[unit]]) for ids, unit in encoded])

        lengths = [s.sizes[ids] for s, ids in zip(self.spellings, tokens)]
        overlaps = product(byte_incidence(lengths[0]), transposed_incidence(lengths[1]))
        group = shared_groups(overlaps)
        n_groups = int(group[0].max(initial=-1)) + 1
        # Ids by groups, so that a group in which ids repeat stays small.
        in_group = [matrix(g, ids, np.ones(len(g), np.int64), n_groups) for g, ids in zip(group, tokens)]
        left_rows = Csr(np.arange(len(in_group[0].columns) + 1), in_group[0].rows(), in_group[0].values)
        links = product(left_rows, in_group[1])
        row = links.rows()
        unit_of_group = np.zeros(n_groups, np.int64)
        unit_of_group[group[0]] = unit_of[0]
        pairs = matrix(unit_of_group[left_rows.columns[row]], in_group[0].columns[row] << 20 | links.columns, links.values, len(units))

        rows = [(unit_of[0], None), (unit_of[1], None), (unit_of_group, None), (pairs.rows(), pairs.values), (unit_of[0][overlaps.rows()], None)]
        counts = np.stack([np.bincount(r, values, len(units)).astype(np.int64) for r, values in rows], axis=1)
        written = iter(self._written(tokens, group, unit_of_group))
        self.place.update(zip(units, range(len(self.groups), len(self.groups) + len(units))))
        self.groups += [next(written) if known else "" for known in right.tolist()]
        self.counts = np.concatenate([self.counts, counts])
        self.pairs = Csr(*map(np.concatenate, ((self.pairs.starts, self.pairs.starts[-1] + pairs.starts[1:]), (self.pairs.columns, pairs.columns), (self.pairs.values, pairs.values))))

    def _written(self, tokens: tuple[np.ndarray, ...], group: tuple[np.ndarray, ...], unit_of_group: np.ndarray) -> list[str]:
        """The groups of each unit as text: ``a1,a2|b1;a3|b2,b3``."""
        last_of_unit = np.append(np.diff(unit_of_group) > 0, True)
        parts = []
        for side, end in ((0, np.ones(len(unit_of_group), np.int64)), (1, np.where(last_of_unit, 3, 2))):
            ends_group = np.append(np.diff(group[side]) > 0, True)[: len(group[side])]
            parts.append(tokens[side] * 4 + np.where(ends_group, end[group[side]], 0))
        # Each group's left tokens, then its right ones.
        order = np.argsort(np.concatenate([group[0] * 2, group[1] * 2 + 1]), kind="stable")
        side, code = (order >= len(parts[0])).tolist(), np.concatenate(parts)[order].tolist()
        names = (self.spellings[0].written, self.spellings[1].written)
        return "".join([names[s][c] for s, c in zip(side, code)]).split("\n")[:-1]


def read_texts(known: Units, texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
    """The units and the written groups of each text; none if the tokens don't give back the text."""
    cut = [_UNITS.split(" " + t) if t and "▁" not in t else [] for t in texts]
    known.learn(list(set().union(*cut) - known.place.keys()))
    for own in cut:
        units = np.fromiter(map(known.place.__getitem__, own), np.int32, len(own))
        groups = [known.groups[u] for u in units.tolist()]
        yield (units, ";".join(groups)) if all(groups) else (units[:0], "")


def _align_chunk(known: Units, chunk: int, id_type: pa.DataType, ids: Iterable, texts: Iterable[tuple[np.ndarray, str]]) -> pa.RecordBatch:
    """One row for each text, and a last one with the chunk's id pairs and how many of its texts hold each."""
    units, groups = zip(*texts) if (texts := list(texts)) else ((np.zeros(0, np.int32),), ())
    n = len(texts)
    text = np.repeat(np.arange(n), [len(own) for own in units[:n]])
    held = matrix(text, np.concatenate(units), np.ones(len(text), np.int64), n)
    counts = np.stack([np.bincount(held.rows(), held.values * known.counts[held.columns, i], n) for i in range(len(_COUNTS))]).astype(np.int64)
    links = product(held, known.pairs)
    pairs, place = np.unique(links.columns, return_inverse=True)

    def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    last = np.append(links.starts, links.starts[-1])  # the last row has no text of its own
    only_last = np.append(np.zeros(n + 1, np.int64), len(pairs))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(n + 1, chunk)), pa.array(np.arange(n + 1) < n), pa.array([*ids, None], id_type),
            *[pa.array(np.append(c, 0)) for c in counts], pa.array([*groups, ""], pa.string()),
            lists(pa.array(place.astype(np.int32)), last), lists(pa.array(links.values.astype(np.int32)), last),
            lists(pa.array(pairs), only_last), lists(pa.array(np.bincount(place, minlength=len(pairs))), only_last),
        ],
        ["chunk", "is_text", "doc_id", *_COUNTS, "groups", "places", "times", "pairs", "holders"],
    )


def align_chunks(docs: DataFrame, files: Tokenizers, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents aligned, in chunks, for :func:`count_links`.

    ``groups`` writes the groups of a text as ``a1,a2|b1;a3|b2,b3``: the ids of either tokenizer, in order. It is read
    by nothing here, so a caller may replace it by something shorter before the links are counted.
    """
    sent = docs.sparkSession.sparkContext.broadcast(files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known, first = Units(sent.value), next(batches, None)

        def blocks() -> Iterator[tuple[list, list[tuple[np.ndarray, str]]]]:
            ids, texts, size = [], [], 0
            for batch in chain([first], batches):
                for own, value in zip(batch["doc_id"], batch["text"]):
                    ids.append(own.as_py())
                    texts.append(value.as_py() or "")
                    size += len(texts[-1])
                    if size >= BLOCK_BYTES:
                        yield ids, list(read_texts(known, texts))
                        ids, texts, size = [], [], 0
            yield ids, list(read_texts(known, texts))

        waiting, chunk = blocks() if first else iter(()), TaskContext.get().partitionId() << 32
        while part := list(islice(waiting, CHUNK_BLOCKS)):
            yield _align_chunk(known, chunk, first.schema.field("doc_id").type, *map(chain.from_iterable, zip(*part)))
            chunk += 1
            if len(known.groups) > UNITS_KEPT:
                known.forget()

    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    return plain.mapInArrow(align, f"chunk bigint, is_text boolean, doc_id {plain.schema['doc_id'].dataType.simpleString()}, {counts}, groups string, "
                                   "places array<int>, times array<int>, pairs array<bigint>, holders array<bigint>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, documents)``: in how many documents an id of the first tokenizer is linked with one of the second."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
    counted = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("documents"))
    return counted.select("pair", F.shiftright("pair", 20).cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit((1 << 20) - 1)).cast("int").alias("b"), "documents")


def count_links(aligned: DataFrame) -> DataFrame:
    """One row per document of :func:`align_chunks`: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_overlaps``, ``n_best``, ``count_sum`` and ``groups``.

    Links are all pairs of token occurrences that share a group, overlaps those that share a byte. The count of an
    id pair is the number of documents that hold it linked; ``count_sum`` adds it up over a document's links, and
    ``n_best`` counts the links to a best partner, whose count is the highest that the first id has anywhere. A text that
    is null or empty, or that either tokenizer doesn't give back byte for byte, has no tokens.
    """
    aligned = materialize(aligned, "aligned")
    counted = materialize(pair_counts(aligned), "pairs")
    highest = counted.groupBy("a").agg(F.max("documents").alias("highest"))  # one row for each id of the vocabulary
    counted = counted.join(bounded_broadcast(highest), "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    placed = aligned.where("not is_text").select("chunk", F.posexplode("pairs").alias("place", "pair"))
    totals = placed.join(counted, "pair").select(F.col("chunk").alias("of_chunk"), "place", "documents", "best")
    fixed = ["doc_id", *_COUNTS, "groups"]
    texts = aligned.where("is_text").select("chunk", *fixed, "places", "times")

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        place = np.asarray(known["place"])
        documents, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        documents[place], best[place] = np.asarray(known["documents"]), np.asarray(known["best"])
        places, times = (rows[c].combine_chunks() for c in ("places", "times"))
        row = np.repeat(np.arange(len(rows)), np.diff(np.asarray(places.offsets)))
        at, times = np.asarray(places.flatten()), np.asarray(times.flatten()).astype(np.int64)
        sums = np.zeros((2, len(rows)), np.int64)
        np.add.at(sums[0], row, times * best[at])
        np.add.at(sums[1], row, times * documents[at])
        return rows.select(fixed).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in fixed)
    return texts.groupBy("chunk").cogroup(totals.groupBy("of_chunk")).applyInArrow(add_up, f"{kinds}, n_best bigint, count_sum bigint")
