"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is turned by a random rotation, and the signs of its coordinates are its code. The code alone
points in nearly the same direction as the vector; how nearly is stored as a correction factor. With it,
the product of one vector's code and another vector gives an unbiased estimate of their cosine, and the
factor also bounds the error. Only pairs whose cosine may reach the threshold within that bound are
computed again, from the vectors themselves in double precision.

Estimates are made inside cells. A second random rotation gives each vector a home cell, named by its
largest coordinate, and a list of cells that a near duplicate may call home. Two vectors are compared
where one of them lives and the other looks, so it depends on these two alone whether they are, and never on
the other rows. A cell with very many vectors is cut into chunks, and every
two chunks meet in a task of their own. No pair ever leaves its task: a task reports how many links
each vector has and which vectors hang together.
"""

from __future__ import annotations

from functools import lru_cache
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.components import components
from paystream.operators.enrich import bounded_broadcast
from paystream.session import materialize

#: Signs in a code, at least; wider vectors get one for each coordinate.
CODE_BITS = 128
#: Standard errors of an estimate within which a pair is computed exactly.
CONFIDENCE = 3.5
#: Half the vectors that a chunk of a cell holds.
CELL_ROWS = 20_000
#: Cells in which a vector is compared. Of pairs just at a cosine of 0.9, 99 % meet if they have 64 coordinates,
#: and 95 % with 384; closer pairs meet more often.
CELLS_SEEN = 8

_SIGNED = "struct<code binary, factor float, cells array<int>>"


@lru_cache
def rotation(rows: int, dims: int, seed: int) -> np.ndarray:
    """``rows`` x ``dims`` matrix with orthonormal columns, uniformly random; one seed gives one matrix."""
    return np.linalg.qr(np.random.default_rng([seed, dims]).standard_normal((rows, dims)))[0].astype(np.float32)


def code_rotation(dims: int) -> np.ndarray:
    return rotation(max(CODE_BITS, -(-dims // 8) * 8), dims, 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision; very large and very small components do no harm."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed sign codes of unit vectors, and the cosine of each vector with its own code."""
    turned = units.astype(np.float32) @ code_rotation(units.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(np.float32(turned.shape[1]))


def estimates(codes: np.ndarray, factors: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of the cosine of each encoded vector with each of ``units``, and the standard
    error that goes with each code."""
    turned = units.astype(np.float32) @ code_rotation(units.shape[1]).T
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    error = np.sqrt(np.maximum(1 - factors**2, 0) / (bits - 1)) / factors
    return signs @ turned.T / (np.sqrt(np.float32(bits)) * factors[:, None]), error


def cells(units: np.ndarray) -> np.ndarray:
    """The cells of each vector, its home first: its largest coordinates after another rotation, signs apart."""
    dims = units.shape[1]
    turned = units.astype(np.float32) @ rotation(dims, dims, 1)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :CELLS_SEEN].astype(np.int32)


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def _sign(vector: Column) -> Column:
    """The code, correction factor and cells of each vector."""

    @F.arrow_udf(_SIGNED)
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = np.diff(np.asarray(batch.offsets))
            out: list = [None] * len(batch)
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                units = unit(_matrix(batch.take(pa.array(rows))).astype(np.float64))
                codes, factors = encode(units)
                for row, code, factor, own in zip(rows, codes, factors, cells(units).tolist()):
                    out[row] = {"code": code.tobytes(), "factor": float(factor), "cells": own}
            yield pa.array(out, pa.struct([("code", pa.binary()), ("factor", pa.float32()), ("cells", pa.list_(pa.int32()))]))

    return sign(vector)


def compare_block(rows: pa.Table, least_cosine: float) -> pa.Table:
    """``(vector_key, links, hub)`` of the vectors of one cell that have near duplicates in it.

    Pairs are taken between the chunks ``low`` and ``high`` of the cell, or within the one chunk if they are
    the same. ``links`` counts rows, so a vector that stands for several equal ones counts as often; ``hub``
    is one vector of all those that hang together here. A pair that meets in two cells counts in one.
    """
    cell, low, high = (rows[c][0].as_py() for c in ("cell", "low", "high"))
    rows = rows.combine_chunks()
    key, copies, chunk = (np.asarray(rows[c]) for c in ("vector_key", "copies", "chunk"))
    units = unit(_matrix(rows["vector"].combine_chunks()).astype(np.float64))
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(key), -1)
    factors, seen = np.asarray(rows["factor"]), _matrix(rows["cells"].combine_chunks())
    home = seen[:, 0]

    lives = home == cell
    links, group = np.zeros(len(key), np.int64), np.arange(len(key))
    for at in range(0, lives.sum(), 256):
        a = np.flatnonzero(lives)[at : at + 256]
        near, error = estimates(codes[a], factors[a], units)
        near = near + CONFIDENCE * error[:, None] >= least_cosine
        near &= ~lives | (a[:, None] < np.arange(len(key)))
        if low != high:
            near &= chunk[a][:, None] != chunk
        b = np.flatnonzero(near.any(axis=0))
        near = near[:, b] & (units[a] @ units[b].T >= least_cosine)
        # A pair may also meet in the home of the other one; the smaller of the two cells counts it.
        elsewhere = np.zeros(near.shape, bool)
        for column in range(seen.shape[1]):
            elsewhere |= seen[a, column][:, None] == home[b]
        near &= ~(elsewhere & (home[b] < cell))
        links[a] += near @ copies[b]
        links[b] += copies[a] @ near
        for i, row in zip(a, near):
            others = group[b[row]]
            if (others != group[i]).any():
                group[np.isin(group, others)] = group[i]
    found = np.flatnonzero(links)
    return pa.table({"vector_key": key[found], "links": links[found], "hub": key[group[found]]})


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least_cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their cosine is ``least_cosine`` or more; no pair below it is. ``n_links`` is the
    number of other rows linked directly, ``component_id`` the smallest id reachable over links, and ``kept``
    marks the vector that has it. A null or empty vector, one of zeros only, and one with null or non-finite
    components are linked with nothing, and neither are vectors of different length. Equal vectors, however
    many, are linked and compared once. A null id is never the smallest of a group with other ids. Other
    columns are not read.
    """
    plain = F.transform(embedding, lambda x: x.cast("double") + F.lit(0.0))
    sound = F.forall(plain, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))) & F.exists(plain, lambda x: x != 0)
    key = F.when(F.coalesce(sound, F.lit(False)), F.xxhash64(plain))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"), key.alias("vector_key"))
    each = rows.where(F.col("vector_key").isNotNull()).groupBy("vector_key").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id"), F.any_value("vector").alias("vector"))
    each = materialize(each, "vectors")
    coded = materialize(each.select("vector_key", "copies", "vector", _sign(F.col("vector")).alias("_s")).select("vector_key", "copies", "vector", "_s.*"), "codes")
    placed = coded.withColumn("dims", F.size("vector")).withColumn("cell", F.explode("cells"))
    chunks = placed.groupBy("dims", "cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("chunks")).where("chunks > 1")
    placed = placed.join(bounded_broadcast(chunks), ["dims", "cell"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64(F.lit(1), "vector_key"), F.col("chunks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
    placed = placed.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).drop("chunks", "other")

    def compare(block: pa.Table) -> pa.Table:
        return compare_block(block, least_cosine)

    found = materialize(placed.groupBy("dims", "cell", "low", "high").applyInArrow(compare, "vector_key bigint, links bigint, hub bigint"), "links")
    groups = components(found.select(F.col("vector_key").alias("a"), F.col("hub").alias("b"))).withColumnRenamed("id", "vector_key")
    linked = each.select("vector_key", "copies", "least_id").join(found.groupBy("vector_key").agg(F.sum("links").alias("links")), "vector_key", "left")
    linked = linked.join(groups, "vector_key", "left").withColumn("group", F.coalesce("component", "vector_key"))
    least = linked.groupBy("group").agg(F.min("least_id").alias("component_id"))
    known = linked.join(least, "group").select("vector_key", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    alone = F.col("vector_key").isNull()
    return (
        rows.select("vec_id", "vector_key")
        .join(known, "vector_key", "left")
        .withColumn("component_id", F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")))
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
