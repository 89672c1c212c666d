"""Uniform shuffle into shards of exact size, by a hypergeometric communication matrix.

Shuffling rows by independent draws gives uneven shards. Here the number of rows that each block of
the input sends to each shard is drawn first, as it would turn out in one uniform permutation of all
rows (a multivariate hypergeometric law given the exact shard sizes). Then each block permutes its
own rows and deals them out by these counts, and each shard permutes what it received. The outcome
is a uniform permutation of the whole input, and no step looks at more than one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` tickets, drawn from ``good`` and ``bad`` ones without return, are good.

    Inverse transform over the 12 standard deviations around the mean, for any number of tickets.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    spread = 12 * (mean * (bad / total) * ((total - draws) / max(1, total - 1))) ** 0.5 + 12
    x = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread) + 1) + 1, dtype=np.float64)
    steps = np.log(good - x[:-1]) + np.log(draws - x[:-1]) - np.log(x[1:]) - np.log(bad - draws + x[1:])
    log_weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(log_weight - log_weight.max()))
    return int(x[np.searchsorted(weight, rng.random() * weight[-1], side="right").clip(0, len(x) - 1)])


def communication_matrix(block_rows: Iterable[tuple[int, int]], shards: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """``(block, shard, first, end)``: which positions of each block's permutation go to which shard."""
    blocks = sorted(block_rows)
    total, rng = sum(n for _, n in blocks), np.random.default_rng(seed)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    for block, rows in blocks:
        at, rest = 0, sum(room)
        for shard in range(shards):
            n = hypergeometric(rng, room[shard], rest - room[shard], rows - at)
            rest -= room[shard]
            room[shard] -= n
            if n:
                yield block, shard, at, at + n
            at += n


def _identity(docs: DataFrame, seed: int) -> Column:
    """A hash of the whole row, so that a row's place doesn't depend on how the input was split."""
    plain = [f.name for f in docs.schema.fields if not any(x in f.dataType.simpleString() for x in ("map<", "variant"))]
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in plain])


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    Shard sizes differ by one row at most. All orders are equally likely, and one seed always gives
    the same order, whatever partitions the rows come in. Null values are values like
    any other, and copies of a row get places of their own; an empty table stays empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    spark = docs.sparkSession
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // rows_per_block))
    keyed = docs.withColumn("_row", _identity(docs, seed))
    keyed = keyed.withColumn("_block", F.pmod("_row", F.lit(blocks)))
    sizes = [(r["_block"], r["count"]) for r in keyed.groupBy("_block").count().collect()]
    matrix = spark.createDataFrame(list(communication_matrix(sizes, shards, seed)), "_block bigint, shard int, _first bigint, _end bigint")

    # Copies of a row share a block. They are numbered there, so that each gets random keys of its own.
    copies = Window.partitionBy("_block", "_row").orderBy("_row")
    keyed = keyed.repartition("_block").withColumn("_row", F.xxhash64("_row", F.row_number().over(copies)))
    within = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(1), "_row"))
    dealt = keyed.withColumn("_at", F.row_number().over(within) - 1).join(matrix, "_block").where("_at >= _first and _at < _end")

    # Permute again: a shard's rows are ordered by a second random key, in parts that fit a task.
    parts = max(1, blocks // shards)
    dealt = dealt.withColumn("_key", F.xxhash64(F.lit(2), "_row")).withColumn("_part", F.pmod("_key", F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_part").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    again = Window.partitionBy("shard", "_part").orderBy("_key")
    return (
        dealt.join(starts.drop("count"), ["shard", "_part"])
        .withColumn("slot", F.col("_start") + F.row_number().over(again) - 1)
        .select(*columns, "shard", "slot")
    )
