"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in random order, as often as needed. A document's virtual finish
time is the number of its source's words up to its own end, divided by the source's target, so all
sources that are served by this time use up their targets together. The mix is what finishes first:
all queues in order of finish time, cut where the total budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.operators.enrich import bounded_broadcast
from paystream.session import materialize

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
SLICES = 1024  # of a queue, so that a large source's running sum is taken in parallel


def count_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` for each source in ``sizes`` (columns ``source`` and ``size``).

    Sources in code-point order, null last, take the weights in turn and share ``budget_share`` of
    all words by weight. No target exceeds ``max_repeats`` times its source's size: what a full
    source cannot take is shared among the others by weight, again and again. Sources fill up in the
    order of size to weight, so running sums in that order find all full ones in one step.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    each = each.withColumn("weight", F.get(table, F.pmod(place, F.lit(len(weights))))).withColumn("most", F.col("source_size") * float(max_repeats))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "most", F.col("source").asc_nulls_last())
    before, whole = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    each = (
        each.withColumn("budget", F.sum("source_size").over(whole) * budget_share)
        .withColumn("rest", F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("most") * F.col("open") <= F.col("rest") * F.col("weight"))
    )
    # The first source that isn't full tells what one unit of weight gets.
    share = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), F.col("rest") / F.col("open")))).over(whole)
    return each.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(share.getField("col2") * F.col("weight")).alias("target"))


def queued(docs: DataFrame, text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``size`` (words) and ``queue_key``, the row's random place in its source's queue, from 0 to 2^63 - 1.

    The key depends on the row's id, text and source only, so that repeated runs agree.
    """
    named = [F.col(c) for c in docs.columns if c in ("doc_id", text, source)]
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *named), 1)
    return docs.withColumns({"size": count_words(F.col(text)), "queue_key": key})


def _running(rows: DataFrame, group: list[str], slice_: str, order: list[str], value: str) -> DataFrame:
    """Add ``total``, the running sum of ``value`` in each group; slices of the order are summed in parallel."""
    earlier = Window.partitionBy(*group).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, slice_).agg(F.sum(value).alias("_sum"))
    starts = starts.select(*group, slice_, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(starts, [*group, slice_]).withColumn("total", F.col("_before") + F.sum(value).over(within)).drop("_before")


def _source_key(source: str) -> Column:
    """A key that equals itself for null, too."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def queue_cuts(units: DataFrame, source: str = "source", max_repeats: int = MAX_REPEATS, **shares) -> DataFrame:
    """``(source_key, source_size, target, lasts)``: where the mix leaves each source's queue.

    ``units`` has the columns of ``queued``; it is read several times, so pass a stored table. In
    round ``r`` of a queue the mix takes the documents with a key up to ``lasts[r]`` (null: none).
    """
    units = units.select(F.col(source).alias("source"), "size", "queue_key")
    targets = source_targets(units, max_repeats=max_repeats, **shares).withColumn("source_key", _source_key("source")).drop("source")
    targets = targets.withColumn("budget", F.sum("target").over(Window.partitionBy()))
    waiting = units.where("size > 0").select(_source_key("source").alias("source_key"), "size", "queue_key")
    waiting = _running(waiting.withColumn("slice", F.shiftright("queue_key", 53)), ["source_key"], "slice", ["queue_key"], "size")
    finish = (F.col("round") * F.col("source_size") + F.col("total")) / F.col("target")
    served = (
        waiting.join(bounded_broadcast(targets), "source_key")
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .select("source_key", "size", "queue_key", "round", "budget", finish.alias("finish"))
        .withColumn("slice", F.floor(F.least(F.col("finish"), F.lit(4.0)) * SLICES))
    )
    taken = _running(served, [], "slice", ["finish", "source_key", "queue_key"], "size").where("total <= budget")
    lasts = taken.groupBy("source_key").agg(*[F.max(F.when(F.col("round") == r, F.col("queue_key"))).alias(f"_{r}") for r in range(max_repeats)])
    lasts = lasts.select("source_key", F.array(*[f"_{r}" for r in range(max_repeats)]).alias("lasts"))
    return targets.drop("budget").join(lasts, "source_key", "left")


def cut_queues(docs: DataFrame, cuts: DataFrame, source: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the document, to ``docs``."""
    copies = F.coalesce(F.size(F.filter("lasts", lambda last: F.col("queue_key") <= last)), F.lit(0))
    return (
        docs.withColumn("source_key", _source_key(source))
        .join(bounded_broadcast(cuts), "source_key", "left")
        .withColumn("copies", F.when((F.col("size") > 0) & F.col("lasts").isNotNull(), copies).otherwise(0))
        .drop("source_key", "lasts", "queue_key")
    )


def mix(docs: DataFrame, text: str = "text", source: str = "source", seed: int = 0, **shares) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, with their own columns.

    A document is taken whole, at most twice by default. One without words adds nothing and is left
    out; so is everything if no document has words. A null source is a source of its own. Rows that
    repeat an id and a text share one place in the queue.
    """
    # The caller's columns travel in one, so that their names can't clash with those of the queues.
    read = [c for c in ("doc_id", text, source) if c in docs.columns]
    ready = queued(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *read), text, source, seed)
    cuts = materialize(queue_cuts(materialize(ready.select(source, "size", "queue_key"), "queues"), source, **shares), "cuts")
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return cut_queues(ready, cuts, source).where("copies > 0").withColumn("_time", times).select("_row.*")
