"""What happened shortly before each row, per key.

A sliding window over all rows of a busy key would land in one task and read its rows again for each row. Here the
past is put together from three parts that only need running totals: whole minutes, summed beforehand; the row's own
minute up to the row; and the minute in which the past begins, from that moment on. So a task never gets more of a key
than one minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MINUTE = 60_000_000


def with_trailing_activity(rows: DataFrame, key: str, time: str, value: str, minutes: int = 60) -> DataFrame:
    """Add ``prior_count``, ``prior_sum`` and ``seconds_since_previous`` to each row.

    The first two cover the rows of the same ``key`` from ``minutes`` before the row's time up to, but without, that time.
    ``prior_sum`` is null if no such row has a ``value``. The last one goes back to the latest earlier row, however long
    ago; it is null for a key's first. A row without time has no past and is in nobody's. A null key is a key of its own.
    """
    at = F.unix_micros(time)
    own = rows.withColumns({"_at": at, "_minute": F.floor(at / _MINUTE), "_old": F.lit(False)})
    known = own.where(F.col("_at").isNotNull())

    # Whole minutes between the one where the past begins and the row's own.
    by_minute = known.groupBy(key, "_minute").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("sum"), F.max("_at").alias("last"))
    order = Window.partitionBy(key).orderBy("_minute")
    between, before = order.rangeBetween(1 - minutes, -1), order.rangeBetween(Window.unboundedPreceding, -1)
    whole = by_minute.select(
        F.col(key).alias("_of"), F.col("_minute").alias("_in"),
        F.sum("n").over(between).alias("_n"), F.sum("sum").over(between).alias("_sum"), F.max("last").over(before).alias("_last"))

    # Rows of the minute where the past begins are moved forward, next to the rows whose past they may belong to.
    moved = known.select(key, value, (F.col("_at") + minutes * _MINUTE).alias("_at"), (F.col("_minute") + minutes).alias("_minute"), F.lit(True).alias("_old"))
    both = own.unionByName(moved, allowMissingColumns=True)
    minute = Window.partitionBy(key, "_minute")
    earlier = minute.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    later = minute.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    new, old = ~F.col("_old"), F.col("_old")
    parts = both.withColumns({
        "_n1": F.count(F.when(new, F.col("_at"))).over(earlier), "_sum1": F.sum(F.when(new, F.col(value))).over(earlier),
        "_last1": F.max(F.when(new, F.col("_at"))).over(earlier),
        "_n2": F.count(F.when(old, F.col("_at"))).over(later), "_sum2": F.sum(F.when(old, F.col(value))).over(later),
    }).where(new)

    joined = parts.join(whole, F.col(key).eqNullSafe(F.col("_of")) & (F.col("_minute") == F.col("_in")), "left")
    timed, sums = F.col("_at").isNotNull(), ("_sum", "_sum1", "_sum2")
    count = sum((F.coalesce(c, F.lit(0)) for c in ("_n", "_n1", "_n2")), F.lit(0)).cast("bigint")
    total = sum((F.coalesce(c, F.lit(0.0)) for c in sums), F.lit(0.0))
    previous = F.coalesce("_last1", "_last")
    return joined.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.when(timed, count).otherwise(0).alias("prior_count"),
        F.when(timed & F.coalesce(*sums).isNotNull(), total).alias("prior_sum"),
        F.when(timed, (F.col("_at") - previous) / 1e6).alias("seconds_since_previous"),
    )
