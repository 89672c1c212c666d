"""Starting, finishing and observing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paystream.session import setting


def with_trigger(writer: DataStreamWriter, until_caught_up: bool, every: str) -> DataStreamWriter:
    """``availableNow`` for a bounded replay (all data now, in rate-limited batches), else a
    processing-time trigger that fires every ``every``."""
    return writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=every)


def start(writer: DataStreamWriter, spark, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; with ``state_partitions`` its shuffles and state stores get that many
    partitions. A query reads the number once, at its first start, and keeps it in its checkpoint,
    so the session setting is only changed around the start and then put back."""
    if state_partitions is None:
        return writer.start()
    with setting(spark, "spark.sql.shuffle.partitions", int(state_partitions)):
        return writer.start()


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded query to end; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as later than the watermark, over the batches
    it still remembers (the late-message report of a live lateness job)."""
    total = 0
    for p in query.recentProgress:
        for op in p.stateOperators or []:
            total += int(op.numRowsDroppedByWatermark or 0)
    return total


def foreach_partition_print(df: DataFrame, column: str) -> None:
    """Print one line per row on the executors that hold the rows (their stdout logs)."""

    def emit(rows):
        for r in rows:
            print(r[column])

    df.select(column).foreachPartition(emit)
