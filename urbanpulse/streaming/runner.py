"""Starting, resuming and stopping streaming jobs.

``run_available`` processes every file present at start and then ends
(``availableNow``), which also flushes the last watermarked trigger.
``start_at_interval`` runs on a fixed processing-time interval until stopped.
Both resume from the checkpoint given to the writer: files already committed
there are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from urbanpulse.session import session_conf


def _start(spark: SparkSession, writer: DataStreamWriter,
           shuffle_partitions: int | None) -> StreamingQuery:
    if shuffle_partitions is None:
        return writer.start()
    # A stateful query keeps one state store per shuffle partition; the width
    # is fixed at first start and stored in the checkpoint.
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}):
        return writer.start()


def run_available(spark: SparkSession, writer: DataStreamWriter,
                  shuffle_partitions: int | None = None,
                  timeout_s: float | None = None) -> StreamingQuery:
    """Process all files present now, then stop; raises if the query failed."""
    query = _start(spark, writer.trigger(availableNow=True), shuffle_partitions)
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def start_at_interval(spark: SparkSession, writer: DataStreamWriter, interval: str,
                      name: str | None = None,
                      shuffle_partitions: int | None = None) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``"10 seconds"``)."""
    if name:
        writer = writer.queryName(name)
    return _start(spark, writer.trigger(processingTime=interval), shuffle_partitions)


def stop_all(queries: Sequence[StreamingQuery], drain: bool = True) -> None:
    """Stop queries cleanly, first letting each finish the data already available."""
    for query in queries:
        if drain and query.isActive:
            query.processAllAvailable()
    for query in queries:
        if query.isActive:
            query.stop()
