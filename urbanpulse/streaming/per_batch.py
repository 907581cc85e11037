"""Arrival analyses answered once per micro-batch, with no state between batches.

Each analysis is a plain batch function applied to one micro-batch through
``foreachBatch``.  Results are keyed by ``feed_file``, so they are right
however files are grouped into batches; with one file per trigger each batch
answers for exactly one delivered file.  A batch's result is computed once
and handed to every sink (``fan_out``); the text sink writes each batch once
into its own folder, and a batch replayed after a failure adds a second
attempt there that readers skip, so results are never doubled and nothing is
deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter

from urbanpulse.plans import arrivals as arr
from urbanpulse.plans.arrivals import MONTHS, STOP_MEAN_WAIT, STOP_PUNCTUALITY
from urbanpulse.plans.arrivals import STOP_SERVICE_DAYS, STOP_TIMETABLE
from urbanpulse.sources.sinks import write_batch_output

BatchFn = Callable[[DataFrame], DataFrame]
Sink = Callable[[DataFrame, int], None]


def microbatch_count(batch: DataFrame) -> DataFrame:
    """``feed_file, n``: rows of each file in the batch."""
    return batch.groupBy("feed_file").agg(F.count(F.lit(1)).alias("n"))


def microbatch_service_days(batch: DataFrame, stop: int = STOP_SERVICE_DAYS) -> DataFrame:
    """``feed_file, n_days``: distinct service dates of the stop in each file, 0 if absent."""
    at_stop = F.when(F.col("station_number") == F.lit(stop), F.col("service_date"))
    return batch.groupBy("feed_file").agg(F.count_distinct(at_stop).alias("n_days"))


def microbatch_punctuality(batch: DataFrame, stop: int = STOP_PUNCTUALITY) -> DataFrame:
    """``feed_file, ahead, behind`` for the stop in each file, ``(0, 0)`` if absent."""
    here = F.col("station_number") == F.lit(stop)
    return batch.groupBy("feed_file").agg(F.count_if(here & arr.ahead()).alias("ahead"),
                                          F.count_if(here & arr.behind()).alias("behind"))


def microbatch_timetable(batch: DataFrame, stop: int = STOP_TIMETABLE) -> DataFrame:
    """``feed_file, day_of_week, times``: the stop's distinct scheduled times per file."""
    rows = batch.where(F.col("station_number") == F.lit(stop))
    return rows.groupBy("feed_file", "day_of_week").agg(
        F.sort_array(F.collect_set("scheduled_time")).alias("times"))


def microbatch_mean_wait(batch: DataFrame, stop: int = STOP_MEAN_WAIT,
                         months: Sequence[int] = MONTHS) -> DataFrame:
    """``feed_file, day_of_week, month, avg_wait_ms`` for the stop, shortest first."""
    rows = batch.where((F.col("station_number") == F.lit(stop))
                       & F.col("expected_time").isNotNull()
                       & F.month("service_date").isin([int(m) for m in months]))
    return (rows.groupBy("feed_file", "day_of_week", F.month("service_date").alias("month"))
            .agg(F.avg(arr.wait_ms()).alias("avg_wait_ms"))
            .orderBy("avg_wait_ms", "feed_file", "day_of_week", "month"))


def text_folder_sink(root: str, sep: str = ";") -> Sink:
    """Write each batch's result as delimited text to its own folder ``root/batch_id=<n>``.

    Arrays are joined into text.  Read the results back with
    :func:`urbanpulse.sources.sinks.read_batch_outputs`.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_output(df, root, batch_id, sep=sep)
    return write


def display_sink(n: int = 20) -> Sink:
    """Print the first ``n`` rows of each batch's result."""
    def show(df: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        df.show(n, truncate=False)
    return show


def fan_out(result: DataFrame, batch_id: int, sinks: Sequence[Sink]) -> None:
    """Compute a batch's result once and hand it to every sink."""
    if len(sinks) == 1:
        sinks[0](result, batch_id)
        return
    result.persist()
    try:
        for sink in sinks:
            sink(result, batch_id)
    finally:
        result.unpersist()


def per_batch(sdf: DataFrame, fn: BatchFn, sinks: Sequence[Sink],
              checkpoint: str) -> DataStreamWriter:
    """Apply a batch analysis to every micro-batch and send the result to the sinks.

    A file stream without state runs no batch on an idle trigger, so idle
    triggers emit nothing.
    """
    sinks = list(sinks)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fan_out(fn(batch), batch_id, sinks)

    return sdf.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
