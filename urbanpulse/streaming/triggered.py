"""Arrival counts per trigger with a zero-delay watermark on trigger time.

Every row is stamped with ``batch_time``, the processing time of the trigger
that read it (constant within a trigger).  A zero-delay watermark on that
column closes each trigger's groups as soon as a later trigger starts, so the
state holds one trigger's groups at most and each group is appended to the
sink exactly once, never updated.  Late data cannot exist here: a late file
simply counts in the trigger that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter

from urbanpulse.functions.numbers import flag
from urbanpulse.plans import arrivals as arr
from urbanpulse.plans.arrivals import MONTHS, STOP_MEAN_WAIT, STOP_PUNCTUALITY
from urbanpulse.plans.arrivals import STOP_SERVICE_DAYS, STOP_TIMETABLE
from urbanpulse.sources.sinks import csv_options


def stamp_batch_time(sdf: DataFrame, name: str = "batch_time") -> DataFrame:
    """Tag rows with the trigger's processing time."""
    return sdf.withColumn(name, F.current_timestamp())


def aggregate_per_trigger(sdf: DataFrame, keys: Sequence[str | Column], aggs: Sequence[Column],
                          delay: str = "0 seconds") -> DataFrame:
    """Stateful aggregate by ``batch_time`` and keys, emitted once per group in append mode."""
    stamped = stamp_batch_time(sdf).withWatermark("batch_time", delay)
    return stamped.groupBy("batch_time", *keys).agg(*aggs)


def _count() -> Column:
    return F.count(F.lit(1)).alias("n")


def _stop(sdf: DataFrame, stop: int) -> DataFrame:
    return sdf.where(F.col("station_number") == F.lit(stop))


def stream_count(sdf: DataFrame) -> DataFrame:
    """``feed_file, batch_time, n``."""
    return (aggregate_per_trigger(sdf, ["feed_file"], [_count()])
            .select("feed_file", "batch_time", "n"))


def stream_count_by_date(sdf: DataFrame, stop: int = STOP_SERVICE_DAYS) -> DataFrame:
    """``feed_file, batch_time, service_date, n`` for one stop."""
    return (aggregate_per_trigger(_stop(sdf, stop), ["feed_file", "service_date"], [_count()])
            .select("feed_file", "batch_time", "service_date", "n"))


def stream_punctuality(sdf: DataFrame, stop: int = STOP_PUNCTUALITY) -> DataFrame:
    """``feed_file, batch_time, ahead, behind, n``: rows per pair of 0/1 flags."""
    flagged = _stop(sdf, stop).select("feed_file", flag(arr.ahead()).alias("ahead"),
                                      flag(arr.behind()).alias("behind"))
    return (aggregate_per_trigger(flagged, ["feed_file", "ahead", "behind"], [_count()])
            .select("feed_file", "batch_time", "ahead", "behind", "n"))


def stream_timetable_counts(sdf: DataFrame, stop: int = STOP_TIMETABLE) -> DataFrame:
    """``feed_file, batch_time, day_of_week, scheduled_time, n``: flat, one row per time."""
    keys = ["feed_file", "day_of_week", "scheduled_time"]
    return (aggregate_per_trigger(_stop(sdf, stop), keys, [_count()])
            .select("feed_file", "batch_time", "day_of_week", "scheduled_time", "n"))


def stream_mean_wait(sdf: DataFrame, stop: int = STOP_MEAN_WAIT,
                     months: Sequence[int] = MONTHS) -> DataFrame:
    """``feed_file, batch_time, day_of_week, month, avg_wait_ms``."""
    rows = _stop(sdf, stop).where(F.col("expected_time").isNotNull()
                                  & F.month("service_date").isin([int(m) for m in months]))
    rows = rows.select("feed_file", "day_of_week", F.month("service_date").alias("month"),
                       arr.wait_ms().alias("wait_ms"))
    return (aggregate_per_trigger(rows, ["feed_file", "day_of_week", "month"],
                                  [F.avg("wait_ms").alias("avg_wait_ms")])
            .select("feed_file", "batch_time", "day_of_week", "month", "avg_wait_ms"))


def stream_punctuality_by_stop(sdf: DataFrame) -> DataFrame:
    """``feed_file, batch_time, station_number, ahead, behind, n_no_prediction``."""
    aggs = [F.count_if(arr.ahead()).alias("ahead"), F.count_if(arr.behind()).alias("behind"),
            F.count_if(F.col("expected_time").isNull()).alias("n_no_prediction")]
    return (aggregate_per_trigger(sdf, ["feed_file", "station_number"], aggs)
            .select("feed_file", "batch_time", "station_number", "ahead", "behind",
                    "n_no_prediction"))


def write_stream_csv(sdf: DataFrame, path: str, checkpoint: str,
                     sep: str = ";") -> DataStreamWriter:
    """Append-only ``sep``-delimited file sink.

    The file sink records committed files in its own log, so a restarted
    query never exposes a batch twice.
    """
    return (sdf.writeStream.format("csv").outputMode("append")
            .options(**csv_options(sep)).option("path", path)
            .option("checkpointLocation", checkpoint))
