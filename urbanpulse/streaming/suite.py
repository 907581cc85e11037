"""The five per-batch arrival analyses started together on one watched folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from urbanpulse.sources.sinks import read_batch_outputs
from urbanpulse.streaming import per_batch as pb
from urbanpulse.streaming.runner import start_at_interval
from urbanpulse.streaming.sources import stream_arrivals

# Each analysis with the schema of the text it writes per batch.
ANALYSES = {
    "microbatch_count": (pb.microbatch_count, "feed_file string, n bigint"),
    "microbatch_service_days": (pb.microbatch_service_days, "feed_file string, n_days bigint"),
    "microbatch_punctuality": (pb.microbatch_punctuality,
                               "feed_file string, ahead bigint, behind bigint"),
    "microbatch_timetable": (pb.microbatch_timetable,
                             "feed_file string, day_of_week string, times string"),
    "microbatch_mean_wait": (pb.microbatch_mean_wait,
                             "feed_file string, day_of_week string, month int, "
                             "avg_wait_ms double"),
}


def batch_root(out_dir: str, name: str) -> str:
    return f"{out_dir}/{name}"


def per_batch_writer(spark: SparkSession, name: str, landing: str, out_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = 1,
                     label_column: str | None = None, display: bool = False):
    """Writer for one analysis: its own source, text folder per batch, optional display."""
    fn, _ = ANALYSES[name]
    sinks = [pb.text_folder_sink(batch_root(out_dir, name))]
    if display:
        sinks.insert(0, pb.display_sink())
    sdf = stream_arrivals(spark, landing, max_files_per_trigger, label_column)
    return pb.per_batch(sdf, fn, sinks, f"{checkpoint_dir}/{name}")


def start_arrival_suite(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                        interval: str = "10 seconds", max_files_per_trigger: int | None = 1,
                        label_column: str | None = None,
                        names: Sequence[str] = tuple(ANALYSES)) -> list[StreamingQuery]:
    """Start the per-batch analyses on one folder, each triggering every ``interval``.

    Stop them with :func:`urbanpulse.streaming.runner.stop_all`.
    """
    queries = []
    for name in names:
        writer = per_batch_writer(spark, name, landing, out_dir, checkpoint_dir,
                                  max_files_per_trigger, label_column,
                                  display=name == "microbatch_mean_wait")
        queries.append(start_at_interval(spark, writer, interval, name=name))
    return queries


def read_batches(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All per-batch text folders of one analysis, read back with its schema."""
    _, ddl = ANALYSES[name]
    return read_batch_outputs(spark, batch_root(out_dir, name), ddl).drop("batch_id")
