"""Reports that stay up to date while feed files land, whatever their order.

State kept in the checkpoint remembers what has been seen.  Each trigger appends the rows that changed,
marked with its batch; a reader takes the newest row of each key.  A batch that is replayed after a
failure appends the same rows again, which changes nothing, so no file is ever replaced or deleted.
Rejected lines go to a quarantine through a stream of their own with Spark's file sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import DataStreamWriter

from urbanpulse.plans.arrivals import ahead, behind, wait_ms
from urbanpulse.schemas import ARRIVAL_FEED_FIELDS
from urbanpulse.sources.ingest import IngestResult, ingest_arrival_feed, ingest_dock_feed

STOP_REPORT = ("station_number bigint, n_polls bigint, n_days bigint, ahead bigint, behind bigint, "
               "n_no_prediction bigint, avg_wait_ms double")
DOCK_BOARD = ("name string, ts timestamp_ntz, status int, bikes_available int, docks_available int, "
              "empty_since timestamp_ntz")
# What the stream of the dock board keeps: one row per station and day.
DOCK_DAYS = ("name string, day date, latest struct<ts: timestamp_ntz, status: bigint, bikes: bigint, docks: bigint>, "
             "other timestamp_ntz, first_empty timestamp_ntz")


def _parsed(lines: DataFrame, parse) -> IngestResult:
    """A line stream as typed rows and rejected lines; lines of a stream have no numbers."""
    return parse(lines.withColumn("line_no", F.lit(None).cast("int")))


def write_updates(updates: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """A writer that appends each trigger's changed rows to ``folder``, with their ``batch_id``."""
    def append(rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(folder)

    return updates.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)


def _newest(spark: SparkSession, folder: str, schema: str, n_keys: int) -> DataFrame:
    """The newest row for each value of the first ``n_keys`` columns; empty before the first trigger."""
    declared = T.StructType.fromDDL(schema)
    try:
        updates = spark.read.schema(T.StructType([*declared.fields, T.StructField("batch_id", T.LongType())])).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], declared)
    row = F.struct(*declared.names)
    return updates.groupBy(*declared.names[:n_keys]).agg(F.max_by(row, "batch_id").alias("row")).select("row.*")


def read_newest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The report as of the last trigger, one row per key, the first column of ``schema``."""
    if schema == DOCK_BOARD:
        return _board(_newest(spark, folder, DOCK_DAYS, n_keys=2))
    return _newest(spark, folder, schema, n_keys=1)


def write_rejected(lines: DataFrame, parse, folder: str, checkpoint: str) -> DataStreamWriter:
    """A writer that appends the lines which ``parse`` rejects to ``folder``: ``source_file, line``."""
    rejected = _parsed(lines, parse).rejected.select("source_file", "line")
    return rejected.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)


def arrival_live_stop_report(lines: DataFrame) -> DataFrame:
    """One running row per stop from a stream of arrival-board ``lines`` (``source_file, line``).

    Polls equal in all eight fields are one, however often and in whatever files they come; each
    distinct poll stays in the state, so a large feed needs a state store on disk (RocksDB).  Counts
    distinct polls and service dates, arrivals on time or ahead, behind and without a prediction, and
    the mean time from the poll to the predicted arrival.
    """
    polls = _parsed(lines, ingest_arrival_feed).rows.select(*ARRIVAL_FEED_FIELDS).dropDuplicates()
    return polls.groupBy("station_number").agg(
        F.count("*").alias("n_polls"), F.size(F.collect_set("service_date")).cast("bigint").alias("n_days"),
        F.count_if(ahead()).alias("ahead"), F.count_if(behind()).alias("behind"),
        F.count_if(F.col("expected_time").isNull()).alias("n_no_prediction"), F.avg(wait_ms()).alias("avg_wait_ms"))


def dock_live_board(lines: DataFrame) -> DataFrame:
    """Every station's days from a stream of dock-status ``lines`` (``source_file, line``), for the live board.

    :func:`read_newest` makes the board of them: the latest state of every station, and ``empty_since``,
    the first instant from which on all its readings are operative and without bikes.  Of several readings
    at a station's latest instant the smallest counts, by status, bikes and free docks.  Readings may come
    late and repeatedly.  The state holds a day's latest reading, its last one that is not empty and its
    empty instants, so a trigger costs no more for a long history; that needs a state store on disk (RocksDB).
    """
    # Rejected lines have no name and form one group, which the board leaves out: filtering them
    # here would parse every line twice.
    readings = _parsed(lines, ingest_dock_feed).checked
    empty = (F.col("status") == 0) & (F.col("bikes_available") == 0)
    smallest_first = [(-F.col(c).cast("bigint")).alias(n) for c, n in
                      (("status", "status"), ("bikes_available", "bikes"), ("docks_available", "docks"))]
    days = readings.groupBy("name", F.to_date("ts").alias("day")).agg(
        F.max(F.struct("ts", *smallest_first)).alias("latest"), F.max(F.when(~empty, F.col("ts"))).alias("other"),
        F.collect_set(F.when(empty, F.col("ts"))).alias("empties"))
    since = F.filter("empties", lambda ts: F.col("other").isNull() | (ts > F.col("other")))
    return days.select("name", "day", "latest", "other", F.array_min(since).alias("first_empty"))


def _board(days: DataFrame) -> DataFrame:
    """One row per station from its days; empty instants count from the last reading of any day that is not empty."""
    stations = days.where("name IS NOT NULL").groupBy("name").agg(
        F.max("latest").alias("latest"), F.max("other").alias("other"), F.collect_list("first_empty").alias("empties"))
    since = F.filter("empties", lambda ts: F.col("other").isNull() | (ts > F.col("other")))
    return stations.select(
        "name", "latest.ts", *[(-F.col(f"latest.{n}")).cast("int").alias(c) for n, c in
                               (("status", "status"), ("bikes", "bikes_available"), ("docks", "docks_available"))],
        F.array_min(since).alias("empty_since"))
