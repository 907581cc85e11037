"""Entry-point reports: several answers from one run, as one long table.

Each report unions its sections into a single DataFrame, so one action runs
them together and Spark reuses identical scans and shuffles across sections.
``write_report`` stores a report's sections as separate tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from urbanpulse.plans import accidents as acc
from urbanpulse.plans import arrivals as arr
from urbanpulse.plans import docks
from urbanpulse.session import cut_lineage

_LONG = ["section", "key", "detail", "value"]


def _section(df: DataFrame, name: str, key=None, detail=None, value=None) -> DataFrame:
    def text(c):
        return (F.col(c) if isinstance(c, str) else c).cast("string") if c is not None \
            else F.lit(None).cast("string")
    v = (F.col(value) if isinstance(value, str) else value) if value is not None else F.lit(None)
    return df.select(F.lit(name).alias("section"), text(key).alias("key"),
                     text(detail).alias("detail"), v.cast("double").alias("value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dock_station_report(readings: DataFrame, station: str = docks.DEFAULT_STATION) -> DataFrame:
    """Reading count, station count, station list, stations by longitude and one station's means.

    All sections derive from one per-(name, longitude) aggregate, written once
    to the checkpoint folder, so the feed is scanned and shuffled once.
    """
    g = cut_lineage(readings.groupBy("name", "longitude").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bikes_available").alias("sb"), F.count("bikes_available").alias("cb"),
        F.sum("docks_available").alias("sd"), F.count("docks_available").alias("cd")))
    per_name = g.groupBy("name").agg(F.sum("sb").alias("sb"), F.sum("cb").alias("cb"),
                                     F.sum("sd").alias("sd"), F.sum("cd").alias("cd"))
    one = per_name.where(F.col("name") == station)
    return _union([
        _section(g.agg(F.sum("n").alias("n")), "reading_count", value="n"),
        _section(per_name.agg(F.count(F.lit(1)).alias("n")), "station_count", value="n"),
        _section(per_name, "station", key="name"),
        _section(g.where(F.col("longitude").isNotNull()), "longitude", key="name",
                 value="longitude"),
        _section(one, "mean_bikes", key="name", value=F.col("sb") / F.col("cb")),
        _section(one, "mean_docks", key="name", value=F.col("sd") / F.col("cd")),
    ])


def dock_day_report(readings: DataFrame, probes: DataFrame,
                    day: dt.date | str = docks.DEFAULT_DAY) -> DataFrame:
    """Empty counts, daily totals, hourly means, run-outs and best stations for one day.

    The day's operative readings feed all sections; they are written once to
    the checkpoint folder, so the feed is scanned once.
    """
    day_rows = cut_lineage(docks.dock_operative_day_readings(readings, day))
    return _union([
        _section(docks.dock_empty_readings(day_rows), "empty_readings", key="name", value="n"),
        _section(docks.dock_daily_total(day_rows, day), "daily_total", key="name",
                 value="total_bikes"),
        _section(docks.dock_hourly_mean(day_rows, day), "hourly_mean", key="name",
                 detail="hour", value="avg_bikes"),
        _section(docks.dock_run_outs(day_rows, day), "run_out", key="name", detail="ts"),
        _section(docks.dock_best_station(day_rows, probes, day), "best_station", key="name",
                 detail="ts", value="bikes_available"),
    ])


def arrival_report(polls: DataFrame, service_days_stop: int = arr.STOP_SERVICE_DAYS,
                   punctuality_stop: int = arr.STOP_PUNCTUALITY,
                   timetable_stop: int = arr.STOP_TIMETABLE,
                   mean_wait_stop: int = arr.STOP_MEAN_WAIT,
                   months: Sequence[int] = arr.MONTHS) -> DataFrame:
    """Row count, service days, punctuality, timetable and mean wait for the chosen stops.

    The chosen stops' rows are cut out once and written to the checkpoint
    folder; the four stop sections read that copy, so the feed is scanned
    twice in all (once more for the total count).
    """
    stops = sorted({service_days_stop, punctuality_stop, timetable_stop, mean_wait_stop})
    chosen = cut_lineage(polls.where(F.col("station_number").isin(stops)))
    punct = arr.arrival_punctuality(chosen, punctuality_stop)
    return _union([
        _section(arr.arrival_count(polls), "count", value="n"),
        _section(arr.arrival_service_days(chosen, service_days_stop), "service_days",
                 key=F.lit(service_days_stop), value="n_days"),
        _section(punct, "ahead", key=F.lit(punctuality_stop), value="ahead"),
        _section(punct, "behind", key=F.lit(punctuality_stop), value="behind"),
        _section(arr.arrival_timetable(chosen, timetable_stop), "timetable", key="day_of_week",
                 detail=F.array_join("times", ","), value=F.size("times")),
        _section(arr.arrival_mean_wait(chosen, mean_wait_stop, months), "mean_wait",
                 key="day_of_week", detail="month", value="avg_wait_ms"),
    ])


def accident_report(accidents: DataFrame) -> DataFrame:
    """``report, value, n``: the five rankings in one long table (see :mod:`accidents`)."""
    return acc.accident_report(accidents)


def write_report(report: DataFrame, out_dir: str, section_col: str = "section") -> list[str]:
    """Store a long report once, then each section as its own table.

    The long table is written first and the sections are read back from it,
    so the report's inputs are scanned once whatever the number of sections.
    """
    spark = report.sparkSession
    long_path = f"{out_dir}/all"
    report.write.parquet(long_path)
    stored = spark.read.parquet(long_path)
    names = [r[0] for r in stored.select(section_col).distinct().collect()]
    paths = []
    for name in sorted(n for n in names if n is not None):
        path = f"{out_dir}/{name}"
        stored.where(F.col(section_col) == name).drop(section_col).write.parquet(path)
        paths.append(path)
    return paths


def write_accident_report(accidents: DataFrame, out_dir: str) -> list[str]:
    """Write the street list and the five rankings, each ordered by count then key.

    The input is read once (into the long report); every output is cut from
    that stored table.
    """
    spark = accidents.sparkSession
    long_path = f"{out_dir}/report"
    acc.accident_report(accidents).write.parquet(long_path)
    stored = spark.read.parquet(long_path)
    paths = []
    streets = stored.where(F.col("report") == "street").select(F.col("value").alias("street"))
    streets.write.parquet(f"{out_dir}/streets")
    paths.append(f"{out_dir}/streets")
    for name, _ in acc.REPORT_KEYS:
        path = f"{out_dir}/by_{name}"
        acc.report_ranking(stored, name).write.parquet(path)
        paths.append(path)
    return paths
