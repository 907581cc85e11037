"""Named jobs over a folder of typed tables: ``job(spark, tables_dir) -> DataFrame``.

Each job loads the tables it needs from ``tables_dir`` (one ``<name>.parquet``
per table) and returns its analysis, lazily; a plain analysis takes its
parameters by name, such as ``stop=240101``.  The ingest jobs, the load and the
accident report are whole jobs: they write their outputs into a fresh folder
below the shared checkpoint folder, which the session must name, and return the
stored result.  The same names are accepted by ``python -m urbanpulse.cli``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.plans import accidents as acc
from urbanpulse.plans import arrivals as arr
from urbanpulse.plans import docks, feeds, reports, stations, vehicles
from urbanpulse.session import new_run_dir
from urbanpulse.sources import ingest, load, tables


def _job(plan: Callable[..., DataFrame], *inputs: Callable[[SparkSession, str], DataFrame]) -> Callable[..., DataFrame]:
    """An analysis as a job over a folder of tables; options are passed on to ``plan``."""
    def run(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
        return plan(*(read(spark, tables_dir) for read in inputs), **options)

    run.__name__ = run.__qualname__ = plan.__name__
    run.__doc__, run.plan = plan.__doc__, plan
    return run


def _readings(spark: SparkSession, d: str) -> DataFrame:
    return tables.dock_readings(spark, d)


def _polls(spark: SparkSession, d: str) -> DataFrame:
    return tables.arrival_polls(spark, d)


def _persons(spark: SparkSession, d: str) -> DataFrame:
    return tables.accident_persons(spark, d)


def _ingested(spark: SparkSession, label: str, result: ingest.IngestResult) -> DataFrame:
    """Write typed rows and quarantine; without a shared folder to write to, this fails."""
    return load.store_ingest(result, new_run_dir(spark, label)).rows


# --- docks ------------------------------------------------------------------------------------
dock_reading_count = _job(docks.dock_reading_count, _readings)
dock_station_count = _job(docks.dock_station_count, _readings)
dock_station_count_approx = _job(docks.dock_station_count_approx, _readings)
dock_station_names = _job(docks.dock_station_names, _readings)
dock_stations_by_longitude = _job(docks.dock_stations_by_longitude, _readings)
dock_station_mean_bikes = _job(docks.dock_station_mean_bikes, _readings)
dock_station_mean_docks = _job(docks.dock_station_mean_docks, _readings)
dock_empty_readings = _job(docks.dock_empty_readings, _readings)
dock_full_readings = _job(docks.dock_full_readings, _readings)
dock_top_empty_stations = _job(docks.dock_top_empty_stations, _readings)
dock_operative_day_readings = _job(docks.dock_operative_day_readings, _readings)
dock_daily_total = _job(docks.dock_daily_total, _readings)
dock_hourly_mean = _job(docks.dock_hourly_mean, _readings)
dock_run_outs = _job(docks.dock_run_outs, _readings)
dock_reading_gaps = _job(docks.dock_reading_gaps, _readings)
dock_unique_reading_count = _job(docks.dock_unique_reading_count, _readings)
dock_duplicate_readings = _job(docks.dock_duplicate_readings, _readings)
dock_run_outs_all_days = _job(docks.dock_run_outs_all_days, _readings)
dock_run_out_spells = _job(docks.dock_run_out_spells, _readings)
dock_leaders_all_scrapes = _job(docks.dock_leaders_all_scrapes, _readings)
dock_hourly_mean_all_days = _job(docks.dock_hourly_mean_all_days, _readings)
dock_station_daily_profile = _job(docks.dock_station_daily_profile, _readings)
dock_feed_quality = _job(docks.dock_feed_quality, _readings)
dock_station_moves = _job(docks.dock_station_moves, _readings)
dock_run_out_starts_by_hour = _job(docks.dock_run_out_starts_by_hour, _readings)
dock_run_out_summary = _job(docks.dock_run_out_summary, _readings)
dock_availability_by_hour = _job(docks.dock_availability_by_hour, _readings)
dock_station_directory = _job(stations.dock_station_directory, _readings)
dock_turnover = _job(stations.dock_turnover, _readings)
dock_nearest_bike_at_run_out = _job(stations.dock_nearest_bike_at_run_out, _readings)
dock_best_station = _job(docks.dock_best_station, _readings, tables.probe_times)
dock_best_stations_tied = _job(docks.dock_best_stations_tied, _readings, tables.probe_times)
dock_readings_at_probes = _job(docks.dock_readings_at_probes, _readings, tables.probe_times)


def dock_station_report(spark, d):
    return reports.dock_station_report(_readings(spark, d))


def dock_day_report(spark, d):
    return reports.dock_day_report(_readings(spark, d), tables.probe_times(spark, d))


# --- arrivals -----------------------------------------------------------------------------------
arrival_count = _job(arr.arrival_count, _polls)
arrival_service_days = _job(arr.arrival_service_days, _polls)
arrival_punctuality = _job(arr.arrival_punctuality, _polls)
arrival_timetable = _job(arr.arrival_timetable, _polls)
arrival_mean_wait = _job(arr.arrival_mean_wait, _polls)
arrival_service_days_by_stop = _job(arr.arrival_service_days_by_stop, _polls)
arrival_punctuality_by_stop = _job(arr.arrival_punctuality_by_stop, _polls)
arrival_timetable_by_stop = _job(arr.arrival_timetable_by_stop, _polls)
arrival_mean_wait_by_stop = _job(arr.arrival_mean_wait_by_stop, _polls)
arrival_delay_by_stop_hour = _job(arr.arrival_delay_by_stop_hour, _polls)
arrival_duplicate_polls = _job(arr.arrival_duplicate_polls, _polls)
arrival_feed_quality = _job(arr.arrival_feed_quality, _polls)
arrival_stop_names = _job(arr.arrival_stop_names, _polls)
arrival_late_share_by_week = _job(arr.arrival_late_share_by_week, _polls)
arrival_prediction_error_by_lead = _job(arr.arrival_prediction_error_by_lead, _polls)
arrival_headways = _job(arr.arrival_headways, _polls)
arrival_vehicle_log = _job(vehicles.arrival_vehicle_log, _polls)
arrival_excess_wait = _job(vehicles.arrival_excess_wait, _polls)


def arrival_report(spark, d):
    return reports.arrival_report(_polls(spark, d))


# --- accidents ----------------------------------------------------------------------------------
accident_streets = _job(acc.accident_streets, _persons)
accidents_by_weather = _job(acc.accidents_by_weather, _persons)
accidents_by_month = _job(acc.accidents_by_month, _persons)
accidents_by_age_range = _job(acc.accidents_by_age_range, _persons)
accidents_by_district = _job(acc.accidents_by_district, _persons)
accidents_by_street = _job(acc.accidents_by_street, _persons)


def accident_report(spark, d):
    """The long report; the street list and five ordered rankings are written beside it."""
    out = new_run_dir(spark, "accident_report")
    reports.write_accident_report(_persons(spark, d), out)
    return spark.read.parquet(f"{out}/report")


accidents_by_district_month = _job(acc.accidents_by_district_month, _persons)
accident_cases_by_district = _job(acc.accident_cases_by_district, _persons)
accident_street_variants = _job(acc.accident_street_variants, _persons)
accident_streets_folded = _job(acc.accident_streets_folded, _persons)
accident_vehicle_conflicts = _job(acc.accident_vehicle_conflicts, _persons)
accident_top_streets = _job(acc.accident_top_streets, _persons)
accident_street_count_approx = _job(acc.accident_street_count_approx, _persons)
accidents_by_vehicle_severity = _job(acc.accidents_by_vehicle_severity, _persons)


# --- raw feeds ----------------------------------------------------------------------------------
def feed_line_counts(spark, d):
    return feeds.feed_line_counts({f: tables.feed_lines(spark, d, f)
                                   for f in ("dock", "arrival", "accident")})


def load_city_feeds(spark, d, out=None):
    """All three feeds' stored lines as typed tables in a folder that every job can read, counted per file."""
    lines = {feed: tables.feed_lines(spark, d, feed) for feed in load.FEEDS}
    return load.load_feeds(lines, out or new_run_dir(spark, "city-feeds"))


def ingest_dock_feed(spark, d):
    """Typed readings from the stored dock feed lines; bad lines go to the quarantine."""
    return _ingested(spark, "ingest_dock_feed",
                     ingest.ingest_dock_feed(tables.feed_lines(spark, d, "dock")))


def ingest_arrival_feed(spark, d):
    """Typed polls from the stored arrival feed lines; bad lines go to the quarantine."""
    return _ingested(spark, "ingest_arrival_feed",
                     ingest.ingest_arrival_feed(tables.feed_lines(spark, d, "arrival")))


def ingest_accident_reports(spark, d):
    """Typed person rows from the stored accident feed lines; header copies are dropped."""
    return _ingested(spark, "ingest_accident_reports",
                     ingest.ingest_accident_reports(tables.feed_lines(spark, d, "accident")))


JOBS = {
    name: fn for name, fn in dict(globals()).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == __name__
}
