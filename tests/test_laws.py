"""Laws that hold on the stored tables whatever their content."""

import random

from pyspark.sql import functions as F

from urbanpulse import jobs
from urbanpulse.sources import ingest_arrival_feed, ingest_dock_feed
from urbanpulse.sources import tables


def test_rankings_sum_to_the_row_count(spark, data_root):
    folder = f"{data_root}/odd"
    total = tables.accident_persons(spark, folder).count()
    for name in ("accidents_by_weather", "accidents_by_month", "accidents_by_age_range",
                 "accidents_by_district", "accidents_by_street"):
        assert jobs.JOBS[name](spark, folder).agg(F.sum("n")).first()[0] == total


def test_punctuality_counts_cover_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    per_stop = jobs.arrival_punctuality_by_stop(spark, folder)
    counts = tables.arrival_polls(spark, folder).groupBy("station_number").count()
    joined = per_stop.join(counts, "station_number")
    covered = F.col("ahead") + F.col("behind") + F.col("n_no_prediction")
    bad = joined.where(covered != F.col("count"))
    assert bad.count() == 0 and joined.count() == counts.count()


def test_run_out_spells_cover_every_empty_instant(spark, data_root):
    folder = f"{data_root}/odd"
    spells = jobs.dock_run_out_spells(spark, folder)
    starts = jobs.dock_run_outs_all_days(spark, folder)
    assert sorted(map(tuple, spells.select("start_ts", "name").collect())) == \
        sorted(map(tuple, starts.collect()))
    readings = tables.dock_readings(spark, folder)
    empty = readings.where("status = 0 AND bikes_available = 0").select("name", "ts").distinct()
    assert spells.agg(F.sum("n_readings")).first()[0] == empty.count()


def test_every_line_lands_in_exactly_one_output(spark):
    # Lines made up for the test from valid and broken fragments.
    rng = random.Random(11)
    pieces = ["0", "1", "-3", "+2", "x", "", "7.5", "Quay", "-8.45", "51.9", "27-08-2017 06:03:00",
              "31-09-2017 06:03:00", "05/09/2016", "12:00:00", "24:00:00", '"a;b"']
    lines = [";".join(rng.choice(pieces) for _ in range(rng.randrange(0, 10))) for _ in range(400)]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)],
                               "source_file string, line_no int, line string")
    for ingest in (ingest_dock_feed, ingest_arrival_feed):
        result = ingest(df)
        kept = {r.line_no for r in result.rows.select("line_no").collect()}
        rejected = {r.line_no for r in result.rejected.select("line_no").collect()}
        assert kept.isdisjoint(rejected) and kept | rejected == set(range(1, 401))


def test_station_report_agrees_with_the_single_queries(spark, data_root):
    from urbanpulse.plans import docks, reports

    readings = tables.dock_readings(spark, f"{data_root}/odd")
    station = readings.select("name").orderBy("name").first().name
    report = reports.dock_station_report(readings, station).collect()
    by = {}
    for r in report:
        by.setdefault(r.section, []).append(r)
    assert by["reading_count"][0].value == docks.dock_reading_count(readings).first().n
    assert by["station_count"][0].value == docks.dock_station_count(readings).first().n_stations
    assert sorted(r.key for r in by["station"]) == \
        sorted(r.name for r in docks.dock_station_names(readings).collect())
    assert sorted((r.key, r.value) for r in by["longitude"]) == \
        sorted(map(tuple, docks.dock_stations_by_longitude(readings).collect()))
    mean = docks.dock_station_mean_bikes(readings, station).first().avg_bikes
    assert abs(by["mean_bikes"][0].value - mean) < 1e-9
