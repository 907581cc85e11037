"""Clock changes, quotes in streams and missing output folders.  All rows are made up for the tests."""

import datetime as dt
import os

import pytest

from urbanpulse import jobs
from urbanpulse.operators import chain_spells, gap_to_previous
from urbanpulse.plans import arrivals
from urbanpulse.session import session_conf
from urbanpulse.sources import ingest_arrival_feed


def test_gaps_and_spells_ignore_the_hour_that_a_zone_skips(spark):
    start = dt.datetime(2017, 3, 26, 0, 50)
    rows = [("a", start + dt.timedelta(seconds=300 * i)) for i in range(8)]
    with session_conf(spark, {"spark.sql.session.timeZone": "Europe/Dublin"}):
        df = spark.createDataFrame(rows, "name string, ts timestamp_ntz")
        gaps = [r.gap_s for r in gap_to_previous(df, ["name"]).orderBy("ts").collect()]
        spells = chain_spells(df, ["name"]).collect()
    assert gaps == [None] + [300] * 7
    assert [s.n_readings for s in spells] == [8]


def test_ingest_jobs_need_a_folder_to_write_to(spark, data_root, monkeypatch):
    def missing(*_):
        raise RuntimeError("spark.checkpoint.dir is not set")

    monkeypatch.setattr(jobs, "new_run_dir", missing)
    for job in (jobs.ingest_dock_feed, jobs.ingest_arrival_feed, jobs.accident_report):
        with pytest.raises(RuntimeError):
            job(spark, f"{data_root}/sf0.001")


def test_duplicate_polls_within_and_across_files(spark):
    poll = (1, "Mill", "N", "Monday", dt.date(2016, 9, 5), "11:00:00", "11:05:00", None)
    other = (2, *poll[1:])
    polls = spark.createDataFrame(
        [(*poll, "a"), (*poll, "a"), (*poll, "b"), (*other, "a")],
        "station_number bigint, station_name string, direction string, day_of_week string, service_date date, "
        "query_time string, scheduled_time string, expected_time string, feed_file string")
    found = arrivals.arrival_duplicate_polls(polls)
    assert [(r.station_number, r.copies, r.n_files) for r in found.collect()] == [(1, 3, 2)]
