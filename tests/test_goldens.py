"""Analyses on small hand-built tables with answers worked out by hand.

Every station, stop and accident row here is made up for the tests.
"""

import datetime as dt

import pytest

from urbanpulse.plans import accidents as acc
from urbanpulse.plans import arrivals as arr
from urbanpulse.plans import docks
from urbanpulse.schemas import ACCIDENT_PERSONS, ARRIVAL_POLLS, DOCK_READINGS

T = dt.datetime


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        (0, "Kent Station", -8.45, 51.90, T(2017, 8, 26, 23, 58), 0, 10),
        (0, "Kent Station", -8.45, 51.90, T(2017, 8, 27, 0, 3), 0, 10),
        (0, "Kent Station", -8.45, 51.90, T(2017, 8, 27, 6, 8), 0, 10),
        (0, "Kent Station", -8.45, 51.90, T(2017, 8, 27, 6, 3), 0, 10),
        (0, "Kent Station", -8.45, 51.90, T(2017, 8, 27, 6, 12), 0, 10),
        (1, "Kent Station", -8.45, 51.90, T(2017, 8, 27, 6, 17), 0, 10),
        (0, "Kent Station", -8.45, 51.90, T(2017, 8, 27, 6, 22), 0, 10),
        (0, "Kent Station", -8.45, 51.90, T(2017, 8, 27, 8, 58), 4, 6),
        (0, "Quay", -8.47, 51.89, T(2017, 8, 27, 6, 3), 7, 2),
        (0, "Quay", -8.47, 51.89, T(2017, 8, 27, 6, 8), 4, 5),
        (0, "Quay", -8.47, 51.89, T(2017, 8, 27, 8, 58), 9, 0),
        (0, "Park", -8.49, 51.88, T(2017, 8, 27, 6, 3), 7, 3),
    ]
    return spark.createDataFrame(rows, DOCK_READINGS)


@pytest.fixture(scope="module")
def probes(spark):
    times = ["06:03:00", "06:03:00", "08:58:00", "12:43:00", "6:03:00"]
    return spark.createDataFrame([(t,) for t in times], "probe_time string")


def test_dock_counts_and_lists(readings):
    assert docks.dock_reading_count(readings).first().n == 12
    assert docks.dock_station_count(readings).first().n_stations == 3
    assert [r.name for r in docks.dock_stations_by_longitude(readings).collect()] == \
        ["Kent Station", "Quay", "Park"]
    assert docks.dock_station_mean_bikes(readings).first().avg_bikes == 0.5
    assert docks.dock_station_mean_docks(readings).first().avg_docks == 9.5
    assert docks.dock_station_mean_bikes(readings, "Nowhere").count() == 0


def test_dock_day_analyses(readings):
    assert [tuple(r) for r in docks.dock_empty_readings(readings).collect()] == \
        [("Kent Station", 6)]
    assert [tuple(r) for r in docks.dock_daily_total(readings).collect()] == \
        [("Quay", 20), ("Park", 7), ("Kent Station", 4)]
    assert [tuple(r) for r in docks.dock_hourly_mean(readings).collect()] == [
        ("Kent Station", 0, 0.0), ("Kent Station", 6, 0.0), ("Kent Station", 8, 4.0),
        ("Park", 6, 7.0), ("Quay", 6, 5.5), ("Quay", 8, 9.0)]


def test_dock_run_outs_break_on_midnight_gaps_and_outages(readings):
    got = [(r.ts.strftime("%H:%M"), r.name) for r in docks.dock_run_outs(readings).collect()]
    assert got == [("00:03", "Kent Station"), ("06:03", "Kent Station"),
                   ("06:12", "Kent Station"), ("06:22", "Kent Station")]
    spells = {(r.start_ts.strftime("%d %H:%M"), r.end_ts.strftime("%H:%M"), r.n_readings)
              for r in docks.dock_run_out_spells(readings).collect()}
    assert spells == {("26 23:58", "00:03", 2), ("27 06:03", "06:08", 2),
                      ("27 06:12", "06:12", 1), ("27 06:22", "06:22", 1)}


def test_dock_best_stations(readings, probes):
    best = [(r.ts.strftime("%H:%M"), r.name, r.bikes_available)
            for r in docks.dock_best_station(readings, probes).collect()]
    assert best == [("06:03", "Park", 7), ("08:58", "Quay", 9)]
    tied = [(r.ts.strftime("%H:%M"), r.name, r.bikes_available)
            for r in docks.dock_best_stations_tied(readings, probes).collect()]
    assert tied == [("06:03", "Park", 7), ("06:03", "Quay", 7)]
    at_probes = docks.dock_readings_at_probes(readings, probes)
    assert at_probes.where("probe_time = '06:03:00'").count() == 6
    assert at_probes.count() == 6 + 2


@pytest.fixture(scope="module")
def polls(spark):
    rows = [
        (1, "Bridge", "North", "Monday", dt.date(2016, 9, 5), "11:55:00", "12:00:00", "12:05:00"),
        (1, "Bridge", "North", "Monday", dt.date(2016, 9, 5), "11:58:00", "12:00:00", "12:00:00"),
        (1, "Bridge", "North", "Monday", dt.date(2016, 10, 3), "08:00:00", "08:10:00", "08:08:00"),
        (1, "Bridge", "North", "Tuesday", dt.date(2016, 11, 1), "23:55:00", "23:58:00", "00:02:00"),
        (1, "Bridge", "North", "Friday", dt.date(2016, 12, 9), "09:00:00", "09:10:00", "09:15:00"),
        (1, "Bridge", "North", "Friday", dt.date(2016, 12, 9), "09:00:00", "09:10:00", None),
        (2, "Mill", "South", "Monday", dt.date(2016, 9, 5), "10:00:00", "10:05:00", "10:06:00"),
    ]
    return spark.createDataFrame([(*r, "arrivals_20161209.csv") for r in rows], ARRIVAL_POLLS)


def test_arrival_analyses(polls):
    assert arr.arrival_count(polls).first().n == 7
    assert arr.arrival_service_days(polls, 1).first().n_days == 4
    assert arr.arrival_service_days(polls, 99).first().n_days == 0
    assert tuple(arr.arrival_punctuality(polls, 1).first()) == (3, 2)
    assert tuple(arr.arrival_punctuality(polls, 99).first()) == (0, 0)
    timetable = {r.day_of_week: r.times for r in arr.arrival_timetable(polls, 1).collect()}
    assert timetable == {"Monday": ["08:10:00", "12:00:00"], "Tuesday": ["23:58:00"],
                         "Friday": ["09:10:00"]}
    wait = [tuple(r) for r in arr.arrival_mean_wait(polls, 1).collect()]
    assert wait == [("Tuesday", 11, -85_980_000.0), ("Monday", 9, 360_000.0),
                    ("Monday", 10, 480_000.0)]
    by_stop = {r.station_number: tuple(r)[1:]
               for r in arr.arrival_punctuality_by_stop(polls).collect()}
    assert by_stop == {1: (3, 2, 1), 2: (0, 1, 0)}
    delay = {(r.station_number, r.hour): (r.n, r.max_delay_s)
             for r in arr.arrival_delay_by_stop_hour(polls).collect()}
    assert delay[(1, 23)] == (1, 240) and delay[(1, 12)] == (2, 300)


@pytest.fixture(scope="module")
def persons(spark):
    base = ["crash", "car", "driver", "30-34", "F", "1"]
    rows = [
        ("A1", dt.date(2019, 1, 3), "10:00", "Elm", "1", "Centre", "clear"),
        ("A1", dt.date(2019, 1, 3), "10:00", "Elm", "1", "Centre", "clear"),
        ("A2", dt.date(2019, 2, 9), "18:30", "Peña", "7", "North", ""),
        ("A3", dt.date(2020, 1, 15), "07:45", "Elm ", "4", "Centre", "rain"),
        ("A4", None, "07:45", "elm", "4", None, None),
    ]
    full = [(c, d, t, s, n, di, base[0], w, base[1], base[2], base[3], base[4], base[5])
            for c, d, t, s, n, di, w in rows]
    return spark.createDataFrame(full, ACCIDENT_PERSONS)


def test_accident_rankings(persons):
    assert [tuple(r) for r in acc.accidents_by_weather(persons).collect()] == \
        [("clear", 2), ("", 1), ("rain", 1), (None, 1)]
    assert [tuple(r) for r in acc.accidents_by_month(persons).collect()] == \
        [(1, 3), (2, 1), (None, 1)]
    assert {tuple(r) for r in acc.accident_cases_by_district(persons).collect()} == \
        {("Centre", 2, 3), ("North", 1, 1), (None, 1, 1)}
    variants = acc.accident_street_variants(persons).collect()
    assert [(r.folded, r.variants, r.n_variants, r.n) for r in variants] == \
        [("elm", ["Elm", "Elm ", "elm"], 3, 4)]
    report = {(r.report, r.value): r.n for r in acc.accident_report(persons).collect()}
    assert report[("month", "1")] == 3 and report[("weather", None)] == 1
    for name, _ in acc.REPORT_KEYS:
        assert sum(n for (k, _), n in report.items() if k == name) == 5


def test_reports_share_one_pass(spark, readings, probes):
    from urbanpulse.plans import reports

    station = {(r.section, r.key): r.value
               for r in reports.dock_station_report(readings, "Quay").collect()}
    assert station[("reading_count", None)] == 12 and station[("station_count", None)] == 3
    assert station[("mean_bikes", "Quay")] == 20 / 3 and station[("mean_docks", "Quay")] == 7 / 3
    day = reports.dock_day_report(readings, probes).collect()
    run_outs = sorted(r.detail for r in day if r.section == "run_out")
    assert len(run_outs) == 4 and run_outs[0].endswith("00:03:00")
    best = {(r.detail[11:16], r.key) for r in day if r.section == "best_station"}
    assert best == {("06:03", "Park"), ("08:58", "Quay")}


def test_arrival_report_sections(spark, polls):
    from urbanpulse.plans import reports

    rows = reports.arrival_report(polls, 1, 1, 1, 1).collect()
    got = {(r.section, r.key, r.detail): r.value for r in rows}
    assert got[("count", None, None)] == 7
    assert got[("service_days", "1", None)] == 4
    assert got[("ahead", "1", None)] == 3 and got[("behind", "1", None)] == 2
    assert got[("timetable", "Monday", "08:10:00,12:00:00")] == 2
    assert got[("mean_wait", "Tuesday", "11")] == -85_980_000
