"""Ingest jobs on small hand-written feeds, including malformed lines.

All feed lines here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from urbanpulse.sources import (
    ingest_accident_reports, ingest_arrival_feed, ingest_dock_feed,
)


def lines_df(spark, lines, source_file="f1.csv"):
    rows = [(source_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


DOCK_LINES = [
    "0;Kent Station;-8.45;51.90;26-08-2017 23:58:00;0;10",
    "0;Quay;-8.47;51.89;27-08-2017 06:03:00;7;2;extra",
    "+1;;-8.47;51.89;27-08-2017 06:03:00;-0;2",
    "",
    "0;Quay;-8.47;51.89;27-08-2017 06:03:00;7",
    "0;Quay;-8.47;51.89;27-08-2017 06:03:00;n/a;2",
    "0;Quay;-8.47;51.89;27-08-2017 06:03:00;7.5;2",
    "0;Quay;-8.47;51.89;31-09-2017 06:03:00;7;2",
    "0;Quay;-8.47;51.89;27-08-2017 24:03:00;7;2",
    "0;Quay;-8.47;51.89;27-8-2017 06:03:00;7;2",
    '0;"Quay;Side";-8.47;51.89;27-08-2017 06:03:00;7;2',
    "0;Quay;;51.89;27-08-2017 06:03:00;7;2",
    "0;Quay;-8.47;51.89;27-08-2017 06:03:00;2147483648;2",
]


def test_dock_ingest_keeps_valid_lines_and_quarantines_the_rest(spark):
    result = ingest_dock_feed(lines_df(spark, DOCK_LINES))
    rows = {r.line_no: r for r in result.rows.collect()}
    rejected = {r.line_no: r.line for r in result.rejected.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert sorted(rejected) == list(range(4, 14))
    assert rejected[4] == "" and rejected[11] == DOCK_LINES[10]
    assert rows[1].ts == dt.datetime(2017, 8, 26, 23, 58)
    assert rows[1].longitude == -8.45 and rows[1].bikes_available == 0
    assert rows[3].status == 1 and rows[3].name == "" and rows[3].bikes_available == 0


def test_dock_ingest_drop_and_fail_modes(spark):
    lines = lines_df(spark, DOCK_LINES)
    dropped = ingest_dock_feed(lines, on_bad="drop")
    assert dropped.rejected is None and dropped.rows.count() == 3
    # Tasks run in parallel, so any bad line may be the first one met.
    bad_line = r"invalid dock line f1.csv:(4|5|6|7|8|9|10|11|12|13)\b"
    with pytest.raises((CapturedException, PySparkException), match=bad_line):
        ingest_dock_feed(lines, on_bad="fail").rows.collect()
    good = lines_df(spark, DOCK_LINES[:3])
    assert ingest_dock_feed(good, on_bad="fail").rows.count() == 3


ARRIVAL_LINES = [
    "1;Bridge;North;Monday;05/09/2016;11:55:00;12:00:00;12:05:00",
    "1;Bridge;North;Monday;5/9/2016;11:58:00;12:00:00;",
    "1;Bridge;North;Monday;05/09/2016;11:58:00;12:00:00;12:00:00;extra",
    "x1;Bridge;North;Monday;05/09/2016;11:58:00;12:00:00;12:00:00",
    "1;Bridge;North;Monday;31/09/2016;11:58:00;12:00:00;12:00:00",
    "1;Bridge;North;Monday;05/09/2016;24:00:00;12:00:00;12:00:00",
    "1;Bridge;North;Monday;05/09/2016;11:58:00;12:00:00",
    "1;Bridge;North;Monday;05/09/2016;11:58:00;12:00;12:00:00",
    "",
]


def test_arrival_ingest(spark):
    result = ingest_arrival_feed(lines_df(spark, ARRIVAL_LINES, "arrivals_20160905.csv"))
    rows = {r.line_no: r for r in result.rows.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2].service_date == dt.date(2016, 9, 5) and rows[2].expected_time is None
    assert rows[1].feed_file == "arrivals_20160905.csv" and rows[1].station_number == 1
    assert result.rejected.count() == 6


ACCIDENT_LINES = [
    "id;date;time;street;no;district;type;weather;vehicle;person;age;sex;injury",
    "A1;03/01/2019;10:00;Elm;1;Centre;crash;clear;car;driver;30-34;F;1",
    "A1;03/01/2019;10:00;Elm;1;Centre;crash;clear;car;passenger;18-20;M;",
    "id;date;time;street;no;district;type;weather;vehicle;person;age;sex;injury",
    "A2;9/2/2019;18:30;Peña;7;North;fall;;bike;driver;30-34",
    "A3;15/01/2020;07:45;Elm;4;Centre;crash;rain;van;driver;30-34;M;2",
    "A4;30/02/2019;07:45;Elm;4;Centre;crash;rain;van;driver",
    "A5;15/01/2020;07:45;Elm;4;Centre;crash;rain;van;driver",
]


def test_accident_ingest_drops_every_header_copy(spark):
    first = lines_df(spark, ACCIDENT_LINES[:4], "accidents_2019_01.csv")
    second = lines_df(spark, [ACCIDENT_LINES[0]] + ACCIDENT_LINES[4:], "accidents_2019_02.csv")
    result = ingest_accident_reports(first.unionByName(second))
    rows = sorted(result.rows.collect(), key=lambda r: (r.source_file, r.line_no))
    assert [r.case_id for r in rows] == ["A1", "A1", "A2", "A3"]
    assert rows[1].injury_severity == "" and rows[2].weather == ""
    assert rows[2].sex is None and rows[2].injury_severity is None
    assert rows[2].accident_date == dt.date(2019, 2, 9) and rows[2].street == "Peña"
    assert sorted(r.case_id for r in result.rejected.select(
        result.rejected.line.substr(1, 2).alias("case_id")).collect()) == ["A4", "A5"]


def test_accident_files_read_straight_from_disk(spark, tmp_path):
    from urbanpulse.sources.ingest import read_accident_feed

    folder = tmp_path / "acc"
    folder.mkdir()
    (folder / "accidents_2019_02.csv").write_text("\n".join(
        [ACCIDENT_LINES[0]] + ACCIDENT_LINES[4:]) + "\n", encoding="utf-8")
    (folder / "accidents_2019_01.csv").write_text("\n".join(ACCIDENT_LINES[:4]) + "\n",
                                                  encoding="utf-8")
    result = read_accident_feed(spark, str(folder))
    assert sorted(r.case_id for r in result.rows.collect()) == ["A1", "A1", "A2", "A3"]
    assert result.rejected.count() == 2
