"""From raw feed files to the tables that jobs read, and to an answer for a chosen stop.

All feed lines here are made up for the tests.
"""

import pytest

from urbanpulse import jobs
from urbanpulse.sources.load import load_feeds

ARRIVALS = [
    "240561;Bridge;North;Monday;05/09/2016;11:55:00;12:00:00;12:05:00",
    "240561;Bridge;North;Monday;05/09/2016;11:56:00;12:00:00;11:59:00",
    "240999;Quay;South;Monday;05/09/2016;11:55:00;12:00:00;",
    "240561;Bridge;North;Monday;05/09/2016;11:57:00;12:00:00;12:05:00\r",
    "not;valid",
]
ACCIDENTS = ["case;date;more", "A1;01/02/2019;9:30;LONG STREET;4;North;crash;clear;car;driver;25-29;m;7", "case;date;more", "A2;x"]


def numbered(spark, lines, file="f1.csv"):
    return spark.createDataFrame([(file, i, line) for i, line in enumerate(lines, 1)], "source_file string, line_no int, line string")


def test_a_load_accounts_for_every_line_and_can_run_again(spark, tmp_path):
    lines = {"arrival": numbered(spark, ARRIVALS), "accident": numbered(spark, ACCIDENTS),
             "dock": numbered(spark, ["0;Quay;1;2;27-08-2017 06:03:00;7;2\r", ""], "empty.csv")}
    folder = str(tmp_path / "tables")
    expected = {("arrival", "f1.csv", 5, 3, 2, 0), ("accident", "f1.csv", 4, 1, 1, 2), ("dock", "empty.csv", 2, 0, 2, 0)}
    before = None
    for _ in range(2):
        assert set(map(tuple, load_feeds(lines, folder).collect())) == expected
        files = {f for f in (tmp_path / "tables").rglob("*.parquet") if f.is_file()}
        assert before in (None, files)
        before = files
        assert jobs.arrival_count(spark, folder).first().n == 3
        assert jobs.accident_streets(spark, folder).first().street == "LONG STREET"
        assert jobs.dock_reading_count(spark, folder).first().n == 0
    rejected = spark.read.parquet(f"{folder}/quarantine/arrival").collect()
    assert {(r.source_file, r.line_no, r.line) for r in rejected} == {("f1.csv", 4, ARRIVALS[3]), ("f1.csv", 5, ARRIVALS[4])}
    with pytest.raises(ValueError, match="new folder"):
        load_feeds({"arrival": numbered(spark, ARRIVALS[:2])}, folder)
