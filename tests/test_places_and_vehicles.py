"""Vehicles, waits, turnover and places on small tables, with answers worked out by hand or by a plain loop.

All stops, stations, streets and cases here are made up for the tests.
"""

import datetime as dt
import math
import random

from urbanpulse.plans import accidents, stations, vehicles
from urbanpulse.schemas import DOCK_READINGS

T = dt.datetime
POLLS = "station_number bigint, direction string, service_date date, query_time string, scheduled_time string, expected_time string"
DAY = dt.date(2016, 9, 5)


def _polls(spark, *rows):
    return spark.createDataFrame([(1, "north", DAY, *r) for r in rows], POLLS)


def test_vehicle_across_midnight_with_polls_sent_again(spark):
    rows = [("23:50:00", "00:02:00", "23:59:00"),  # polled before midnight, due after it
            ("23:55:00", "00:02:00", "00:04:00"), ("23:55:00", "00:02:00", "00:05:00"),
            ("23:58:00", "00:02:00", None)]
    log = vehicles.arrival_vehicle_log(_polls(spark, *rows, *rows)).collect()
    assert [tuple(r) for r in log] == [(
        1, "north", T(2016, 9, 6, 0, 2), 3, T(2016, 9, 5, 23, 50), T(2016, 9, 5, 23, 58),
        T(2016, 9, 6, 0, 5), 180, 360)]


def test_vehicle_twelve_hours_away_is_the_earlier_one(spark):
    log = vehicles.arrival_vehicle_log(_polls(spark, ("12:00:00", "00:00:00", "12:00:00"), ("12:00:00", "bad", None)))
    assert [(r.scheduled_at, r.expected_at, r.delay_s) for r in log.collect()] == [
        (T(2016, 9, 5), T(2016, 9, 4, 12), -43200)]


def test_vehicle_without_prediction_and_empty_table(spark):
    row = vehicles.arrival_vehicle_log(_polls(spark, ("08:00:00", "08:05:00", None))).first()
    assert (row.n_polls, row.expected_at, row.delay_s, row.swing_s) == (1, None, None, None)
    nothing = spark.createDataFrame([], POLLS)
    assert vehicles.arrival_vehicle_log(nothing).count() == vehicles.arrival_excess_wait(nothing).count() == 0


def test_bunched_vehicles_make_passengers_wait(spark):
    # Planned every 10 minutes; the second comes 8 minutes late: gaps of 18 and 2 minutes.
    late = _polls(spark, ("08:00:00", "08:10:00", "08:10:00"), ("08:00:00", "08:20:00", "08:28:00"),
                  ("08:00:00", "08:30:00", "08:30:00"))
    row = vehicles.arrival_excess_wait(late).first()
    assert (row.n_planned, row.n_predicted, row.planned_wait_s) == (2, 2, 300.0)
    assert row.predicted_wait_s == (1080**2 + 120**2) / 2400
    assert row.excess_wait_s == row.predicted_wait_s - 300


def test_equal_delays_cost_no_wait_and_no_gap_spans_two_days(spark):
    same = _polls(spark, ("23:30:00", "23:40:00", "23:55:00"), ("23:30:00", "23:50:00", "00:05:00"),
                  ("23:30:00", "00:10:00", "00:25:00"), ("23:30:00", "00:15:00", "00:30:00"))
    row = vehicles.arrival_excess_wait(same).first()
    assert (row.n_planned, row.n_predicted, row.excess_wait_s) == (2, 2, 0.0)


def _random_readings(seed):
    rng = random.Random(seed)
    rows = []
    for name in ("Quay", "Park", "Mill", "Mill "):
        for i in range(120):
            if rng.random() < 0.8:
                rows.append((rng.choice([0, 0, 0, 1]), name, rng.choice([None, 181.0, -8.4, -8.5, -8.45]),
                             rng.choice([51.9, 51.8]), T(2017, 8, 26, 21) + dt.timedelta(minutes=5 * i),
                             rng.choice([None, 0, 0, 0, 3, 7]), rng.choice([None, 2, 5])))
    return rows + rows[::7]


def test_turnover_equals_a_plain_loop(spark):
    rows = _random_readings(1)
    usable = {}
    for status, name, _, _, ts, bikes, _ in rows:
        if status == 0 and bikes is not None:
            usable[name, ts] = min(bikes, usable.get((name, ts), bikes))
    expected, last = {}, {}
    for (name, ts), bikes in sorted(usable.items()):
        if name in last:
            taken, returned, n = expected.get((name, ts.hour), (0, 0, 0))
            change = bikes - last[name]
            expected[name, ts.hour] = (taken + max(-change, 0), returned + max(change, 0), n + 1)
        last[name] = bikes
    found = stations.dock_turnover(spark.createDataFrame(rows, DOCK_READINGS)).collect()
    assert {(r.name, r.hour): (r.taken, r.returned, r.n_changes) for r in found} == expected


def _metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = [[math.radians(x) for x in p] for p in (a, b)]
    cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
    return 6_371_000 * math.acos(min(1.0, cosine))


def test_nearest_bike_equals_a_plain_loop(spark):
    rows = _random_readings(2)
    empties = {(r[1], r[4]) for r in rows if r[0] == 0 and r[5] == 0}
    placed = [r for r in rows if r[0] == 0 and r[2] is not None and abs(r[2]) <= 180]
    found = stations.dock_nearest_bike_at_run_out(spark.createDataFrame(rows, DOCK_READINGS)).collect()
    assert {(r.name, r.ts) for r in found} == {
        (n, t) for n, t in empties if (n, t - dt.timedelta(minutes=5)) not in empties}
    for r in found:
        here = min(((x[2], x[3]) for x in placed if (x[1], x[4], x[5]) == (r.name, r.ts, 0)), default=None)
        others = [(round(_metres(here, (x[2], x[3])), 1), x[1], -x[5]) for x in placed
                  if here and x[4] == r.ts and x[1] != r.name and (x[5] or 0) > 0]
        best = min(others, default=(None, None, None))
        assert (r.nearest_name, r.bikes_available) == (best[1], best[2] and -best[2])
        assert r.distance_m is best[0] is None or abs(r.distance_m - best[0]) < 1
    assert any(r.nearest_name for r in found) and not all(r.nearest_name for r in found)


def test_directory_joins_spellings(spark):
    rows = [(0, "Kent  Station", -8.0, 51.0, T(2017, 8, 1), 3, 4), (0, "KENT STATION ", None, 51.0, T(2017, 8, 3), None, 9),
            (1, "Kent  Station", -8.1, 51.0, T(2017, 8, 2), 5, 5), (2, "kent station", -8.2, 51.0, T(2017, 8, 2), 1, None)]
    found = stations.dock_station_directory(spark.createDataFrame(rows, DOCK_READINGS)).collect()
    assert [tuple(r) for r in found] == [(
        "kent station", "Kent  Station", 3, -8.2, 51.0, 10, T(2017, 8, 1), T(2017, 8, 3), 0)]


def test_folded_streets_and_vehicle_pairs(spark):
    rows = [("a", "CALL. MAYOR", "car"), ("a", "Calle  Mayor ", "car"), ("a", "CALLE MAYOR", "bicycle"),
            ("b", "CALL.MAYOR", "bicycle"), ("b", "CALL.", "car"), ("c", "CALLE", "car"), (None, "CALLE", "bus")]
    table = spark.createDataFrame(rows, "case_id string, street string, vehicle_type string")
    assert [tuple(r) for r in accidents.accident_streets_folded(table).collect()] == [
        ("calle", 3, 2, ["CALL.", "CALLE"]),
        ("calle mayor", 3, 3, ["CALL. MAYOR", "CALLE MAYOR", "Calle  Mayor "]), ("call.mayor", 1, 1, ["CALL.MAYOR"])]
    assert [tuple(r) for r in accidents.accident_vehicle_conflicts(table).collect()] == [("bicycle", "car", 2, 2, 3)]


def test_nearest_bike_makes_no_rows_of_station_pairs(spark):
    found = stations.dock_nearest_bike_at_run_out(spark.createDataFrame(_random_readings(2), DOCK_READINGS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NOT (name" not in plan and plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") <= 1
