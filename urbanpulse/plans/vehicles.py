"""Vehicles behind the arrival boards, and what their passengers wait.

A board shows the same vehicle again and again until it has passed, with clock times that carry no
date.  Here the clock times get the date that puts them nearest to the poll, and the polls of a
vehicle become one row.  The ``*_SQL`` constants state each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from urbanpulse.functions.time import clock_seconds
from urbanpulse.plans.arrivals import _secs_sql

VEHICLE = ["station_number", "direction", "scheduled_at"]


def _later(instant: Column | str, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, F.col(instant) if isinstance(instant, str) else instant)


def arrival_vehicle_log(polls: DataFrame) -> DataFrame:
    """One row per vehicle and stop: its polls, last predicted arrival, final delay and swing.

    A vehicle is a stop, direction and scheduled instant.  The scheduled instant is the one with
    that clock time nearest to the poll, the expected instant the one nearest to the scheduled; of
    two exactly twelve hours away the earlier holds.  ``delay_s`` is that of the latest poll with a
    prediction (the largest, if several share its instant), ``swing_s`` the range of all
    predictions.  Repeated and re-sent polls change nothing.  Polls without a readable poll or
    scheduled time belong to no vehicle.

    Rows are dealt by vehicle once, which serves both aggregates; a busy stop spreads over all tasks.
    """
    clocks = polls.select("station_number", "direction", F.col("service_date").cast("timestamp_ntz").alias("day"), *[
        clock_seconds(f"{c}_time").alias(c) for c in ("query", "scheduled", "expected")])
    nearest = lambda clock, other: F.pmod(F.col(clock) - F.col(other) + 43200, F.lit(86400)) - 43200
    seen = (clocks.where("day is not null and query is not null and scheduled is not null")
            .select("station_number", "direction",
                    _later("day", F.col("query") + nearest("scheduled", "query")).alias("scheduled_at"),
                    _later("day", F.col("query")).alias("polled_at"),
                    nearest("expected", "scheduled").cast("bigint").alias("delay_s")).repartition(*VEHICLE))
    by_poll = seen.groupBy(*VEHICLE, "polled_at").agg(
        F.max("delay_s").alias("most"), F.min("delay_s").alias("least"))
    predicted_at = F.when(F.col("most").isNotNull(), F.col("polled_at"))
    return (by_poll.groupBy(*VEHICLE).agg(
        F.count(F.lit(1)).alias("n_polls"), F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"), F.max_by("most", predicted_at).alias("delay_s"),
        (F.max("most") - F.min("least")).alias("swing_s"))
        .select(*VEHICLE, "n_polls", "first_polled_at", "last_polled_at",
                _later("scheduled_at", F.col("delay_s")).alias("expected_at"), "delay_s", "swing_s"))


def _nearest_sql(instant: str, clock: str) -> str:
    """The instant with a clock time nearest to another: the best of the day before, the day and the next."""
    return (f"list_sort(list_transform([-1, 0, 1], lambda d: {{'away': abs(epoch(date_trunc('day', {instant}))"
            f" + d * 86400 + {_secs_sql(clock)} - epoch({instant})), 'at': date_trunc('day', {instant})"
            f" + to_days(CAST(d AS INTEGER)) + to_seconds({_secs_sql(clock)})}}))[1].at")


ARRIVAL_VEHICLE_LOG_SQL = f"""
WITH p AS (SELECT DISTINCT station_number, direction, scheduled_time, expected_time,
                  service_date + to_seconds({_secs_sql('query_time')}) AS polled_at
           FROM arrival_polls),
s AS (SELECT *, {_nearest_sql('polled_at', 'scheduled_time')} AS scheduled_at FROM p),
e AS (SELECT *, CASE WHEN expected_time IS NOT NULL
                     THEN {_nearest_sql('scheduled_at', 'expected_time')} END AS expected_at FROM s),
l AS (SELECT *, row_number() OVER (PARTITION BY station_number, direction, scheduled_at
                                   ORDER BY expected_at IS NULL, polled_at DESC, expected_at DESC) AS i FROM e)
SELECT station_number, direction, scheduled_at, count(DISTINCT polled_at) AS n_polls,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       max(expected_at) FILTER (WHERE i = 1) AS expected_at,
       date_diff('second', scheduled_at, max(expected_at) FILTER (WHERE i = 1)) AS delay_s,
       date_diff('second', min(expected_at), max(expected_at)) AS swing_s
FROM l GROUP BY station_number, direction, scheduled_at"""


def arrival_excess_wait(polls: DataFrame) -> DataFrame:
    """How much longer passengers wait than the timetable promises, per stop and direction.

    Who comes at a random moment waits half the gap they come in, and long gaps catch more people:
    ``sum(g * g) / (2 * sum(g))`` over the gaps between vehicles.  Planned gaps lie between scheduled
    instants, predicted ones between the expected instants of the same vehicles; vehicles without a
    prediction are left out, and no gap spans two days' vehicles.  A stop and direction with no gap
    of either kind has no row.

    A window holds one day of one stop and direction, which cannot have more scheduled instants than
    a day has seconds.
    """
    line_day = ["station_number", "direction", F.to_date("scheduled_at").alias("day")]
    second = F.hour("scheduled_at") * 3600 + F.minute("scheduled_at") * 60 + F.second("scheduled_at")
    runs = (arrival_vehicle_log(polls).where(F.col("delay_s").isNotNull())
            .select(*line_day, second.cast("bigint").alias("planned"), (second + F.col("delay_s")).alias("predicted")))
    day = Window.partitionBy("station_number", "direction", "day")
    kinds = ("planned", "predicted")
    gaps = runs.select("station_number", "direction", *[
        F.nullif(F.col(k) - F.lag(k).over(day.orderBy(k)), F.lit(0)).alias(k) for k in kinds])
    wait = lambda k: F.sum(F.col(k) * F.col(k)) / (2 * F.sum(k))
    return (gaps.groupBy("station_number", "direction").agg(
        *[F.count(k).alias(f"n_{k}") for k in kinds], *[wait(k).alias(f"{k}_wait_s") for k in kinds])
        .where((F.col("n_planned") > 0) & (F.col("n_predicted") > 0))
        .withColumn("excess_wait_s", F.col("predicted_wait_s") - F.col("planned_wait_s")))


def _gaps_sql(instant: str) -> str:
    return (f"SELECT station_number, direction, date_diff('second', lag({instant}) OVER (PARTITION BY"
            f" station_number, direction, day ORDER BY {instant}), {instant}) AS g"
            f" FROM (SELECT DISTINCT station_number, direction, day, {instant} FROM v)")


def _waits_sql(gaps: str) -> str:
    return (f"SELECT station_number, direction, count(g) AS n, sum(g * g) / (2 * sum(g)) AS wait"
            f" FROM ({gaps}) GROUP BY station_number, direction HAVING count(g) > 0")


ARRIVAL_EXCESS_WAIT_SQL = f"""
WITH v AS (SELECT *, CAST(scheduled_at AS DATE) AS day FROM ({ARRIVAL_VEHICLE_LOG_SQL})
           WHERE expected_at IS NOT NULL),
a AS ({_waits_sql(_gaps_sql('scheduled_at'))}),
b AS ({_waits_sql(_gaps_sql('expected_at'))})
SELECT a.station_number, a.direction, a.n AS n_planned, b.n AS n_predicted, a.wait AS planned_wait_s,
       b.wait AS predicted_wait_s, b.wait - a.wait AS excess_wait_s
FROM a JOIN b ON a.station_number = b.station_number AND a.direction = b.direction"""
