"""Transit arrival-board analyses over ``arrival_polls``.

Clock times are ``HH:mm:ss`` text on a 24-hour clock and carry no date; they
are compared as seconds since midnight.  An arrival is *behind* when its
expected time is later than its scheduled time and *ahead* otherwise (on time
counts as ahead); a row with no prediction (NULL expected time) is neither.
The ``*_SQL`` constants state each result in DuckDB SQL with default parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from urbanpulse.functions.time import clock_seconds, file_date, wrapped_delay_s
from urbanpulse.operators.aggregates import count_by, count_rows, gather_equal, row_copies, unique_values_by
from urbanpulse.operators.filters import filter_months

STOP_SERVICE_DAYS = 240101
STOP_PUNCTUALITY = 240561
STOP_TIMETABLE = 241111
STOP_MEAN_WAIT = 240491
MONTHS = (9, 10, 11)
POLL_COLUMNS = ["station_number", "station_name", "direction", "day_of_week", "service_date",
                "query_time", "scheduled_time", "expected_time"]

# Seconds since midnight, in SQL, of an HH:mm:ss text.
_SECS = ("(CAST(split_part({c}, ':', 1) AS INTEGER) * 3600"
         " + CAST(split_part({c}, ':', 2) AS INTEGER) * 60"
         " + CAST(split_part({c}, ':', 3) AS INTEGER))")


def _secs_sql(col: str) -> str:
    return _SECS.format(c=col)


# Times are zero-padded ``HH:mm:ss``, so their texts sort as the times do.
def behind() -> Column:
    """Expected later than scheduled; NULL when there is no prediction."""
    return F.col("expected_time") > F.col("scheduled_time")


def ahead() -> Column:
    """Expected at or before scheduled; NULL when there is no prediction."""
    return F.col("expected_time") <= F.col("scheduled_time")


def wait_ms() -> Column:
    """Milliseconds from polling the board to the predicted arrival (negative past midnight)."""
    return ((clock_seconds("expected_time") - clock_seconds("query_time")).cast("bigint")
            * F.lit(1000))


def _stop(polls: DataFrame, stop: int) -> DataFrame:
    return polls.where(F.col("station_number") == F.lit(stop))


def arrival_count(polls: DataFrame) -> DataFrame:
    """``n``: every row, repeated and re-sent rows included."""
    return count_rows(polls, "n")


ARRIVAL_COUNT_SQL = "SELECT count(*) AS n FROM arrival_polls"


def arrival_service_days(polls: DataFrame, stop: int = STOP_SERVICE_DAYS) -> DataFrame:
    """``n_days``: distinct service dates polled at the stop; 0 when it is absent."""
    return _stop(polls, stop).agg(F.count_distinct("service_date").alias("n_days"))


ARRIVAL_SERVICE_DAYS_SQL = f"""
SELECT count(DISTINCT service_date) AS n_days FROM arrival_polls
WHERE station_number = {STOP_SERVICE_DAYS}"""


def arrival_punctuality(polls: DataFrame, stop: int = STOP_PUNCTUALITY) -> DataFrame:
    """One row ``ahead, behind`` for the stop, ``(0, 0)`` when it is absent."""
    return _stop(polls, stop).agg(F.count_if(ahead()).alias("ahead"),
                                  F.count_if(behind()).alias("behind"))


ARRIVAL_PUNCTUALITY_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {_secs_sql('expected_time')} <= {_secs_sql('scheduled_time')})
            AS BIGINT) AS ahead,
       CAST(count(*) FILTER (WHERE {_secs_sql('expected_time')} > {_secs_sql('scheduled_time')})
            AS BIGINT) AS behind
FROM arrival_polls WHERE station_number = {STOP_PUNCTUALITY}"""


def arrival_timetable(polls: DataFrame, stop: int = STOP_TIMETABLE) -> DataFrame:
    """``day_of_week, times``: the stop's distinct scheduled times per weekday, ascending.

    A set holds at most 86,400 clock texts, whatever the input size.
    """
    return unique_values_by(_stop(polls, stop), "day_of_week", "scheduled_time", "times")


ARRIVAL_TIMETABLE_SQL = f"""
SELECT day_of_week, list_sort(list(DISTINCT scheduled_time)) AS times FROM arrival_polls
WHERE station_number = {STOP_TIMETABLE} GROUP BY day_of_week"""


def _mean_wait_rows(polls: DataFrame, months: Sequence[int]) -> DataFrame:
    rows = filter_months(polls.where(F.col("expected_time").isNotNull()), "service_date", months)
    return rows.select("station_number", "day_of_week",
                       F.month("service_date").alias("month"), wait_ms().alias("wait_ms"))


def arrival_mean_wait(polls: DataFrame, stop: int = STOP_MEAN_WAIT,
                      months: Sequence[int] = MONTHS) -> DataFrame:
    """``day_of_week, month, avg_wait_ms`` for one stop in the chosen months, shortest first."""
    rows = _mean_wait_rows(_stop(polls, stop), months)
    return (rows.groupBy("day_of_week", "month").agg(F.avg("wait_ms").alias("avg_wait_ms"))
            .orderBy("avg_wait_ms", "day_of_week", "month"))


def _months_sql(months: Sequence[int] = MONTHS) -> str:
    return ", ".join(str(m) for m in months)


ARRIVAL_MEAN_WAIT_SQL = f"""
SELECT day_of_week, CAST(month(service_date) AS INTEGER) AS month,
       avg(CAST({_secs_sql('expected_time')} - {_secs_sql('query_time')} AS BIGINT) * 1000)
         AS avg_wait_ms
FROM arrival_polls
WHERE station_number = {STOP_MEAN_WAIT} AND expected_time IS NOT NULL
  AND month(service_date) IN ({_months_sql()})
GROUP BY day_of_week, month(service_date)
ORDER BY avg_wait_ms, day_of_week, month"""


def arrival_service_days_by_stop(polls: DataFrame) -> DataFrame:
    """``station_number, n_days`` for every stop at once."""
    return (polls.select("station_number", "service_date").distinct()
            .groupBy("station_number").agg(F.count("service_date").alias("n_days")))


ARRIVAL_SERVICE_DAYS_BY_STOP_SQL = """
SELECT station_number, count(DISTINCT service_date) AS n_days FROM arrival_polls
GROUP BY station_number"""


def arrival_punctuality_by_stop(polls: DataFrame) -> DataFrame:
    """``station_number, ahead, behind, n_no_prediction`` for every stop at once."""
    return polls.groupBy("station_number").agg(
        F.count_if(ahead()).alias("ahead"),
        F.count_if(behind()).alias("behind"),
        F.count_if(F.col("expected_time").isNull()).alias("n_no_prediction"))


ARRIVAL_PUNCTUALITY_BY_STOP_SQL = f"""
SELECT station_number,
       CAST(count(*) FILTER (WHERE {_secs_sql('expected_time')} <= {_secs_sql('scheduled_time')})
            AS BIGINT) AS ahead,
       CAST(count(*) FILTER (WHERE {_secs_sql('expected_time')} > {_secs_sql('scheduled_time')})
            AS BIGINT) AS behind,
       CAST(count(*) FILTER (WHERE expected_time IS NULL) AS BIGINT) AS n_no_prediction
FROM arrival_polls GROUP BY station_number"""


def arrival_timetable_by_stop(polls: DataFrame) -> DataFrame:
    """``station_number, day_of_week, times, n_times`` for every stop and weekday."""
    sets = unique_values_by(polls, ["station_number", "day_of_week"], "scheduled_time", "times")
    return sets.withColumn("n_times", F.size("times").cast("int"))


ARRIVAL_TIMETABLE_BY_STOP_SQL = """
SELECT station_number, day_of_week, list_sort(list(DISTINCT scheduled_time)) AS times,
       CAST(count(DISTINCT scheduled_time) AS INTEGER) AS n_times
FROM arrival_polls GROUP BY station_number, day_of_week"""


def arrival_mean_wait_by_stop(polls: DataFrame, months: Sequence[int] = MONTHS) -> DataFrame:
    """``station_number, day_of_week, month, avg_wait_ms, n`` for the chosen months."""
    rows = _mean_wait_rows(polls, months)
    return rows.groupBy("station_number", "day_of_week", "month").agg(
        F.avg("wait_ms").alias("avg_wait_ms"), F.count(F.lit(1)).alias("n"))


ARRIVAL_MEAN_WAIT_BY_STOP_SQL = f"""
SELECT station_number, day_of_week, CAST(month(service_date) AS INTEGER) AS month,
       avg(CAST({_secs_sql('expected_time')} - {_secs_sql('query_time')} AS BIGINT) * 1000)
         AS avg_wait_ms,
       count(*) AS n
FROM arrival_polls
WHERE expected_time IS NOT NULL AND month(service_date) IN ({_months_sql()})
GROUP BY station_number, day_of_week, month(service_date)"""


def arrival_delay_by_stop_hour(polls: DataFrame) -> DataFrame:
    """``station_number, hour, n, avg_delay_s, max_delay_s`` with delays wrapped at midnight."""
    rows = polls.where(F.col("expected_time").isNotNull()).select(
        "station_number",
        (clock_seconds("scheduled_time") / 3600).cast("int").alias("hour"),
        wrapped_delay_s("expected_time", "scheduled_time").alias("delay_s"))
    return rows.groupBy("station_number", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay_s").alias("avg_delay_s"),
        F.max("delay_s").cast("int").alias("max_delay_s"))


_DELAY_SQL = (f"(((({_secs_sql('expected_time')} - {_secs_sql('scheduled_time')} + 43200) % 86400)"
              " + 86400) % 86400 - 43200)")

ARRIVAL_DELAY_BY_STOP_HOUR_SQL = f"""
SELECT station_number, CAST(split_part(scheduled_time, ':', 1) AS INTEGER) AS hour,
       count(*) AS n, avg({_DELAY_SQL}) AS avg_delay_s,
       CAST(max({_DELAY_SQL}) AS INTEGER) AS max_delay_s
FROM arrival_polls WHERE expected_time IS NOT NULL
GROUP BY station_number, CAST(split_part(scheduled_time, ':', 1) AS INTEGER)"""


def arrival_duplicate_polls(polls: DataFrame) -> DataFrame:
    """Polls delivered more than once: ``copies`` and the number of files they came in."""
    # Both aggregates find equal polls together after this one shuffle.
    together = gather_equal(polls.select(*POLL_COLUMNS, "feed_file"), POLL_COLUMNS)
    per_file = count_by(together, *POLL_COLUMNS, "feed_file", name="_c")
    return (per_file.groupBy(*POLL_COLUMNS)
            .agg(F.sum("_c").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("n_files"))
            .where(F.col("copies") >= 2))


ARRIVAL_DUPLICATE_POLLS_SQL = """
SELECT station_number, station_name, direction, day_of_week, service_date, query_time,
       scheduled_time, expected_time, count(*) AS copies, count(DISTINCT feed_file) AS n_files
FROM arrival_polls
GROUP BY station_number, station_name, direction, day_of_week, service_date, query_time,
         scheduled_time, expected_time
HAVING count(*) >= 2"""


def arrival_feed_quality(polls: DataFrame) -> DataFrame:
    """Per delivery file: rows, missing predictions, repeats, late rows and largest lag."""
    copies = row_copies(polls.select(*POLL_COLUMNS, "feed_file"), name="_c")
    c = F.col("_c")
    lag_days = F.datediff(file_date("feed_file"), F.col("service_date"))
    return copies.groupBy("feed_file").agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("expected_time").isNull(), c).otherwise(0)).cast("bigint")
         .alias("n_no_prediction"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.sum(F.when(lag_days > 0, c).otherwise(0)).cast("bigint").alias("n_late"),
        F.max(lag_days).cast("int").alias("max_lag_days"))


ARRIVAL_FEED_QUALITY_SQL = """
WITH f AS (SELECT *, strptime(regexp_extract(feed_file, '([0-9]{8})', 1), '%Y%m%d')::DATE
                   AS file_day FROM arrival_polls),
a AS (SELECT feed_file, count(*) AS n_rows,
             count(*) FILTER (WHERE expected_time IS NULL) AS n_no_prediction,
             count(*) FILTER (WHERE service_date < file_day) AS n_late,
             CAST(max(file_day - service_date) AS INTEGER) AS max_lag_days
      FROM f GROUP BY feed_file),
d AS (SELECT feed_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM arrival_polls)
      GROUP BY feed_file)
SELECT a.feed_file, n_rows, n_no_prediction, n_rows - n_distinct AS n_repeated, n_late,
       max_lag_days
FROM a JOIN d ON a.feed_file = d.feed_file"""


def arrival_stop_names(polls: DataFrame) -> DataFrame:
    """``station_number, station_name, n``: every spelling of each stop's name."""
    return count_by(polls, "station_number", "station_name")


ARRIVAL_STOP_NAMES_SQL = """
SELECT station_number, station_name, count(*) AS n FROM arrival_polls
GROUP BY station_number, station_name"""


def arrival_headways(polls: DataFrame) -> DataFrame:
    """``station_number, day_of_week, n_times, avg_headway_s, max_headway_s``.

    Service frequency from the timetable: the gaps between consecutive
    distinct scheduled times of a stop and weekday (within the day, no wrap).
    A stop and weekday has at most 86,400 distinct times, so each window
    partition is bounded whatever the input size.
    """
    times = (polls.select("station_number", "day_of_week",
                          clock_seconds("scheduled_time").alias("s"))
             .where(F.col("s").isNotNull()).distinct())
    w = Window.partitionBy("station_number", "day_of_week").orderBy("s")
    gaps = times.withColumn("gap", F.col("s") - F.lag("s").over(w))
    return gaps.groupBy("station_number", "day_of_week").agg(
        F.count(F.lit(1)).alias("n_times"), F.avg("gap").alias("avg_headway_s"),
        F.max("gap").alias("max_headway_s"))


ARRIVAL_HEADWAYS_SQL = f"""
WITH t AS (SELECT DISTINCT station_number, day_of_week, {_secs_sql('scheduled_time')} AS s
           FROM arrival_polls),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY station_number, day_of_week ORDER BY s) AS gap
      FROM t)
SELECT station_number, day_of_week, count(*) AS n_times, avg(gap) AS avg_headway_s,
       max(gap) AS max_headway_s
FROM g GROUP BY station_number, day_of_week"""


def arrival_prediction_error_by_lead(polls: DataFrame, bucket_min: int = 5) -> DataFrame:
    """``lead_min, n, avg_delay_s, avg_abs_delay_s`` by lead time of the poll.

    The lead time is how long before the scheduled time the board was polled.

    ``lead_min`` is the wrapped scheduled-minus-query time, cut down to a
    multiple of ``bucket_min`` minutes; delays are wrapped across midnight as
    in :func:`arrival_delay_by_stop_hour`.  Shows how prediction quality
    changes as the arrival approaches.
    """
    lead_s = wrapped_delay_s("scheduled_time", "query_time")
    delay = wrapped_delay_s("expected_time", "scheduled_time")
    rows = polls.where(F.col("expected_time").isNotNull()).select(
        (F.floor(lead_s / F.lit(60 * bucket_min)) * F.lit(bucket_min)).cast("int")
        .alias("lead_min"),
        delay.alias("delay_s"))
    return rows.groupBy("lead_min").agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay_s").alias("avg_delay_s"),
        F.avg(F.abs("delay_s")).alias("avg_abs_delay_s"))


_LEAD_SQL = (f"(((({_secs_sql('scheduled_time')} - {_secs_sql('query_time')} + 43200) % 86400)"
             " + 86400) % 86400 - 43200)")

ARRIVAL_PREDICTION_ERROR_BY_LEAD_SQL = f"""
SELECT CAST(floor({_LEAD_SQL} / 300) * 5 AS INTEGER) AS lead_min, count(*) AS n,
       avg({_DELAY_SQL}) AS avg_delay_s, avg(abs({_DELAY_SQL})) AS avg_abs_delay_s
FROM arrival_polls WHERE expected_time IS NOT NULL
GROUP BY CAST(floor({_LEAD_SQL} / 300) * 5 AS INTEGER)"""


def arrival_late_share_by_week(polls: DataFrame, late_s: int = 120) -> DataFrame:
    """``station_number, iso_year, iso_week, n, n_late, late_share`` for predicted arrivals.

    Reliability over time: per stop and ISO week of the service date, the
    share of predictions more than ``late_s`` seconds behind schedule, with
    delays wrapped across midnight as in :func:`arrival_delay_by_stop_hour`.
    """
    rows = polls.where(F.col("expected_time").isNotNull()).select(
        "station_number",
        F.expr("extract(YEAROFWEEK FROM service_date)").cast("int").alias("iso_year"),
        F.weekofyear("service_date").alias("iso_week"),
        (wrapped_delay_s("expected_time", "scheduled_time") > F.lit(late_s)).alias("late"))
    counted = rows.groupBy("station_number", "iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late"))
    return counted.withColumn("late_share", F.col("n_late") / F.col("n"))


ARRIVAL_LATE_SHARE_BY_WEEK_SQL = f"""
SELECT station_number, CAST(isoyear(service_date) AS INTEGER) AS iso_year,
       CAST(week(service_date) AS INTEGER) AS iso_week, count(*) AS n,
       count(*) FILTER (WHERE {_DELAY_SQL} > 120) AS n_late,
       count(*) FILTER (WHERE {_DELAY_SQL} > 120) / count(*) AS late_share
FROM arrival_polls WHERE expected_time IS NOT NULL
GROUP BY station_number, isoyear(service_date), week(service_date)"""
