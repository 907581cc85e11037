"""Bike-dock station analyses over ``dock_readings``.

A reading is *operative* when ``status = 0``, *empty* when operative with no
bikes and *full* when operative with no free dock.  Names are compared as
exact text.  Each analysis is lazy; the ``*_SQL`` constants state the same
result in plain SQL (DuckDB dialect, tables registered under their names, default
parameters), and the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from urbanpulse.operators.aggregates import (
    approx_unique, argmax_by, count_by, count_rows, mean_by, row_copies, sum_by,
)
from urbanpulse.operators.filters import filter_day
from urbanpulse.operators.joins import join_probes, semi_join_probes
from urbanpulse.operators.ordering import by_measure_order, sort_by_measure, top_n
from urbanpulse.operators.sequences import (
    chain_spells, chain_starts, gap_to_previous, top_with_ties,
)

DEFAULT_DAY = dt.date(2017, 8, 27)
DEFAULT_STATION = "Kent Station"
STEP_S = 300
READING_COLUMNS = ["status", "name", "longitude", "latitude", "ts", "bikes_available",
                   "docks_available"]



def operative():
    """Reading taken while the station was in service."""
    return F.col("status") == 0


def empty():
    """Operative reading with no bike; NULL bikes are not empty."""
    return operative() & (F.col("bikes_available") == 0)


def full():
    """Operative reading with no free dock; NULL docks are not full."""
    return operative() & (F.col("docks_available") == 0)


def _day_sql(day: dt.date = DEFAULT_DAY) -> str:
    nxt = day + dt.timedelta(days=1)
    return f"ts >= TIMESTAMP '{day} 00:00:00' AND ts < TIMESTAMP '{nxt} 00:00:00'"


# Probe instants: the day plus each distinct HH:mm:ss probe text (24-hour clock).
_PROBES_SQL = f"""probes AS (
    SELECT DISTINCT probe_time, DATE '{DEFAULT_DAY}' + CAST(probe_time AS TIME) AS ts
    FROM probe_times
    WHERE regexp_matches(probe_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'))"""


# --- whole-feed counts and lists ---------------------------------------------------------
def dock_reading_count(readings: DataFrame) -> DataFrame:
    """``n``: every reading, any status, repeats and NULLs included."""
    return count_rows(readings, "n")


DOCK_READING_COUNT_SQL = "SELECT count(*) AS n FROM dock_readings"


def dock_station_count(readings: DataFrame) -> DataFrame:
    """``n_stations``: distinct names as exact text."""
    return readings.agg(F.count_distinct("name").alias("n_stations"))


DOCK_STATION_COUNT_SQL = "SELECT count(DISTINCT name) AS n_stations FROM dock_readings"


def dock_station_count_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``n_stations`` estimated with a fixed-size sketch, for feeds of any size."""
    return approx_unique(readings, "name", "n_stations", rsd)


def dock_station_names(readings: DataFrame) -> DataFrame:
    """Distinct ``name`` values, unordered."""
    return readings.select("name").distinct()


DOCK_STATION_NAMES_SQL = "SELECT DISTINCT name FROM dock_readings"


def dock_stations_by_longitude(readings: DataFrame) -> DataFrame:
    """Distinct ``name, longitude`` pairs, east to west, then by name."""
    return (readings.where(F.col("longitude").isNotNull())
            .select("name", "longitude").distinct()
            .orderBy(F.col("longitude").desc(), F.col("name").asc()))


DOCK_STATIONS_BY_LONGITUDE_SQL = """
SELECT DISTINCT name, longitude FROM dock_readings WHERE longitude IS NOT NULL
ORDER BY longitude DESC, name"""


def dock_station_mean_bikes(readings: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """``name, avg_bikes`` over every reading of one station; no row if unknown."""
    return mean_by(readings.where(F.col("name") == station), "name", "bikes_available",
                   "avg_bikes")


DOCK_STATION_MEAN_BIKES_SQL = f"""
SELECT name, avg(bikes_available) AS avg_bikes FROM dock_readings
WHERE name = '{DEFAULT_STATION}' GROUP BY name"""


def dock_station_mean_docks(readings: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """``name, avg_docks`` over every reading of one station; no row if unknown."""
    return mean_by(readings.where(F.col("name") == station), "name", "docks_available",
                   "avg_docks")


DOCK_STATION_MEAN_DOCKS_SQL = f"""
SELECT name, avg(docks_available) AS avg_docks FROM dock_readings
WHERE name = '{DEFAULT_STATION}' GROUP BY name"""


def dock_empty_readings(readings: DataFrame) -> DataFrame:
    """``name, n``: empty readings per station over all days, most first."""
    return sort_by_measure(count_by(readings.where(empty()), "name"), "n", ["name"])


DOCK_EMPTY_READINGS_SQL = """
SELECT name, count(*) AS n FROM dock_readings WHERE status = 0 AND bikes_available = 0
GROUP BY name ORDER BY n DESC, name"""


def dock_full_readings(readings: DataFrame) -> DataFrame:
    """``name, n``: readings with no free dock per station, most first."""
    return sort_by_measure(count_by(readings.where(full()), "name"), "n", ["name"])


DOCK_FULL_READINGS_SQL = """
SELECT name, count(*) AS n FROM dock_readings WHERE status = 0 AND docks_available = 0
GROUP BY name ORDER BY n DESC, name"""


def dock_top_empty_stations(readings: DataFrame, n_top: int = 20) -> DataFrame:
    """``rank, name, n``: the ``n_top`` stations with the most empty readings."""
    counts = count_by(readings.where(empty()), "name")
    ranked = top_n(counts, by_measure_order("n", ["name"]), n_top)
    return ranked.select(F.col("rank").cast("int"), "name", "n")


DOCK_TOP_EMPTY_STATIONS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS rank, name, n
  FROM (SELECT name, count(*) AS n FROM dock_readings
        WHERE status = 0 AND bikes_available = 0 GROUP BY name))
WHERE rank <= 20 ORDER BY rank"""


# --- one day of operative readings --------------------------------------------------------
def dock_operative_day_readings(readings: DataFrame, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """All seven columns of the day's operative readings, as a multiset."""
    return filter_day(readings.where(operative()), day).select(*READING_COLUMNS)


DOCK_OPERATIVE_DAY_READINGS_SQL = f"""
SELECT status, name, longitude, latitude, ts, bikes_available, docks_available
FROM dock_readings WHERE status = 0 AND {_day_sql()}"""


def dock_daily_total(readings: DataFrame, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """``name, total_bikes`` over the day's operative readings, largest first."""
    day_rows = dock_operative_day_readings(readings, day)
    return sort_by_measure(sum_by(day_rows, "name", "bikes_available", "total_bikes"),
                           "total_bikes", ["name"])


DOCK_DAILY_TOTAL_SQL = f"""
SELECT name, CAST(sum(bikes_available) AS BIGINT) AS total_bikes FROM dock_readings
WHERE status = 0 AND {_day_sql()} GROUP BY name ORDER BY total_bikes DESC NULLS LAST, name"""


def dock_hourly_mean(readings: DataFrame, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """``name, hour, avg_bikes`` for the day; hours without readings are absent."""
    day_rows = dock_operative_day_readings(readings, day)
    return (mean_by(day_rows, ["name", F.hour("ts").alias("hour")], "bikes_available",
                    "avg_bikes")
            .orderBy("name", "hour"))


DOCK_HOURLY_MEAN_SQL = f"""
SELECT name, CAST(hour(ts) AS INTEGER) AS hour, avg(bikes_available) AS avg_bikes
FROM dock_readings WHERE status = 0 AND {_day_sql()}
GROUP BY name, hour(ts) ORDER BY name, hour"""


def empty_instants(readings: DataFrame) -> DataFrame:
    """``name, ts`` of empty readings (repeats are collapsed by the chain operators)."""
    return readings.where(empty()).select("name", "ts")


def dock_run_outs(readings: DataFrame, day: dt.date | str = DEFAULT_DAY,
                  step_s: int = STEP_S) -> DataFrame:
    """``ts, name``: first reading of each run of empty readings on one day.

    The day is cut first, so midnight, an outage or any gap other than exactly
    ``step_s`` starts a new run.
    """
    members = empty_instants(filter_day(readings, day))
    return chain_starts(members, ["name"], "ts", step_s).select("ts", "name").orderBy("ts", "name")


DOCK_RUN_OUTS_SQL = f"""
WITH e AS (SELECT DISTINCT name, ts FROM dock_readings
           WHERE status = 0 AND bikes_available = 0 AND {_day_sql()})
SELECT ts, name FROM e
WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.name = e.name AND p.ts = e.ts - INTERVAL 300 SECOND)
ORDER BY ts, name"""


def _probe_candidates(readings: DataFrame, probes: DataFrame, day) -> DataFrame:
    cands = filter_day(readings.where(operative() & F.col("bikes_available").isNotNull()), day)
    return semi_join_probes(cands, probes, day)


def dock_best_station(readings: DataFrame, probes: DataFrame,
                      day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """``ts, name, bikes_available``: the best-stocked operative station per probe instant.

    Ties go to the smallest name.  Instants without an exact reading give no row.
    """
    cands = _probe_candidates(readings, probes, day)
    return (argmax_by(cands, ["ts"], "bikes_available", "name")
            .select("ts", "name", "bikes_available").orderBy("ts"))


DOCK_BEST_STATION_SQL = f"""
WITH {_PROBES_SQL},
c AS (SELECT r.ts, r.name, r.bikes_available FROM dock_readings r
      WHERE r.status = 0 AND r.bikes_available IS NOT NULL
        AND r.ts IN (SELECT ts FROM probes)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ts ORDER BY bikes_available DESC, name) AS rn
           FROM c)
SELECT ts, name, bikes_available FROM ranked WHERE rn = 1 ORDER BY ts"""


def dock_best_stations_tied(readings: DataFrame, probes: DataFrame,
                            day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """All stations tied for most bikes per probe instant, then those with a free dock.

    The maximum is fixed before the dock test, so an instant whose leaders are
    all full gives no row.
    """
    cands = _probe_candidates(readings, probes, day)
    leaders = top_with_ties(cands, ["ts"], "bikes_available")
    with_dock = leaders.where(F.col("docks_available").isNotNull()
                              & (F.col("docks_available") != 0))
    return (with_dock.select("ts", "name", "bikes_available").distinct()
            .orderBy("ts", "name"))


DOCK_BEST_STATIONS_TIED_SQL = f"""
WITH {_PROBES_SQL},
c AS (SELECT r.ts, r.name, r.bikes_available, r.docks_available FROM dock_readings r
      WHERE r.status = 0 AND r.bikes_available IS NOT NULL
        AND r.ts IN (SELECT ts FROM probes)),
m AS (SELECT ts, max(bikes_available) AS mb FROM c GROUP BY ts)
SELECT DISTINCT c.ts, c.name, c.bikes_available FROM c JOIN m ON c.ts = m.ts
WHERE c.bikes_available = m.mb AND c.docks_available IS NOT NULL AND c.docks_available <> 0
ORDER BY ts, name"""


def dock_readings_at_probes(readings: DataFrame, probes: DataFrame,
                            day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """The day's operative readings joined to every probe row at its exact instant.

    A probe listed twice doubles its readings; unmatched readings and probes
    are absent.
    """
    day_rows = dock_operative_day_readings(readings, day)
    return (join_probes(day_rows, probes, day)
            .select("probe_time", "ts", "name", "bikes_available", "docks_available"))


DOCK_READINGS_AT_PROBES_SQL = f"""
WITH p AS (SELECT probe_time, DATE '{DEFAULT_DAY}' + CAST(probe_time AS TIME) AS ts
           FROM probe_times
           WHERE regexp_matches(probe_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'))
SELECT p.probe_time, r.ts, r.name, r.bikes_available, r.docks_available
FROM dock_readings r JOIN p ON r.ts = p.ts
WHERE r.status = 0 AND {_day_sql().replace('ts', 'r.ts')}"""


# --- whole-feed series ----------------------------------------------------------------------
def dock_reading_gaps(readings: DataFrame) -> DataFrame:
    """``name, ts, gap_s``: whole seconds since the station's previous distinct reading."""
    return gap_to_previous(readings, ["name"], "ts", "gap_s")


DOCK_READING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT name, ts FROM dock_readings)
SELECT name, ts,
       CAST((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY name ORDER BY ts))) // 1000000
            AS BIGINT) AS gap_s
FROM d"""


def dock_run_outs_all_days(readings: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """``ts, name``: run starts over the whole feed; midnight does not break a run."""
    return (chain_starts(empty_instants(readings), ["name"], "ts", step_s)
            .select("ts", "name").orderBy("ts", "name"))


DOCK_RUN_OUTS_ALL_DAYS_SQL = """
WITH e AS (SELECT DISTINCT name, ts FROM dock_readings WHERE status = 0 AND bikes_available = 0)
SELECT ts, name FROM e
WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.name = e.name AND p.ts = e.ts - INTERVAL 300 SECOND)
ORDER BY ts, name"""


def dock_run_out_spells(readings: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """``name, start_ts, end_ts, n_readings`` for every run of empty readings."""
    return chain_spells(empty_instants(readings), ["name"], "ts", step_s)


DOCK_RUN_OUT_SPELLS_SQL = """
WITH e AS (SELECT DISTINCT name, ts FROM dock_readings WHERE status = 0 AND bikes_available = 0),
s AS (SELECT name, ts FROM e WHERE NOT EXISTS
        (SELECT 1 FROM e p WHERE p.name = e.name AND p.ts = e.ts - INTERVAL 300 SECOND)),
x AS (SELECT name, ts FROM e WHERE NOT EXISTS
        (SELECT 1 FROM e p WHERE p.name = e.name AND p.ts = e.ts + INTERVAL 300 SECOND)),
sp AS (SELECT s.name, s.ts AS start_ts, min(x.ts) AS end_ts FROM s JOIN x
         ON s.name = x.name AND x.ts >= s.ts
        AND (epoch_us(x.ts) - epoch_us(s.ts)) % 300000000 = 0
       GROUP BY s.name, s.ts)
SELECT name, start_ts, end_ts,
       CAST((epoch_us(end_ts) - epoch_us(start_ts)) // 300000000 + 1 AS BIGINT) AS n_readings
FROM sp"""


def dock_leaders_all_scrapes(readings: DataFrame) -> DataFrame:
    """``ts, name, bikes_available``: every operative station tied for most bikes per instant."""
    cands = readings.where(operative() & F.col("bikes_available").isNotNull())
    return (top_with_ties(cands.select("ts", "name", "bikes_available"), ["ts"],
                          "bikes_available")
            .distinct())


DOCK_LEADERS_ALL_SCRAPES_SQL = """
WITH c AS (SELECT ts, name, bikes_available FROM dock_readings
           WHERE status = 0 AND bikes_available IS NOT NULL),
m AS (SELECT ts, max(bikes_available) AS mb FROM c GROUP BY ts)
SELECT DISTINCT c.ts, c.name, c.bikes_available FROM c JOIN m
  ON c.ts = m.ts AND c.bikes_available = m.mb"""


def dock_hourly_mean_all_days(readings: DataFrame) -> DataFrame:
    """``name, hour, avg_bikes, n_readings``: hour-of-day profile over all days."""
    rows = readings.where(operative() & F.col("bikes_available").isNotNull())
    return rows.groupBy("name", F.hour("ts").alias("hour")).agg(
        F.avg("bikes_available").alias("avg_bikes"),
        F.count(F.lit(1)).alias("n_readings"))


DOCK_HOURLY_MEAN_ALL_DAYS_SQL = """
SELECT name, CAST(hour(ts) AS INTEGER) AS hour, avg(bikes_available) AS avg_bikes,
       count(*) AS n_readings
FROM dock_readings WHERE status = 0 AND bikes_available IS NOT NULL
GROUP BY name, hour(ts)"""


def dock_station_daily_profile(readings: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Per station and day: volume, operative, empty and full counts, bike stats, run-outs.

    The counts come from one aggregate over the readings; run-outs are chain
    starts with the day in the key, so they match :func:`dock_run_outs` for
    every day at once.
    """
    day = F.to_date("ts").alias("day")
    op_bikes = F.when(operative(), F.col("bikes_available"))
    stats = readings.groupBy("name", day).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(operative()).alias("n_operative"),
        F.count_if(empty()).alias("n_empty"),
        F.count_if(full()).alias("n_full"),
        F.avg(op_bikes).alias("avg_bikes"),
        F.min(op_bikes).alias("min_bikes"),
        F.max(op_bikes).alias("max_bikes"))
    members = empty_instants(readings).withColumn("day", F.to_date("ts"))
    runs = count_by(chain_starts(members, ["name", "day"], "ts", step_s), "name", "day",
                    name="n_run_outs")
    return (stats.join(runs, ["name", "day"], "left")
            .select("name", "day", "n_rows", "n_operative", "n_empty", "n_full", "avg_bikes",
                    "min_bikes", "max_bikes",
                    F.coalesce("n_run_outs", F.lit(0)).cast("bigint").alias("n_run_outs")))


DOCK_STATION_DAILY_PROFILE_SQL = """
WITH base AS (
  SELECT name, CAST(ts AS DATE) AS day, count(*) AS n_rows,
         count(*) FILTER (WHERE status = 0) AS n_operative,
         count(*) FILTER (WHERE status = 0 AND bikes_available = 0) AS n_empty,
         count(*) FILTER (WHERE status = 0 AND docks_available = 0) AS n_full,
         avg(bikes_available) FILTER (WHERE status = 0) AS avg_bikes,
         min(bikes_available) FILTER (WHERE status = 0) AS min_bikes,
         max(bikes_available) FILTER (WHERE status = 0) AS max_bikes
  FROM dock_readings GROUP BY name, CAST(ts AS DATE)),
e AS (SELECT DISTINCT name, ts FROM dock_readings WHERE status = 0 AND bikes_available = 0),
r AS (SELECT name, CAST(ts AS DATE) AS day, count(*) AS n FROM e
      WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.name = e.name
                          AND p.ts = e.ts - INTERVAL 300 SECOND
                          AND CAST(p.ts AS DATE) = CAST(e.ts AS DATE))
      GROUP BY name, CAST(ts AS DATE))
SELECT base.name, base.day, n_rows, n_operative, n_empty, n_full, avg_bikes, min_bikes,
       max_bikes, CAST(coalesce(r.n, 0) AS BIGINT) AS n_run_outs
FROM base LEFT JOIN r ON base.name = r.name AND base.day = r.day"""


# --- feed quality ---------------------------------------------------------------------------
def dock_unique_reading_count(readings: DataFrame) -> DataFrame:
    """``n_rows, n_distinct, n_repeated`` over all seven columns, NULL equal to NULL."""
    copies = row_copies(readings.select(*READING_COLUMNS))
    return (copies.agg(F.sum("copies").cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).alias("n_distinct"))
            .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
            .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct")))


DOCK_UNIQUE_READING_COUNT_SQL = """
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dock_readings)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dock_readings)) AS n_repeated
FROM dock_readings"""


def dock_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings delivered more than once, with their number of ``copies``."""
    return row_copies(readings.select(*READING_COLUMNS)).where(F.col("copies") >= 2)


DOCK_DUPLICATE_READINGS_SQL = """
SELECT status, name, longitude, latitude, ts, bikes_available, docks_available,
       count(*) AS copies
FROM dock_readings
GROUP BY status, name, longitude, latitude, ts, bikes_available, docks_available
HAVING count(*) >= 2"""


def dock_feed_quality(readings: DataFrame) -> DataFrame:
    """Per day: rows, stations, instants, repeated rows, NULL counts, out-of-service rows.

    Rows are first collapsed to distinct rows with their copy counts (one
    shuffle); every daily figure is then an aggregate of
    that smaller table.
    """
    copies = row_copies(readings.select(*READING_COLUMNS), name="_c")
    c = F.col("_c")
    return copies.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        F.count_distinct("name").alias("n_stations"),
        F.count_distinct("ts").alias("n_instants"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.sum(F.when(F.col("bikes_available").isNull(), c).otherwise(0)).cast("bigint")
         .alias("n_null_bikes"),
        F.sum(F.when(F.col("docks_available").isNull(), c).otherwise(0)).cast("bigint")
         .alias("n_null_docks"),
        F.sum(F.when(F.col("longitude").isNull(), c).otherwise(0)).cast("bigint")
         .alias("n_null_position"),
        F.sum(F.when(F.col("status") != 0, c).otherwise(0)).cast("bigint")
         .alias("n_out_of_service"))


DOCK_FEED_QUALITY_SQL = """
WITH a AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS n_rows, count(DISTINCT name) AS n_stations,
         count(DISTINCT ts) AS n_instants,
         count(*) FILTER (WHERE bikes_available IS NULL) AS n_null_bikes,
         count(*) FILTER (WHERE docks_available IS NULL) AS n_null_docks,
         count(*) FILTER (WHERE longitude IS NULL) AS n_null_position,
         count(*) FILTER (WHERE status <> 0) AS n_out_of_service
  FROM dock_readings GROUP BY CAST(ts AS DATE)),
d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS n_distinct
      FROM (SELECT DISTINCT * FROM dock_readings) GROUP BY CAST(ts AS DATE))
SELECT a.day, n_rows, n_stations, n_instants, n_rows - n_distinct AS n_repeated, n_null_bikes,
       n_null_docks, n_null_position, n_out_of_service
FROM a JOIN d ON a.day = d.day"""


def dock_station_moves(readings: DataFrame) -> DataFrame:
    """``name, n_positions``: stations seen at more than one (longitude, latitude)."""
    positions = (readings.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
                 .select("name", "longitude", "latitude").distinct())
    return count_by(positions, "name", name="n_positions").where(F.col("n_positions") > 1)


DOCK_STATION_MOVES_SQL = """
SELECT name, count(*) AS n_positions
FROM (SELECT DISTINCT name, longitude, latitude FROM dock_readings
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
GROUP BY name HAVING count(*) > 1"""


def dock_availability_by_hour(readings: DataFrame) -> DataFrame:
    """``name, hour, n_operative, empty_share, full_share`` over all days.

    The share of a station's operative readings in each hour of day that had
    no bike or no free dock: where and when rebalancing is needed.  Readings
    with NULL counts count as operative but as neither empty nor full.
    """
    rows = readings.where(operative())
    return rows.groupBy("name", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_operative"),
        (F.count_if(F.col("bikes_available") == 0) / F.count(F.lit(1))).alias("empty_share"),
        (F.count_if(F.col("docks_available") == 0) / F.count(F.lit(1))).alias("full_share"))


DOCK_AVAILABILITY_BY_HOUR_SQL = """
SELECT name, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_operative,
       count(*) FILTER (WHERE bikes_available = 0) / count(*) AS empty_share,
       count(*) FILTER (WHERE docks_available = 0) / count(*) AS full_share
FROM dock_readings WHERE status = 0 GROUP BY name, hour(ts)"""


def dock_run_out_summary(readings: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """``name, n_spells, empty_minutes, longest_spell_minutes`` per station that ran out.

    Built on the run-out spells: how often a station ran out of bikes, for
    how long in total and at most, counting each empty reading as one step.
    """
    spells = dock_run_out_spells(readings, step_s)
    minutes = F.col("n_readings") * F.lit(step_s / 60.0)
    return spells.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_spells"),
        F.sum(minutes).alias("empty_minutes"),
        F.max(minutes).alias("longest_spell_minutes"))


DOCK_RUN_OUT_SUMMARY_SQL = f"""
WITH sp AS ({DOCK_RUN_OUT_SPELLS_SQL})
SELECT name, count(*) AS n_spells, sum(n_readings * 5.0)::DOUBLE AS empty_minutes,
       max(n_readings * 5.0)::DOUBLE AS longest_spell_minutes
FROM sp GROUP BY name"""


def dock_run_out_starts_by_hour(readings: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """``name, hour, n_starts``: run-out starts per station and hour of day, all days.

    When stations tend to run out, for timing rebalancing; built on
    :func:`dock_run_outs_all_days`.
    """
    starts = chain_starts(empty_instants(readings), ["name"], "ts", step_s)
    return count_by(starts, "name", F.hour("ts").alias("hour"), name="n_starts")


DOCK_RUN_OUT_STARTS_BY_HOUR_SQL = f"""
WITH s AS ({DOCK_RUN_OUTS_ALL_DAYS_SQL.replace("ORDER BY ts, name", "")})
SELECT name, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_starts FROM s
GROUP BY name, hour(ts)"""
