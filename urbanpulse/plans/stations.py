"""Stations as places: a master list, the bikes that come and go, and the way to the next bike.

The ``*_SQL`` constants state each result in DuckDB SQL.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from urbanpulse.functions.text import fold_spacing_and_case
from urbanpulse.plans.docks import DOCK_RUN_OUTS_ALL_DAYS_SQL, STEP_S, dock_run_outs_all_days, empty, operative

EARTH_RADIUS_M = 6_371_000.0


def dock_station_directory(readings: DataFrame) -> DataFrame:
    """One row per real station: usual name, latest position, capacity and time in the feed.

    Names that differ only in case or spacing are one station.  ``name`` is its commonest spelling
    (ties: the smallest), the position that of its latest reading with one (ties: the smallest),
    ``capacity`` the most bikes and free docks ever read together, ``last_status`` the largest at
    its latest instant.  What no reading tells is null.

    Readings first shrink to one row per spelling, position and status, before any exchange.
    """
    seen = readings.groupBy("name", "longitude", "latitude", "status").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max(F.col("bikes_available") + F.col("docks_available")).alias("capacity"))
    placed = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    spellings = seen.groupBy("name").agg(
        F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"), F.max("capacity").alias("capacity"),
        F.max(F.struct("last_ts", "status")).alias("last"),
        F.max(F.when(placed, F.struct("last_ts", (-F.col("longitude")).alias("west"),
                                      (-F.col("latitude")).alias("south")))).alias("place"))
    return (spellings.groupBy(fold_spacing_and_case("name").alias("station")).agg(
        F.min(F.struct(-F.col("n"), "name")).alias("usual"), F.count(F.lit(1)).alias("n_spellings"),
        F.max("place").alias("place"), F.max("capacity").alias("capacity"),
        F.min("first_ts").alias("first_ts"), F.max("last").alias("last"))
        .select("station", "usual.name", "n_spellings", (-F.col("place.west")).alias("longitude"),
                (-F.col("place.south")).alias("latitude"), "capacity", "first_ts",
                F.col("last.last_ts").alias("last_ts"), F.col("last.status").alias("last_status")))


DOCK_STATION_DIRECTORY_SQL = r"""
WITH r AS (SELECT *, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS station
           FROM dock_readings),
names AS (SELECT station, name, row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, name) AS i
          FROM r GROUP BY station, name),
places AS (SELECT station, longitude, latitude,
                  row_number() OVER (PARTITION BY station ORDER BY ts DESC, longitude, latitude) AS i
           FROM r WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
states AS (SELECT station, status, row_number() OVER (PARTITION BY station ORDER BY ts DESC, status DESC) AS i FROM r),
totals AS (SELECT station, count(DISTINCT name) AS n_spellings, max(bikes_available + docks_available) AS capacity,
                  min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY station)
SELECT t.station, n.name, t.n_spellings, p.longitude, p.latitude, t.capacity, t.first_ts, t.last_ts,
       s.status AS last_status
FROM totals t JOIN names n ON n.station = t.station AND n.i = 1
JOIN states s ON s.station = t.station AND s.i = 1
LEFT JOIN places p ON p.station = t.station AND p.i = 1"""


def dock_turnover(readings: DataFrame) -> DataFrame:
    """``name, hour, taken, returned, n_changes``: bikes taken and returned by hour of day.

    A change is a usable reading's bikes less those of the station's usable reading before it, however
    long ago, and counts for the later one's hour.  Usable is operative with a known number; of
    several at one instant the smallest number holds.

    Changes within an hour come from windows of one station and hour; each hour's first reading is
    set against the last of the hour before it that has any, so a whole station only ever passes
    through a window as one row per hour.
    """
    hour = ["name", "day", "hour"]
    usable = (readings.where(operative() & F.col("bikes_available").isNotNull())
              .select("name", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), "ts",
                      F.col("bikes_available").cast("bigint").alias("bikes")).repartition(*hour)
              .groupBy(*hour, "ts").agg(F.min("bikes").alias("bikes")))
    change = F.col("bikes") - F.lag("bikes").over(Window.partitionBy(*hour).orderBy("ts"))
    hours = usable.withColumn("change", change).groupBy(*hour).agg(
        F.min_by("bikes", "ts").alias("opening"), F.max_by("bikes", "ts").alias("closing"),
        F.sum(F.greatest("change", F.lit(0))).alias("up"), F.sum(F.least("change", F.lit(0))).alias("down"),
        F.count("change").alias("n"))
    # greatest and least skip nulls, so the first reading of an hour adds 0 to both sums.
    before = F.col("opening") - F.lag("closing").over(Window.partitionBy("name").orderBy("day", "hour"))
    return (hours.withColumn("before", before).groupBy("name", "hour").agg(
        (-F.sum(F.col("down") + F.least("before", F.lit(0)))).alias("taken"),
        F.sum(F.col("up") + F.greatest("before", F.lit(0))).alias("returned"),
        (F.sum("n") + F.count("before")).alias("n_changes")).where("n_changes > 0"))


DOCK_TURNOVER_SQL = """
WITH u AS (SELECT name, ts, min(bikes_available) AS bikes FROM dock_readings
           WHERE status = 0 AND bikes_available IS NOT NULL GROUP BY name, ts),
c AS (SELECT name, CAST(hour(ts) AS INTEGER) AS hour,
             bikes - lag(bikes) OVER (PARTITION BY name ORDER BY ts) AS change FROM u)
SELECT name, hour, CAST(coalesce(-sum(change) FILTER (WHERE change < 0), 0) AS BIGINT) AS taken,
       CAST(coalesce(sum(change) FILTER (WHERE change > 0), 0) AS BIGINT) AS returned, count(*) AS n_changes
FROM c WHERE change IS NOT NULL GROUP BY name, hour"""


def on_earth() -> Column:
    """Whether the row has a position at all, and one that exists."""
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance in metres between positions in degrees."""
    half_sine = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half_sine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lon_a, lon_b)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _nearest_at_instant(readings: pa.Table) -> pa.Table:
    """For each run-out among the readings of one instant the nearest other station's reading."""
    out = readings.column("run_out").to_numpy()
    lon, lat = (np.radians(readings.column(c).to_numpy()) for c in ("longitude", "latitude"))
    spot = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    names, bikes = readings.column("name").to_pylist(), readings.column("bikes_available").to_pylist()
    station = readings.column("name").combine_chunks().dictionary_encode().indices.to_numpy()
    starts, stocked, found = np.flatnonzero(out), np.flatnonzero(~out), []
    for some in np.array_split(starts, len(starts) // 256 + 1):
        near = spot[some] @ spot[stocked].T
        near[station[some][:, None] == station[stocked]] = -2
        for i, row in zip(some, near):
            # Rounding blurs a few metres here, so all that may be nearest are measured.
            close = stocked[(row >= row.max(initial=-2) - 1e-12) & (row > -2)]
            h = np.sin((lat[close] - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[close]) * np.sin((lon[close] - lon[i]) / 2) ** 2
            found.append(min(((d, names[j], -bikes[j], j) for d, j in zip(h.tolist(), close.tolist())), default=(None,) * 4)[3])
    mine, other = readings.take(pa.array(starts)), readings.take(pa.array(found, pa.int64()))
    return pa.table([*(mine.column(c) for c in ("ts", "name", "longitude", "latitude")),
                     *(other.column(c) for c in ("name", "longitude", "latitude", "bikes_available"))],
                    ["ts", "name", "lon_a", "lat_a", "nearest_name", "lon_b", "lat_b", "bikes_available"])


def dock_nearest_bike_at_run_out(readings: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """``ts, name, nearest_name, distance_m, bikes_available``: the next bike when a station runs out.

    For the start of every run of empty readings, the nearest other station with a bike at the same
    instant; ties go to the smallest name.  The last three are null if the station's position is
    unknown or no such station has one.

    A run-out meets only the stations read at its instant, of which a city has a bounded number
    however long the feed.  They are compared in the task that holds the instant, so pairs of
    stations are never rows that Spark would have to sort.
    """
    places = readings.where(empty() & on_earth()).groupBy("name", "ts").agg(
        F.min(F.struct("longitude", "latitude")).alias("here"))
    starts = dock_run_outs_all_days(readings, step_s).select("ts", "name").join(places, ["name", "ts"], "left").select(
        "ts", "name", "here.longitude", "here.latitude", F.lit(0).alias("bikes_available"), F.lit(True).alias("run_out"))
    stocked = readings.where(operative() & (F.col("bikes_available") > 0) & on_earth()).select(
        "ts", "name", "longitude", "latitude", "bikes_available", F.lit(False).alias("run_out"))
    met = starts.unionByName(stocked).groupBy("ts").applyInArrow(
        _nearest_at_instant, "ts timestamp_ntz, name string, lon_a double, lat_a double, "
                             "nearest_name string, lon_b double, lat_b double, bikes_available int")
    away = distance_m(*map(F.col, ("lon_a", "lat_a", "lon_b", "lat_b")))
    return met.select("ts", "name", "nearest_name", F.when(F.col("nearest_name").isNotNull(), away).alias("distance_m"),
                      "bikes_available")


DOCK_NEAREST_BIKE_AT_RUN_OUT_SQL = f"""
WITH runs AS ({DOCK_RUN_OUTS_ALL_DAYS_SQL}),
placed AS (SELECT * FROM dock_readings
           WHERE status = 0 AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90),
here AS (SELECT name, ts, longitude, latitude,
                row_number() OVER (PARTITION BY name, ts ORDER BY longitude, latitude) AS i
         FROM placed WHERE bikes_available = 0),
pairs AS (SELECT h.ts, h.name, o.name AS nearest_name, o.bikes_available,
                 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(o.latitude - h.latitude) / 2), 2)
                   + cos(radians(h.latitude)) * cos(radians(o.latitude))
                   * pow(sin(radians(o.longitude - h.longitude) / 2), 2)))) AS distance_m
          FROM here h JOIN runs USING (name, ts)
          JOIN placed o ON o.ts = h.ts AND o.name <> h.name AND o.bikes_available > 0 WHERE h.i = 1),
best AS (SELECT *, row_number() OVER (PARTITION BY ts, name
                                      ORDER BY distance_m, nearest_name, bikes_available DESC) AS i FROM pairs)
SELECT r.ts, r.name, b.nearest_name, b.distance_m, b.bikes_available
FROM runs r LEFT JOIN best b ON b.ts = r.ts AND b.name = r.name AND b.i = 1"""
