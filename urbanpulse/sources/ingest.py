"""Ingest jobs: raw ``;``-delimited lines to typed tables plus a quarantine.

Each job takes a DataFrame of ``source_file, line_no, line`` (from
:func:`urbanpulse.sources.files.read_lines` or a stored feed-line table) and
splits every line on every ``;``; double quotes are ordinary text.  A line is
checked field by field with native expressions (patterns, ``try_`` casts and
strict date parsing), so a bad line never fails the job unless asked to:

* ``on_bad="quarantine"`` (default): valid rows, and the rejected lines
  unchanged with their file and line number;
* ``on_bad="drop"``: valid rows only;
* ``on_bad="fail"``: the job stops with an error naming the first bad line it
  meets.

Every input line lands in exactly one of the two outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from urbanpulse.functions.text import field, is_decimal_text, is_int_text, split_fields
from urbanpulse.functions.time import is_clock_time, parse_day_month_year, parse_dock_instant
from urbanpulse.sources.files import drop_header_lines, first_file_header

ON_BAD_MODES = ("quarantine", "drop", "fail")
# Unsigned run of decimal digits (stop numbers).
DIGITS = r"^[0-9]+\z"


@dataclass
class IngestResult:
    """Typed rows and the quarantined lines (None unless quarantining).

    ``checked`` has both in one table, each with the other's columns empty and ``valid`` to tell
    them apart, for writing them in one job.
    """

    rows: DataFrame
    rejected: DataFrame | None
    checked: DataFrame | None = None


def _int_field(text: Column, data_type: str = "int") -> tuple[Column, Column]:
    value = F.when(is_int_text(text), text.try_cast(data_type))
    return value, value.isNotNull()


def _split(parsed: DataFrame, valid: Column, typed: list[Column], on_bad: str,
           feed: str) -> IngestResult:
    if on_bad not in ON_BAD_MODES:
        raise ValueError(f"on_bad must be one of {ON_BAD_MODES}, not {on_bad!r}")
    checked = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    if on_bad == "fail":
        message = F.concat(F.lit(f"invalid {feed} line "), F.col("source_file"), F.lit(":"),
                           F.col("line_no").cast("string"))
        # A filter, not a projection, so column pruning cannot drop the check.
        rows = checked.where(F.when(F.col("_valid"), F.lit(True))
                              .otherwise(F.raise_error(message).cast("boolean")))
        return IngestResult(rows.select(*typed), None)
    rows = checked.where(F.col("_valid")).select(*typed)
    if on_bad == "drop":
        return IngestResult(rows, None)
    rejected = checked.where(~F.col("_valid")).select("source_file", "line_no", "line")
    names = [n for n in rows.columns if n not in ("source_file", "line_no")]
    together = checked.select(
        F.col("_valid").alias("valid"), "source_file", "line_no", F.when(~F.col("_valid"), F.col("line")).alias("line"),
        *[F.when(F.col("_valid"), F.col(n)).alias(n) for n in names])
    return IngestResult(rows, rejected, together)


def ingest_dock_feed(lines: DataFrame, on_bad: str = "quarantine") -> IngestResult:
    """Dock-status lines ``status;name;lon;lat;dd-MM-yyyy HH:mm:ss;bikes;docks``.

    Valid with at least 7 fields when status, bikes and docks are optionally
    signed integers that fit an int, longitude and latitude are decimal
    numbers, and the instant is a real one with two-digit parts.  The name is
    kept exactly, even empty; fields after the seventh are ignored.
    """
    p = split_fields("line")
    status, status_ok = _int_field(field(p, 0))
    bikes, bikes_ok = _int_field(field(p, 5))
    docks, docks_ok = _int_field(field(p, 6))
    lon_t, lat_t = field(p, 2), field(p, 3)
    lon = F.when(is_decimal_text(lon_t), lon_t.try_cast("double"))
    lat = F.when(is_decimal_text(lat_t), lat_t.try_cast("double"))
    ts = parse_dock_instant(field(p, 4))
    ok = ((F.size(p) >= 7) & status_ok & bikes_ok & docks_ok & lon.isNotNull()
          & lat.isNotNull() & ts.isNotNull())
    parsed = lines.select(
        "source_file", "line_no", "line",
        status.alias("status"), field(p, 1).alias("name"), lon.alias("longitude"),
        lat.alias("latitude"), ts.alias("ts"), bikes.alias("bikes_available"),
        docks.alias("docks_available"), ok.alias("_ok"))
    typed = ["source_file", "line_no", "status", "name", "longitude", "latitude", "ts",
             "bikes_available", "docks_available"]
    return _split(parsed, F.col("_ok"), [F.col(c) for c in typed], on_bad, "dock")


def parse_arrival_fields(fields: list[Column]) -> tuple[list[Column], Column]:
    """Typed arrival columns and a validity test from the eight text fields.

    Shared by the batch ingest (split lines) and the stream (declared
    all-text CSV schema).  The stop is an unsigned decimal integer, the date a real
    ``d/M/yyyy`` date, query and scheduled times ``HH:mm:ss`` (00-23 hours),
    and the expected time such a time or empty (no prediction, NULL).
    """
    stop_t, name, direction, weekday, date_t, query, scheduled, expected = fields
    stop = F.when(stop_t.rlike(DIGITS), stop_t.try_cast("bigint"))
    service_date = parse_day_month_year(date_t)
    expected_ok = is_clock_time(expected) | (expected == F.lit(""))
    valid = (stop.isNotNull() & name.isNotNull() & direction.isNotNull()
             & weekday.isNotNull() & service_date.isNotNull() & is_clock_time(query)
             & is_clock_time(scheduled) & expected_ok)
    typed = [
        stop.alias("station_number"), name.alias("station_name"),
        direction.alias("direction"), weekday.alias("day_of_week"),
        service_date.alias("service_date"), query.alias("query_time"),
        scheduled.alias("scheduled_time"),
        F.when(expected != F.lit(""), expected).alias("expected_time"),
    ]
    return typed, valid


ARRIVAL_OUTPUT = ["feed_file", "line_no", "station_number", "station_name", "direction",
                  "day_of_week", "service_date", "query_time", "scheduled_time",
                  "expected_time"]


def ingest_arrival_feed(lines: DataFrame, on_bad: str = "quarantine") -> IngestResult:
    """Arrival-board lines ``stop;name;direction;weekday;d/M/yyyy;query;scheduled;expected``.

    Valid with at least 8 fields (extra ones ignored) whose values pass
    :func:`parse_arrival_fields`.  Rows are shaped like ``arrival_polls`` with
    ``feed_file`` (the source file) and ``line_no``.
    """
    p = split_fields("line")
    typed, valid = parse_arrival_fields([field(p, i) for i in range(8)])
    parsed = lines.select(
        "source_file", "line_no", "line", F.col("source_file").alias("feed_file"), *typed,
        ((F.size(p) >= 8) & valid).alias("_ok"))
    return _split(parsed, F.col("_ok"), [F.col(c) for c in ARRIVAL_OUTPUT], on_bad, "arrival")


ACCIDENT_FIELDS = ["case_id", "accident_date", "accident_time", "street", "street_number",
                   "district", "accident_type", "weather", "vehicle_type", "person_type",
                   "age_range", "sex", "injury_severity"]


def ingest_accident_reports(lines: DataFrame, on_bad: str = "quarantine",
                            header: str | Column | None = None) -> IngestResult:
    """Accident export lines under a header, 13 fields in ``accident_persons`` order.

    The header is line 1 of the first file by name unless given; every line
    equal to it is dropped wherever it occurs and is neither output nor
    quarantined.  A line is valid with at least 11 fields and a real
    ``d/M/yyyy`` date in field 1.  Text is kept exactly (empty stays ``''``); a
    missing 12th or 13th field gives NULL.
    """
    h = first_file_header(lines) if header is None else header
    body = drop_header_lines(lines, h)
    p = split_fields("line")
    date = parse_day_month_year(field(p, 1))
    cols = [field(p, i).alias(name) for i, name in enumerate(ACCIDENT_FIELDS)]
    cols[1] = date.alias("accident_date")
    parsed = body.select("source_file", "line_no", "line", *cols,
                         ((F.size(p) >= 11) & date.isNotNull()).alias("_ok"))
    typed = [F.col(c) for c in ["source_file", "line_no", *ACCIDENT_FIELDS]]
    return _split(parsed, F.col("_ok"), typed, on_bad, "accident")


def read_accident_feed(spark, path, on_bad: str = "quarantine") -> IngestResult:
    """Raw accident export files, header lines included, straight to typed person rows.

    The header is read from the first line of the first file by name alone
    (one short read), so the input is numbered and scanned once, not twice.
    """
    from urbanpulse.sources.files import number_lines
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths)
    files = sorted(raw.inputFiles(), key=lambda p: (p.rsplit("/", 1)[-1], p))
    first = spark.read.text(files[0]).first() if files else None
    header = first[0] if first is not None else None
    return ingest_accident_reports(number_lines(raw), on_bad,
                                   header=F.lit(header).cast("string"))


# Reference SQL (DuckDB dialect) for the three ingest jobs over stored feed-line tables:
# the typed rows each keeps, written with independent text functions.
_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_CLOCK = "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
_DMY = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"

INGEST_DOCK_FEED_SQL = f"""
WITH p AS (SELECT source_file, line_no, string_split(line, ';') AS f FROM dock_feed_lines),
t AS (SELECT source_file, line_no, len(f) AS nf, f[1] AS s, f[2] AS name, f[3] AS lon,
             f[4] AS lat, f[5] AS x, f[6] AS b, f[7] AS d FROM p)
SELECT source_file, line_no, CAST(s AS INTEGER) AS status, name,
       CAST(lon AS DOUBLE) AS longitude, CAST(lat AS DOUBLE) AS latitude,
       strptime(x, '%d-%m-%Y %H:%M:%S') AS ts, CAST(b AS INTEGER) AS bikes_available,
       CAST(d AS INTEGER) AS docks_available
FROM t
WHERE nf >= 7
  AND regexp_full_match(s, {_INT}) AND TRY_CAST(s AS INTEGER) IS NOT NULL
  AND regexp_full_match(b, {_INT}) AND TRY_CAST(b AS INTEGER) IS NOT NULL
  AND regexp_full_match(d, {_INT}) AND TRY_CAST(d AS INTEGER) IS NOT NULL
  AND regexp_full_match(lon, {_DEC}) AND regexp_full_match(lat, {_DEC})
  AND regexp_full_match(x, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} {_CLOCK[1:-1]}')
  AND try_strptime(x, '%d-%m-%Y %H:%M:%S') IS NOT NULL"""

INGEST_ARRIVAL_FEED_SQL = f"""
WITH p AS (SELECT source_file, line_no, string_split(line, ';') AS f FROM arrival_feed_lines)
SELECT source_file AS feed_file, line_no, CAST(f[1] AS BIGINT) AS station_number,
       f[2] AS station_name, f[3] AS direction, f[4] AS day_of_week,
       CAST(strptime(f[5], '%d/%m/%Y') AS DATE) AS service_date, f[6] AS query_time,
       f[7] AS scheduled_time, CASE WHEN f[8] = '' THEN NULL ELSE f[8] END AS expected_time
FROM p
WHERE len(f) >= 8
  AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[5], {_DMY}) AND try_strptime(f[5], '%d/%m/%Y') IS NOT NULL
  AND regexp_full_match(f[6], {_CLOCK}) AND regexp_full_match(f[7], {_CLOCK})
  AND (f[8] = '' OR regexp_full_match(f[8], {_CLOCK}))"""

INGEST_ACCIDENT_REPORTS_SQL = f"""
WITH h AS (SELECT line FROM accident_feed_lines WHERE line_no = 1
           ORDER BY source_file LIMIT 1),
p AS (SELECT source_file, line_no, string_split(line, ';') AS f FROM accident_feed_lines
      WHERE line IS DISTINCT FROM (SELECT line FROM h))
SELECT source_file, line_no, f[1] AS case_id,
       CAST(strptime(f[2], '%d/%m/%Y') AS DATE) AS accident_date, f[3] AS accident_time,
       f[4] AS street, f[5] AS street_number, f[6] AS district, f[7] AS accident_type,
       f[8] AS weather, f[9] AS vehicle_type, f[10] AS person_type, f[11] AS age_range,
       CASE WHEN len(f) >= 12 THEN f[12] END AS sex,
       CASE WHEN len(f) >= 13 THEN f[13] END AS injury_severity
FROM p
WHERE len(f) >= 11 AND regexp_full_match(f[2], {_DMY})
  AND try_strptime(f[2], '%d/%m/%Y') IS NOT NULL"""
