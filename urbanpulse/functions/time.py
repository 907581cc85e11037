"""Date and clock-time expressions.

Wall-clock values stay zone-free: instants are ``timestamp_ntz`` and clock
times of day are ``HH:mm:ss`` text or integer seconds since midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# 24-hour clock time with two-digit parts: 00:00:00 to 23:59:59.
CLOCK_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Day/month/year with one- or two-digit day and month and a four-digit year.
DMY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# dd-MM-yyyy HH:mm:ss, the dock feed's instant layout.
DOCK_INSTANT_TEXT = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock_time(t: Column | str) -> Column:
    """True for a 24-hour ``HH:mm:ss`` text."""
    return _col(t).rlike(CLOCK_TEXT)


def clock_seconds(t: Column | str) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text on a 24-hour clock.

    NULL for NULL or malformed text, so such rows fall out of comparisons
    instead of failing the job.  Fixed-position substrings keep this in
    generated code without building arrays per row.
    """
    c = _col(t)
    shaped = (F.length(c) == 8) & (F.substring(c, 3, 1) == ":") & (F.substring(c, 6, 1) == ":")
    h = F.substring(c, 1, 2).try_cast("int")
    m = F.substring(c, 4, 2).try_cast("int")
    s = F.substring(c, 7, 2).try_cast("int")
    return F.when(shaped, h * 3600 + m * 60 + s)


def wrapped_delay_s(expected: Column | str, scheduled: Column | str) -> Column:
    """Expected minus scheduled seconds, wrapped into [-43200, 43199].

    Times carry no date, so the shorter way round the clock is taken:
    23:58 scheduled and 00:03 expected is +300.
    """
    diff = clock_seconds(expected) - clock_seconds(scheduled)
    return F.pmod(diff + F.lit(43200), F.lit(86400)) - F.lit(43200)


def parse_day_month_year(s: Column | str) -> Column:
    """Date from ``d/M/yyyy`` text; NULL when malformed or not a real date."""
    c = _col(s)
    return F.when(c.rlike(DMY_TEXT), F.try_to_date(c, "d/M/yyyy"))


def parse_dock_instant(s: Column | str) -> Column:
    """``timestamp_ntz`` from ``dd-MM-yyyy HH:mm:ss`` text.

    NULL unless every part has two digits (four for the year), the hour is
    0-23, minute and second 0-59, and the date exists (no 31 September).
    """
    c = _col(s)
    part = [F.regexp_extract(c, DOCK_INSTANT_TEXT, i).try_cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = part
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        c.rlike(DOCK_INSTANT_TEXT) & in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def day_bounds(day: dt.date | str) -> tuple[Column, Column]:
    """Half-open wall-clock range [day 00:00, next day 00:00) as literals."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = F.lit(day).cast("timestamp_ntz")
    end = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    return start, end


def probe_instant(day: dt.date | str, probe_time: Column | str) -> Column:
    """The instant ``day + probe_time``; NULL unless the probe is ``HH:mm:ss``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    t = _col(probe_time)
    return F.when(
        is_clock_time(t),
        F.timestamp_add("SECOND", clock_seconds(t), F.lit(day).cast("timestamp_ntz")),
    )


def file_date(feed_file: Column | str) -> Column:
    """The ``YYYYMMDD`` date written in a delivery file name."""
    digits = F.regexp_extract(_col(feed_file), r"([0-9]{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
