"""Row filters written as native predicates, so Catalyst pushes them into scans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from urbanpulse.functions.time import day_bounds


def filter_day(df: DataFrame, day: dt.date | str, ts: str = "ts") -> DataFrame:
    """Keep one calendar day: ``day 00:00 <= ts < next day 00:00``.

    A plain range on the raw column, so Parquet row groups outside the day are
    skipped by their statistics.
    """
    start, end = day_bounds(day)
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))


def filter_months(df: DataFrame, date_col: str, months: Iterable[int]) -> DataFrame:
    """Keep rows whose date falls in one of the months, any year."""
    return df.where(F.month(F.col(date_col)).isin([int(m) for m in months]))
