"""Exact-instant joins of readings to a list of probe clock times.

A probe matches a reading only when the reading's instant equals the day plus
the probe's clock time to the second; there is no nearest match.

Broadcast bound: only probes written as ``HH:mm:ss`` on a 24-hour clock can
match, and there are exactly 86,400 such texts.  After grouping the probe list
by its text, the probe side therefore has at most 86,400 rows (a few MB) however
long the list is, which is what makes broadcasting it safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from urbanpulse.functions.time import probe_instant

MAX_PROBE_ROWS = 86_400


def probe_instants(probes: DataFrame, day: dt.date | str,
                   probe_col: str = "probe_time") -> DataFrame:
    """Distinct instants ``day + probe_time``; repeats and malformed probes drop out."""
    instant = probe_instant(day, probe_col)
    return probes.select(instant.alias("ts")).where(F.col("ts").isNotNull()).distinct()


def probe_counts(probes: DataFrame, day: dt.date | str,
                 probe_col: str = "probe_time") -> DataFrame:
    """``probe_time, ts, _times``: each usable probe text with its multiplicity."""
    instant = probe_instant(day, probe_col)
    return (probes.where(instant.isNotNull())
            .groupBy(probe_col).agg(F.count(F.lit(1)).alias("_times"))
            .withColumn("ts", probe_instant(day, probe_col)))


def semi_join_probes(readings: DataFrame, probes: DataFrame, day: dt.date | str,
                     probe_col: str = "probe_time") -> DataFrame:
    """Readings at one of the probe instants, each reading once."""
    instants = F.broadcast(probe_instants(probes, day, probe_col))
    return readings.join(instants, "ts", "left_semi")


def join_probes(readings: DataFrame, probes: DataFrame, day: dt.date | str,
                probe_col: str = "probe_time") -> DataFrame:
    """Inner equi-join of readings to probes, keeping the list's multiplicity.

    A probe listed twice doubles its readings, and repeated readings repeat.
    The probe side is grouped to one row per text first (bounded, see module
    note), broadcast, and each match is then repeated by the probe's count.
    """
    counted = F.broadcast(probe_counts(probes, day, probe_col))
    matched = readings.join(counted, "ts", "inner")
    repeats = F.array_repeat(F.lit(1), F.col("_times").cast("int"))
    return matched.withColumn("_rep", F.explode(repeats)).drop("_rep", "_times")
