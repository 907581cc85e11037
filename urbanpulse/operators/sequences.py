"""Operators over ordered readings: gaps, runs of equal step and per-instant leaders.

A station's readings form a time series.  Partitioning a window by station alone
would put one busy station in one task, so these operators avoid whole-station
windows:

* run starts, run ends and spells come from one aggregate on ``(key, ts)`` over
  each reading and its one-step-earlier and -later marks, which spreads a hot
  station over all reducers;
* gaps are computed per ``(key, day)`` and stitched across days with a small
  per-day table;
* leaders use a partial ``max`` per instant and a semi join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _micros_between(start: Column, end: Column) -> Column:
    """Microseconds between zone-free timestamps, whatever clocks change in the session's zone."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp."""
    return _micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _shift(ts: str, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), F.col(ts))


def _chain_marks(members: DataFrame, keys: Sequence[str], ts: str, step_s: int) -> DataFrame:
    """One row per distinct member with ``_has_pred`` and ``_has_succ`` flags.

    Each member emits itself plus a mark one step later ("my successor has a
    predecessor") and one step earlier ("my predecessor has a successor") in
    one pass; a single aggregate on ``(key, ts)`` then joins the marks to the
    members.  The grouping key includes ``ts``, so a busy key spreads over all
    reducers, and repeated members collapse in the map-side combine.
    """
    keys = list(keys)
    marks = F.array(
        F.struct(F.col(ts).alias("t"), F.lit(1).alias("own"), F.lit(0).alias("pred"),
                 F.lit(0).alias("succ")),
        F.struct(_shift(ts, step_s).alias("t"), F.lit(0).alias("own"), F.lit(1).alias("pred"),
                 F.lit(0).alias("succ")),
        F.struct(_shift(ts, -step_s).alias("t"), F.lit(0).alias("own"), F.lit(0).alias("pred"),
                 F.lit(1).alias("succ")),
    )
    exploded = members.select(*keys, F.inline(marks))
    grouped = exploded.groupBy(*keys, F.col("t").alias(ts)).agg(
        F.max("own").alias("_own"), F.max("pred").alias("_has_pred"),
        F.max("succ").alias("_has_succ"))
    return grouped.where(F.col("_own") == 1)


def chain_starts(members: DataFrame, keys: Sequence[str], ts: str = "ts",
                 step_s: int = 300) -> DataFrame:
    """Distinct members whose predecessor ``(key, ts - step_s)`` is not a member.

    Only an exact step continues a run; any other gap, shorter or longer,
    starts a new one.  Returns ``*keys, ts``.
    """
    marked = _chain_marks(members, keys, ts, step_s)
    return marked.where(F.col("_has_pred") == 0).select(*keys, ts)


def chain_spells(members: DataFrame, keys: Sequence[str], ts: str = "ts",
                 step_s: int = 300) -> DataFrame:
    """Maximal chains of members ``ts, ts + step, ts + 2 step, ...`` per key.

    Returns ``*keys, start_ts, end_ts, n_readings``.  A chain stays within one
    residue of ``ts`` modulo the step, and inside a residue class starts and
    ends alternate, so each end belongs to the latest start at or before it.
    Only the boundary rows (starts and ends) are windowed, per key, residue and
    day; an end whose start lies on an earlier day takes the latest start of
    the earlier days from a small per-day table, so no window spans a key's
    whole history.
    """
    keys = list(keys)
    step_us = step_s * 1_000_000
    marked = _chain_marks(members, keys, ts, step_s)
    start_here = F.when(F.col("_has_pred") == 0, F.col(ts))
    bounds = (marked.where((F.col("_has_pred") == 0) | (F.col("_has_succ") == 0))
              .withColumn("_residue", F.pmod(_micros(F.col(ts)), F.lit(step_us)))
              .withColumn("_day", F.to_date(F.col(ts))))
    group = [*keys, "_residue"]
    upto = (Window.partitionBy(*group, "_day").orderBy(ts)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = bounds.withColumn("_start_within", F.last(start_here, ignorenulls=True).over(upto))
    earlier_days = (Window.partitionBy(*group).orderBy("_day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    carried = (bounds.groupBy(*group, "_day").agg(F.max(start_here).alias("_day_start"))
               .withColumn("_start_before", F.max("_day_start").over(earlier_days))
               .select(*group, "_day", "_start_before"))
    spells = (within.where(F.col("_has_succ") == 0)
              .join(carried, [*group, "_day"])
              .withColumn("start_ts", F.coalesce("_start_within", "_start_before"))
              .withColumnRenamed(ts, "end_ts"))
    n = _micros_between(F.col("start_ts"), F.col("end_ts")) / F.lit(step_us) + 1
    return spells.select(*keys, "start_ts", "end_ts", n.cast("bigint").alias("n_readings"))


def gap_to_previous(df: DataFrame, keys: Sequence[str], ts: str = "ts",
                    name: str = "gap_s", split_by_day: bool = True) -> DataFrame:
    """Whole seconds since the key's previous distinct instant; NULL on the first.

    Returns one row per distinct ``(*keys, ts)``.  With ``split_by_day`` the
    rows are shuffled once by key and day, and both the de-duplication and the
    window within each day run on that partitioning; a day's first row takes
    the previous day's last instant from a small per-(key, day) table built by
    a partial aggregate.  A busy key is spread over as many tasks as it has
    days.
    """
    keys = list(keys)
    if not split_by_day:
        points = df.select(*keys, ts).distinct()
        prev = F.lag(ts).over(Window.partitionBy(*keys).orderBy(ts))
        with_prev = points.withColumn("_prev", prev)
    else:
        dated = df.select(*keys, ts).withColumn("_day", F.to_date(F.col(ts)))
        points = dated.repartition(*keys, "_day").distinct()
        within = points.withColumn(
            "_within", F.lag(ts).over(Window.partitionBy(*keys, "_day").orderBy(ts)))
        # Partially aggregated: its shuffle carries one row per key, day and task.
        last = (dated.groupBy(*keys, "_day").agg(F.max(ts).alias("_last"))
                .withColumn("_prev_last",
                            F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")))
                .select(*keys, "_day", "_prev_last"))
        with_prev = (within.join(last, [*keys, "_day"])
                     .withColumn("_prev", F.coalesce("_within", "_prev_last")))
    micros = _micros_between(F.col("_prev"), F.col(ts))
    gap = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return with_prev.select(*keys, ts, gap.alias(name))


def top_with_ties(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Rows whose score equals the maximum of their key; all ties kept.

    The maximum is a partial aggregate; the semi join on ``(key, score)`` then
    only routes rows that equal some key's maximum to the same reducer.
    """
    keys = list(keys)
    best = df.groupBy(*keys).agg(F.max(score).alias(score))
    return df.join(best, [*keys, score], "left_semi").select(*df.columns)
