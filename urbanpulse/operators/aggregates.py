"""Grouped and global aggregates.

Only built-in aggregate functions are used, so Spark always plans a partial
(map-side) aggregate before the shuffle: a hot key is combined on every
executor first and reaches the reducer as one row per task.  Whole rows are
mostly distinct, so ``row_copies`` shuffles them before it counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: Rows of one partition where equal rows are gathered, and the most partitions: up to as many,
#: Spark writes each row straight to its partition's file and holds none in memory.
GATHERED_ROWS, GATHERED_PARTITIONS = 250_000, 200


def _cols(keys: Sequence[str | Column] | str) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys, value: str | Column, name: str) -> DataFrame:
    """Sum of a value per key, widened to 64 bits."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*_cols(keys)).agg(F.sum(v.cast("bigint")).alias(name))


def mean_by(df: DataFrame, keys, value: str | Column, name: str) -> DataFrame:
    """Mean of a column or expression per key."""
    return df.groupBy(*_cols(keys)).agg(F.avg(value).alias(name))


def unique_values_by(df: DataFrame, keys, value: str, name: str) -> DataFrame:
    """Ascending array of the distinct values per key.

    ``collect_set`` is combined map-side, so each task ships one set per key.
    """
    return df.groupBy(*_cols(keys)).agg(F.sort_array(F.collect_set(value)).alias(name))


def argmax_by(df: DataFrame, keys, score: str, label: str) -> DataFrame:
    """One row per key: the label with the highest score, ties to the smallest label.

    ``min`` over ``(-score, label)`` is a single partial aggregate, so no
    window or sort of whole groups is needed.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(label).alias("label")))
    return (df.where(F.col(score).isNotNull())
              .groupBy(*_cols(keys)).agg(best.alias("_best"))
              .select(*_cols(keys), F.col("_best.label").alias(label),
                      (-F.col("_best.neg")).alias(score)))


def gather_equal(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with all rows that are equal in ``cols`` in one partition.

    Where most rows are distinct, combining them before the shuffle only fills memory, the more the
    larger a task's share of the files.  The number of partitions follows the number of rows, which
    are counted first.
    """
    return df.repartition(min(GATHERED_PARTITIONS, 1 + df.count() // GATHERED_ROWS), *cols)


def row_copies(df: DataFrame, cols: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """Distinct rows with their number of occurrences, NULL equal to NULL."""
    cols = list(cols or df.columns)
    return count_by(gather_equal(df, cols), *cols, name=name)


def approx_unique(df: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct values of a column.

    Memory per task is fixed by ``rsd`` however large the input; the default
    1% standard error keeps estimates well within a 5% band.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))
