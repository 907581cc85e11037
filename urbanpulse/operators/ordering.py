"""Orderings and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def by_measure_order(measure: str, keys: Sequence[str], descending: bool = True) -> list[Column]:
    """Measure first (NULL last), then keys ascending with NULL last to break ties."""
    m = F.col(measure)
    first = m.desc_nulls_last() if descending else m.asc_nulls_last()
    return [first, *[F.col(k).asc_nulls_last() for k in keys]]


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str],
                    descending: bool = True) -> DataFrame:
    """Order groups by their aggregate; keys break ties."""
    return df.orderBy(*by_measure_order(measure, keys, descending))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """First ``n`` rows in a total order, with their 1-based position.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows),
    so only n rows per task ever move; the rank is then numbered over those n.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
