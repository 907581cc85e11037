"""Numeric expressions."""

from pyspark.sql import Column, functions as F


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (also for NULL)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))
