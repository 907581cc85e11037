"""Column expressions shared by the operators that run wholly inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it.

    Within the functions that take a lambda, a plain reference to an outer expression may be
    worked out again for every element; a lambda's own variable never is.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
