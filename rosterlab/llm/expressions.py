"""Helpers for longer Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The planner may copy a column's expression into every place that uses it.
    Inside a lambda, such a copy would run once per array element. A lambda's
    own variable is never copied.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
