"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `body` references it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches.
    """
    return F.transform(F.array(value), body)[0]
