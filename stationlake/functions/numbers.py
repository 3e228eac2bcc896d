"""Parsing of quoted and unquoted JSON numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exponents over three digits are out of range for a double and would stall the integer cast.
NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?0*\d{1,3})?"


def whole_number(text: Column) -> Column:
    """Parse a `NUMBER_PATTERN` match such as 80, 80.0 or 8e1; null if not a 64-bit integer."""
    is_integral = text.try_cast("double") % 1 == 0
    decimal_fallback = F.when(
        is_integral, text.try_cast("decimal(19,0)").try_cast("bigint")
    )
    return F.coalesce(text.try_cast("bigint"), decimal_fallback)
