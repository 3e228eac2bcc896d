"""Validation of `lat` and `lon` columns. Invalid coordinates are never wrapped or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import (
    GLOBAL_BOUNDS,
    SERVICE_AREA,
    BoundingBox,
    coordinate_error,
)
from stationlake.operators.checked import ValidationResult


def validate_coordinates(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add `is_valid` and `reject_reason`. If `strict`, raise on any invalid coordinate."""
    if strict:
        split_valid_coordinates(df).settle(strict=True)
    reject_reason = coordinate_error()
    return df.withColumns(
        {"is_valid": reject_reason.isNull(), "reject_reason": reject_reason}
    )


def split_valid_coordinates(df: DataFrame) -> ValidationResult:
    """Split rows into those with valid and invalid coordinates."""
    invalid_df = df.withColumn("reason", coordinate_error()).filter(
        F.col("reason").isNotNull()
    )
    return ValidationResult(filter_valid_coordinates(df), invalid_df)


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates."""
    return within_bounds(df, GLOBAL_BOUNDS)


def within_bounds(df: DataFrame, bounds: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Return the rows inside a bounding box, by default the weather service's coverage area."""
    return df.filter(bounds.contains())
