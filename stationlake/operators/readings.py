"""Deduplicate overlapping polls into one current reading per station and timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.times import utc_day
from stationlake.operators.keyed import first_per_key
from stationlake.schemas import READING_KEY


def current_readings(readings: DataFrame, *tie_breaks: Column) -> DataFrame:
    """Return the row with the latest `fetched_at` for each station and timestamp.

    Ties are broken by `tie_breaks`, then the lowest `reading_id`, then, for rows decoded from
    responses, the highest `response_id` and the lowest `pos`. If present, `utc_day` is added to
    the key so that data partitioned by day is not reshuffled.
    """
    sort_directions = {
        "reading_id": F.asc_nulls_last,
        "response_id": F.desc,
        "pos": F.asc,
    }
    order = [
        direction(name)
        for name, direction in sort_directions.items()
        if name in readings.columns
    ]
    key = ("utc_day", *READING_KEY) if "utc_day" in readings.columns else READING_KEY
    return first_per_key(readings, key, [F.desc("fetched_at"), *tie_breaks, *order])


def filter_observed_between(
    readings: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Filter readings to the constant range (`start`, `end`], pruning on `utc_day` if present."""
    if "utc_day" in readings.columns:
        readings = readings.filter(
            F.col("utc_day").between(utc_day(start), utc_day(end))
        )
    return readings.filter((F.col("datetime") > start) & (F.col("datetime") <= end))


def with_utc_day(readings: DataFrame) -> DataFrame:
    """Add the UTC day on which a reading was observed."""
    return readings.withColumn("utc_day", utc_day("datetime"))
