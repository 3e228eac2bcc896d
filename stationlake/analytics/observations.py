"""Queries for stored readings by coordinate, station key and time.

`current` has one row per station and timestamp. `readings` are bronze rows that contain duplicates
from overlapping polls, unless the caller sets `are_current`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import is_plausible
from stationlake.functions.times import (
    DAY,
    HISTORY_SPAN,
    HOUR,
    MINUTE,
    floor_div,
    in_trailing_window,
    micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from stationlake.operators.checked import ValidationResult
from stationlake.operators.coordinates import split_valid_coordinates
from stationlake.operators.keyed import (
    KeyFilter,
    semi_join_on_key,
    repartition_by_key_range,
    skew_join,
)
from stationlake.operators.readings import current_readings, filter_observed_between
from stationlake.operators.sequences import asof_join_max, number_rows
from stationlake.operators.stations import with_nearest_station
from stationlake.schemas import COORDINATE_KEY, MEASURES, READING_KEY
from stationlake.session import materialize


def location_observations(
    requests: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    are_current: bool = False,
) -> ValidationResult:
    """Return the nearest station's readings for the 48 hours up to each request.

    Stations are resolved first. The time range of the requests is then pushed down to the readings
    scan, and a bitmap filter drops unneeded station-days before any shuffle, regardless of the
    number of requests. The join key is station and day, which reduces skew from popular stations.
    """
    valid, invalid = split_valid_coordinates(requests)
    catalogue = stations.select("station_ord", "geohash", *COORDINATE_KEY)
    resolved = with_nearest_station(valid, catalogue)
    resolved = materialize(
        resolved.select("request_id", "requested_at", "geohash", "distance_km")
    )
    start = shift_timestamp("requested_at", -HISTORY_SPAN)
    bounds = resolved.agg(
        F.unix_micros(F.min(start)), F.unix_micros(F.max("requested_at"))
    ).first()
    in_range = filter_observed_between(
        readings, *(F.timestamp_micros(F.lit(ts)) for ts in bounds)
    )

    days = F.sequence(time_bucket(start, DAY), time_bucket("requested_at", DAY))
    request_days = resolved.withColumn("day", F.explode(days))
    join_keys = ["geohash", "day"]
    readings_with_day = in_range.withColumn("day", time_bucket("datetime", DAY))
    pruned = KeyFilter(request_days, join_keys).possible(readings_with_day)
    joined = skew_join(
        request_days,
        (
            pruned
            if are_current
            else current_readings(repartition_by_key_range(pruned, READING_KEY))
        ),
        join_keys,
        condition=in_trailing_window("datetime", F.col("requested_at"), HISTORY_SPAN),
    )
    return ValidationResult(
        joined.select("request_id", "geohash", "distance_km", "datetime", *MEASURES),
        invalid,
    )


def station_history(
    calls: DataFrame, readings: DataFrame, are_current: bool = False
) -> DataFrame:
    """Return all current readings for the stations requested by exact key, without duplicates."""
    matched = semi_join_on_key(readings, calls, "geohash", spread_by="datetime")
    return (matched if are_current else current_readings(matched)).select(
        *READING_KEY, *MEASURES
    )


def unknown_stations(calls: DataFrame, readings: DataFrame) -> DataFrame:
    """Return requested station keys with no stored readings, with call counts and time ranges."""
    call_stats = (
        calls.filter(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(
            F.count("*").alias("n_calls"),
            F.min("requested_at").alias("first_requested"),
            F.max("requested_at").alias("last_requested"),
        )
    )
    return call_stats.join(readings.select("geohash").distinct(), "geohash", "anti")


def recent_history(current: DataFrame, as_of: datetime) -> DataFrame:
    """Return each station's readings for the 48 hours up to `as_of`; `recency` 1 is the latest."""
    recent = filter_observed_between(
        current, F.lit(as_of - HISTORY_SPAN), F.lit(as_of)
    ).withColumn("age", micros_between("datetime", F.lit(as_of)))
    ranked = number_rows(
        recent, ["geohash"], ["age"], floor_div(F.col("age"), micros(HOUR))
    )
    return ranked.selectExpr(
        *READING_KEY, "CAST(position AS INT) AS recency", *MEASURES
    )


def filter_as_of(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows that were both observed and fetched at or before `as_of`."""
    return readings.filter(
        (F.col("fetched_at") <= as_of) & (F.col("datetime") <= as_of)
    )


def latest_conditions(
    stations: DataFrame, current: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each station's latest reading time, age at `as_of` and last plausible temperature."""
    temperature_at = F.when(is_plausible("temperature"), F.col("datetime"))
    latest = current.groupBy("geohash").agg(
        F.max("datetime").alias("last_datetime"),
        F.max_by("temperature", temperature_at).alias("last_temperature"),
        F.max(temperature_at).alias("temperature_at"),
    )
    age = micros_between("last_datetime", F.lit(as_of))
    return stations.join(latest, "geohash", "left").select(
        "geohash",
        "last_datetime",
        floor_div(age, micros(MINUTE)).alias("age_minutes"),
        "last_temperature",
        "temperature_at",
        (age.isNull() | (age >= micros(HISTORY_SPAN))).alias("is_stale"),
    )


def weather_known_at_request(calls: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join each call to the latest reading available for its station at request time."""
    measures = ["temperature", "humidity", "wind_speed"]
    facts = readings.select(
        "geohash",
        F.greatest("fetched_at", "datetime").alias("moment"),
        F.struct(
            "datetime",
            "fetched_at",
            F.bitwise_not("reading_id").alias("inverse_id"),
            *measures,
        ).alias("best"),
    )
    probes = calls.withColumnRenamed("requested_at", "moment")
    joined = asof_join_max(
        probes, facts, ["geohash"], "moment", "best", time_bucket("moment", HOUR)
    )
    return joined.select(
        "call_id",
        F.bitwise_not("best.inverse_id").alias("reading_id"),
        *(f"best.{name}" for name in ("datetime", "fetched_at", *measures)),
    )
