"""Coverage metrics, gap detection and interpolation for hourly station time series."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import is_plausible
from stationlake.functions.times import (
    DAY,
    HISTORY_SPAN,
    HOUR,
    floor_div,
    in_trailing_window,
    micros,
    micros_between,
    time_bucket,
)
from stationlake.operators.sequences import with_previous_row, with_recent_value


def hourly_coverage(
    stations: DataFrame, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute coverage of the 48 hours up to `as_of` for each listed or reporting station."""
    return _build_hourly_coverage_flags(stations, readings, as_of).selectExpr(
        "geohash",
        "regexp_count(marks, '1') AS n_present",
        "regexp_count(marks, '0') AS n_missing",
        "length(array_max(split(marks, '1'))) AS longest_gap",
    )


def backfill_queue(
    polled_stations: DataFrame, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the polled stations with missing hours that a poll at `as_of` could still backfill.

    Only readings fetched by `as_of` are considered. `n_missing` counts the empty hours that no poll
    has covered yet, and `poll_by` is when the oldest of them expires from the history window.
    `n_absent` counts hours that a poll has confirmed are missing upstream; they need no retry.
    """
    fetched_readings = readings.filter(
        in_trailing_window("fetched_at", as_of, HISTORY_SPAN)
        & (F.col("datetime") > as_of - 2 * HISTORY_SPAN)
    )
    covered_micros = micros_between(F.lit(as_of - HISTORY_SPAN), "last_poll")
    covered_hours = F.zeroifnull(floor_div(covered_micros, micros(HOUR))).cast("int")
    uncovered_flags = F.substr("marks", covered_hours + 1)
    hours_to_expiry = covered_hours + F.instr(uncovered_flags, "0")
    metrics = {
        "n_missing": F.regexp_count(uncovered_flags, F.lit("0")),
        "poll_by": F.timestamp_micros(
            F.unix_micros(F.lit(as_of)) + hours_to_expiry * micros(HOUR)
        ),
        "n_absent": F.regexp_count(F.left("marks", covered_hours), F.lit("0")),
    }
    coverage = _build_hourly_coverage_flags(
        polled_stations, fetched_readings, as_of, F.max("fetched_at").alias("last_poll")
    )
    queue = (
        polled_stations.join(coverage, "geohash")
        .withColumns(metrics)
        .filter("n_missing > 0")
    )
    return queue.drop("marks", "last_poll")


def station_outages(readings: DataFrame, max_delay: timedelta = 30 * DAY) -> DataFrame:
    """Find all gaps longer than an hour between a station's consecutive readings.

    Readings timestamped after their fetch time, or more than `max_delay` before it, are treated as
    clock errors and ignored.
    """
    has_valid_timestamp = micros_between("datetime", "fetched_at").between(
        0, micros(max_delay)
    )
    # An outage cannot fit within an hour, so pre-aggregate to hourly bounds before the shuffle.
    hourly_bounds = (
        readings.filter(has_valid_timestamp)
        .groupBy("geohash", time_bucket("datetime", HOUR).alias("hour"))
        .agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    )
    gap_micros = micros_between("previous.last", "first")
    return (
        with_previous_row(
            hourly_bounds, ["geohash"], ["hour"], time_bucket("first", 30 * DAY)
        )
        .filter(gap_micros > micros(HOUR))
        .select(
            "geohash",
            F.col("previous.last").alias("last_before"),
            F.col("first").alias("first_after"),
            floor_div(gap_micros - 1, micros(HOUR)).alias("missing_hours"),
        )
    )


def fill_hourly_gaps(
    current_readings: DataFrame, max_gap: timedelta = 6 * HOUR
) -> DataFrame:
    """Resample temperatures to whole hours, linearly interpolating gaps of up to `max_gap`.

    Only the first and last readings of each hour are needed, as they are closest to its boundaries.
    """
    hourly_bounds = (
        current_readings.filter(is_plausible("temperature"))
        .groupBy("geohash", time_bucket("datetime", HOUR).alias("hour"))
        .agg(
            F.min("datetime").alias("first_at"),
            F.min_by("temperature", "datetime").alias("first"),
            F.struct(
                F.max("datetime").alias("at"),
                F.max_by("temperature", "datetime").alias("value"),
            ).alias("last"),
        )
    )
    gap_micros = micros_between("before.at", "first_at")
    can_interpolate = gap_micros <= micros(max_gap)
    # Each observed hour emits a row for itself and for each empty hour immediately before it.
    start_hour = F.when(can_interpolate, time_bucket("before.at", HOUR) + 1).otherwise(
        F.col("hour")
    )
    hour_at = F.timestamp_micros(F.col("supplied") * micros(HOUR))
    is_filled = hour_at != F.col("first_at")
    prev_value = F.col("before.value")
    next_value = F.col("first")
    interpolated = (
        prev_value
        + (next_value - prev_value) * micros_between("before.at", hour_at) / gap_micros
    )
    return (
        with_recent_value(
            hourly_bounds,
            ["geohash"],
            "hour",
            "last",
            math.ceil(max_gap / HOUR),
            "before",
        )
        .withColumn("supplied", F.explode(F.sequence(start_hour, "hour")))
        .filter(can_interpolate | ~is_filled)
        .select(
            "geohash",
            hour_at.alias("hour_at"),
            F.when(is_filled, interpolated).otherwise(next_value).alias("temperature"),
            is_filled.alias("is_filled"),
        )
    )


def _build_hourly_coverage_flags(
    stations: DataFrame, readings: DataFrame, as_of: datetime, *extra_aggs: Column
) -> DataFrame:
    """Build each station's `marks`: a 1/0 coverage flag for each of the last 48 hours.

    Flags are ordered oldest first. They are built as a bitmask, which allows partial aggregation
    before the shuffle.
    """
    hours_ago = floor_div(micros_between("datetime", F.lit(as_of)), micros(HOUR))
    bit = F.when(
        in_trailing_window("datetime", as_of, HISTORY_SPAN),
        F.pow(2, hours_ago).cast("bigint"),
    )
    flags = F.lpad(F.bin(F.zeroifnull(F.bit_or("bit"))), HISTORY_SPAN // HOUR, "0")
    return (
        readings.withColumn("bit", bit)
        .unionByName(stations.select("geohash"), allowMissingColumns=True)
        .groupBy("geohash")
        .agg(flags.alias("marks"), *extra_aggs)
    )
