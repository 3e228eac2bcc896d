"""Streaming jobs that monitor weather conditions and station polling.

Each job processes all available data and returns its table.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import (
    FROST_THRESHOLD,
    HEAT_THRESHOLD,
    plausible_or_null,
)
from stationlake.functions.times import (
    HISTORY_SPAN,
    HOUR,
    micros,
    shift_timestamp,
    utc_day,
)
from stationlake.lake.layout import Lake
from stationlake.operators.sequences import merge_spans
from stationlake.operators.stations import with_station_fields
from stationlake.sources.lake_table import LakeTable
from stationlake.streaming.triggers import process_available_batches, is_timely

MAX_EPISODE_GAP = 3 * HOUR


def stream_region_metrics(
    lake: Lake, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Maintain each region's extremes over six-hour windows that slide every three hours."""

    def aggregate_extremes(df: DataFrame) -> DataFrame:
        return df.groupBy("utc_day", "window_start", "country", "region").agg(
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            F.max("max_wind_gust").alias("max_wind_gust"),
        )

    def process_batch(batch: DataFrame) -> None:
        windowed = (
            with_station_fields(batch, stations, "country", "region")
            .withColumn(
                "window_start", F.window("datetime", "6 hours", "3 hours")["start"]
            )
            .withColumn("utc_day", utc_day("window_start"))
        )
        lake.region_extremes.merge(windowed, aggregate_extremes)

    measurements = readings.filter(is_timely()).select(
        "geohash",
        "datetime",
        plausible_or_null("temperature").alias("min_temperature"),
        plausible_or_null("temperature").alias("max_temperature"),
        plausible_or_null("wind_gust").alias("max_wind_gust"),
    )
    process_available_batches(lake, "region_extremes", measurements, process_batch)
    return lake.region_extremes.read().drop("utc_day")


def stream_exposure_alerts(lake: Lake, readings: DataFrame) -> DataFrame:
    """Maintain one alert per episode of 'frost' or 'heat' at a station.

    Threshold breaches at most three hours apart are sessionized into an episode, so a late-arriving
    reading may merge two existing episodes.
    """
    temperature = plausible_or_null("temperature")
    alert_kind = F.when(temperature < FROST_THRESHOLD, "frost").when(
        temperature >= HEAT_THRESHOLD, "heat"
    )
    breaches = readings.filter(is_timely() & alert_kind.isNotNull()).select(
        "geohash",
        alert_kind.alias("alert_kind"),
        *_zero_length_span("datetime"),
        temperature.alias("peak_temperature"),
    )
    peak = (
        F.when(F.col("alert_kind") == "frost", F.min("peak_temperature"))
        .otherwise(F.max("peak_temperature"))
        .alias("peak_temperature")
    )

    def process_batch(batch: DataFrame) -> None:
        _upsert_spans(
            lake.exposure_alerts,
            batch,
            ["geohash", "alert_kind"],
            MAX_EPISODE_GAP,
            peak,
        )

    process_available_batches(lake, "exposure_alerts", breaches, process_batch)
    return lake.exposure_alerts.read().drop("last_day")


def stream_silent_stations(lake: Lake, readings: DataFrame) -> DataFrame:
    """Maintain an alert for every gap in a station's polling that exceeds `HISTORY_SPAN`.

    Polls are stored as contiguous spans, and alerts are the gaps between them. The current time is
    the latest fetch of any station, not the wall clock. A trigger can change only the gaps that end
    after its earliest poll, or that its polls make overdue; older spans and alerts are not read.
    """

    def process_batch(batch: DataFrame) -> None:
        spans = lake.polling_spans.pinned()
        alerts = lake.silent_stations.pinned()
        cutoff_day = _upsert_spans(spans, batch, ["geohash"], HISTORY_SPAN)
        if cutoff_day is None:
            return
        last_processed_day = max(
            spans.stored_days(alerts.version().upstream), default=None
        )
        overdue_from = (
            date.fromisoformat(last_processed_day) - HISTORY_SPAN
            if last_processed_day
            else date.min
        )
        cutoff_day = min(cutoff_day, str(overdue_from))

        recent_spans = spans.read(_stored_days_since(spans, cutoff_day))
        affected_days = _stored_days_since(alerts, cutoff_day)
        older_span_ends = (
            alerts.read(affected_days)
            .filter(utc_day("last_fetched") < cutoff_day)
            .selectExpr("geohash", "last_fetched AS last_at")
        )
        (latest_fetch_micros,) = recent_spans.agg(
            F.max(F.unix_micros("last_at"))
        ).first()
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("geohash").orderBy("last_at")
        )
        gaps = recent_spans.unionByName(
            older_span_ends, allowMissingColumns=True
        ).select(
            "geohash",
            F.col("last_at").alias("last_fetched"),
            resumed_at.alias("resumed_at"),
        )
        overdue = gaps.filter(
            F.lit(latest_fetch_micros) - F.unix_micros("last_fetched")
            > micros(HISTORY_SPAN)
        )
        last_day = F.coalesce(utc_day("resumed_at"), F.lit(date.max))
        updated_alerts = overdue.withColumn("last_day", last_day)
        alerts.replace_days(updated_alerts, affected_days, spans.version().number)

    process_available_batches(
        lake,
        "silent_stations",
        readings.select("geohash", *_zero_length_span("fetched_at")),
        process_batch,
    )
    return lake.silent_stations.read().drop("last_day")


def _zero_length_span(time_col: str) -> list[Column]:
    """Return `first_at` and `last_at` columns that both equal `time_col`."""
    return [F.col(time_col).alias("first_at"), F.col(time_col).alias("last_at")]


def _upsert_spans(
    table: LakeTable,
    spans: DataFrame,
    keys: list[str],
    max_gap: timedelta,
    *aggregations: Column,
) -> str | None:
    """Merge spans into a table. Return the earliest day they can affect, or None for no spans.

    Existing spans that ended before that day are unchanged.
    """
    table = table.pinned()
    (first_day,) = spans.agg(
        utc_day(shift_timestamp(F.min("first_at"), -max_gap)).cast("string")
    ).first()
    if first_day:
        affected_days = _stored_days_since(table, first_day)
        existing = table.read(affected_days).drop("last_day")
        merged = merge_spans(existing.unionByName(spans), keys, max_gap, aggregations)
        table.replace_days(
            merged.withColumn("last_day", utc_day("last_at")), affected_days
        )
    return first_day


def _stored_days_since(table: LakeTable, first_day: str) -> set[str]:
    return {day for day in table.stored_days() if day >= first_day}
