"""Gold layer: weather metrics per station and UTC day."""

from __future__ import annotations

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import finite_or_null
from stationlake.functions.times import is_on_dates, utc_day
from stationlake.lake.layout import Lake
from stationlake.operators.keyed import skew_join
from stationlake.operators.readings import current_readings, with_utc_day
from stationlake.operators.stations import with_station_fields
from stationlake.schemas import STATION_DAY_KEY
from stationlake.session import materialize
from stationlake.sources.lake_table import LakeTable


def compute_daily_metrics(latest_readings: DataFrame) -> DataFrame:
    """Aggregate finite values per station and UTC day. No range validation is applied."""
    temperature = finite_or_null("temperature")
    return (
        with_utc_day(latest_readings)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.min(temperature).alias("min_temperature"),
            F.avg(temperature).alias("mean_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.avg("humidity").alias("mean_humidity"),
            F.avg("mslp").alias("mean_mslp"),
            F.avg(finite_or_null("wind_speed")).alias("mean_wind_speed"),
            F.max(finite_or_null("wind_gust")).alias("max_wind_gust"),
            F.min("visibility").alias("min_visibility"),
        )
    )


def publish_weather_metrics(
    lake: Lake, metrics: DataFrame, stations: DataFrame
) -> None:
    """Overwrite the published table with daily metrics enriched with station region and country."""
    enriched = with_station_fields(
        metrics, stations, "region", "country", spread_by="utc_day"
    )
    lake.weather_metrics.overwrite(enriched)


def initialize_gold(
    lake: Lake, readings: DataFrame, files: DataFrame, before: datetime | None
) -> None:
    """Build gold from the readings in `files`, optionally only those fetched `before` a cutoff."""
    lake = lake.pinned()
    # If the job fails between the two writes, gold is still unwritten and is initialized again.
    source_files = files.withColumn("taken_before", F.lit(before).cast("timestamp"))
    lake.gold_sources.overwrite(source_files, upstream=lake.gold.version().number + 1)
    if before:
        readings = readings.filter(F.col("fetched_at") < before)
    # `gold_sources` references this version, so publish it even if no reading precedes the cutoff.
    lake.gold.publish(
        lake.gold.stage(compute_daily_metrics(current_readings(readings))), always=True
    )


def refresh_gold(lake: Lake, readings: DataFrame, files: DataFrame) -> DataFrame:
    """Recompute only the station-days affected by new readings and upsert them into gold.

    `readings` is a full scan of bronze, and `files` is its file listing taken just before. New data
    is detected from unprocessed files, so late-arriving rows are included regardless of fetch time.
    Returns gold with the `refresh_action` of the latest refresh that was not a no-op: 'kept',
    'recomputed', or 'inserted' for a new station-day. A rerun therefore returns the same result.
    """
    lake = lake.pinned()
    source_files = lake.gold_sources.read().withColumn("is_known", F.lit(True))
    pending_groups = (
        files.join(source_files, files.columns, "left")
        .filter("is_known IS NULL OR taken_before IS NOT NULL")
        .groupBy(F.unix_micros("taken_before").alias("since"))
        .agg(F.collect_list("path").alias("paths"))
        .collect()
    )
    if pending_groups:
        is_new = reduce(
            operator.or_, (_is_new_arrival(*group) for group in pending_groups)
        )
        _recompute_station_days(
            lake,
            readings,
            with_utc_day(readings.filter(is_new)).select(*STATION_DAY_KEY),
        )
        processed_files = files.withColumn(
            "taken_before", F.lit(None).cast("timestamp")
        )
        lake.gold_sources.overwrite(
            processed_files, upstream=lake.gold.version().number
        )
    refreshed = skew_join(
        lake.gold.read(), lake.gold_actions.read(), STATION_DAY_KEY, "left"
    )
    return refreshed.fillna({"refresh_action": "kept"})


def sync_gold_from_silver(lake: Lake) -> None:
    """Recompute the gold partitions for days that changed in silver since the last sync."""
    lake = lake.pinned()
    source_version = lake.silver.version().number
    if (processed_version := lake.gold.version().upstream) < source_version:
        days = lake.silver.changed_days(since=processed_version)
        lake.gold.replace_days(
            compute_daily_metrics(lake.silver.read(days)), days, source_version
        )


def serve_metrics(gold: LakeTable, requests: DataFrame, n_days: int = 7) -> DataFrame:
    """Return the station's stored metrics for the `n_days` before each request's date.

    A request with no matches gets one row of null metrics. Instead of 'served', its `outcome` is
    'no_data' if gold has the station on other days, and 'unknown_station' otherwise. Requests for
    the same station and day share one lookup, and only keys are read from unrequested partitions.
    """
    gold = gold.pinned()
    requests = requests.select(
        "call_id", "geohash", utc_day("requested_at").alias("asked_on")
    )
    lookup_key = ["geohash", "asked_on"]
    lookback_day = F.explode(
        F.sequence(F.date_sub("asked_on", n_days), F.date_sub("asked_on", 1))
    )
    requested_keys = (
        requests.select(*lookup_key)
        .dropna()
        .distinct()
        .withColumn("utc_day", lookback_day)
    )
    metrics = gold.read(gold.days_of(requested_keys)).drop("region", "country")
    matched_metrics = skew_join(requested_keys, metrics, STATION_DAY_KEY)

    known_stations = (
        gold.read().select("geohash").distinct().withColumn("is_known", F.lit(True))
    )
    outcome = (
        F.when(F.col("utc_day").isNotNull(), "served")
        .when(F.col("is_known"), "no_data")
        .otherwise("unknown_station")
    )
    joined = skew_join(
        skew_join(requests, known_stations, ["geohash"], "left"),
        matched_metrics,
        lookup_key,
        "left",
    )
    metric_cols = metrics.drop(*STATION_DAY_KEY).columns
    return joined.select(
        "call_id", "utc_day", "geohash", outcome.alias("outcome"), *metric_cols
    )


def _is_new_arrival(since_micros: int | None, paths: list[str]) -> Column:
    """Match rows from `paths` that are not yet in gold. Other files are pruned from the scan."""
    in_files = F.col("_metadata.file_path").isin(paths)
    return (
        in_files
        if since_micros is None
        else in_files & (F.unix_micros("fetched_at") >= since_micros)
    )


def _recompute_station_days(
    lake: Lake, readings: DataFrame, incoming_keys: DataFrame
) -> None:
    affected_keys = materialize(incoming_keys.distinct())
    days = lake.gold.days_of(affected_keys)
    # An interrupted run may already have written gold, so compare with the last completed refresh.
    previous_metrics = lake.gold.read(
        days, lake.gold_sources.version().upstream or None
    )
    action = F.when(F.col("n_readings").isNull(), "inserted").otherwise("recomputed")
    actions = affected_keys.join(
        previous_metrics, list(STATION_DAY_KEY), "left"
    ).withColumn("refresh_action", action)

    candidates = with_utc_day(readings.filter(is_on_dates("datetime", days)))
    recomputed = compute_daily_metrics(
        skew_join(current_readings(candidates), affected_keys, STATION_DAY_KEY, "semi")
    )
    unaffected = skew_join(lake.gold.read(days), affected_keys, STATION_DAY_KEY, "anti")
    lake.gold.replace_days(unaffected.unionByName(recomputed), days)
    lake.gold_actions.overwrite(actions)
