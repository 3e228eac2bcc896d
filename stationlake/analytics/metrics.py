"""Weather aggregates by region, local day, rolling 24-hour window and wind direction.

`current_readings` has one row per station and timestamp, so frequent polling does not bias results.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import (
    COMPASS_POINTS,
    is_plausible,
    plausible_or_null,
)
from stationlake.functions.times import DAY, HOUR, micros, time_bucket, utc_day
from stationlake.operators.keyed import top_per_key
from stationlake.operators.readings import with_utc_day
from stationlake.operators.stations import with_station_fields
from stationlake.schemas import READING_KEY, STATION_DAY_KEY

NIGHT_END_OFFSET = 6 * HOUR
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def regional_metrics(current_readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up station-days into daily metrics at the 'region', 'country' and 'all' grains."""
    grain = F.element_at(
        F.lit(["region", "country", "all"]), F.bit_count(F.grouping_id()) + 1
    )
    group_keys = ["country", "region", "utc_day"]
    metrics = {
        "n_stations": F.count("*"),
        "n_readings": F.sum("n_readings"),
        "min_temperature": F.min("min_temperature"),
        "mean_temperature": F.try_divide(
            F.sum("sum_temperature"), F.sum("n_temperature")
        ),
        "max_temperature": F.max("max_temperature"),
        "mean_humidity": F.try_divide(F.sum("sum_humidity"), F.sum("n_humidity")),
        "max_wind_gust": F.max("max_wind_gust"),
    }
    return (
        with_station_fields(
            _aggregate_station_days(current_readings),
            stations,
            "country",
            "region",
            spread_by="utc_day",
        )
        .groupingSets([group_keys, ["country", "utc_day"], ["utc_day"]], *group_keys)
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", *group_keys, *metrics)
    )


def daily_extremes(
    current_readings: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the `top_n` hottest, coldest and gustiest stations per country and day."""
    categories = {
        "max_temperature": "hottest",
        "min_temperature": "coldest",
        "max_wind_gust": "gustiest",
    }
    station_days = _aggregate_station_days(current_readings)
    candidates = (
        with_station_fields(
            station_days, stations, "country", "station_ord", spread_by="utc_day"
        )
        .withColumnsRenamed(categories)
        .unpivot(
            ["country", "station_ord", *STATION_DAY_KEY],
            list(categories.values()),
            "category",
            "extreme_value",
        )
        .filter("country IS NOT NULL AND extreme_value IS NOT NULL")
    )
    value = F.col("extreme_value")
    sort_key = F.when(F.col("category") == "coldest", value).otherwise(-value)
    partition_keys = ["country", "utc_day", "category"]
    ranked = top_per_key(
        candidates, partition_keys, [sort_key, "station_ord"], top_n, "station_rank"
    )
    return ranked.select(*partition_keys, "station_rank", "geohash", "extreme_value")


def approx_temperature_percentiles(
    current_readings: DataFrame, stations: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate temperature percentiles per country and day, with a rank error of 1/`accuracy`."""
    valid_readings = with_utc_day(current_readings.filter(is_plausible("temperature")))
    estimates = F.percentile_approx("temperature", list(PERCENTILES.values()), accuracy)
    return (
        with_station_fields(valid_readings, stations, "country")
        .groupBy("country", "utc_day")
        .agg(
            F.count("*").alias("n_readings"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def compute_local_day_metrics(
    current_readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Aggregate temperatures by station and local day, using UTC for missing or unknown zones."""
    stations_with_zone = stations.filter(
        _is_iana_zone(stations.sparkSession, "olson_time_zone")
    )
    local_time = F.from_utc_timestamp("datetime", F.col("zone_used"))
    is_night = F.pmod(F.unix_micros(local_time), micros(DAY)) < micros(NIGHT_END_OFFSET)
    return (
        with_station_fields(
            current_readings.filter(is_plausible("temperature")),
            stations_with_zone,
            "olson_time_zone",
        )
        .withColumn("zone_used", F.coalesce("olson_time_zone", F.lit("UTC")))
        .groupBy("geohash", utc_day(local_time).alias("local_day"), "zone_used")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("temperature").alias("min_temperature"),
            F.avg("temperature").alias("mean_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.min(F.when(is_night, F.col("temperature"))).alias(
                "night_min_temperature"
            ),
        )
    )


def rolling_metrics(current_readings: DataFrame) -> DataFrame:
    """Compute trailing 24-hour temperature metrics and the 3-hour pressure change per reading.

    The 24-hour window is split at midnight into a current-day and a previous-day part. Each reading
    is replicated to the partitions for its own day and the next, so both parts are running
    aggregates. No partition spans more than two days, and the cost stays linear regardless of
    reporting frequency.
    """
    replicated = current_readings.select(
        *READING_KEY,
        plausible_or_null("temperature").alias("temperature"),
        plausible_or_null("mslp").alias("mslp"),
        F.unix_micros("datetime").alias("time"),
        F.explode(F.lit([0, 1])).alias("age"),
    ).withColumns(
        {
            "day": time_bucket("datetime", DAY) + F.col("age"),
            "clock": F.pmod("time", micros(DAY)),
        }
    )
    two_day_window = Window.partitionBy("geohash", "day")
    forward_window = two_day_window.orderBy("time")
    backward_window = two_day_window.orderBy(F.desc("clock"), "age")

    def build_partial_aggs(agg_func) -> list[Column]:
        return [
            agg_func(F.when(F.col("age") == day_offset, F.col("temperature"))).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            for day_offset, window in enumerate((forward_window, backward_window))
        ]

    lag_3h_window = forward_window.rangeBetween(-micros(3 * HOUR), -micros(3 * HOUR))
    metrics = {
        "n_24h": sum(build_partial_aggs(F.count)),
        "min_24h": F.least(*build_partial_aggs(F.min)),
        "sum_24h": sum(map(F.zeroifnull, build_partial_aggs(F.sum))),
        "max_24h": F.greatest(*build_partial_aggs(F.max)),
        "mslp_change_3h": F.col("mslp") - F.first("mslp").over(lag_3h_window),
    }
    mean = F.try_divide("sum_24h", "n_24h").alias("mean_24h")
    return (
        replicated.withColumns(metrics)
        .filter("age = 0")
        .select(*READING_KEY, "n_24h", "min_24h", mean, "max_24h", "mslp_change_3h")
    )


def wind_rose(current_readings: DataFrame, calm_threshold: float = 0.5) -> DataFrame:
    """Compute wind frequency and speed per station and sector (a compass point or 'CALM')."""
    direction = F.upper(F.trim("wind_direction"))
    sector = F.when(F.col("wind_speed") < calm_threshold, "CALM").when(
        direction.isin(*COMPASS_POINTS), direction
    )
    share = F.col("n_readings") / F.sum("n_readings").over(
        Window.partitionBy("geohash")
    )
    return (
        current_readings.filter(is_plausible("wind_speed") & sector.isNotNull())
        .groupBy("geohash", sector.alias("sector"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("wind_speed").alias("mean_wind_speed"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
        .select(
            "geohash",
            "sector",
            "n_readings",
            share.alias("sector_share"),
            "mean_wind_speed",
            "max_wind_speed",
        )
    )


def _aggregate_station_days(current_readings: DataFrame) -> DataFrame:
    """Compute station-day sums, counts and extremes of plausible values for use in rollups."""
    temperature = plausible_or_null("temperature")
    humidity = plausible_or_null("humidity")
    return (
        with_utc_day(current_readings)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.count(temperature).alias("n_temperature"),
            F.sum(temperature).alias("sum_temperature"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.count(humidity).alias("n_humidity"),
            F.sum(humidity).alias("sum_humidity"),
            F.max(plausible_or_null("wind_gust")).alias("max_wind_gust"),
        )
    )


def _is_iana_zone(spark: SparkSession, zone_col: str) -> Column:
    """Check whether a column holds an IANA time zone name that Spark supports.

    Spark alone would also accept offsets and abbreviations, and fails on unknown names.
    """
    zone_id_class = spark._jvm.java.time.ZoneId
    jvm_zones = {
        zone
        for zone_ids in (
            zone_id_class.getAvailableZoneIds(),
            zone_id_class.SHORT_IDS.keySet(),
        )
        for zone in spark._jvm.String.join(" ", zone_ids).split()
    }
    valid_zones = sorted(jvm_zones & zoneinfo.available_timezones())
    return F.expr(f"{zone_col} IN ({', '.join(map(repr, valid_zones))})")
