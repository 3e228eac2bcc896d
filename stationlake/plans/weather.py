"""Jobs that compute weather and exposure metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.analytics import exposure, metrics
from stationlake.functions.measures import COMPASS_POINTS
from stationlake.plans import inputs
from stationlake.plans.shared_sql import SHARED_CTES
from stationlake.schemas import COORDINATE_KEY


def regional_metrics(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Roll up daily metrics to region, country and network level in one table."""
    readings = inputs.load_current_readings(spark, data_dir, lake_root)
    stations = inputs.stations(spark, data_dir)
    return metrics.regional_metrics(readings, stations)


REGIONAL_METRICS_SQL = f"""{SHARED_CTES}
SELECT CASE grouping(country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'all' END
        AS grain,
    country, region, utc_day, count(DISTINCT geohash) AS n_stations, count(*) AS n_readings,
    min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS min_temperature,
    avg(temperature) FILTER (temperature BETWEEN -90 AND 60) AS mean_temperature,
    max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS max_temperature,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity,
    max(wind_gust) FILTER (wind_gust BETWEEN 0 AND 120) AS max_wind_gust
FROM latest LEFT JOIN stations USING (geohash)
GROUP BY utc_day, ROLLUP (country, region)
"""


def local_day_metrics(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Compute daily and night-time temperature metrics in each station's local time zone."""
    readings = inputs.load_current_readings(spark, data_dir, lake_root)
    stations = inputs.stations(spark, data_dir)
    return metrics.compute_local_day_metrics(readings, stations)


LOCAL_DAY_METRICS_SQL = f"""{SHARED_CTES}
SELECT geohash, wall_clock::DATE AS local_day, zone_used, count(*) AS n_readings,
    min(temperature) AS min_temperature, avg(temperature) AS mean_temperature,
    max(temperature) AS max_temperature,
    min(temperature) FILTER (hour(wall_clock) < 6) AS night_min_temperature
FROM (
    SELECT geohash, temperature, coalesce(zones.name, 'UTC') AS zone_used,
        timezone(zone_used, datetime) AS wall_clock
    FROM usable
    LEFT JOIN stations USING (geohash)
    LEFT JOIN pg_timezone_names() zones ON zones.name = olson_time_zone)
GROUP BY ALL
"""


def rolling_metrics(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Compute trailing 24-hour temperature metrics and three-hour pressure change per reading."""
    return metrics.rolling_metrics(
        inputs.load_current_readings(spark, data_dir, lake_root)
    )


ROLLING_METRICS_SQL = f"""{SHARED_CTES}
SELECT r.geohash, r.datetime, count(w.temperature) AS n_24h, min(w.temperature) AS min_24h,
    avg(w.temperature) AS mean_24h, max(w.temperature) AS max_24h,
    CASE WHEN r.mslp BETWEEN 850 AND 1100 AND e.mslp BETWEEN 850 AND 1100
        THEN r.mslp - e.mslp END AS mslp_change_3h
FROM latest r
LEFT JOIN latest e ON e.geohash = r.geohash AND e.datetime = r.datetime - INTERVAL 3 HOUR
LEFT JOIN usable w ON w.geohash = r.geohash
    AND w.datetime > r.datetime - INTERVAL 24 HOUR AND w.datetime <= r.datetime
GROUP BY ALL
"""


def wind_rose(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Compute wind frequency and speed by station and compass point."""
    return metrics.wind_rose(inputs.load_current_readings(spark, data_dir, lake_root))


WIND_ROSE_SQL = f"""{SHARED_CTES}
SELECT geohash, if(wind_speed < 0.5, 'CALM', upper(trim(wind_direction, ' '))) AS sector,
    count(*) AS n_readings, count(*) / sum(count(*)) OVER (PARTITION BY geohash) AS sector_share,
    avg(wind_speed) AS mean_wind_speed, max(wind_speed) AS max_wind_speed
FROM latest
WHERE wind_speed BETWEEN 0 AND 120
    AND (wind_speed < 0.5 OR upper(trim(wind_direction, ' ')) IN {COMPASS_POINTS})
GROUP BY geohash, sector
"""


def daily_extremes(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Rank the three hottest, coldest and gustiest stations per country and day."""
    readings = inputs.load_current_readings(spark, data_dir, lake_root)
    return metrics.daily_extremes(readings, inputs.stations(spark, data_dir))


DAILY_EXTREMES_SQL = f"""{SHARED_CTES},
entrants AS (
    SELECT geohash, utc_day, 'hottest' AS category, high AS extreme_value FROM station_days
    UNION ALL
    SELECT geohash, utc_day, 'coldest', low FROM station_days
    UNION ALL
    SELECT geohash, utc_day, 'gustiest', max(wind_gust)
    FROM latest WHERE wind_gust BETWEEN 0 AND 120 GROUP BY geohash, utc_day)
SELECT country, utc_day, category,
    row_number() OVER (
        PARTITION BY country, utc_day, category
        ORDER BY extreme_value * if(category = 'coldest', 1, -1), station_ord)::INT AS station_rank,
    geohash, extreme_value
FROM entrants JOIN stations USING (geohash) WHERE country IS NOT NULL
QUALIFY station_rank <= 3
"""


def approx_temperature_percentiles(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Estimate cold, typical and hot temperature percentiles per country and day."""
    readings = inputs.load_current_readings(spark, data_dir, lake_root)
    stations = inputs.stations(spark, data_dir)
    return metrics.approx_temperature_percentiles(readings, stations)


def apparent_temperature(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Compute the dew point and apparent (feels-like) temperature per reading."""
    return exposure.compute_apparent_temperature(
        inputs.load_current_readings(spark, data_dir, lake_root)
    )


APPARENT_TEMPERATURE_SQL = f"""{SHARED_CTES}
SELECT geohash, datetime, 237.7 * g / (17.27 - g) AS dew_point,
    CASE WHEN wind_speed BETWEEN 0 AND 120
        THEN temperature + 0.33 * 6.105 * exp(g) - 0.7 * wind_speed - 4 END AS feels_like
FROM (
    SELECT *, ln(humidity / 100) + 17.27 * temperature / (237.7 + temperature) AS g
    FROM usable WHERE humidity BETWEEN 1 AND 100)
"""


def degree_days(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Compute daily and cumulative heating and cooling degree days per station."""
    return exposure.degree_days(
        inputs.load_current_readings(spark, data_dir, lake_root)
    )


DEGREE_DAYS_SQL = f"""{SHARED_CTES}
SELECT geohash, utc_day,
    round(greatest(0, 15.5 - (low + high) / 2), 4) AS heating,
    round(greatest(0, (low + high) / 2 - 22), 4) AS cooling,
    sum(heating) OVER to_date AS heating_to_date, sum(cooling) OVER to_date AS cooling_to_date
FROM station_days WHERE n_readings >= 18
WINDOW to_date AS (PARTITION BY geohash ORDER BY utc_day)
"""


def temperature_spells(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Find each station's heat waves and cold spells."""
    return exposure.find_temperature_spells(
        inputs.load_current_readings(spark, data_dir, lake_root)
    )


TEMPERATURE_SPELLS_SQL = f"""{SHARED_CTES},
extreme_days AS (
    SELECT *, 'heat' AS spell_kind FROM station_days WHERE n_readings >= 18 AND high >= 25
    UNION ALL
    SELECT *, 'cold' FROM station_days WHERE n_readings >= 18 AND low < 0)
SELECT geohash, spell_kind, min(utc_day) AS first_day, max(utc_day) AS last_day,
    count(*)::INT AS n_days, if(spell_kind = 'heat', max(high), min(low)) AS peak_temperature
FROM (
    SELECT *, utc_day - row_number() OVER (
        PARTITION BY geohash, spell_kind ORDER BY utc_day)::INT AS spell
    FROM extreme_days)
GROUP BY geohash, spell_kind, spell HAVING n_days >= 3
"""


def location_daily_exposure(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Compute daily temperature, frost and heat counts and lagged means per registered location."""
    registry = inputs.registry(spark, data_dir)
    readings = inputs.load_current_readings(spark, data_dir, lake_root)
    return exposure.location_daily_exposure(registry, readings).select(
        "entry_id",
        "utc_day",
        "geohash",
        "n_readings",
        "n_frost",
        "n_hot",
        "mean_temperature",
        "previous_day_mean",
        "previous_week_mean",
    )


LOCATION_DAILY_EXPOSURE_SQL = f"""{SHARED_CTES}
SELECT entry_id, utc_day, geohash, n_readings, n_frost, n_hot, mean AS mean_temperature,
    (SELECT mean FROM station_days e WHERE e.geohash = d.geohash AND e.utc_day = d.utc_day - 1)
        AS previous_day_mean,
    (SELECT avg(mean) FROM station_days e
        WHERE e.geohash = d.geohash AND e.utc_day BETWEEN d.utc_day - 7 AND d.utc_day - 1)
        AS previous_week_mean
FROM registry JOIN station_days d USING (geohash)
"""


def interpolate_location_temperature(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Interpolate daily temperature at each registered location from nearby stations."""
    locations = inputs.registry(spark, data_dir).select("entry_id", *COORDINATE_KEY)
    stations = inputs.stations(spark, data_dir)
    readings = inputs.load_current_readings(spark, data_dir, lake_root)
    return exposure.interpolate_location_temperature(
        locations, stations, readings
    ).drop(*COORDINATE_KEY)


INTERPOLATE_LOCATION_TEMPERATURE_SQL = f"""{SHARED_CTES}
SELECT entry_id, utc_day, count(*) AS n_stations,
    weighted_avg(mean, 1 / greatest(distance_km, 0.01) ^ 2) AS temperature
FROM registry_distances JOIN station_days USING (geohash) WHERE distance_km <= 15 GROUP BY ALL
"""
