"""Jobs that train models on weather readings and relate the readings to health outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.analytics.exposure import location_daily_exposure
from stationlake.models import anomalies, forecasts, health, humidity, zones
from stationlake.plans import inputs
from stationlake.plans.shared_sql import SHARED_CTES
from stationlake.sources.tables import read_table


def forecast_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = inputs.TEST_FROM,
    max_change: float = forecasts.MAX_TEMPERATURE_CHANGE,
    lake_root: str | None = None,
) -> DataFrame:
    """Train a six-hour-ahead temperature model and test it on data from `test_from` onward."""
    readings = inputs.load_current_readings(spark, data_dir, lake_root)
    return forecasts.forecast_temperature(readings, test_from, max_change)


def predict_fog(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = inputs.TEST_FROM,
    lake_root: str | None = None,
) -> DataFrame:
    """Train a three-hour-ahead fog probability model and test it on data from `test_from` onward."""
    return forecasts.predict_fog(
        inputs.load_current_readings(spark, data_dir, lake_root), test_from
    )


def impute_humidity(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Train a model to impute missing or out-of-range humidity values."""
    return humidity.impute_humidity(
        inputs.load_current_readings(spark, data_dir, lake_root)
    )


def climate_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    n_zones: int = 4,
    lake_root: str | None = None,
) -> DataFrame:
    """Cluster stations into climate zones."""
    return zones.cluster_climate_zones(
        inputs.load_current_readings(spark, data_dir, lake_root), n_zones
    )


def learn_sensor_anomalies(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Fit a baseline per station and score readings for anomalies that rule-based checks miss."""
    readings = inputs.load_current_readings(spark, data_dir, lake_root, in_ranges=True)
    return anomalies.score_sensor_anomalies(readings, inputs.stations(spark, data_dir))


def health_outcome_association(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lag_days: int = 7,
    lake_root: str | None = None,
) -> DataFrame:
    """Relate daily case counts at registered locations to same-day and lagged weather exposure."""
    registry = inputs.registry(spark, data_dir)
    readings = inputs.load_current_readings(spark, data_dir, lake_root)
    outcomes = health.get_latest_outcomes(
        read_table(spark, data_dir, "health_outcomes")
    )
    exposure = location_daily_exposure(registry, readings)
    return health.health_outcome_association(exposure, outcomes, max_lag_days)


def excess_cases(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Estimate excess cases per region on heat and frost days, relative to a mild-day baseline."""
    registry = inputs.registry(spark, data_dir)
    readings = inputs.load_current_readings(spark, data_dir, lake_root)
    outcomes = health.get_latest_outcomes(
        read_table(spark, data_dir, "health_outcomes")
    )
    return health.excess_cases(registry, readings, outcomes)


EXCESS_CASES_SQL = f"""{SHARED_CTES},
outcomes AS (
    SELECT * FROM health_outcomes
    QUALIFY row_number() OVER (
        PARTITION BY lat, lon, utc_day ORDER BY reported_at DESC, outcome_id DESC) = 1),
counted AS (
    SELECT station_meta.country, station_meta.region, utc_day, n_cases, low, high,
        avg(n_cases) FILTER (low >= 0 AND high < 25) OVER (PARTITION BY entry_id) AS baseline
    FROM registry JOIN outcomes USING (lat, lon) JOIN station_days USING (geohash, utc_day)
    WHERE n_cases >= 0 AND n_readings >= 18)
SELECT country, region, utc_day, day_kind, count(*) AS n_locations,
    sum(n_cases)::BIGINT AS observed, sum(baseline) AS expected,
    round(observed - expected, 4) AS excess
FROM counted, (VALUES ('heat'), ('cold')) AS kinds(day_kind)
WHERE baseline IS NOT NULL AND if(day_kind = 'heat', high >= 25, low < 0)
GROUP BY country, region, utc_day, day_kind
"""
