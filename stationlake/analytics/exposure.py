"""Heat and cold exposure metrics for health studies.

Windows over a station's history run on daily aggregates, so each partition is bounded by the
number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.analytics.network import COVERAGE_RADIUS_KM
from stationlake.functions.measures import (
    FROST_THRESHOLD,
    HEAT_THRESHOLD,
    is_plausible,
    plausible_or_null,
)
from stationlake.operators.keyed import skew_join
from stationlake.operators.proximity import SITE_COLUMNS, join_within_radius
from stationlake.operators.readings import with_utc_day
from stationlake.operators.stations import get_station_sites
from stationlake.schemas import READING_KEY, STATION_DAY_KEY

# A day with fewer readings may have missed its minimum or maximum.
MIN_READINGS_PER_DAY = 18
# Degree-day base temperatures (Celsius): heating applies below its base, cooling above its base.
HEATING_BASE = 15.5
COOLING_BASE = 22.0
# Magnus formula constants for vapour pressure: dimensionless, Celsius and hPa, respectively.
MAGNUS_A = 17.27
MAGNUS_B = 237.7
MAGNUS_PRESSURE = 6.105


def compute_apparent_temperature(current_readings: DataFrame) -> DataFrame:
    """Compute the dew point and Steadman's apparent temperature in the shade, both in Celsius."""
    temperature = F.col("temperature")
    gamma = F.log(F.col("humidity") / 100) + MAGNUS_A * temperature / (
        MAGNUS_B + temperature
    )
    vapour_pressure = MAGNUS_PRESSURE * F.exp(gamma)
    feels_like = (
        temperature + 0.33 * vapour_pressure - 0.7 * plausible_or_null("wind_speed") - 4
    )
    return current_readings.filter(
        is_plausible("temperature") & (plausible_or_null("humidity") > 0)
    ).select(
        *READING_KEY,
        (MAGNUS_B * gamma / (MAGNUS_A - gamma)).alias("dew_point"),
        feels_like.alias("feels_like"),
    )


def aggregate_daily_temperatures(current_readings: DataFrame) -> DataFrame:
    """Aggregate plausible temperatures by station and UTC day, omitting days without any."""
    temperature = F.col("temperature")
    return (
        with_utc_day(current_readings.filter(is_plausible("temperature")))
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(temperature < FROST_THRESHOLD).alias("n_frost"),
            F.count_if(temperature >= HEAT_THRESHOLD).alias("n_hot"),
            F.min(temperature).alias("min_temperature"),
            F.avg(temperature).alias("mean_temperature"),
            F.max(temperature).alias("max_temperature"),
        )
    )


def degree_days(current_readings: DataFrame) -> DataFrame:
    """Compute heating and cooling degree days, with running totals, for each well-observed day."""
    midrange = (F.col("min_temperature") + F.col("max_temperature")) / 2
    base_deltas = {
        "heating": HEATING_BASE - midrange,
        "cooling": midrange - COOLING_BASE,
    }
    cumulative_window = Window.partitionBy("geohash").orderBy("utc_day")
    degree_days = get_well_observed_days(current_readings).select(
        *STATION_DAY_KEY,
        *(
            F.round(F.greatest(delta, F.lit(0.0)), 4).alias(name)
            for name, delta in base_deltas.items()
        ),
    )
    return degree_days.withColumns(
        {f"{name}_to_date": F.sum(name).over(cumulative_window) for name in base_deltas}
    )


def find_temperature_spells(
    current_readings: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find heat or frost ('cold') spells of at least `min_days` consecutive well-observed days."""
    daily_min = F.col("min_temperature")
    daily_max = F.col("max_temperature")
    extreme_days = (
        get_well_observed_days(current_readings)
        .withColumns(
            {
                "heat": F.when(daily_max >= HEAT_THRESHOLD, daily_max),
                "cold": F.when(daily_min < FROST_THRESHOLD, daily_min),
            }
        )
        .unpivot(STATION_DAY_KEY, ["heat", "cold"], "spell_kind", "peak")
        .filter(F.col("peak").isNotNull())
    )
    spell_window = Window.partitionBy("geohash", "spell_kind").orderBy("utc_day")
    peak = F.when(F.col("spell_kind") == "heat", F.max("peak")).otherwise(F.min("peak"))
    return (
        # Gaps and islands: date minus row number is constant across consecutive days.
        extreme_days.withColumn(
            "spell", F.unix_date("utc_day") - F.row_number().over(spell_window)
        )
        .groupBy("geohash", "spell_kind", "spell")
        .agg(
            F.min("utc_day").alias("first_day"),
            F.max("utc_day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            peak.alias("peak_temperature"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("spell")
    )


def location_daily_exposure(
    registry: DataFrame, current_readings: DataFrame
) -> DataFrame:
    """Join each registry record to its station's daily temperatures and lagged means.

    Lags are computed once per station, before the join fans them out to locations.
    """
    day_window = Window.partitionBy("geohash").orderBy(F.unix_date("utc_day"))
    daily_with_lags = aggregate_daily_temperatures(current_readings).withColumns(
        {
            "previous_day_mean": F.avg("mean_temperature").over(
                day_window.rangeBetween(-1, -1)
            ),
            "previous_week_mean": F.avg("mean_temperature").over(
                day_window.rangeBetween(-7, -1)
            ),
        }
    )
    locations = registry.withColumn("geohash", F.col("station_meta.geohash"))
    return skew_join(locations, daily_with_lags, ["geohash"])


def interpolate_location_temperature(
    locations: DataFrame,
    stations: DataFrame,
    current_readings: DataFrame,
    radius_km: float = COVERAGE_RADIUS_KM,
) -> DataFrame:
    """Interpolate each location's daily temperature by inverse squared distance weighting.

    Uses stations within `radius_km`. Co-located stations have the same weight, so they are
    pre-aggregated by site before the join to locations.
    """
    sites = get_station_sites(stations).select("geohash", *SITE_COLUMNS)
    site_daily_totals = (
        skew_join(aggregate_daily_temperatures(current_readings), sites, ["geohash"])
        .groupBy(*SITE_COLUMNS, "utc_day")
        .agg(F.count("*").alias("n"), F.sum("mean_temperature").alias("total"))
    )
    weights = join_within_radius(
        locations, sites.select(*SITE_COLUMNS).distinct(), radius_km
    ).withColumn("weight", F.greatest("distance_km", F.lit(0.01)) ** -2)
    return (
        skew_join(weights, site_daily_totals, SITE_COLUMNS)
        .groupBy(*locations.columns, "utc_day")
        .agg(
            F.sum("n").alias("n_stations"),
            F.expr("sum(weight * total) / sum(weight * n)").alias("temperature"),
        )
    )


def get_well_observed_days(current_readings: DataFrame) -> DataFrame:
    """Return daily temperature aggregates for days with enough readings to capture the extremes."""
    return aggregate_daily_temperatures(current_readings).filter(
        F.col("n_readings") >= MIN_READINGS_PER_DAY
    )
