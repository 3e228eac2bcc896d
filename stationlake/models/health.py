"""Associations between daily health outcomes and same-day or lagged weather exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.analytics.exposure import get_well_observed_days
from stationlake.functions.measures import FROST_THRESHOLD, HEAT_THRESHOLD
from stationlake.operators.coordinates import filter_valid_coordinates
from stationlake.operators.keyed import first_per_key, skew_join
from stationlake.schemas import COORDINATE_KEY, STATION_DAY_KEY


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return the latest `n_cases` per valid coordinate and day, unless null or negative (withheld)."""
    valid_reports = filter_valid_coordinates(reports).filter(
        F.col("utc_day").isNotNull()
    )
    newest_first = [F.desc("reported_at"), F.desc("outcome_id")]
    latest = first_per_key(valid_reports, [*COORDINATE_KEY, "utc_day"], newest_first)
    return latest.filter(F.col("n_cases") >= 0).select(
        *COORDINATE_KEY, "utc_day", "n_cases"
    )


def excess_cases(
    registry: DataFrame, current: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Estimate excess cases per region and 'heat' or 'cold' day, relative to a mild-day baseline.

    A location's baseline is its mean case count over well-observed days that are neither hot nor
    cold. Locations without such days are excluded. A day can be both 'heat' and 'cold'.
    """
    day_kinds = F.array(
        F.when(F.col("max_temperature") >= HEAT_THRESHOLD, "heat"),
        F.when(F.col("min_temperature") < FROST_THRESHOLD, "cold"),
    )
    days = get_well_observed_days(current).select(
        *STATION_DAY_KEY, F.array_compact(day_kinds).alias("kinds")
    )
    cases = registry.select(*COORDINATE_KEY, "station_meta.*").join(
        outcomes, list(COORDINATE_KEY)
    )
    mild_day_cases = F.when(F.size("kinds") == 0, F.col("n_cases"))
    return (
        skew_join(cases, days, STATION_DAY_KEY)
        # Each location has one row per day, so the number of days bounds the window partition size.
        .withColumn(
            "baseline", F.avg(mild_day_cases).over(Window.partitionBy(*COORDINATE_KEY))
        )
        .filter(F.col("baseline").isNotNull())
        .withColumn("day_kind", F.explode("kinds"))
        .groupBy("country", "region", "utc_day", "day_kind")
        .agg(
            F.count("*").alias("n_locations"),
            F.sum("n_cases").alias("observed"),
            F.sum("baseline").alias("expected"),
        )
        .withColumn("excess", F.round(F.col("observed") - F.col("expected"), 4))
    )


def health_outcome_association(
    exposure: DataFrame, outcomes: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Estimate the change in daily cases per unit of exposure, for each exposure and lag.

    `exposure` comes from `location_daily_exposure`; `outcomes` has `lat`, `lon`, `utc_day`
    and `n_cases`. The regression uses location fixed effects to control for population and
    climate. Standard errors are clustered by station, since locations assigned to the same station
    share its weather. Each lag is fitted separately, and the result describes association, not
    causation.
    """
    location_day_key = [*COORDINATE_KEY, "utc_day"]
    exposures = {
        "mean_temperature": F.col("mean_temperature"),
        "frost_share": F.col("n_frost") / F.col("n_readings"),
        "heat_share": F.col("n_hot") / F.col("n_readings"),
    }
    weather = F.struct(
        "geohash", *(value.alias(name) for name, value in exposures.items())
    )
    cases = outcomes.groupBy(*location_day_key).agg(F.sum("n_cases").alias("y"))
    # Each location has one row per day, so the number of days bounds the window partition size.
    location_window = Window.partitionBy(*COORDINATE_KEY).orderBy(
        F.unix_date("utc_day")
    )
    lags = (
        F.first("weather").over(location_window.rangeBetween(-lag, -lag))
        for lag in range(max_lag_days + 1)
    )
    effect_key = ["exposure", "lag_days"]
    location_stats = (
        exposure.select(*location_day_key, weather.alias("weather"))
        .join(cases, location_day_key, "full")
        .withColumn("lags", F.array(*lags))
        .select(*COORDINATE_KEY, "y", F.posexplode("lags").alias("lag_days", "weather"))
        .dropna()
        .select(*COORDINATE_KEY, "y", "lag_days", "weather.*")
        .unpivot(
            [*COORDINATE_KEY, "geohash", "lag_days", "y"],
            list(exposures),
            "exposure",
            "x",
        )
        .groupBy(*effect_key, "geohash", *COORDINATE_KEY)
        .agg(
            F.regr_count("y", "x").alias("n"),
            F.regr_sxx("y", "x").alias("xx"),
            F.regr_sxy("y", "x").alias("xy"),
            F.regr_syy("y", "x").alias("yy"),
        )
    )
    station_stats = location_stats.groupBy(*effect_key, "geohash").agg(
        F.count("*").alias("n_locations"),
        *(F.sum(name).alias(name) for name in ("n", "xx", "xy", "yy")),
    )
    xx, xy = F.col("xx"), F.col("xy")
    slope = F.try_divide(F.sum(xy), F.sum(xx))
    # Sum of (xy - slope * xx)^2 over stations, expanded so it can be computed in a single pass.
    sum_of_squares = (
        F.sum(xy * xy) - 2 * slope * F.sum(xy * xx) + slope * slope * F.sum(xx * xx)
    )
    return station_stats.groupBy(*effect_key).agg(
        F.sum("n_locations").alias("n_locations"),
        F.sum("n").alias("n_location_days"),
        slope.alias("cases_per_unit"),
        F.try_divide(F.sqrt(F.greatest(sum_of_squares, F.lit(0.0))), F.sum(xx)).alias(
            "standard_error"
        ),
        F.try_divide(F.sum(xy), F.sqrt(F.sum(xx) * F.sum("yy"))).alias("correlation"),
    )
