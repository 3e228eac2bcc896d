"""Imputation of missing or implausible humidity values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import (
    PLAUSIBLE_RANGES,
    is_plausible,
    plausible_or_null,
)
from stationlake.functions.times import HOUR, time_bucket
from stationlake.models.linear import (
    to_feature_columns,
    clip,
    daily_harmonics,
    fit_linear,
)
from stationlake.operators.sequences import with_hourly_lags
from stationlake.operators.stations import with_station_fields
from stationlake.schemas import READING_KEY
from stationlake.session import materialize

_NEARBY_HOUR_OFFSETS = (-3, -2, -1, 1, 2, 3)


def impute_humidity(current: DataFrame, hold_out_every: int = 7) -> DataFrame:
    """Impute humidity for 'missing' rows, and for 'held_out' rows used to measure the error.

    Every `hold_out_every`th hour is masked before features are computed. If humidity is observed
    within three hours, one model adjusts the weighted mean of those values for the temperature
    difference. For longer gaps, a fallback model uses the station's means and the other measures.
    """
    is_held_out = F.pmod(time_bucket("datetime", HOUR), hold_out_every) == 0
    valid_readings = current.filter(is_plausible("temperature")).select(
        *READING_KEY,
        "temperature",
        F.log1p(plausible_or_null("visibility")).alias("clearness"),
        F.when(is_held_out, plausible_or_null("humidity")).alias("actual"),
        F.when(~is_held_out, plausible_or_null("humidity")).alias("known"),
    )
    lags = {
        f"{name}_{index}": (name, hours)
        for name in ("known", "temperature")
        for index, hours in enumerate(_NEARBY_HOUR_OFFSETS)
    }
    readings = materialize(
        with_hourly_lags(valid_readings, ["geohash"], "datetime", lags).select(
            *valid_readings.columns,
            _nearby_weighted_mean("known").alias("nearby"),
            (F.col("temperature") - _nearby_weighted_mean("temperature")).alias(
                "warming"
            ),
        )
    )
    station_means = readings.groupBy("geohash").agg(
        F.avg("known").alias("usual"), F.avg("temperature").alias("usual_temperature")
    )
    base_features = {
        "usual": F.col("usual"),
        "usual_unknown": F.col("usual").isNull(),
        "warmth": F.col("temperature") - F.col("usual_temperature"),
        "clearness": F.col("clearness"),
        "clearness_unknown": F.col("clearness").isNull(),
        **daily_harmonics("datetime"),
    }
    nearby_features = {
        "nearby": F.col("nearby"),
        "warming": clip(F.col("warming"), -3, 3),
    }
    examples = with_station_fields(
        readings, materialize(station_means), "usual", "usual_temperature"
    ).select(
        *READING_KEY,
        "actual",
        "known",
        F.col("nearby").isNotNull().alias("has_nearby"),
        *to_feature_columns(base_features | nearby_features),
    )

    train_df = examples.filter(F.col("known").isNotNull())
    short_gap_model = fit_linear(
        train_df.filter("has_nearby"),
        [*base_features, *nearby_features],
        F.col("known"),
    )
    long_gap_model = fit_linear(train_df, list(base_features), F.col("known"))
    estimate = F.when(F.col("has_nearby"), short_gap_model.score()).otherwise(
        long_gap_model.score()
    )
    return examples.filter(F.col("known").isNull()).select(
        *READING_KEY,
        F.when(F.col("actual").isNull(), "missing")
        .otherwise("held_out")
        .alias("row_kind"),
        "actual",
        clip(estimate, *PLAUSIBLE_RANGES["humidity"]).alias("estimated"),
    )


def _nearby_weighted_mean(name: str) -> Column:
    """Average over nearby hours with known humidity, weighted by inverse squared time offset."""
    weights = [
        F.when(F.col(f"known_{index}").isNotNull(), hours**-2.0).otherwise(0.0)
        for index, hours in enumerate(_NEARBY_HOUR_OFFSETS)
    ]
    weighted_sum = sum(
        weight * F.zeroifnull(f"{name}_{index}") for index, weight in enumerate(weights)
    )
    return F.try_divide(weighted_sum, sum(weights))
