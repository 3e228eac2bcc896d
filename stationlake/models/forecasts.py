"""Short-range forecasts from per-station lag features, with a time-based train/test split."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import is_plausible, plausible_or_null
from stationlake.models.linear import (
    to_feature_columns,
    clip,
    daily_harmonics,
    fit_linear,
    fit_logistic,
    mean_ignoring_nulls,
)
from stationlake.operators.sequences import with_hourly_lags
from stationlake.schemas import READING_KEY
from stationlake.session import materialize

FOG_THRESHOLD_METRES = 1_000
# In degrees Celsius. Larger changes within a few hours are treated as sensor faults.
MAX_TEMPERATURE_CHANGE = 10.0


def forecast_temperature(
    current: DataFrame, test_from: datetime, max_change: float = MAX_TEMPERATURE_CHANGE
) -> DataFrame:
    """Forecast temperature at a six-hour horizon for readings from `test_from` onwards.

    The model predicts the six-hour change from the mean change over the same hours on the last
    three days, the recent trend and the time of day. `baseline` is the persistence forecast.

    The training target is clipped to +/- `max_change` degrees Celsius so that sensor spikes cannot
    distort the fit. Raise it for climates with larger real temperature swings.
    """
    valid_readings = current.filter(is_plausible("temperature")).select(
        *READING_KEY, "temperature"
    )
    lagged = _with_lag_features(
        valid_readings, temperature=(6, 7, 9, 12, 24, 30, 48, 54, 72, 78)
    ).withColumn(
        "swing",
        mean_ignoring_nulls(
            [_temperature_change(hours + 6, hours) for hours in (24, 48, 72)]
        ),
    )
    harmonics = daily_harmonics("datetime")
    features = {
        "swing": F.col("swing"),
        **{f"trend_{hours}": _temperature_change(hours, 6) for hours in (7, 9, 12, 30)},
        **harmonics,
        **{
            f"only_{name}": F.when(F.col("swing").isNull(), term)
            for name, term in harmonics.items()
        },
    }
    examples = materialize(
        lagged.filter(_lag_column("temperature", 6).isNotNull()).select(
            *READING_KEY,
            F.col("temperature").alias("actual"),
            _lag_column("temperature", 6).alias("baseline"),
            *to_feature_columns(features),
        )
    )
    is_test = F.col("datetime") >= test_from
    target = clip(F.col("actual") - F.col("baseline"), -max_change, max_change)
    model = fit_linear(examples.filter(~is_test), list(features), target)
    return examples.filter(is_test).select(
        *READING_KEY,
        "actual",
        "baseline",
        (F.col("baseline") + model.score()).alias("predicted"),
    )


def predict_fog(current: DataFrame, test_from: datetime) -> DataFrame:
    """Predict fog probability at a three-hour horizon for readings from `test_from` onwards.

    Fog forms in humid, calm, cooling air, so the features are lagged visibility, humidity and wind,
    plus humidity and temperature trends and their change over the same three hours the day before.
    """
    measures = ("visibility", "humidity", "wind_speed", "temperature")
    cleaned = current.select(
        *READING_KEY, *(plausible_or_null(name).alias(name) for name in measures)
    )
    lagged = _with_lag_features(
        cleaned,
        visibility=(3,),
        humidity=(3, 4, 5, 24, 27),
        wind_speed=(3, 4),
        temperature=(3, 5, 24, 27),
    )
    visibility = _lag_column("visibility", 3)
    humidity = F.coalesce(*(_lag_column("humidity", hours) for hours in (3, 4, 5)))
    wind = F.coalesce(*(_lag_column("wind_speed", hours) for hours in (3, 4)))
    features = {
        "log_visibility": F.log1p(visibility),
        "was_fog": visibility < FOG_THRESHOLD_METRES,
        "dryness": 100 - humidity,
        "dryness_unknown": humidity.isNull(),
        "wind": clip(wind, 0, 15),
        "wind_unknown": wind.isNull(),
        "humidity_trend": _lag_column("humidity", 3) - _lag_column("humidity", 5),
        "humidity_swing": _lag_column("humidity", 24) - _lag_column("humidity", 27),
        "temperature_trend": _temperature_change(5, 3),
        "temperature_swing": _temperature_change(27, 24),
        **daily_harmonics("datetime"),
    }
    examples = materialize(
        lagged.filter(F.col("visibility").isNotNull() & visibility.isNotNull()).select(
            *READING_KEY,
            visibility.alias("earlier_visibility"),
            (F.col("visibility") < FOG_THRESHOLD_METRES).alias("is_fog"),
            *to_feature_columns(features),
        )
    )
    is_test = F.col("datetime") >= test_from
    model = fit_logistic(examples.filter(~is_test), list(features), F.col("is_fog"))
    return examples.filter(is_test).select(
        *READING_KEY,
        "earlier_visibility",
        "is_fog",
        model.probability().alias("fog_probability"),
    )


def _with_lag_features(readings: DataFrame, **lag_hours: Iterable[int]) -> DataFrame:
    lags = {
        f"{measure}_{hours}h_ago": (measure, hours)
        for measure, offsets in lag_hours.items()
        for hours in offsets
    }
    return with_hourly_lags(readings, ["geohash"], "datetime", lags)


def _lag_column(measure: str, hours: int) -> Column:
    return F.col(f"{measure}_{hours}h_ago")


def _temperature_change(from_hours_ago: int, to_hours_ago: int) -> Column:
    change = _lag_column("temperature", to_hours_ago) - _lag_column(
        "temperature", from_hours_ago
    )
    return clip(change, -MAX_TEMPERATURE_CHANGE, MAX_TEMPERATURE_CHANGE)
