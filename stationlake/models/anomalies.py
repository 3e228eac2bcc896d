"""Detect sensor faults within the plausible ranges by comparing against per-station baselines."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.grid import clique_cell_id
from stationlake.functions.measures import plausible_or_null
from stationlake.functions.times import HOUR, time_bucket
from stationlake.operators.coordinates import filter_valid_coordinates
from stationlake.operators.sequences import with_hourly_lags
from stationlake.operators.stations import with_station_fields
from stationlake.schemas import READING_KEY
from stationlake.session import materialize

# Minimum standard deviation assumed for a healthy sensor. Visibility is compared on a log
# scale and wind on a square-root scale, because their variance grows with their value.
_MIN_STDDEV = {
    "temperature": 0.4,
    "humidity": 2.0,
    "mslp": 1.0,
    "visibility": 0.8,
    "wind_speed": 0.3,
    "wind_gust": 0.4,
}
# When scores tie, the first signal in this order is reported.
_SIGNALS = sorted(product(_MIN_STDDEV, ("jump", "drift")), reverse=True)
_PEER_RADIUS_KM = 200.0
_MIN_PEERS = 4
_QUANTILE_ACCURACY = 200
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def score_sensor_anomalies(
    current: DataFrame, stations: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Score each reading by the largest absolute robust z-score across its measures.

    Each measure has two residual types, reported in `evidence`. 'jump' is the difference from the
    adjacent hour closest in value and detects spikes. 'drift' is the difference from the median of
    nearby stations and detects sensor drift. Both are standardised by the station's median and
    IQR, so a constant offset (e.g. a colder hilltop) is not flagged and outliers don't inflate
    the scale.
    """
    residuals = materialize(_compute_residuals(current, stations))
    station_quartiles = residuals.groupBy("geohash").agg(
        F.array(
            *(
                F.percentile_approx(
                    f"{kind}_{measure}", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
                )
                for measure, kind in _SIGNALS
            )
        ).alias("quartiles")
    )

    def robust_stddev(index: int, measure: str) -> Column:
        iqr = F.col("quartiles")[index][2] - F.col("quartiles")[index][0]
        return F.greatest(iqr / _IQR_PER_STDDEV, F.lit(_MIN_STDDEV[measure]))

    def robust_z_score(index: int, measure: str, kind: str) -> Column:
        deviation = F.abs(F.col(f"{kind}_{measure}") - F.col("levels")[index])
        return deviation / F.col("scatters")[index]

    def max_score_label(labels: tuple[str, ...]) -> Column:
        return F.get(
            F.lit(list(labels)), F.array_position("scores", F.col("anomaly_score")) - 1
        )

    measures, kinds = zip(*_SIGNALS)
    indexes = range(len(_SIGNALS))
    baselines = station_quartiles.select(
        "geohash",
        F.transform("quartiles", lambda quartiles: quartiles[1]).alias("levels"),
        F.array(*map(robust_stddev, indexes, measures)).alias("scatters"),
    )
    return (
        with_station_fields(residuals, materialize(baselines), "levels", "scatters")
        .select(
            *READING_KEY,
            F.array(*map(robust_z_score, indexes, measures, kinds)).alias("scores"),
        )
        .withColumn("anomaly_score", F.array_max("scores"))
        .withColumns(
            {
                "measure_name": max_score_label(measures),
                "evidence": max_score_label(kinds),
            }
        )
        .withColumn("is_anomaly", (F.col("anomaly_score") > threshold).eqNullSafe(True))
        .drop("scores")
    )


def _compute_residuals(current: DataFrame, stations: DataFrame) -> DataFrame:
    values = {
        measure: plausible_or_null(measure).cast("double") for measure in _MIN_STDDEV
    }
    for measure, transform in (
        ("visibility", F.log1p),
        ("wind_speed", F.sqrt),
        ("wind_gust", F.sqrt),
    ):
        values[measure] = transform(values[measure])
    areas = filter_valid_coordinates(stations).select(
        "geohash", clique_cell_id(_PEER_RADIUS_KM).alias("area")
    )
    readings = with_station_fields(current, areas, "area").select(
        *READING_KEY,
        "area",
        *(value.alias(measure) for measure, value in values.items()),
    )
    # Stations without valid coordinates have no peers. Partition them by geohash to avoid skew.
    fallback_key = F.when(F.col("area").isNull(), F.col("geohash"))
    peer_window = Window.partitionBy(
        "area", fallback_key, time_bucket("datetime", HOUR)
    )

    def drift_residual(measure: str) -> Column:
        median = F.percentile_approx(measure, 0.5, _QUANTILE_ACCURACY).over(peer_window)
        has_peers = F.col("area").isNotNull() & (
            F.count(measure).over(peer_window) >= _MIN_PEERS
        )
        return F.when(has_peers, F.col(measure) - median).alias(f"drift_{measure}")

    def jump_residual(measure: str) -> Column:
        prev_diff, next_diff = (
            F.col(measure) - F.col(f"{side}_{measure}") for side in ("before", "after")
        )
        return F.when(F.abs(prev_diff) <= F.abs(next_diff), prev_diff).when(
            F.abs(prev_diff) > F.abs(next_diff), next_diff
        )

    lags = {
        f"{side}_{measure}": (measure, hours)
        for side, hours in (("before", 1), ("after", -1))
        for measure in values
    }
    # Compute lags last: they co-locate each station's readings, so its quartiles need few sketches.
    with_drift = readings.select(*READING_KEY, *values, *map(drift_residual, values))
    return with_hourly_lags(with_drift, ["geohash"], "datetime", lags).select(
        *READING_KEY,
        *(jump_residual(name).alias(f"jump_{name}") for name in values),
        *(f"drift_{name}" for name in values),
    )
