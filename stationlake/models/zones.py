"""Cluster stations into climate zones by their mean weather."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import plausible_or_null
from stationlake.session import materialize

_MEASURES = ("temperature", "humidity", "wind_speed")


def cluster_climate_zones(
    current: DataFrame, n_zones: int = 4, n_starts: int = 2
) -> DataFrame:
    """Return each station's mean temperature, humidity and wind speed, and a zero-based `zone_no`.

    Zones are k-means clusters of the standardised means, from the lowest-cost of `n_starts` runs.
    """
    mean_cols = [f"mean_{measure}" for measure in _MEASURES]
    mean_exprs = (
        F.avg(plausible_or_null(measure)).alias(name)
        for measure, name in zip(_MEASURES, mean_cols)
    )
    station_means = materialize(current.groupBy("geohash").agg(*mean_exprs).dropna())
    stddevs = station_means.agg(*map(F.stddev_pop, mean_cols)).first()
    if not any(stddevs):
        return station_means.withColumn("zone_no", F.lit(0))

    # Distances are translation-invariant, so the features need scaling but not centring.
    scaled = F.array(
        *(F.col(name) / (stddev or 1.0) for name, stddev in zip(mean_cols, stddevs))
    )
    features_df = station_means.withColumn("features", array_to_vector(scaled))
    k_means = KMeans(
        k=n_zones, predictionCol="zone_no", initSteps=n_zones, maxIter=300, tol=1e-3
    )
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(n_starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
