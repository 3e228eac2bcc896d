"""Fetch weather for coordinates directly from the service, without a station catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.feed.payloads import decode_stations, validate_histories
from stationlake.operators.checked import ValidationResult
from stationlake.operators.coordinates import split_valid_coordinates
from stationlake.operators.keyed import skew_join
from stationlake.sources.service import WeatherService


def fetch_location_observations(
    requests: DataFrame, service: WeatherService
) -> ValidationResult:
    """Fetch the history of the station that the service returns for each distinct coordinate.

    Each station is fetched once, even if many coordinates map to it. Coordinates with no readings
    are rejected with the `stage` at which they failed: 'validation', 'nearest' or 'history'.
    """
    valid, invalid = split_valid_coordinates(requests.select("lat", "lon"))
    resolved, unresolved = decode_stations(service.fetch_nearest(valid))
    resolved = resolved.select("lat", "lon", "geohash", "area")
    histories = validate_histories(service.fetch_observations(resolved))
    accepted, rejected = ValidationResult.split(
        skew_join(resolved, histories, ["geohash"])
    )

    readings = accepted.select(
        *resolved.columns, F.posexplode("records").alias("pos", "reading")
    )
    stage_rejects = {
        "validation": invalid.distinct(),
        "nearest": unresolved,
        "history": rejected,
    }
    failures = (
        df.select("lat", "lon", F.lit(stage).alias("stage"), "reason")
        for stage, df in stage_rejects.items()
    )
    return ValidationResult(
        readings.select(*resolved.columns, "pos", "reading.*"),
        reduce(DataFrame.unionByName, failures),
    )
