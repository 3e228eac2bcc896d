"""Key-based and spatial joins against the station catalogue.

Location DataFrames must have valid `lat` and `lon`. Stations without valid coordinates can only be
matched by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import GLOBAL_BOUNDS, haversine_km
from stationlake.operators.coordinates import filter_valid_coordinates
from stationlake.operators.keyed import join_dimension, skew_join
from stationlake.operators.proximity import SITE_COLUMNS, join_nearest
from stationlake.schemas import COORDINATE_KEY


def with_station_fields(
    df: DataFrame, stations: DataFrame, *fields: str, spread_by: str = "datetime"
) -> DataFrame:
    """Left join `fields` from `stations` (one row per `geohash`); null for unmatched rows."""
    return join_dimension(
        df, stations.select("geohash", *fields), "geohash", "left", spread_by
    )


def get_station_sites(stations: DataFrame) -> DataFrame:
    """Return stations with valid coordinates, renaming those to `site_lat` and `site_lon`."""
    return filter_valid_coordinates(stations).withColumnsRenamed(
        dict(zip(COORDINATE_KEY, SITE_COLUMNS))
    )


def find_nearest_stations(
    locations: DataFrame, stations: DataFrame, k: int = 1
) -> DataFrame:
    """Find the `k` nearest stations to each distinct location, with `station_rank` and `distance_km`.

    Distances equal to two decimal places are ranked by catalogue order. There is no maximum distance.
    """
    nearest = join_nearest(locations, get_station_sites(stations), "station_ord", k)
    return nearest.drop(*SITE_COLUMNS).withColumnRenamed("site_rank", "station_rank")


def with_nearest_station(locations: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the nearest station to each row, searching once per distinct coordinate."""
    nearest = find_nearest_stations(
        locations.select(*COORDINATE_KEY).distinct(), stations
    )
    return skew_join(locations, nearest.drop("station_rank"), COORDINATE_KEY)


def with_station_distance(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `distance_km` from each row to its `geohash` station; null if either coordinate is invalid."""
    joined = with_station_fields(
        df, get_station_sites(stations), *SITE_COLUMNS, spread_by="lon"
    )
    distance = F.when(
        GLOBAL_BOUNDS.contains(), haversine_km(*COORDINATE_KEY, *SITE_COLUMNS)
    )
    return joined.withColumn("distance_km", distance).drop(*SITE_COLUMNS)
