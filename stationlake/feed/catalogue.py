"""Station catalogue and metadata derived from nearest-station responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import geohash_centre
from stationlake.functions.times import HOUR, time_bucket, utc_day
from stationlake.operators.coordinates import filter_valid_coordinates
from stationlake.operators.sequences import collapse_runs, number_rows
from stationlake.operators.stations import with_nearest_station, with_station_distance
from stationlake.schemas import COORDINATE_KEY, STATION_ATTRIBUTES
from stationlake.session import materialize

_RESPONSE_ORDER = ("fetched_at", "lookup_id")


def build_station_catalogue(lookups: DataFrame) -> DataFrame:
    """Return one row per station in the decoded responses, with its latest attributes.

    Responses do not include station coordinates, so the centre of the geohash cell is used.
    """
    latest = F.max_by(F.struct(*STATION_ATTRIBUTES), F.struct(*_RESPONSE_ORDER))
    return (
        lookups.groupBy("geohash")
        .agg(
            latest.alias("latest"),
            F.count("*").alias("n_answers"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("centre", geohash_centre("geohash"))
        .select(
            "geohash", "latest.*", "centre.*", "n_answers", "first_seen", "last_seen"
        )
    )


def station_metadata_history(lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station attributes, with a validity period per version."""

    def is_unchanged(earlier: Column, later: Column) -> Column:
        return earlier["description"].eqNullSafe(later["description"])

    hour = time_bucket("fetched_at", HOUR)
    responses = lookups.select(
        "geohash", *_RESPONSE_ORDER, F.struct(*STATION_ATTRIBUTES).alias("description")
    )
    runs = collapse_runs(responses, ["geohash"], _RESPONSE_ORDER, hour, is_unchanged)
    versions = materialize(runs.select("geohash", "first.*", "length"))
    return number_rows(versions, ["geohash"], _RESPONSE_ORDER, hour).selectExpr(
        "geohash",
        "CAST(position AS INT) AS version_no",
        "description.*",
        "fetched_at AS valid_from",
        "following.fetched_at AS valid_to",
        "length AS n_answers",
    )


def lookup_agreement(lookups: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute daily agreement with the catalogue's nearest station, and the mean extra distance.

    This shows whether resolving against the catalogue, which needs no API calls, returns the same
    stations as querying the service.
    """
    resolved = with_station_distance(
        filter_valid_coordinates(lookups), stations
    ).select(
        *COORDINATE_KEY,
        utc_day("fetched_at").alias("utc_day"),
        F.col("distance_km").alias("chosen_km"),
    )
    extra_km = F.col("chosen_km") - F.col("distance_km")
    return (
        with_nearest_station(materialize(resolved), stations)
        .groupBy("utc_day")
        .agg(
            F.count("*").alias("n_answers"),
            F.count_if(extra_km == 0).alias("n_nearest"),
            F.count_if(extra_km.isNull()).alias("n_unlisted"),
            F.avg(extra_km).alias("mean_detour_km"),
        )
    )
