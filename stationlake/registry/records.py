"""Operations on the registry table: one record per coordinate, with an optional station.

A record has `lat`, `lon`, `station_meta` and `added_to_registry`, with the coordinate as its
primary key. Additional columns, such as `entry_id`, are passed through.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import canonical_coordinate
from stationlake.operators.checked import ValidationResult
from stationlake.operators.coordinates import (
    split_valid_coordinates,
    filter_valid_coordinates,
)
from stationlake.operators.keyed import semi_join_on_key
from stationlake.operators.stations import find_nearest_stations, with_station_distance
from stationlake.schemas import COORDINATE_KEY, STATION_FIELDS
from stationlake.session import materialize


def is_cached() -> Column:
    """Check whether a record has both a station and a resolution timestamp."""
    return F.col("station_meta").isNotNull() & F.col("added_to_registry").isNotNull()


def flag_cached(records: DataFrame) -> DataFrame:
    """Add `has_station`, `has_time` and `is_cached`."""
    return records.withColumns(
        {
            "has_station": F.col("station_meta").isNotNull(),
            "has_time": F.col("added_to_registry").isNotNull(),
            "is_cached": is_cached(),
        }
    )


def dedupe_locations(entries: DataFrame) -> DataFrame:
    """Deduplicate by valid coordinate, keeping the first entry and adding an `n_entries` count."""
    first_entry = F.min_by(
        F.struct("entry_id", "station_meta", "added_to_registry"), "entry_id"
    )
    return (
        filter_valid_coordinates(entries)
        .withColumns(canonical_coordinate())
        .groupBy(*COORDINATE_KEY)
        .agg(first_entry.alias("first"), F.count("*").alias("n_entries"))
        .select(*COORDINATE_KEY, "first.*", "n_entries")
    )


def register_locations(registry: DataFrame, requests: DataFrame) -> ValidationResult:
    """Add each new, valid requested coordinate to the registry as an unresolved record.

    Adds `is_new` and, for new records, `first_request_id`. Existing records never change.
    """
    valid, invalid = split_valid_coordinates(requests)
    requested_locations = (
        valid.withColumns(canonical_coordinate())
        .groupBy(*COORDINATE_KEY)
        .agg(F.min("request_id").alias("first_request_id"))
    )
    is_new = F.col("is_known").isNull()
    registered = (
        registry.withColumn("is_known", F.lit(True))
        .join(requested_locations, list(COORDINATE_KEY), "full")
        .withColumns(
            {
                "is_new": is_new,
                "first_request_id": F.when(is_new, F.col("first_request_id")),
            }
        )
        .drop("is_known")
    )
    return ValidationResult(registered, invalid)


def resolve_locations(
    records: DataFrame, matches: DataFrame, run_time: datetime
) -> DataFrame:
    """Assign stations to uncached records by joining `matches` on the coordinate.

    `matches` has one row per coordinate, with the five station fields. Records keep their original
    coordinates. Adds `outcome`: 'cached', 'resolved', or 'pending' if uncached and unmatched.
    """
    matched_stations = matches.filter(F.col("geohash").isNotNull()).select(
        *COORDINATE_KEY, F.struct(*STATION_FIELDS).alias("found")
    )
    should_update = ~is_cached() & F.col("found").isNotNull()
    updates = {
        "station_meta": F.when(should_update, F.col("found")).otherwise(
            F.col("station_meta")
        ),
        "added_to_registry": F.when(should_update, run_time).otherwise(
            F.col("added_to_registry")
        ),
        "outcome": F.when(is_cached(), "cached")
        .when(should_update, "resolved")
        .otherwise("pending"),
    }
    return (
        records.join(matched_stations, list(COORDINATE_KEY), "left")
        .withColumns(updates)
        .drop("found")
    )


def refresh_registry(
    registry: DataFrame, stations: DataFrame, run_time: datetime
) -> DataFrame:
    """Resolve only the uncached records against the station catalogue."""
    registry = materialize(registry)
    uncached = registry.filter(~is_cached()).select(*COORDINATE_KEY)
    return resolve_locations(
        registry, find_nearest_stations(uncached, stations), run_time
    )


def station_keys(registry: DataFrame) -> DataFrame:
    """Return the stations to poll, with total and cached record counts for each."""
    return (
        registry.filter(F.col("station_meta.geohash").isNotNull())
        .groupBy("station_meta.geohash")
        .agg(
            F.count("*").alias("n_locations"),
            F.count("added_to_registry").alias("n_cached"),
        )
    )


def filter_registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep fetched rows whose `geohash` is in the registry, using a semi join to avoid fan-out."""
    return semi_join_on_key(
        df, with_station_key(registry), "geohash", spread_by="fetched_at"
    )


def with_station_key(records: DataFrame) -> DataFrame:
    """Add the `geohash` of each record's station, or null if it has no station."""
    return records.withColumn("geohash", F.col("station_meta.geohash"))


def find_stale_records(registry: DataFrame, stations: DataFrame) -> DataFrame:
    """Find cached records whose station is 'unlisted' in the catalogue or 'farther' than another."""
    cached = materialize(
        with_station_distance(with_station_key(registry.filter(is_cached())), stations)
        .withColumnsRenamed({"geohash": "cached_geohash", "distance_km": "cached_km"})
        .drop("station_meta")
    )
    reason = F.when(F.col("cached_km").isNull(), "unlisted").when(
        F.col("cached_km") > F.col("distance_km"), "farther"
    )
    audited = find_nearest_stations(cached, stations).select(
        *cached.columns,
        reason.alias("reason"),
        F.col("geohash").alias("nearest_geohash"),
        F.col("distance_km").alias("nearest_km"),
    )
    return audited.filter(F.col("reason").isNotNull())
