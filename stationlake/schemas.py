"""Schemas for the weather service's JSON records and the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from stationlake.functions.geo import LAT_RANGE, LON_RANGE
from stationlake.functions.records import field

READING_SCHEMA = StructType(
    [
        field("datetime", TimestampType()),
        field("humidity", LongType(), nullable=True),
        field("mslp", LongType(), nullable=True),
        field("pressure_tendency", StringType(), nullable=True),
        field("temperature", DoubleType(), nullable=True),
        field("visibility", LongType(), nullable=True),
        field("weather_code", LongType(), nullable=True),
        field("wind_direction", StringType(), nullable=True),
        field("wind_gust", DoubleType(), nullable=True),
        field("wind_speed", DoubleType(), nullable=True),
    ]
)

STATION_SCHEMA = StructType(
    [
        field("geohash", StringType()),
        field("area", StringType()),
        field("region", StringType(), nullable=True),
        field("country", StringType(), nullable=True),
        field("olson_time_zone", StringType(), nullable=True),
    ]
)

REGISTRY_ITEM_SCHEMA = StructType(
    [
        field("lat", DoubleType(), bounds=LAT_RANGE),
        field("lon", DoubleType(), bounds=LON_RANGE, alias="long"),
        field("station_meta", STATION_SCHEMA, optional=True),
        field("added_to_registry", TimestampType(), optional=True),
    ]
)

COORDINATE_KEY = ("lat", "lon")
READING_KEY = ("geohash", "datetime")
STATION_DAY_KEY = ("geohash", "utc_day")
MEASURES = tuple(name for name in READING_SCHEMA.names if name != "datetime")
STATION_FIELDS = tuple(STATION_SCHEMA.names)
STATION_ATTRIBUTES = tuple(name for name in STATION_FIELDS if name != "geohash")
REGISTRY_FIELDS = tuple(REGISTRY_ITEM_SCHEMA.names)


def _to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in schema
    )


READING_DDL = _to_ddl(READING_SCHEMA)
STATION_DDL = _to_ddl(STATION_SCHEMA)
REGISTRY_DDL = _to_ddl(REGISTRY_ITEM_SCHEMA)
RESPONSE_DDL = "fetched_at timestamp, status int, body binary"

TABLE_SCHEMAS = {
    "stations": f"station_ord bigint, lat double, lon double, {STATION_DDL}",
    "readings": f"reading_id bigint, geohash string, fetched_at timestamp, {READING_DDL}",
    "history_responses": f"response_id bigint, geohash string, {RESPONSE_DDL}",
    "nearest_responses": f"lookup_id bigint, lat double, lon double, {RESPONSE_DDL}",
    "location_requests": "request_id bigint, lat double, lon double, requested_at timestamp",
    "station_requests": "call_id bigint, geohash string, requested_at timestamp",
    "registry_entries": f"entry_id bigint, {REGISTRY_DDL}",
    "registry_files": (
        "file_id bigint, folder string, file_name string, saved_at timestamp, file_text string"
    ),
    "health_outcomes": (
        "outcome_id bigint, lat double, lon double, utc_day date, n_cases bigint, "
        "reported_at timestamp"
    ),
}
