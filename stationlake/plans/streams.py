"""Structured Streaming jobs that read the input tables as file sources.

Each job processes the files added since its last run on the same lake, then stops and returns its
output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.lake.layout import Lake
from stationlake.lake.registry_store import load_registry
from stationlake.plans import inputs
from stationlake.plans.shared_sql import MEASURE_COLUMNS_SQL, SHARED_CTES
from stationlake.schemas import MEASURES, READING_KEY
from stationlake.sources.tables import stream_table
from stationlake.streaming import ingestion, monitoring, requests

_READING = (*READING_KEY, "reading_id", "fetched_at", *MEASURES)


def stream_ingest(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Decode new responses for registered stations and append their readings to bronze."""
    lake = Lake.open(spark, lake_root)
    registry = load_registry(lake, inputs.load_new_entries(spark, data_dir))
    responses = stream_table(spark, data_dir, "history_responses")
    return ingestion.stream_ingest(lake, responses, registry).select(
        "response_id", "pos", "geohash", "fetched_at", "datetime", *MEASURES
    )


STREAM_INGEST_SQL = f"""{SHARED_CTES}
SELECT response_id, pos, geohash, fetched_at, datetime, {MEASURE_COLUMNS_SQL}
FROM history_accepted SEMI JOIN registry USING (geohash)
"""


def stream_dedupe(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate and store on-time readings from overlapping polls."""
    readings = stream_table(spark, data_dir, "readings")
    return ingestion.stream_dedupe(Lake.open(spark, lake_root), readings).select(
        *_READING
    )


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Upsert streaming bronze readings into the silver table."""
    readings = stream_table(spark, data_dir, "readings")
    return ingestion.stream_silver_upsert(Lake.open(spark, lake_root), readings).select(
        *_READING
    )


STREAM_SILVER_UPSERT_SQL = f"""{SHARED_CTES}
SELECT geohash, datetime, reading_id, fetched_at, {MEASURE_COLUMNS_SQL} FROM latest
"""


def stream_region_metrics(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Compute temperature and gust extremes per region over six-hour sliding windows."""
    readings = stream_table(spark, data_dir, "readings")
    stations = inputs.stations(spark, data_dir)
    return monitoring.stream_region_metrics(
        Lake.open(spark, lake_root), readings, stations
    )


STREAM_REGION_METRICS_SQL = f"""{SHARED_CTES}
SELECT make_timestamptz((epoch_us(datetime) // 10800000000 - back) * 10800000000) AS window_start,
    country, region,
    min(temperature) FILTER (temperature BETWEEN -90 AND 60) AS min_temperature,
    max(temperature) FILTER (temperature BETWEEN -90 AND 60) AS max_temperature,
    max(wind_gust) FILTER (wind_gust BETWEEN 0 AND 120) AS max_wind_gust
FROM (SELECT *, unnest([0, 1]) AS back FROM timely) LEFT JOIN stations USING (geohash)
GROUP BY ALL
"""


def stream_exposure_alerts(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Emit one alert per frost or heat episode at each station."""
    readings = stream_table(spark, data_dir, "readings")
    return monitoring.stream_exposure_alerts(Lake.open(spark, lake_root), readings)


STREAM_EXPOSURE_ALERTS_SQL = f"""{SHARED_CTES},
signals AS (
    SELECT *, if(temperature < 0, 'frost', 'heat') AS alert_kind,
        (datetime <= INTERVAL 3 HOUR + lag(datetime) OVER (
            PARTITION BY geohash, alert_kind ORDER BY datetime)) IS NOT TRUE AS starts
    FROM timely WHERE temperature BETWEEN -90 AND 60 AND (temperature < 0 OR temperature >= 25))
SELECT geohash, alert_kind, min(datetime) AS first_at, max(datetime) AS last_at,
    arg_max(temperature, abs(temperature)) AS peak_temperature
FROM (
    SELECT *, count_if(starts) OVER (PARTITION BY geohash, alert_kind ORDER BY datetime) AS episode
    FROM signals)
GROUP BY geohash, alert_kind, episode
"""


def stream_silent_stations(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Alert when a gap in a station's fetches is long enough to risk losing readings."""
    readings = stream_table(spark, data_dir, "readings")
    return monitoring.stream_silent_stations(Lake.open(spark, lake_root), readings)


STREAM_SILENT_STATIONS_SQL = """
SELECT geohash, fetched_at AS last_fetched,
    lead(fetched_at) OVER (PARTITION BY geohash ORDER BY fetched_at) AS resumed_at
FROM (SELECT DISTINCT geohash, fetched_at FROM readings)
QUALIFY coalesce(resumed_at, max(fetched_at) OVER ()) > fetched_at + INTERVAL 48 HOUR
"""


def stream_register_locations(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Register and resolve each new coordinate in the request stream exactly once."""
    lake = Lake.open(spark, lake_root)
    registry = load_registry(lake, inputs.load_new_entries(spark, data_dir))
    location_requests = stream_table(spark, data_dir, "location_requests")
    stations = inputs.stations(spark, data_dir)
    return requests.stream_register_locations(
        lake, location_requests, registry, stations
    )


STREAM_REGISTER_LOCATIONS_SQL = f"""{SHARED_CTES}
SELECT lat, lon, min(requested_at) AS first_requested, geohash, distance_km
FROM request_stations ANTI JOIN registry_entries USING (lat, lon) GROUP BY ALL
"""


def stream_match_lookups(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Join the request and lookup streams to show which requests received a response in time."""
    location_requests = stream_table(spark, data_dir, "location_requests")
    lookups = stream_table(spark, data_dir, "nearest_responses")
    return requests.stream_match_lookups(
        Lake.open(spark, lake_root), location_requests, lookups
    )


STREAM_MATCH_LOOKUPS_SQL = f"""{SHARED_CTES}
SELECT request_id, lookup_id, epoch_us(fetched_at) - epoch_us(requested_at) AS wait_micros
FROM requests r
LEFT JOIN nearest_responses n ON n.lat = r.lat AND n.lon = r.lon AND status BETWEEN 200 AND 299
    AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, lookup_id) = 1
"""
