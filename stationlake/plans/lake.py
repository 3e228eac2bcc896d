"""Jobs that build and maintain the bronze, silver and gold layers and return the stored results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.feed.payloads import body_fingerprint
from stationlake.lake import bronze, gold, refresh, silver
from stationlake.lake.layout import Lake, find_first_written_table
from stationlake.lake.registry_store import load_registry
from stationlake.plans import inputs
from stationlake.plans.shared_sql import (
    DAILY_AGGREGATES_SQL,
    FINGERPRINT_SQL,
    MEASURE_COLUMNS_SQL,
    SHARED_CTES,
    utc_day_sql,
)
from stationlake.schemas import MEASURES, READING_KEY, STATION_ATTRIBUTES
from stationlake.sources.service import HISTORY
from stationlake.sources.tables import read_table, list_table_files

_ANSWER = ("response_id", "geohash", "fetched_at")


def lake_io(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Archive raw responses to the configured storage backend and fingerprint the stored bodies."""
    responses = inputs.load_responses(spark, data_dir, HISTORY)
    archived = bronze.archive_responses(Lake.open(spark, lake_root), responses)
    fingerprints = archived.select(*_ANSWER, "status", *body_fingerprint())
    copy_counts = fingerprints.groupBy(*fingerprints.columns).agg(
        F.count("*").alias("n_copies")
    )
    return copy_counts.select("response_id", "n_copies", *fingerprints.columns[1:])


LAKE_IO_SQL = f"""
SELECT response_id, count(*) AS n_copies, geohash, fetched_at, status, {FINGERPRINT_SQL}
FROM history_responses GROUP BY ALL
"""


def write_bronze(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Write each history response to bronze once for replay, even for unregistered stations."""
    lake = Lake.open(spark, lake_root)
    bronze.write_bronze(lake, inputs.load_responses(spark, data_dir, HISTORY))
    return lake.bronze_answers.read().select(
        *_ANSWER, "ingest_date", "status", *body_fingerprint()
    )


WRITE_BRONZE_SQL = f"""
SELECT DISTINCT response_id, geohash, fetched_at, {utc_day_sql("fetched_at")} AS ingest_date, status,
    {FINGERPRINT_SQL}
FROM history_responses
"""


def ingest_bronze(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Ingest responses for registered stations into bronze as raw payloads and typed readings."""
    lake = Lake.open(spark, lake_root)
    registry = load_registry(lake, inputs.load_new_entries(spark, data_dir))
    bronze.ingest_bronze(
        lake, registry, inputs.load_responses(spark, data_dir, HISTORY)
    )
    return bronze.build_ingestion_report(lake)


INGEST_BRONZE_SQL = f"""{SHARED_CTES}
SELECT response_id, geohash, fetched_at, {utc_day_sql("fetched_at")} AS ingest_date, status,
    sha256(body) AS body_sha256,
    CASE WHEN n > 0 THEN 'accepted' WHEN status BETWEEN 200 AND 299 THEN 'malformed'
        ELSE 'failed' END AS outcome,
    coalesce(n, 0) AS n_readings
FROM history_bodies
LEFT JOIN (SELECT response_id, count(*) AS n FROM history_accepted GROUP BY ALL) USING (response_id)
WHERE geohash IN (SELECT geohash FROM registry)
"""


def ingest_live_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    live: bool = False,
    to_gold: bool = False,
    concurrency: int = inputs.CONCURRENCY,
    calls_per_minute: float | None = None,
    retries: int | None = None,
    stations_per_step: int = bronze.STATIONS_PER_BATCH,
) -> DataFrame:
    """Poll each registered station once, within the service's rate limits, and write to bronze."""
    lake = Lake.open(spark, lake_root)
    registry = load_registry(lake, inputs.load_new_entries(spark, data_dir))
    service = inputs.service(
        spark, data_dir, [HISTORY], live, concurrency, calls_per_minute, retries
    )
    bronze.poll_stations(lake, registry, service, stations_per_step)
    if to_gold:
        refresh.promote_bronze(lake)
    return bronze.build_ingestion_report(lake)


def silver_observations(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Publish the current reading per station and timestamp, enriched with station attributes."""
    lake = Lake.open(spark, lake_root)
    silver.publish_observations(
        lake,
        inputs.load_current_readings(spark, data_dir, in_ranges=True),
        inputs.stations(spark, data_dir),
    )
    return lake.silver_observations.read().select(
        *READING_KEY, "reading_id", "fetched_at", *MEASURES, *STATION_ATTRIBUTES
    )


SILVER_OBSERVATIONS_SQL = f"""{SHARED_CTES}
SELECT geohash, datetime, reading_id, fetched_at, {MEASURE_COLUMNS_SQL},
    area, region, country, olson_time_zone
FROM latest LEFT JOIN stations USING (geohash)
"""


def merge_silver(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Upsert new history responses into silver, first seeding it from `readings` if empty."""
    lake = Lake.open(spark, lake_root)
    if not lake.silver.stored_days():
        silver.upsert_silver(lake, read_table(spark, data_dir, "readings"))
    previous_version = lake.silver.version().number
    incoming = silver.upsert_responses(
        lake, inputs.load_responses(spark, data_dir, HISTORY)
    )
    merged = silver.with_merge_actions(lake, previous_version, incoming)
    return merged.select(*READING_KEY, "fetched_at", *MEASURES, "merge_action")


MERGE_SILVER_SQL = f"""{SHARED_CTES},
incoming AS (
    SELECT * FROM history_accepted
    QUALIFY row_number() OVER (
        PARTITION BY geohash, datetime ORDER BY fetched_at DESC, response_id DESC, pos) = 1),
changed AS (
    SELECT i.*, if(s.fetched_at IS NULL, 'inserted', 'updated') AS merge_action
    FROM incoming i LEFT JOIN latest s USING (geohash, datetime)
    WHERE s.fetched_at IS NULL OR i.fetched_at > s.fetched_at)
SELECT geohash, datetime, fetched_at, {MEASURE_COLUMNS_SQL}, merge_action FROM changed
UNION ALL
SELECT geohash, datetime, fetched_at, {MEASURE_COLUMNS_SQL}, 'kept'
FROM latest ANTI JOIN changed USING (geohash, datetime)
"""


def weather_metrics(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Publish daily weather metrics for each station."""
    lake = Lake.open(spark, lake_root)
    metrics = gold.compute_daily_metrics(inputs.load_current_readings(spark, data_dir))
    gold.publish_weather_metrics(lake, metrics, inputs.stations(spark, data_dir))
    return lake.weather_metrics.read()


WEATHER_METRICS_SQL = f"""{SHARED_CTES}
SELECT geohash, utc_day, region, country, {DAILY_AGGREGATES_SQL}
FROM latest LEFT JOIN stations USING (geohash) GROUP BY ALL
"""


def refresh_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    last_refresh: datetime = inputs.LAST_REFRESH,
) -> DataFrame:
    """Recompute the gold station-days affected by new readings, with no late-arrival cutoff."""
    lake = Lake.open(spark, lake_root)
    files = list_table_files(spark, data_dir, "readings")
    readings = read_table(spark, data_dir, "readings")
    if not find_first_written_table(lake.gold):
        gold.initialize_gold(lake, readings, files, before=last_refresh)
    return gold.refresh_gold(lake, readings, files)


REFRESH_GOLD_SQL = f"""{SHARED_CTES},
actions AS (
    SELECT geohash, {utc_day_sql("datetime")} AS utc_day,
        CASE WHEN max(fetched_at) < TIMESTAMPTZ '2026-04-10 00:00:00+00' THEN 'kept'
            WHEN min(fetched_at) < TIMESTAMPTZ '2026-04-10 00:00:00+00' THEN 'recomputed'
            ELSE 'inserted' END AS refresh_action
    FROM readings GROUP BY geohash, utc_day)
SELECT geohash, utc_day, {DAILY_AGGREGATES_SQL}, refresh_action
FROM latest JOIN actions USING (geohash, utc_day) GROUP BY ALL
"""


def serve_metrics(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Return the prior week's metrics per station request, building gold if none are stored."""
    lake = Lake.open(spark, lake_root)
    if (
        metrics_table := find_first_written_table(lake.gold, lake.weather_metrics)
    ) is None:
        files = list_table_files(spark, data_dir, "readings")
        gold.initialize_gold(
            lake, read_table(spark, data_dir, "readings"), files, before=None
        )
    return gold.serve_metrics(
        metrics_table or lake.gold, read_table(spark, data_dir, "station_requests")
    )


SERVE_METRICS_SQL = f"""{SHARED_CTES},
gold AS (SELECT geohash AS station, utc_day, {DAILY_AGGREGATES_SQL} FROM latest GROUP BY ALL)
SELECT call_id, utc_day, geohash,
    CASE WHEN utc_day IS NOT NULL THEN 'served'
        WHEN geohash IN (SELECT station FROM gold) THEN 'no_data'
        ELSE 'unknown_station' END AS outcome,
    gold.* EXCLUDE (station, utc_day)
FROM station_requests
LEFT JOIN gold ON station = geohash AND {utc_day_sql("requested_at")} - utc_day BETWEEN 1 AND 7
"""


def refresh_lake(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Run the pipeline from the registry and raw responses to gold; interrupted runs can resume."""
    lake = Lake.open(spark, lake_root)
    responses = inputs.load_responses(spark, data_dir, HISTORY)
    refresh.refresh_lake(lake, responses, inputs.load_new_entries(spark, data_dir))
    return lake.gold.read()


REFRESH_LAKE_SQL = f"""{SHARED_CTES}
SELECT geohash, {utc_day_sql("datetime")} AS utc_day, {DAILY_AGGREGATES_SQL}
FROM (
    SELECT * FROM history_accepted SEMI JOIN registry USING (geohash)
    QUALIFY row_number() OVER (
        PARTITION BY geohash, datetime ORDER BY fetched_at DESC, response_id DESC, pos) = 1)
GROUP BY ALL
"""
