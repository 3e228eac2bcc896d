"""Input loaders and default timestamps shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.feed.payloads import deduplicate_responses
from stationlake.lake.layout import Lake, find_first_written_table
from stationlake.operators.keyed import repartition_by_key_range
from stationlake.operators.readings import current_readings
from stationlake.registry.records import dedupe_locations
from stationlake.schemas import MEASURES, READING_KEY
from stationlake.sources.calls import CallLimits
from stationlake.sources.lake_table import LakeTable
from stationlake.sources.service import (
    LIVE_LIMITS,
    Endpoint,
    RecordedTransport,
    WeatherService,
)
from stationlake.sources.tables import read_optional_table, read_table

# Jobs take timestamps as parameters instead of reading the clock, so runs are reproducible.
# Scheduled runs override these defaults, and live lookups are stamped with the wall-clock time.
AS_OF = datetime(2026, 4, 12, tzinfo=UTC)
RUN_TIME = datetime(2026, 4, 16, tzinfo=UTC)
LAST_REFRESH = datetime(2026, 4, 10, tzinfo=UTC)
TEST_FROM = datetime(2026, 4, 8, tzinfo=UTC)
CONCURRENCY = LIVE_LIMITS.concurrency

_READING = ("reading_id", "geohash", "fetched_at", "datetime", *MEASURES)


def load_current_readings(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    *,
    in_ranges: bool = False,
) -> DataFrame:
    """Load the current reading per station and timestamp from silver, or `readings` without a lake.

    Duplicates are reduced before the shuffle by sorting each input split. `in_ranges` instead
    range-partitions all rows first, which shuffles more but makes sort size independent of splits.
    """
    if lake_root is None:
        readings = read_table(spark, data_dir, "readings")
        return current_readings(
            repartition_by_key_range(readings, READING_KEY) if in_ranges else readings
        )
    lake = Lake.open(spark, lake_root)
    return _read_lake_table(lake.silver, lake.silver_observations).select(
        *_READING, "utc_day"
    )


def load_polled_readings(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the readings of every poll from bronze, or from `readings` if no lake is given."""
    if lake_root is None:
        return read_table(spark, data_dir, "readings")
    reading_id = F.shiftright(F.xxhash64("response_id", "fetched_at"), 1) + F.col("pos")
    bronze = _read_lake_table(Lake.open(spark, lake_root).bronze_readings)
    return bronze.withColumn("reading_id", reading_id).select(*_READING)


def observed(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load readings without a deduplication step, for jobs that are unaffected by duplicates."""
    return (
        load_current_readings(spark, data_dir, lake_root)
        if lake_root
        else load_polled_readings(spark, data_dir)
    )


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station catalogue."""
    return read_table(spark, data_dir, "stations")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the production registry, validated and deduplicated."""
    return dedupe_locations(read_table(spark, data_dir, "registry_entries")).drop(
        "n_entries"
    )


def load_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entries to add to a lake's registry. The input table is optional."""
    return read_optional_table(spark, data_dir, "registry_entries")


def load_responses(spark: SparkSession, data_dir: str, endpoint: Endpoint) -> DataFrame:
    """Load an endpoint's raw recorded responses, including any duplicates."""
    return read_table(spark, data_dir, f"{endpoint.name}_responses")


def answers(spark: SparkSession, data_dir: str, endpoint: Endpoint) -> DataFrame:
    """Load and deduplicate an endpoint's recorded responses."""
    return deduplicate_responses(load_responses(spark, data_dir, endpoint), endpoint)


def service(
    spark: SparkSession,
    data_dir: str,
    endpoints: Sequence[Endpoint],
    live: bool,
    concurrency: int,
    calls_per_minute: float | None,
    retries: int | None,
) -> WeatherService:
    """Create a client that calls the live service or replays recorded responses for `endpoints`.

    The rate limit and retries default to `LIVE_LIMITS` in live mode and to disabled in replay mode.
    """
    overrides = {
        "concurrency": concurrency,
        "calls_per_minute": calls_per_minute,
        "retries": retries,
    }
    overrides = {name: value for name, value in overrides.items() if value is not None}
    limits = replace(LIVE_LIMITS if live else CallLimits(), **overrides)
    if live:
        return WeatherService.from_environment(limits=limits)
    recordings = {
        endpoint: load_responses(spark, data_dir, endpoint) for endpoint in endpoints
    }
    return WeatherService(RecordedTransport(recordings, RUN_TIME), limits=limits)


def _read_lake_table(*tables: LakeTable) -> DataFrame:
    if (table := find_first_written_table(*tables)) is None:
        raise FileNotFoundError(f"no job has written {tables[0].folder.uri} yet")
    return table.read()
