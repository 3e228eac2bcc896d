"""Silver layer: the latest reading for each station and timestamp.

Polls overlap and later ones may correct earlier ones, so the most recently fetched row replaces
the entire stored row, even where its values are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.feed.payloads import (
    deduplicate_responses,
    validate_histories,
    explode_histories,
)
from stationlake.lake.bronze import RESPONSE_KEY, with_ingest_date
from stationlake.lake.layout import Lake
from stationlake.operators.keyed import KeyFilter
from stationlake.operators.readings import current_readings, with_utc_day
from stationlake.operators.stations import with_station_fields
from stationlake.schemas import READING_KEY, STATION_DAY_KEY, STATION_ATTRIBUTES
from stationlake.session import materialize
from stationlake.sources.service import HISTORY


def publish_observations(
    lake: Lake, latest_readings: DataFrame, stations: DataFrame
) -> None:
    """Overwrite the published table with the latest readings, enriched with station attributes."""
    enriched = with_station_fields(latest_readings, stations, *STATION_ATTRIBUTES)
    lake.silver_observations.overwrite(with_utc_day(enriched))


def upsert_silver(lake: Lake, readings: DataFrame, upstream: int | None = None) -> None:
    """Upsert readings into the affected silver day partitions. Idempotent and order-independent."""
    lake.silver.merge(with_utc_day(readings), current_readings, upstream)


def upsert_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Upsert readings from history responses into silver and quarantine rejected responses.

    A stored row is replaced only by one fetched strictly later. Returns all incoming readings,
    whether or not they were applied.
    """
    validated = materialize(
        deduplicate_responses(validate_histories(responses), HISTORY)
    )
    readings, rejected = explode_histories(validated)
    lake.quarantine.append_new(with_ingest_date(rejected), RESPONSE_KEY)
    incoming = with_utc_day(readings).withColumn("is_incoming", F.lit(True))
    stored_first = F.asc_nulls_first("is_incoming")
    lake.silver.merge(
        incoming, lambda combined: current_readings(combined, stored_first)
    )
    return readings


def sync_silver_from_bronze(lake: Lake) -> None:
    """Incrementally merge unprocessed bronze readings into silver."""
    lake = lake.pinned()
    bronze_version = lake.bronze_readings.version().number
    if (synced_version := lake.silver.version().upstream) < bronze_version:
        upsert_silver(
            lake,
            lake.bronze_readings.read_added(synced_version, bronze_version),
            bronze_version,
        )


def with_merge_actions(
    lake: Lake, since_version: int, incoming: DataFrame
) -> DataFrame:
    """Return all silver rows, labelled 'inserted', 'updated' or 'kept' since `since_version`.

    `incoming` must contain all readings merged since that version. Only their station-days need
    comparing with the previous snapshot; other rows are labelled 'kept' without a shuffle.
    """
    changed_days = lake.silver.changed_days(since_version)
    key_filter = KeyFilter(with_utc_day(incoming), STATION_DAY_KEY)
    merged = lake.silver.read(changed_days)
    previous = key_filter.possible(lake.silver.read(changed_days, since_version))
    action = (
        F.when(F.col("former").isNull(), "inserted")
        .when(F.col("fetched_at") > F.col("former"), "updated")
        .otherwise("kept")
    )
    compared = (
        key_filter.possible(merged)
        .join(
            previous.selectExpr(*READING_KEY, "fetched_at AS former"),
            list(READING_KEY),
            "left",
        )
        .withColumn("merge_action", action)
        .drop("former")
    )
    unchanged_partitions = lake.silver.read(lake.silver.stored_days() - changed_days)
    unchanged = key_filter.ruled_out(merged).unionByName(unchanged_partitions)
    return compared.unionByName(unchanged.withColumn("merge_action", F.lit("kept")))
