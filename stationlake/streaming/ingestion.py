"""Streaming ingestion of readings. Each job processes all available data and returns its table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stationlake.lake.bronze import ingest_bronze, with_ingest_date
from stationlake.lake.layout import Lake
from stationlake.lake.silver import upsert_silver
from stationlake.operators.keyed import deduplicate_by_key
from stationlake.operators.readings import current_readings, with_utc_day
from stationlake.schemas import READING_KEY
from stationlake.streaming.triggers import process_available_batches, is_timely


def stream_ingest(lake: Lake, responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Ingest and decode new history responses for registered stations, quarantining bad ones."""
    process_available_batches(
        lake, "ingest", responses, partial(ingest_bronze, lake, registry)
    )
    return lake.bronze_readings.read()


def stream_dedupe(lake: Lake, readings: DataFrame) -> DataFrame:
    """Deduplicate on-time readings, and store late or future-dated ones separately for backfill.

    An incorrect timestamp only affects its own row.
    """

    def process_batch(batch: DataFrame) -> None:
        timely = with_utc_day(current_readings(batch.filter(is_timely())))
        lake.distinct_readings.append_new(timely, READING_KEY)
        untimely = with_ingest_date(
            deduplicate_by_key(batch.filter(~is_timely()), ["reading_id"])
        )
        lake.untimely_readings.append_new(untimely, ["reading_id"])

    process_available_batches(lake, "dedupe", readings, process_batch)
    return lake.distinct_readings.read()


def stream_silver_upsert(lake: Lake, readings: DataFrame) -> DataFrame:
    """Upsert new readings into silver, applying corrections and ignoring stale duplicates."""
    process_available_batches(lake, "silver", readings, partial(upsert_silver, lake))
    return lake.silver.read()
