"""Bronze: the service's answers as they came, and the typed readings they hold.

Every step can be repeated. Landing skips answers that are stored already, and the tables derived
from them remember how far they have read.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.feed.payloads import (
    deduplicate_responses,
    validate_histories,
    explode_histories,
)
from stationlake.functions.times import utc_day
from stationlake.lake.layout import Lake
from stationlake.operators.checked import ValidationResult
from stationlake.registry.records import filter_registered, station_keys
from stationlake.session import materialize
from stationlake.sources.service import HISTORY, WeatherService, failure_reason
from stationlake.sources.storage import Folder

RESPONSE_KEY = ["response_id", "fetched_at"]
STATIONS_PER_BATCH = 5_000


def with_ingest_date(rows: DataFrame) -> DataFrame:
    """Add the UTC day on which a row was fetched."""
    return rows.withColumn("ingest_date", utc_day("fetched_at"))


def archive_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Add the delivered rows that the raw archive lacks, repeats included, and read it back."""
    reader = lake.spark.read.schema(responses.schema)
    if Folder(lake.spark, lake.raw_archive).names("*.parquet"):
        responses = responses.exceptAll(reader.parquet(lake.raw_archive))
    responses.write.mode("append").parquet(lake.raw_archive)
    return reader.parquet(lake.raw_archive)


def write_bronze(lake: Lake, responses: DataFrame) -> None:
    """Land each history answer that bronze does not hold yet, its bytes unchanged."""
    answers = with_ingest_date(deduplicate_responses(responses, HISTORY))
    lake.bronze_answers.append_new(answers, RESPONSE_KEY)


def decode_landed_responses(lake: Lake) -> None:
    """Decode the newly landed answers into typed readings, and quarantine the rejected ones."""
    lake = lake.pinned()
    landed = lake.bronze_answers.version().number

    @cache
    def decoded_after(version: int) -> ValidationResult:
        judged = validate_histories(
            lake.bronze_answers.read_added(since=version, until=landed)
        )
        return explode_histories(materialize(judged))

    if (done := lake.bronze_readings.version().upstream) < landed:
        lake.bronze_readings.append(
            with_ingest_date(decoded_after(done).accepted), landed
        )
    if (done := lake.quarantine.version().upstream) < landed:
        rejected = with_ingest_date(decoded_after(done).rejected)
        lake.quarantine.append_new(rejected, RESPONSE_KEY, landed)


def ingest_bronze(lake: Lake, registry: DataFrame, responses: DataFrame) -> None:
    """Land and structure the answers for the registry's stations."""
    write_bronze(lake, filter_registered(responses, registry))
    decode_landed_responses(lake)


def poll_stations(
    lake: Lake,
    registry: DataFrame,
    service: WeatherService,
    stations_per_step: int = STATIONS_PER_BATCH,
) -> None:
    """Ask the service once for every registered station, and ingest what it answers.

    Answers land in steps of about `stations_per_step`. After a stop, the next run finishes that
    poll instead of starting another, and so repeats the calls of one step at most.
    """
    queue = lake.poll_queue.pinned()
    if not queue.stored_days():
        keys = materialize(station_keys(registry))
        n_steps = max(1, math.ceil(keys.count() / stations_per_step))
        queue.overwrite(keys.withColumn("step", F.pmod(F.xxhash64("geohash"), n_steps)))
    service_for = service.by_step(queue.read(), HISTORY)
    for step in sorted(queue.stored_days()):
        write_bronze(lake, service_for(step).fetch_observations(queue.read({step})))
        queue.drop_days({step})
    decode_landed_responses(lake)


def build_ingestion_report(lake: Lake) -> DataFrame:
    """Per landed answer: whether it 'failed', was 'malformed' or 'accepted', and its readings."""
    counts = lake.bronze_readings.read().groupBy(*RESPONSE_KEY).count()
    reasons = lake.quarantine.read().select(*RESPONSE_KEY, "reason")
    outcome = (
        F.when(failure_reason().isNotNull(), "failed")
        .when(F.col("reason").isNotNull(), "malformed")
        .otherwise("accepted")
    )
    answer = ["response_id", "geohash", "fetched_at", "ingest_date", "status"]
    return (
        lake.bronze_answers.read()
        .select(*answer, F.sha2("body", 256).alias("body_sha256"))
        .join(counts, RESPONSE_KEY, "left")
        .join(reasons, RESPONSE_KEY, "left")
        .select(
            *answer,
            "body_sha256",
            outcome.alias("outcome"),
            F.coalesce("count", F.lit(0)).alias("n_readings"),
        )
    )
