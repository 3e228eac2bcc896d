"""Nightly end-to-end check that coordinates resolve to stations with valid histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.feed.payloads import validate_histories, validate_lookups
from stationlake.functions.times import utc_day
from stationlake.operators.checked import ValidationResult, RejectedRowsError
from stationlake.operators.keyed import first_per_key, skew_join
from stationlake.schemas import COORDINATE_KEY, STATION_DAY_KEY
from stationlake.sources.service import HISTORY, NEAREST, Endpoint, failure_reason

_FAILURE_REASONS = (
    "nearest_failed",
    "nearest_malformed",
    "history_missing",
    "history_failed",
    "history_malformed",
)


def check_service(
    nearest_responses: DataFrame, history_responses: DataFrame
) -> ValidationResult:
    """Return daily probe counts by outcome with a `verdict`, and failed probes as rejected rows.

    A probe is a coordinate looked up on a given day; only that day's latest responses are used.
    The verdict is 'unproven' if no probe got a valid history, else 'drift' if any got a malformed
    response, else 'pass'. Each failed probe has a `stage` ('nearest' or 'history') and a `reason`.
    """
    lookups = validate_lookups(nearest_responses).withColumn(
        "geohash", F.col("record.geohash")
    )
    lookups = _get_latest_daily_responses(lookups, NEAREST, *COORDINATE_KEY)
    histories = _get_latest_daily_responses(
        validate_histories(history_responses), HISTORY
    )
    missing = F.struct(
        F.lit("history_missing").alias("kind"), F.lit("missing").alias("reason")
    )
    fault = F.when(F.col("nearest.kind").isNotNull(), F.col("nearest")).otherwise(
        F.coalesce("history", missing)
    )
    probes = skew_join(lookups, histories, STATION_DAY_KEY, "left").withColumn(
        "fault", fault
    )

    kind = F.col("fault.kind")
    verdict = (
        F.when(F.col("n_ok") == 0, "unproven")
        .when(F.col("n_nearest_malformed") + F.col("n_history_malformed") > 0, "drift")
        .otherwise("pass")
    )
    polled_days = history_responses.select(utc_day("fetched_at").alias("utc_day"))
    daily_counts = (
        probes.unionByName(polled_days, allowMissingColumns=True)
        .groupBy("utc_day")
        .agg(
            F.count("fault").alias("n_probes"),
            *(F.count_if(kind == name).alias(f"n_{name}") for name in _FAILURE_REASONS),
            (F.count("fault") - F.count(kind)).alias("n_ok"),
        )
    )
    failed_probes = probes.filter(kind.isNotNull()).select(
        "utc_day",
        *COORDINATE_KEY,
        "geohash",
        F.split(kind, "_")[0].alias("stage"),
        "fault.reason",
    )
    return ValidationResult(daily_counts.withColumn("verdict", verdict), failed_probes)


def require_pass(report: DataFrame, day: date | None = None) -> None:
    """Raise `RejectedRowsError` unless `day` (the latest by default) has responses and passes."""
    selected = (
        report.filter(F.col("utc_day") == day)
        if day
        else report.orderBy(F.desc("utc_day"))
    )
    row = selected.first()
    if row is None:
        raise RejectedRowsError(f"unproven: no answers on {day or 'any day'}")
    if row.verdict != "pass":
        raise RejectedRowsError(f"{row.verdict}: {row.asDict()}")


def _get_latest_daily_responses(
    validated: DataFrame, endpoint: Endpoint, *extra_cols: str
) -> DataFrame:
    """Return the latest response per key and day, with a fault struct named after the endpoint."""
    kind = F.when(failure_reason().isNotNull(), f"{endpoint.name}_failed").when(
        F.col("reason").isNotNull(), f"{endpoint.name}_malformed"
    )
    newest_first = [F.desc("fetched_at"), F.desc(endpoint.answer_id)]
    responses_with_day = validated.withColumn("utc_day", utc_day("fetched_at"))
    return first_per_key(
        responses_with_day, ["utc_day", *endpoint.key], newest_first
    ).select(
        *STATION_DAY_KEY,
        *extra_cols,
        F.struct(kind.alias("kind"), "reason").alias(endpoint.name),
    )
