"""Daily monitoring of the weather service for schema drift and failed API calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.feed.payloads import (
    decode_observations,
    decode_stations,
    deduplicate_responses,
)
from stationlake.functions.records import array_issues
from stationlake.functions.times import (
    HISTORY_SPAN,
    MINUTE,
    micros,
    micros_between,
    time_bucket,
    utc_day,
)
from stationlake.operators.checked import ValidationResult
from stationlake.operators.sequences import merge_spans
from stationlake.schemas import READING_SCHEMA, STATION_SCHEMA
from stationlake.sources.service import HISTORY, NEAREST, Endpoint, is_success

_STATUS_COUNTS = {"n_denied": 401, "n_not_found": 404, "n_throttled": 429}


def detect_schema_drift(
    history_responses: DataFrame, nearest_responses: DataFrame
) -> DataFrame:
    """Count schema violations in successful responses by endpoint, day, field and issue.

    An unknown key is reported but is not breaking, because decoding ignores it.
    """
    issues = _count_schema_issues(
        history_responses, HISTORY, READING_SCHEMA, allow_many=True
    ).unionByName(
        _count_schema_issues(
            nearest_responses, NEAREST, STATION_SCHEMA, allow_many=False
        )
    )
    return (
        issues.groupBy(
            "endpoint", utc_day("fetched_at").alias("utc_day"), "field", "issue"
        )
        .agg(
            F.count("*").alias("n_responses"),
            F.sum("count").alias("n_occurrences"),
            F.min("fetched_at").alias("first_seen"),
        )
        .withColumn("is_breaking", F.col("issue") != "unknown_key")
    )


def get_endpoint_drift_status(
    history_responses: DataFrame, nearest_responses: DataFrame
) -> DataFrame:
    """Return 'pass' or 'fail' per endpoint, with its successful response count in `n_checked`.

    An endpoint fails if it has a breaking issue or no responses to check (e.g. an expired API key).
    """
    checked_counts = (
        responses.filter(is_success())
        .agg(F.count_distinct(endpoint.answer_id, "fetched_at").alias("n_checked"))
        .withColumn("endpoint", F.lit(endpoint.name))
        for endpoint, responses in (
            (HISTORY, history_responses),
            (NEAREST, nearest_responses),
        )
    )
    n_breaking = F.zeroifnull(F.sum("n_occurrences"))
    n_checked = F.sum("n_checked")
    return (
        detect_schema_drift(history_responses, nearest_responses)
        .filter("is_breaking")
        .unionByName(DataFrame.union(*checked_counts), allowMissingColumns=True)
        .groupBy("endpoint")
        .agg(
            F.when((n_breaking > 0) | (n_checked == 0), "fail")
            .otherwise("pass")
            .alias("verdict"),
            n_breaking.alias("n_breaking"),
            F.min("first_seen").alias("failing_since"),
            n_checked.alias("n_checked"),
        )
    )


def check_drift(
    history_responses: DataFrame, nearest_responses: DataFrame
) -> ValidationResult:
    """Return the schema drift report, with failing endpoints as the rejected rows."""
    failing = get_endpoint_drift_status(history_responses, nearest_responses).filter(
        "verdict = 'fail'"
    )
    reason = F.when(F.col("n_checked") == 0, "nothing_to_check").otherwise(
        "schema_drift"
    )
    drift = detect_schema_drift(history_responses, nearest_responses)
    return ValidationResult(drift, failing.withColumn("reason", reason))


def feed_health(
    history_responses: DataFrame, nearest_responses: DataFrame
) -> DataFrame:
    """Aggregate call outcomes, distinct targets, bytes and peak call rate per endpoint and day."""
    calls = _get_distinct_calls(history_responses, HISTORY).unionByName(
        _get_distinct_calls(nearest_responses, NEAREST), allowMissingColumns=True
    )
    status = F.col("status")
    counts = {
        "n_calls": F.count("*"),
        "n_ok": F.count_if(is_success()),
        **{name: F.count_if(status == code) for name, code in _STATUS_COUNTS.items()},
        "n_no_answer": F.count_if(status.isNull()),
        "n_other": F.count_if(~is_success() & ~status.isin(*_STATUS_COUNTS.values())),
    }
    group_keys = ["endpoint", "utc_day"]
    totals = (
        calls.groupBy(*group_keys, time_bucket("fetched_at", MINUTE))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            _sum_column("body_bytes"),
        )
        .groupBy(*group_keys)
        .agg(
            *map(_sum_column, [*counts, "body_bytes"]),
            F.max("n_calls").alias("peak_per_minute"),
        )
    )
    target_counts = (
        calls.select(*group_keys, *HISTORY.key, *NEAREST.key)
        .distinct()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_targets"))
    )
    return totals.join(target_counts, group_keys).select(
        *group_keys, *counts, "n_targets", "body_bytes", "peak_per_minute"
    )


def rejected_answers(
    history_responses: DataFrame, nearest_responses: DataFrame
) -> DataFrame:
    """Return the rejected responses from both endpoints, with the rejection reason."""
    decoded = {
        HISTORY: decode_observations(history_responses),
        NEAREST: decode_stations(nearest_responses),
    }
    history, nearest = (
        result.rejected.selectExpr(
            f"'{endpoint.name}' AS endpoint",
            f"{endpoint.answer_id} AS answer_id",
            "fetched_at",
            "reason",
        )
        for endpoint, result in decoded.items()
    )
    return history.unionByName(nearest).distinct()


def polling_efficiency(readings: DataFrame) -> DataFrame:
    """Count polls, distinct readings and redundant polls per station.

    Polls at most 48 hours apart form a span with no data loss. A span only needs its first poll,
    its last poll and one every 48 hours in between; `n_spare_polls` counts the rest.
    """
    polls = readings.selectExpr(
        "geohash", "fetched_at AS first_at", "fetched_at AS last_at"
    )
    polls = polls.distinct().withColumn("n_polls", F.lit(1))
    spans = merge_spans(polls, ["geohash"], HISTORY_SPAN, [_sum_column("n_polls")])
    n_required = (
        F.ceil(micros_between("first_at", "last_at") / micros(HISTORY_SPAN)) + 1
    )
    n_redundant = F.sum(F.col("n_polls") - n_required).alias("n_spare_polls")
    counts = readings.groupBy("geohash").agg(
        F.count_distinct("datetime").alias("n_readings")
    )
    readings_per_poll = "n_readings / n_polls AS new_readings_per_poll"
    return (
        spans.groupBy("geohash")
        .agg(_sum_column("n_polls"), n_redundant)
        .join(counts, "geohash")
        .selectExpr(
            "geohash", "n_polls", "n_readings", readings_per_poll, "n_spare_polls"
        )
    )


def _count_schema_issues(
    responses: DataFrame, endpoint: Endpoint, schema: StructType, allow_many: bool
) -> DataFrame:
    """Count each schema issue per successful response. Only the issues are shuffled."""
    response_key = [endpoint.answer_id, "fetched_at"]
    return (
        responses.filter(is_success())
        .select(*response_key, F.posexplode(array_issues("body", schema, allow_many)))
        .select(*response_key, "pos", "col.*")
        .distinct()
        .groupBy(*response_key, "field", "issue")
        .count()
        .select(
            F.lit(endpoint.name).alias("endpoint"),
            "fetched_at",
            "field",
            "issue",
            "count",
        )
    )


def _get_distinct_calls(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Deduplicate calls, replacing each body with its size first to avoid shuffling payloads."""
    with_size = responses.withColumn(
        "body_bytes", F.coalesce(F.octet_length("body"), F.lit(0))
    )
    return deduplicate_responses(with_size.drop("body"), endpoint).withColumns(
        {"endpoint": F.lit(endpoint.name), "utc_day": utc_day("fetched_at")}
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
