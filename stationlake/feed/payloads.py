"""Convert between raw responses and typed rows. A response is accepted or rejected as a whole."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from stationlake.functions.columns import ColumnOrName
from stationlake.functions.measures import finite_or_null
from stationlake.functions.records import (
    json_elements,
    parse_json,
    read_array,
    write_json,
)
from stationlake.functions.times import (
    HISTORY_SPAN,
    parse_time,
    detect_timestamp_format,
)
from stationlake.operators.checked import ValidationResult
from stationlake.operators.keyed import deduplicate_by_key
from stationlake.operators.readings import filter_observed_between
from stationlake.schemas import READING_SCHEMA, STATION_SCHEMA
from stationlake.sources.service import Endpoint, failure_reason

_LOOKUP_COLUMNS = ("lookup_id", "lat", "lon", "fetched_at")


def deduplicate_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Deduplicate redelivered responses by response ID and fetch time."""
    return deduplicate_by_key(responses, [endpoint.answer_id, "fetched_at"])


def expect_one(payloads: DataFrame, record_format: StructType) -> DataFrame:
    """Validate that each `body` is an array of exactly one valid record, and extract that record.

    Adds `n_elements`, `record` (null if validation fails) and `verdict`: 'not_json', 'not_array',
    'empty', 'too_many', 'bad_element' or 'ok'.
    """
    validated = _validate_payloads(payloads, record_format, allow_many=False)
    record = F.when(F.col("verdict") == "ok", F.col("records")[0])
    return validated.withColumn("record", record).drop("records", "bad_positions")


def expect_some(payloads: DataFrame, record_format: StructType) -> DataFrame:
    """Validate that each `body` is an array of one or more valid records.

    Adds `n_elements`, `n_bad`, `first_bad_pos`, `records` (with null for each invalid element) and
    `verdict`: 'not_json', 'not_array', 'empty', 'bad_element' or 'ok'.
    """
    validated = _validate_payloads(payloads, record_format, allow_many=True)
    error_cols = {
        "n_bad": F.array_size("bad_positions"),
        "first_bad_pos": F.get("bad_positions", 0),
    }
    return validated.withColumns(error_cols).drop("bad_positions")


def validate_histories(responses: DataFrame) -> DataFrame:
    """Parse history response bodies into `records`, with a `reason` for rejected responses."""
    return expect_some(responses, READING_SCHEMA).select(
        "response_id",
        "geohash",
        "fetched_at",
        "status",
        "records",
        "first_bad_pos",
        _rejection_reason(),
    )


def explode_histories(validated: DataFrame) -> ValidationResult:
    """Explode accepted histories into one row per reading, with its zero-based position `pos`."""
    accepted, rejected = ValidationResult.split(validated)
    response_cols = ["response_id", "geohash", "fetched_at"]
    readings = accepted.select(
        *response_cols, F.posexplode("records").alias("pos", "reading")
    )
    return ValidationResult(
        readings.select("response_id", "pos", "geohash", "fetched_at", "reading.*"),
        rejected.drop("records"),
    )


def decode_observations(responses: DataFrame) -> ValidationResult:
    """Decode history responses into typed readings, rejecting failed or malformed responses."""
    return explode_histories(validate_histories(responses))


def validate_lookups(responses: DataFrame) -> DataFrame:
    """Parse each nearest-station response body into `record`, with a `reason` if rejected."""
    return expect_one(responses, STATION_SCHEMA).select(
        *_LOOKUP_COLUMNS, "status", "record", _rejection_reason()
    )


def decode_stations(responses: DataFrame) -> ValidationResult:
    """Decode nearest-station responses into typed station rows with the requested coordinate."""
    accepted, rejected = ValidationResult.split(validate_lookups(responses))
    return ValidationResult(
        accepted.select(*_LOOKUP_COLUMNS, "record.*"), rejected.drop("record")
    )


def get_element(records: ColumnOrName, index: int) -> Column:
    """Return the element at a zero-based index (negative from the end), or null if out of range."""
    return F.try_element_at(records, F.lit(index + 1 if index >= 0 else index))


def payload_elements(responses: DataFrame) -> DataFrame:
    """Return each accepted history's size, first and last values, and times at index 24 and -48."""
    first = get_element("records", 0)
    last = get_element("records", -1)
    return ValidationResult.split(validate_histories(responses)).accepted.select(
        "response_id",
        F.array_size("records").alias("n_elements"),
        first["datetime"].alias("first_datetime"),
        first["temperature"].alias("first_temperature"),
        last["datetime"].alias("last_datetime"),
        last["temperature"].alias("last_temperature"),
        get_element("records", 24)["datetime"].alias("datetime_at_24"),
        get_element("records", -48)["datetime"].alias("datetime_at_minus_48"),
    )


def normalize_timestamps(responses: DataFrame) -> DataFrame:
    """Parse each timestamp and detect its format, even in otherwise invalid responses."""
    elements = F.posexplode(json_elements(parse_json("body"))).alias("pos", "element")
    text = F.try_variant_get("element", "$.datetime", "string")
    time_format = F.when(F.col("datetime").isNull(), "invalid").otherwise(
        detect_timestamp_format("text")
    )
    return (
        responses.select("response_id", elements)
        .select("response_id", "pos", text.alias("text"))
        .filter(F.col("text").isNotNull())
        .withColumn("datetime", parse_time("text"))
        .select("response_id", "pos", time_format.alias("time_form"), "datetime")
    )


def encode_payloads(current: DataFrame, as_of: datetime) -> DataFrame:
    """Encode each station's 48 hours of readings up to `as_of` as a history body, newest first.

    `current` has one row per station and timestamp, so each group holds a single history no matter
    how often the station was polled. JSON does not support NaN or infinity, so they become null.
    """
    values = [
        (
            finite_or_null(field.name).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in READING_SCHEMA
    ]
    newest_first = F.sort_array(F.collect_list(F.struct(*values)), asc=False)
    return (
        filter_observed_between(current, F.lit(as_of - HISTORY_SPAN), F.lit(as_of))
        .groupBy("geohash")
        .agg(
            F.count("*").alias("n_readings"),
            F.max("datetime").alias("newest"),
            F.min("datetime").alias("oldest"),
            write_json(newest_first).alias("body"),
        )
    )


def body_fingerprint() -> list[Column]:
    """Return `body_bytes` and `body_sha256` for the raw `body`. Both are null if it is null."""
    return [
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    ]


def _validate_payloads(
    payloads: DataFrame, record_format: StructType, allow_many: bool
) -> DataFrame:
    # The generator blocks predicate pushdown, so each body is parsed exactly once.
    parsed = payloads.select("*", F.inline(F.array(read_array("body", record_format))))
    n_elements = F.array_size("records")
    bad_positions = F.array_compact(
        F.transform("records", lambda record, pos: F.when(record.isNull(), pos))
    )
    verdict = (
        F.when(~F.col("is_json"), "not_json")
        .when(n_elements.isNull(), "not_array")
        .when(n_elements == 0, "empty")
        .when((n_elements > 1) & (not allow_many), "too_many")
        .when(F.exists("records", F.isnull), "bad_element")
        .otherwise("ok")
    )
    validation_cols = {
        "verdict": verdict,
        "n_elements": n_elements,
        "bad_positions": bad_positions,
    }
    return parsed.withColumns(validation_cols).drop("is_json")


def _rejection_reason() -> Column:
    return F.coalesce(failure_reason(), F.nullif("verdict", F.lit("ok"))).alias(
        "reason"
    )
