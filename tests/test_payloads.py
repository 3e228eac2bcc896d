"""Tests for payload validation, decoding and encoding. The corrupted bodies are synthetic."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from stationlake.feed import monitoring, payloads
from stationlake.functions.records import field, parse_json, read_array, read_elements
from stationlake.operators.checked import RejectedRowsError
from stationlake.plans import feed
from stationlake.plans.readings import RECENT_HISTORY_SQL
from stationlake.schemas import READING_SCHEMA
from tests.compare import assert_tables_equal, run_sql
from tests.samples import at_hour, body, element, make_df, make_station, collect_sorted

NUMBERS_SCHEMA = StructType(
    [field("a", ArrayType(LongType())), field("flag", BooleanType(), optional=True)]
)


def create_responses_df(spark, *statuses_and_bodies):
    rows = [
        (n, "key", at_hour(n), *response)
        for n, response in enumerate(statuses_and_bodies)
    ]
    return make_df(spark, rows, "history_responses")


def test_validates_cardinality_with_custom_schema(spark):
    expected = {
        b'[{"a": []}]': ("ok", "ok"),
        b' [{"a": [1, "2", 3.0], "flag": true, "b": 0}]\r\n': ("ok", "ok"),
        b'[{"a": [1]}, {"a": [1]}]': ("too_many", "ok"),
        b'[{"a": [1]}, 7]': ("too_many", "bad_element"),
        b"[]": ("empty", "empty"),
        **dict.fromkeys(
            [b'{"a": []}', b"null", b'"[]"', b"1"], ("not_array", "not_array")
        ),
        **dict.fromkeys(
            [
                b"[null]",
                b"[[]]",
                b"[{}]",
                b'[{"a": [null]}]',
                b'[{"a": [], "flag": 1}]',
            ],
            ("bad_element", "bad_element"),
        ),
        **dict.fromkeys(
            [
                None,
                b"",
                b" ",
                b"[",
                b"[1,]",
                b"[]]",
                b"[] x",
                b"[],[]",
                b"[],0] x",
                b'["\xff"]',
            ],
            ("not_json", "not_json"),
        ),
    }
    bodies_df = make_df(spark, zip(expected), "body binary")
    expect_one_results, expect_some_results = (
        [row.verdict for row in validate(bodies_df, NUMBERS_SCHEMA).collect()]
        for validate in (payloads.expect_one, payloads.expect_some)
    )
    assert dict(zip(expected, zip(expect_one_results, expect_some_results))) == expected


def test_unsupported_field_type_raises(spark):
    with pytest.raises(TypeError, match="binary"):
        read_array("body", StructType([field("a", BinaryType())]))


def test_decoding_enforces_field_types(spark):
    valid_cases = [
        ("humidity", "80", 80),
        ("humidity", 80.0, 80),
        ("humidity", "8e1", 80),
        ("humidity", 900, 900),
        ("visibility", 2**63 - 1, 2**63 - 1),
        ("temperature", "-1.5", -1.5),
        ("temperature", 1e-7, 1e-7),
        ("temperature", 0.1 + 0.2, 0.1 + 0.2),
        ("wind_direction", ' "ü" ', ' "ü" '),
    ]
    invalid_cases = [
        *(
            ("humidity", value)
            for value in (80.5, "80.5", "", "0x10", 1e-30, 2**63, [80], True)
        ),
        ("mslp", "1e-99999999"),
        *(("temperature", value) for value in ("n/a", "1d", "NaN", "1e999", {"c": 1})),
        *(("wind_direction", value) for value in (5, False, ["N"])),
        *(("datetime", value) for value in (None, "2026-02-30T00:00:00Z")),
    ]
    overrides = [{name: value} for name, value, *_ in valid_cases + invalid_cases]
    decoded = payloads.decode_observations(
        create_responses_df(
            spark, *((200, body(element(**override))) for override in overrides)
        )
    )
    rows = decoded.accepted.orderBy("response_id").collect()
    assert [row.response_id for row in rows] == list(range(len(valid_cases)))
    assert [row[case[0]] for row, case in zip(rows, valid_cases)] == [
        case[2] for case in valid_cases
    ]


def test_invalid_responses_are_fully_rejected_with_reason(spark, tmp_path):
    history = [element(-hour) for hour in range(47)]
    incomplete_reading = {
        key: value for key, value in element().items() if key != "humidity"
    }
    decoded = payloads.decode_observations(
        create_responses_df(
            spark,
            (200, body(*history)),
            (200, body(*history, incomplete_reading)),
            (401, body(*history)),
            (None, None),
        )
    )
    rejects_path = str(tmp_path / "rejects")
    assert decoded.settle(rejects_to=rejects_path).count() == 47
    assert collect_sorted(
        spark.read.parquet(rejects_path), "response_id", "reason", "first_bad_pos"
    ) == [
        (1, "bad_element", 47),
        (2, "http_401", None),
        (3, "no_answer", None),
    ]
    with pytest.raises(RejectedRowsError):
        decoded.settle(strict=True)


def test_fast_path_matches_full_validation_and_python_json_on_fuzzed_bodies(spark):
    rng = random.Random(3)
    valid_body = body(
        element(0, humidity=80, temperature=-1.25), element(1.5, wind_direction="NW")
    )
    bodies = {valid_body}
    while len(bodies) < 3_000:
        start = rng.randrange(len(valid_body))
        noise = bytes(
            rng.choices(b'0123456789-.e"\\,:[]{} \n\x00\xff', k=rng.randrange(3))
        )
        bodies.add(valid_body[:start] + noise + valid_body[start + rng.randrange(3) :])

    def is_json(data: bytes) -> bool:
        try:
            json.loads(data.decode())
        except ValueError:
            return False
        return True

    parsed_df = (
        make_df(spark, zip(bodies), "body binary")
        .repartition(4)
        .select(
            "body",
            read_array("body", READING_SCHEMA).alias("quick"),
            read_elements(parse_json("body"), READING_SCHEMA).alias("full"),
        )
    )
    for row in parsed_df.toArrow().to_pylist():
        assert row["quick"] == {"is_json": is_json(row["body"]), "records": row["full"]}


def test_encode_decode_round_trip(spark, awkward_dir):
    encoded_df = feed.encode_payloads(spark, awkward_dir)
    decoded_df = payloads.expect_some(encoded_df, READING_SCHEMA).select(
        "geohash", F.posexplode("records").alias("pos", "reading")
    )
    finite_or_null_sql = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}"
        for name in ("temperature", "wind_gust", "wind_speed")
    )
    expected_sql = f"""
        SELECT geohash, recency - 1 AS pos, * EXCLUDE (geohash, recency) REPLACE ({finite_or_null_sql})
        FROM ({RECENT_HISTORY_SQL})"""
    assert_tables_equal(
        decoded_df.select("geohash", "pos", "reading.*").toArrow(),
        run_sql(awkward_dir, expected_sql),
    )
    for row in encoded_df.collect():
        parsed = json.loads(row.body, parse_constant=lambda text: pytest.fail(text))
        assert [list(item) for item in parsed] == [
            READING_SCHEMA.names
        ] * row.n_readings


def test_endpoint_fails_only_on_breaking_schema_drift(spark):
    history_df = create_responses_df(
        spark, (200, body(element(elevation=math.pi))), (500, b"<html>")
    )

    def create_nearest_df(*stations):
        return make_df(
            spark,
            [(1, 0.0, 0.0, at_hour(5), 200, body(*stations))],
            "nearest_responses",
        )

    drift_df = monitoring.check_drift(
        history_df, create_nearest_df(make_station("a"))
    ).settle(strict=True)
    assert collect_sorted(drift_df, "field", "issue") == [("elevation", "unknown_key")]
    two_stations_df = create_nearest_df(make_station("a"), make_station("b"))
    assert collect_sorted(
        monitoring.get_endpoint_drift_status(history_df, two_stations_df)
    ) == [
        ("history", "pass", 0, None, 1),
        ("nearest", "fail", 1, at_hour(5), 1),
    ]
    with pytest.raises(RejectedRowsError, match="nearest"):
        monitoring.check_drift(history_df, two_stations_df).settle(strict=True)


def test_endpoint_without_successful_responses_fails_drift_check(spark):
    history_df = create_responses_df(spark, (401, body(element())))
    nearest_df = make_df(
        spark, [(1, 0.0, 0.0, at_hour(0), 404, None)], "nearest_responses"
    )
    status_df = monitoring.get_endpoint_drift_status(history_df, nearest_df)
    assert collect_sorted(status_df, "verdict", "n_checked") == [("fail", 0)] * 2
    with pytest.raises(RejectedRowsError, match="nothing_to_check"):
        monitoring.check_drift(history_df, nearest_df).settle(strict=True)
