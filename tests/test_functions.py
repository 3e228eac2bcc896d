"""Tests for coordinate, distance, geohash and timestamp functions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from stationlake.functions.geo import geohash_centre, haversine_km
from stationlake.functions.times import parse_time, detect_timestamp_format, utc_day
from stationlake.operators.checked import RejectedRowsError
from stationlake.operators.coordinates import validate_coordinates
from stationlake.plans.places import within_bounds
from tests.samples import executed_plan, make_df


def evaluate(spark, expression, rows, schema):
    return (
        make_df(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()
    )


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_haversine_matches_known_distances(spark):
    distances = {
        (51.4769, 0.0, -33.8688, 151.2093): 16987.86,
        (0.0, 0.0, 0.0, 180.0): 20015.09,
        (12.0, -94.0, -12.0, 86.0): 20015.09,
        (0.0, 179.5, 0.0, -179.5): 111.19,
        (10.0, 180.0, 10.0, -180.0): 0.0,
        (90.0, 0.0, 90.0, 120.0): 0.0,
        (None, 0.0, 1.0, 1.0): None,
    }
    schema = "a double, b double, c double, d double"
    assert evaluate(spark, haversine_km(*"abcd"), distances, schema) == list(
        distances.values()
    )


def test_validate_coordinates_reports_first_reject_reason(spark):
    expected_reasons = {
        (90.0, -180.0): None,
        (-90.0, 180.0): None,
        (None, 999.0): "missing_lat",
        (90.0001, None): "bad_lat",
        (math.nan, 0.0): "bad_lat",
        (0.0, None): "missing_lon",
        (0.0, -180.0001): "bad_lon",
        (0.0, math.inf): "bad_lon",
    }
    df = make_df(spark, expected_reasons, "lat double, lon double")
    actual = [
        (row.is_valid, row.reject_reason) for row in validate_coordinates(df).collect()
    ]
    assert actual == [(reason is None, reason) for reason in expected_reasons.values()]
    assert validate_coordinates(df.limit(2), strict=True).count() == 2
    with pytest.raises(RejectedRowsError, match="missing_lat"):
        validate_coordinates(df, strict=True)


def test_bounds_filter_is_pushed_down_to_parquet_scan(large_scale, small_dir):
    large_scale.conf.set("spark.sql.maxMetadataStringLength", "1000")
    assert "LessThanOrEqual(lon,2.0)" in executed_plan(
        within_bounds(large_scale, small_dir)
    )


def test_geohash_centres(spark):
    geohashes = [
        "ezs42",
        "u4pruydqqvj",
        "0",
        "z" * 12,
        "z" * 13,
        "",
        "EZS42",
        "ail",
        "ezs42\n",
    ]
    centres = evaluate(spark, geohash_centre("key"), zip(geohashes), "key string")
    assert centres[0] == {"lat": 42.60498046875, "lon": -5.60302734375}
    assert centres[1] == pytest.approx({"lat": 57.64911, "lon": 10.40744}, abs=1e-5)
    assert centres[2] == {"lat": -67.5, "lon": -157.5}
    assert centres[3] == {"lat": 90 - 90 / 2**30, "lon": 180 - 180 / 2**30}
    assert centres[4:] == [None] * 5


def test_detects_and_parses_timestamp_formats(spark):
    expected_ts = utc(2026, 6, 6, 18)
    cases = {
        "2026-06-06T18:00:00Z": ("zoned", expected_ts),
        "2026-06-06T18:00Z": ("zoned", expected_ts),
        "2026-06-06 19:00:00+01:00": ("zoned", expected_ts),
        "2026-06-06T17:30-00:30": ("zoned", expected_ts),
        "2026-06-07T17:59+23:59": ("zoned", expected_ts),
        "2026-06-06T18:00:00.1234569999999Z": (
            "zoned",
            utc(2026, 6, 6, 18, 0, 0, 123456),
        ),
        "2026-06-06 18:00": ("naive", expected_ts),
        "2026-06-06T18:00:00.5": ("naive", utc(2026, 6, 6, 18, 0, 0, 500000)),
        "2024-02-29": ("date", utc(2024, 2, 29)),
        "0001-01-01": ("date", utc(1, 1, 1)),
        "1780768800": ("epoch", expected_ts),
        "1780768800000": ("epoch", expected_ts),
        "2026": ("epoch", utc(1970, 1, 1, 0, 33, 46)),
        "-1": ("epoch", utc(1969, 12, 31, 23, 59, 59)),
        "20000000000": ("epoch", utc(2603, 10, 11, 11, 33, 20)),
        "20000000001": ("epoch", utc(1970, 8, 20, 11, 33, 20, 1000)),
    }
    format_and_timestamp = F.struct(detect_timestamp_format("text"), parse_time("text"))
    actual = evaluate(spark, format_and_timestamp, zip(cases), "text string")
    assert [tuple(pair.values()) for pair in actual] == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        *(
            "",
            "now",
            "2026-6-6",
            "06/06/2026 18:00",
            "2026-06-06Z",
            "2026-06-06\n",
            "0000-01-01",
        ),
        *(
            "2026-02-29",
            "2026-02-30T00:00:00Z",
            "2026-06-06T24:00",
            "2026-06-06T18:00:60Z",
        ),
        *("2026-06-06T18:00+24:00", "9" * 18, "9" * 30, None),
    ]
    assert evaluate(spark, parse_time("text"), zip(inputs), "text string") == [
        None
    ] * len(inputs)


def test_days_end_at_midnight_utc(spark):
    end_of_day_timestamps = [
        utc(year, 12, 30, 23, 59, 59, 999999) for year in (1969, 2026, 9999)
    ]
    days = evaluate(
        spark, utc_day("time"), zip(end_of_day_timestamps), "time timestamp"
    )
    assert days == [date(year, 12, 30) for year in (1969, 2026, 9999)]
