"""Boundary-value tests for job rules, with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest

from stationlake.analytics import (
    completeness,
    exposure,
    metrics,
    network,
    observations,
    quality,
)
from stationlake.functions.times import HOUR
from stationlake.operators.readings import current_readings
from stationlake.registry import records
from tests.samples import at_hour, make_df, make_station, collect_sorted


def make_reading(hour, geohash="a", **values):
    return {
        "geohash": geohash,
        "datetime": at_hour(hour),
        "fetched_at": at_hour(hour),
        **values,
    }


def make_stations(spark, *geohashes, zone=None):
    rows = [
        (n, 0.0, n, geohash, "Moor", None, None, zone)
        for n, geohash in enumerate(geohashes)
    ]
    return make_df(spark, rows, "stations")


def test_request_returns_last_48_hours_from_nearest_station_only(spark):
    current = make_df(
        spark, [make_reading(hour) for hour in (0, 0.001, 48, 48.001)], "readings"
    )
    requests = [
        (1, 0.0, 0.1, at_hour(48)),
        (2, 0.0, 0.9, at_hour(48)),
        (3, None, 0.0, at_hour(48)),
    ]
    result = observations.location_observations(
        make_df(spark, requests, "location_requests"),
        make_stations(spark, "a", "silent"),
        current,
    )
    assert collect_sorted(result.accepted, "request_id", "datetime") == [
        (1, at_hour(0.001)),
        (1, at_hour(48)),
    ]
    assert collect_sorted(result.rejected, "request_id", "reason") == [
        (3, "missing_lat")
    ]


def test_later_null_overwrites_earlier_value(spark):
    polls = [
        make_reading(0, reading_id=1, temperature=5.0),
        make_reading(0, reading_id=3, temperature=6.0, fetched_at=at_hour(1)),
        make_reading(0, reading_id=2, fetched_at=at_hour(1)),
    ]
    current = current_readings(make_df(spark, polls, "readings"))
    assert collect_sorted(current, "reading_id", "temperature") == [(2, None)]


def test_dedupe_keeps_first_entry_per_coordinate_even_if_unresolved(spark):
    entries = [
        (2, 51.4769, 0.0, make_station("a"), at_hour(0)),
        (1, 51.4769, -0.0, None, None),
    ]
    registry = records.dedupe_locations(make_df(spark, entries, "registry_entries"))
    (row,) = records.flag_cached(registry).collect()
    assert (row.entry_id, str(row.lon), row.n_entries, row.is_cached) == (
        1,
        "0.0",
        2,
        False,
    )
    assert records.station_keys(registry).isEmpty()


def test_station_reporting_only_nan_is_active(spark):
    rows = [
        make_reading(48, "nan", wind_gust=math.nan),
        make_reading(48, "null"),
        make_reading(0, "old", mslp=1),
    ]
    stations = make_stations(spark, "nan", "null", "old")
    active = network.get_active_stations(
        stations, make_df(spark, rows, "readings"), at_hour(48)
    )
    assert collect_sorted(active, "geohash") == [("nan",)]


def test_gaps_up_to_six_hours_are_interpolated(spark):
    temperatures = {0.5: 1.0, 6.5: 13.0, 12.501: 0.0, 13: 4.0}
    rows = [
        make_reading(hour, temperature=value) for hour, value in temperatures.items()
    ]
    filled = completeness.fill_hourly_gaps(make_df(spark, rows, "readings"))
    assert collect_sorted(filled.drop("geohash")) == [
        *((at_hour(hour), pytest.approx(2 * hour), True) for hour in range(1, 7)),
        (at_hour(13), 4.0, False),
    ]


def test_stuck_sensor_run_allows_gaps_up_to_two_hours(spark):
    hours = [0, 1, 3, 4, 5, 7, 9.001, 10, 11, 12, 13]
    rows = [make_reading(hour, temperature=2.5) for hour in hours] + [
        make_reading(2, temperature=math.nan)
    ]
    runs = quality.find_stuck_sensors(make_df(spark, rows, "readings"))
    assert collect_sorted(runs) == [("a", at_hour(0), at_hour(7), 2.5, 6)]


def test_dst_start_day_has_23_hours(spark):
    midnight = datetime(2026, 3, 29, tzinfo=UTC)
    rows = [
        make_reading(0, datetime=midnight + n * HOUR, temperature=-n) for n in range(24)
    ]
    daily_metrics = metrics.compute_local_day_metrics(
        make_df(spark, rows, "readings"),
        make_stations(spark, "a", zone="Europe/London"),
    )
    assert collect_sorted(
        daily_metrics, "local_day", "n_readings", "night_min_temperature"
    ) == [
        (date(2026, 3, 29), 23, -4.0),
        (date(2026, 3, 30), 1, -23.0),
    ]


def test_day_with_too_few_readings_ends_temperature_spell(spark):
    readings_per_day = [18, 18, 17, 18, 18, 18]
    rows = [
        make_reading(24 * day + hour, temperature=25.0)
        for day, count in enumerate(readings_per_day)
        for hour in range(count)
    ]
    spells = exposure.find_temperature_spells(make_df(spark, rows, "readings"))
    assert collect_sorted(spells) == [
        ("a", "heat", date(2026, 4, 4), date(2026, 4, 6), 3, 25.0)
    ]


def test_dew_point_equals_temperature_at_100_percent_humidity(spark):
    rows = [
        make_reading(0, temperature=12.5, humidity=100),
        make_reading(1, temperature=12.5, humidity=0),
    ]
    result = exposure.compute_apparent_temperature(make_df(spark, rows, "readings"))
    assert collect_sorted(result, "dew_point", "feels_like") == [
        (pytest.approx(12.5), None)
    ]
