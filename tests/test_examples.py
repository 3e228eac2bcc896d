"""Small per-job examples with hand-computed expected results. Malformed bodies are synthetic."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from stationlake.cli import discover_jobs
from stationlake.plans.inputs import RUN_TIME
from tests.samples import (
    at_hour,
    body,
    element,
    make_station,
    collect_sorted,
    write_tables,
)

# Default as-of time for reports, as an hour offset.
NOW_HOUR = 264
EXAMPLES = {}


def register_example(job_name, columns, expected, **tables):
    indexed_readings = enumerate(tables.get("readings", []))
    tables["readings"] = [dict(row, reading_id=n) for n, row in indexed_readings]
    EXAMPLES[job_name] = tables, columns.split(), expected


def reading(hour, geohash="a", fetched=None, **values):
    timestamps = {
        "datetime": at_hour(hour),
        "fetched_at": at_hour(hour if fetched is None else fetched),
    }
    return {"geohash": geohash, **timestamps, **values}


def make_day_readings(day_offset, min_temp, max_temp, geohash="a", n_readings=18):
    temperatures = [min_temp, *[max_temp] * (n_readings - 1)]
    return [
        reading(24 * day_offset + n, geohash, temperature=temp)
        for n, temp in enumerate(temperatures)
    ]


def make_equator_stations(**longitudes):
    """Build station catalogue rows on the equator, where 0.1 degrees of longitude is 11.12 km."""
    indexed_stations = enumerate(longitudes.items())
    return [
        (n, 0.0, lon, geohash, "Moor", "sw", "A")
        for n, (geohash, lon) in indexed_stations
    ]


def make_requests(*longitudes):
    return [(n, 0.0, lon, at_hour(0)) for n, lon in enumerate(longitudes)]


def make_registry_entries(*lon_geohash_pairs):
    return [
        (n, 0.0, lon, geohash and make_station(geohash), geohash and at_hour(-9))
        for n, (lon, geohash) in enumerate(lon_geohash_pairs)
    ]


def make_registry_file(file_id, **geohashes_by_latitude):
    items = [
        {
            "lat": int(lat_label[1:]),
            "lon": 0,
            "station_meta": geohash and make_station(geohash),
        }
        for lat_label, geohash in geohashes_by_latitude.items()
    ]
    return (
        file_id,
        "team",
        "registry.json",
        at_hour(file_id),
        json.dumps({"items": items}),
    )


def day(offset):
    return date(2026, 4, 1 + offset)


register_example(
    "station_history",
    "geohash temperature",
    [("a", 2.0)],
    readings=[
        reading(0, temperature=1),
        reading(0, fetched=1, temperature=2),
        reading(0, "b"),
    ],
    station_requests=[(0, "a", at_hour(0)), (1, "a", at_hour(0)), (2, "B", at_hour(0))],
)
register_example(
    "unknown_stations",
    "geohash n_calls first_requested last_requested",
    [("A", 2, at_hour(1), at_hour(3))],
    readings=[reading(0)],
    station_requests=[
        (n, geohash, at_hour(n)) for n, geohash in enumerate(["a", "A", None, "A"])
    ],
)
register_example(
    "registered_observations",
    "reading_id",
    [(0,), (1,)],
    readings=[reading(0), reading(0, fetched=1), reading(0, "b")],
    registry_entries=make_registry_entries((1.0, "a"), (2.0, "a"), (2.0, "b")),
)
register_example(
    "latest_conditions",
    "geohash age_minutes last_temperature is_stale",
    [("a", 90, 4.0, False), ("b", 2880, None, True), ("c", None, None, True)],
    stations=make_equator_stations(a=0, b=1, c=2),
    readings=[
        reading(NOW_HOUR - 3, temperature=4),
        reading(NOW_HOUR - 1.5, temperature=-99.9),
        reading(NOW_HOUR - 1, fetched=NOW_HOUR + 1, temperature=6),
        reading(NOW_HOUR - 48, "b"),
    ],
)
register_example(
    "weather_known_at_request",
    "call_id temperature",
    [(0, None), (1, 1.0), (2, 2.0)],
    readings=[
        reading(4, fetched=5, temperature=1),
        reading(4, fetched=8, temperature=2),
        reading(3, fetched=9, temperature=3),
    ],
    station_requests=[
        (0, "a", at_hour(4.5)),
        (1, "a", at_hour(5)),
        (2, "a", at_hour(9)),
    ],
)
register_example(
    "hourly_coverage",
    "geohash n_present n_missing longest_gap",
    [("a", 2, 46, 37), ("listed", 0, 48, 48), ("old", 0, 48, 48)],
    stations=make_equator_stations(listed=0),
    readings=[
        reading(NOW_HOUR),
        reading(NOW_HOUR - 0.5),
        reading(NOW_HOUR - 10),
        reading(NOW_HOUR - 48, "old"),
    ],
)
register_example(
    "backfill_queue",
    "geohash n_missing n_absent poll_by",
    [
        ("behind", 3, 44, at_hour(NOW_HOUR + 46)),
        ("never", 48, 0, at_hour(NOW_HOUR + 1)),
    ],
    registry_entries=make_registry_entries(
        (1.0, "just polled"), (2.0, "behind"), (3.0, "never")
    ),
    readings=[
        reading(NOW_HOUR - 5, "just polled", fetched=NOW_HOUR),
        reading(NOW_HOUR - 3, "behind", NOW_HOUR - 2.5),
    ],
)
register_example(
    "station_outages",
    "last_before first_after missing_hours",
    [(at_hour(1), at_hour(4), 2), (at_hour(4), at_hour(5.5), 1)],
    readings=[*map(reading, (0, 1, 4, 5.5)), reading(3, fetched=2)],
)
register_example(
    "reading_revisions",
    "reading_id measure_name previous_reading_id revision_kind",
    [
        (2, "humidity", 1, "filled"),
        (2, "mslp", 1, "corrected"),
        (3, "mslp", 2, "withdrawn"),
    ],
    readings=[
        reading(0, fetched=1, mslp=1000),
        reading(0, fetched=2, mslp=1000),
        reading(0, fetched=3, mslp=1001, humidity=50),
        reading(0, fetched=4, humidity=50),
    ],
)
register_example(
    "implausible_readings",
    "reading_id check_name",
    [(1, "gust_below_speed"), (1, "humidity"), (2, "future_time"), (2, "temperature")],
    readings=[
        reading(0, humidity=100, wind_direction="NNW"),
        reading(1, humidity=101, wind_gust=2, wind_speed=3),
        reading(2, fetched=1, temperature=math.nan),
    ],
)
register_example(
    "neighbour_check",
    "geohash n_neighbours neighbour_median deviation",
    [("e", 4, 2.5, 17.5)],
    stations=make_equator_stations(a=0, b=0, c=0.01, d=0.05, e=0.13, f=0.3),
    readings=[
        reading(0, geohash, temperature=temp)
        for geohash, temp in zip("abcdef", (1, 2, 3, 10, 20, 50))
    ],
)
register_example(
    "polling_efficiency",
    "n_polls n_readings n_spare_polls",
    [(11, 11, 8)],
    readings=[*map(reading, range(10)), reading(480), reading(480)],
)
register_example(
    "within_bounds",
    "request_id",
    [(0,), (1,)],
    location_requests=[
        (0, 49.0, -11.0),
        (1, 61.0, 2.0),
        (2, 61.0, 2.001),
        (3, math.nan, 0.0),
    ],
)
register_example(
    "nearest_active_stations",
    "station_rank geohash distance_km",
    [(1, "b", 11.12), (2, "c", 11.12)],
    stations=make_equator_stations(silent=0, b=0.1, c=-0.1),
    registry_entries=make_registry_entries((0.0, None)),
    readings=[reading(NOW_HOUR, geohash, mslp=1000) for geohash in "bc"],
)
register_example(
    "stations_within_radius",
    "geohash distance_km",
    [("a", 14.46)],
    stations=make_equator_stations(a=-179.97, b=179.76),
    registry_entries=make_registry_entries((179.9, None)),
)
register_example(
    "station_clusters",
    "geohash cluster_ord cluster_size",
    [("a", 0, 3), ("b", 0, 3), ("c", 0, 3), ("d", 3, 1)],
    stations=make_equator_stations(a=0, b=0.16, c=0.08, d=0.26),
)
register_example(
    "station_catchments",
    "geohash n_requests n_locations mean_km max_km",
    [("a", 4, 2, 2.78, 11.12), ("b", 0, 0, None, None)],
    stations=make_equator_stations(a=0, b=1),
    location_requests=make_requests(0, 0, -0.0, 0.1, 181),
)
register_example(
    "coverage_gaps",
    "cell_lon n_requests n_uncovered",
    [(0, 3, 2)],
    stations=make_equator_stations(a=0),
    location_requests=make_requests(-0.1, 0.2, 0.23, 0.23),
)
register_example(
    "request_hotspots",
    "cell_lon n_cells n_requests",
    [(0, 2, 10), (3, 1, 5)],
    location_requests=make_requests(*[0.01] * 5, *[0.07] * 5, *[0.13] * 4, *[0.19] * 5),
)
register_example(
    "flag_cached",
    "entry_id has_station has_time is_cached",
    [(0, True, True, True), (1, True, False, False), (2, False, True, False)],
    registry_entries=[
        *make_registry_entries((0.0, "a")),
        (1, 0.0, 0.0, make_station("a")),
        (2, 0, 0, None, at_hour(0)),
    ],
)
register_example(
    "station_keys",
    "geohash n_locations n_cached",
    [("a", 2, 1)],
    registry_entries=[
        *make_registry_entries((0.0, "a"), (0.0, "b"), (1.0, None)),
        (9, 0.0, 2.0, make_station("a")),
    ],
)
register_example(
    "register_locations",
    "lon is_new first_request_id geohash",
    [(0.0, False, None, "a"), (5.0, True, 1, None)],
    registry_entries=make_registry_entries((0.0, "a")),
    location_requests=make_requests(-0.0, 5, 5, 181),
)
register_example(
    "resolve_locations",
    "lon geohash added_to_registry",
    [(0.5, "a", RUN_TIME), (0.6, "b", RUN_TIME)],
    stations=make_equator_stations(a=0, b=1),
    location_requests=make_requests(0.5, 0.6, 0.6),
)
register_example(
    "refresh_registry",
    "lon geohash added_to_registry outcome",
    [(0.0, "gone", at_hour(-9), "cached"), (0.1, "a", RUN_TIME, "resolved")],
    stations=make_equator_stations(a=0),
    registry_entries=make_registry_entries((0.0, "gone"), (0.1, None)),
)
register_example(
    "haversine_km",
    "entry_id distance_km",
    [(0, 111.19), (1, None), (2, None)],
    stations=make_equator_stations(a=0),
    registry_entries=make_registry_entries((1.0, "a"), (1.0, "gone"), (181.0, "a")),
)
register_example(
    "stale_registry_entries",
    "entry_id reason nearest_geohash",
    [(1, "farther", "a"), (2, "unlisted", "b")],
    stations=make_equator_stations(a=0, b=1),
    registry_entries=make_registry_entries((0.5, "b"), (0.4, "b"), (0.9, "gone")),
)

REGISTRY_VERSIONS = [
    make_registry_file(1, n1="a", n2=None, n3="a"),
    make_registry_file(2, n91="bad"),
    make_registry_file(3, n1="a", n2="a", n3=None),
    make_registry_file(4, n1="b", n2="a"),
]
register_example(
    "read_registry",
    "pos lat geohash",
    [(0, 1.0, "b"), (1, 2.0, "a")],
    registry_files=REGISTRY_VERSIONS,
)
register_example(
    "registry_changes",
    "file_id lat change_kind",
    [(1, lat, "added") for lat in (1, 2, 3)]
    + [(3, 2, "resolved"), (3, 3, "cleared"), (4, 1, "reassigned"), (4, 3, "removed")],
    registry_files=REGISTRY_VERSIONS,
)
register_example(
    "registry_mapping_history",
    "lat geohash valid_from valid_to n_versions",
    [
        (1, "a", at_hour(1), at_hour(4), 2),
        (1, "b", at_hour(4), None, 1),
        (2, "a", at_hour(3), None, 2),
        (3, "a", at_hour(1), at_hour(3), 1),
    ],
    registry_files=REGISTRY_VERSIONS,
)

EPOCH_TIMESTAMPS_BODY = b"""[{"datetime": 1.7750016e9}, {"datetime": "1775001600.0"}, {"datetime": "17750016e5"},
    {"datetime": 1775001600.5}, {"datetime": "soon"}, {}]"""
register_example(
    "normalize_timestamps",
    "pos time_form datetime",
    [(pos, "epoch", at_hour(0)) for pos in range(3)]
    + [(3, "invalid", None), (4, "invalid", None)],
    history_responses=[(1, "a", at_hour(0), 500, EPOCH_TIMESTAMPS_BODY)] * 2,
)
register_example(
    "payload_elements",
    "n_elements first_datetime last_temperature datetime_at_24 datetime_at_minus_48",
    [(25, at_hour(0), 24.0, at_hour(-24), None)],
    history_responses=[
        (
            1,
            "a",
            at_hour(0),
            200,
            body(*(element(-n, temperature=n) for n in range(25))),
        )
    ]
    * 2,
)

VALID_HISTORY = (1, "a", at_hour(0), 200, body(element()))
HISTORIES = [
    VALID_HISTORY,
    VALID_HISTORY,
    (2, "a", at_hour(0), 429, b""),
    (3, "b", at_hour(1), 200, b"[]"),
]
LOOKUPS = [
    (1, 0.0, 0.0, at_hour(0), 200, body(make_station("s"))),
    (2, 0.0, 0.1, at_hour(1), 200, body(make_station("s", region="sw"))),
    (3, 0.0, 0.2, at_hour(2), 200, body(make_station("s"))),
    (4, 0.0, 0.3, at_hour(3), None, None),
]
register_example(
    "decode_stations",
    "lon geohash region",
    [(0.0, "s", None), (0.1, "s", "sw"), (0.2, "s", None)],
    nearest_responses=LOOKUPS * 2,
)
register_example(
    "feed_health",
    "endpoint n_calls n_ok n_throttled n_no_answer n_targets peak_per_minute",
    [("history", 3, 2, 1, 0, 2, 2), ("nearest", 4, 3, 0, 1, 4, 1)],
    history_responses=HISTORIES,
    nearest_responses=LOOKUPS,
)
register_example(
    "rejected_answers",
    "endpoint answer_id reason",
    [("history", 2, "http_429"), ("history", 3, "empty"), ("nearest", 4, "no_answer")],
    history_responses=HISTORIES * 2,
    nearest_responses=LOOKUPS,
)
register_example(
    "lookup_agreement",
    "n_answers n_nearest n_unlisted mean_detour_km",
    [(3, 2, 0, pytest.approx(22.24 / 3))],
    stations=make_equator_stations(s=0, t=0.2),
    nearest_responses=LOOKUPS,
)
register_example(
    "build_station_catalogue",
    "geohash region lat lon n_answers last_seen",
    [("s", None, 22.5, 22.5, 3, at_hour(2))],
    nearest_responses=LOOKUPS,
)
register_example(
    "station_metadata_history",
    "version_no region valid_from valid_to",
    [
        (1, None, at_hour(0), at_hour(1)),
        (2, "sw", at_hour(1), at_hour(2)),
        (3, None, at_hour(2), None),
    ],
    nearest_responses=LOOKUPS,
)
register_example(
    "nightly_service_check",
    "utc_day n_probes n_nearest_failed n_history_missing n_history_malformed n_ok verdict",
    [
        (day(0), 3, 1, 1, 0, 1, "pass"),
        (day(1), 2, 0, 0, 1, 1, "drift"),
        (day(2), 0, 0, 0, 0, 0, "unproven"),
    ],
    nearest_responses=[
        *(
            (n, 0.0, n, at_hour(0), 200, body(make_station(geohash)))
            for n, geohash in enumerate("aab")
        ),
        (3, -0.0, 0.0, at_hour(0), 503, body(make_station("a"))),
        *(
            (4 + n, 0.0, n, at_hour(24), 200, body(make_station(geohash)))
            for n, geohash in enumerate("ab")
        ),
    ],
    history_responses=[
        *((n, "a", at_hour(24 * n), 200, body(element())) for n in range(3)),
        (3, "b", at_hour(24), 200, b"<html>"),
    ],
)
register_example(
    "write_bronze",
    "response_id ingest_date body_bytes",
    [(1, day(0), len(VALID_HISTORY[-1])), (2, day(0), 0), (3, day(0), 2)],
    history_responses=HISTORIES,
)
register_example(
    "stream_ingest",
    "response_id pos datetime",
    [(1, 0, at_hour(0))],
    history_responses=[*HISTORIES, (4, "unregistered", *VALID_HISTORY[2:])],
    registry_entries=make_registry_entries((0.0, "a"), (1.0, "a"), (2.0, "b")),
)

POLLS = [
    reading(0, temperature=9),
    reading(0, fetched=1, temperature=2),
    reading(1, temperature=99),
    reading(2, temperature=math.nan),
    reading(4, "unlisted", temperature=6),
]
register_example(
    "silver_observations",
    "reading_id country",
    [(1, "A"), (2, "A"), (3, "A"), (4, None)],
    stations=make_equator_stations(a=0),
    readings=POLLS,
)
register_example(
    "weather_metrics",
    "geohash country n_readings mean_temperature",
    [("a", "A", 3, 50.5), ("unlisted", None, 1, 6.0)],
    stations=make_equator_stations(a=0),
    readings=POLLS,
)
register_example(
    "regional_metrics",
    "grain country n_stations n_readings mean_temperature",
    [
        ("all", None, 2, 4, 4.0),
        ("country", None, 1, 1, 6.0),
        ("country", "A", 1, 3, 2.0),
        ("region", None, 1, 1, 6.0),
        ("region", "A", 1, 3, 2.0),
    ],
    stations=make_equator_stations(a=0),
    readings=POLLS,
)
register_example(
    "stream_region_metrics",
    "country window_start min_temperature max_temperature",
    [
        (None, at_hour(0), 6, 6),
        (None, at_hour(3), 6, 6),
        ("A", at_hour(-3), 2, 9),
        ("A", at_hour(0), 2, 9),
    ],
    stations=make_equator_stations(a=0),
    readings=POLLS,
)
register_example(
    "serve_metrics",
    "call_id outcome utc_day",
    [
        (0, "served", day(1)),
        (0, "served", day(7)),
        (1, "no_data", None),
        (2, "unknown_station", None),
        (3, "unknown_station", None),
    ],
    readings=[reading(24 * day_offset) for day_offset in (0, 1, 7, 8)],
    station_requests=[
        (0, "a", at_hour(200)),
        (1, "a", at_hour(23)),
        (2, "a ", at_hour(200)),
        (3, None, at_hour(200)),
    ],
)
register_example(
    "rolling_metrics",
    "datetime n_24h mean_24h mslp_change_3h",
    [
        (at_hour(0), 1, 2.0, None),
        (at_hour(21), 2, 3.0, None),
        (at_hour(24), 2, 6.0, -5),
    ],
    readings=[
        reading(0, temperature=2),
        reading(21, temperature=4, mslp=1005),
        reading(24, temperature=8, mslp=1000),
    ],
)
register_example(
    "wind_rose",
    "sector sector_share mean_wind_speed",
    [("CALM", 0.25, 0.25), ("SW", 0.75, 2.0)],
    readings=[
        reading(hour, wind_direction=direction, wind_speed=speed)
        for hour, (direction, speed) in enumerate(
            [
                ("N", 0.25),
                ("SW", 0.5),
                (" sw ", 1.5),
                ("SW", 4),
                ("south", 4),
                ("N", 121),
            ]
        )
    ],
)
register_example(
    "daily_extremes",
    "category station_rank geohash",
    [("coldest", rank, geohash) for rank, geohash in enumerate("dac", 1)]
    + [("hottest", rank, geohash) for rank, geohash in enumerate("bac", 1)],
    stations=make_equator_stations(a=0, b=1, c=2, d=3),
    readings=[
        reading(0, geohash, temperature=temp)
        for geohash, temp in zip("abcde", (5, 9, 5, 1, 30))
    ],
)
register_example(
    "degree_days",
    "utc_day heating cooling heating_to_date",
    [(day(0), 10.5, 0, 10.5), (day(2), 0, 3, 10.5)],
    readings=[
        *make_day_readings(0, 0, 10),
        *make_day_readings(1, 0, 10, n_readings=17),
        *make_day_readings(2, 20, 30),
    ],
)
register_example(
    "location_daily_exposure",
    "utc_day n_frost n_hot previous_day_mean previous_week_mean",
    [
        (day(0), 1, 0, None, None),
        (day(1), 0, 1, -1.0, -1.0),
        (day(8), 0, 0, None, 25.0),
    ],
    registry_entries=make_registry_entries((0.0, "a")),
    readings=[
        reading(0, temperature=-1),
        reading(24, temperature=25),
        reading(192, temperature=0),
    ],
)
register_example(
    "interpolate_location_temperature",
    "n_stations temperature",
    [(2, pytest.approx(12.0))],
    stations=make_equator_stations(a=0.05, b=0.1, c=0.14),
    registry_entries=make_registry_entries((0.0, None)),
    readings=[
        reading(0, geohash, temperature=temp)
        for geohash, temp in zip("abc", (10, 20, 50))
    ],
)
register_example(
    "stream_match_lookups",
    "request_id lookup_id wait_micros",
    [(0, 2, 600_000_000), (1, None, None)],
    location_requests=make_requests(0, 1),
    nearest_responses=[
        (1, 0, 0, at_hour(0), 500),
        (2, 0, 0, at_hour(1 / 6), 200),
        (3, 0, 1, at_hour(1), 200),
    ],
)

# Later reports correct the third day's count and mark the last day's count as withheld (-1).
REPORTS = [(0, 4), (1, 8), (2, 99), (2, 16), (3, 7), (4, 50), (4, -1)]
register_example(
    "excess_cases",
    "utc_day day_kind n_locations observed expected excess",
    [
        (day(2), "heat", 1, 16, 6, 10),
        (day(3), "cold", 1, 7, 6, 1),
        (day(3), "heat", 1, 7, 6, 1),
    ],
    registry_entries=make_registry_entries((0.0, "a"), (1.0, "a")),
    readings=[
        row
        for day_offset, temp_range in enumerate(
            [(0, 9), (5, 24), (5, 25), (-1, 25), (-1, 5)]
        )
        for row in make_day_readings(day_offset, *temp_range)
    ],
    health_outcomes=[
        *(
            (n, -0.0, 0.0, day(day_offset), cases, at_hour(200))
            for n, (day_offset, cases) in enumerate(REPORTS)
        ),
        (9, 0.0, 1.0, day(2), 30, at_hour(200)),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently to save time and yield their futures by job name."""

    def run_example(name, data_dir):
        tables, columns, _ = EXAMPLES[name]
        return collect_sorted(
            discover_jobs()[name](spark, write_tables(data_dir, tables)), *columns
        )

    items = [item for item in request.session.items if item.module is request.module]
    job_names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][2]
