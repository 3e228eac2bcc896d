"""Small, low-cardinality input tables that mix ties, boundary values and invalid data.

All data is synthetic, including the deliberately corrupted response bodies and files.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta, timezone

from tests.samples import at_hour, body, element, make_station

STATION_KEYS = [
    "gcj8ds",
    "GCJ8DS",
    "gcj8ds ",
    "012345",
    "",
    "zzzzzzzzzzzz",
    "0",
    "bl/ä?",
]
VALID_COORDINATES = [
    *((51.0 + 0.04 * step, 0.03 * (step % 3)) for step in range(7)),
    (51.0, -0.0),
    (-0.0, 0.0),
    (0.0, 0.0),
    (0.0, 180.0),
    (0.0, -180.0),
    (0.02, -179.95),
    (90.0, 17.0),
    (89.95, -120.0),
    (-90.0, 0.0),
    (49.0, -11.0),
    (-51.0, 179.97),
]
INVALID_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 0.0),
    (0.0, math.inf),
    (90.0001, 0.0),
]
MEASURE_VALUES = {
    "humidity": [None, -1, 0, 1, 55, 100, 101],
    "mslp": [None, 849, 850, 1000, 1013, 1100],
    "pressure_tendency": [None, "", "R", "r"],
    "visibility": [None, -1, 0, 999, 1000, 20_000],
    "weather_code": [None, 7],
    "wind_direction": [None, "N", " nne ", "SW", "CALM", "W\t"],
    "wind_gust": [None, math.inf, 0.0, 3.5, 120.0, 120.5],
    "wind_speed": [None, math.nan, -1.0, 0.25, 0.5, 4.0, 120.0],
}
EDGE_CASE_TEMPERATURES = [
    None,
    math.nan,
    -math.inf,
    -99.9,
    -90.0,
    -0.0,
    0.0,
    25.0,
    60.0,
    60.5,
]
INVALID_BODIES = [
    None,
    b"",
    b"[]",
    b"{}",
    b"null",
    b"[null]",
    b"[1]",
    b"<html>",
    b"\xff\xfe",
]
STATUSES = [200] * 12 + [None, 199, 299, 300, 401, 404, 429, 500]
TIME_ZONES = [
    None,
    "",
    "Europe/London",
    "europe/london",
    "Pacific/Chatham",
    "Asia/Kathmandu",
    "+02:00",
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_time():
        return at_hour(choice([192, 216, 240, 264])) + timedelta(
            minutes=choice([-10, -5, 0, 0, 5, 11])
        )

    def random_station():
        return make_station(choice(STATION_KEYS[:4]), region=choice([None, "sw"]))

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def maybe_corrupt(payload: bytes) -> bytes | None:
        return choice(
            [payload] * 12
            + [
                payload[:-2],
                payload + b"]",
                choice(INVALID_BODIES),
                choice(INVALID_BODIES),
            ]
        )

    def make_history_body():
        return body(
            *(_random_history_element(rng) for _ in range(choice([1, 2, 5, 25, 48])))
        )

    def make_nearest_body():
        return body(
            *choice(
                [[random_station()]] * 8 + [[random_station()] * 2, [make_station(7)]]
            )
        )

    station_coords = [
        *VALID_COORDINATES[:5],
        *rng.choices(VALID_COORDINATES, k=14),
        *INVALID_COORDINATES,
    ]
    geohashes = [*STATION_KEYS[:6], *(f"s{i}" for i in range(len(station_coords)))]
    all_coords = VALID_COORDINATES + INVALID_COORDINATES
    counts = [None, -1, 0, 3, 8]
    days = [None, *(at_hour(24 * day).date() for day in range(5, 12))]
    return {
        "stations": [
            (
                order,
                *coords,
                geohash,
                "Moor",
                choice([None, "sw"]),
                choice([None, "A", "A"]),
                choice(TIME_ZONES),
            )
            for order, coords, geohash in zip(
                rng.sample(range(-9, 99), len(station_coords)),
                station_coords,
                geohashes,
            )
        ],
        "readings": with_duplicates(_random_readings(rng)),
        "history_responses": with_duplicates(
            [
                (
                    n,
                    choice(STATION_KEYS),
                    random_time(),
                    choice(STATUSES),
                    maybe_corrupt(make_history_body()),
                )
                for n in range(70)
            ]
        ),
        "nearest_responses": with_duplicates(
            [
                (
                    n,
                    *choice(VALID_COORDINATES),
                    random_time(),
                    choice(STATUSES),
                    maybe_corrupt(make_nearest_body()),
                )
                for n in range(90)
            ]
        ),
        "location_requests": [
            (n, *choice(all_coords), random_time()) for n in range(110)
        ],
        "station_requests": [
            (n, choice([*STATION_KEYS, None, "absent"]), random_time())
            for n in range(60)
        ],
        "registry_entries": [
            (
                n,
                *choice(all_coords),
                choice([None, random_station(), random_station()]),
                choice([None, at_hour(-0.5)]),
            )
            for n in rng.sample(range(99), 30)
        ],
        "registry_files": [
            (
                n,
                choice("abcd"),
                choice(["registry.json"] * 6 + ["registry.tmp"]),
                random_time(),
                _random_registry_document(rng),
            )
            for n in range(50)
        ],
        "health_outcomes": with_duplicates(
            [
                (n, *choice(all_coords), choice(days), choice(counts), random_time())
                for n in range(600)
            ]
        ),
    }


def _random_readings(rng: random.Random) -> list[dict]:
    rows = []
    for geohash in STATION_KEYS[:5] + STATION_KEYS[6:]:
        temperature = rng.choice([-3.0, 5.0, 27.0])
        for hour in range(130, 268):
            if rng.random() < 0.05 or 200 < hour < 200 + len(geohash):
                continue
            temperature += rng.choice([0, 0, 0, 0, 0, -0.5, 0.5])
            observed_at = at_hour(
                hour + rng.choice([0] * 20 + [0.5, 1e-9, -24 * 7000, 24 * 3650])
            )
            for _ in range(rng.choice([1, 1, 2, 3])):
                delay_hours = rng.choice([0, 0, 24, 24, 24, 48, 49, -1, 721])
                edge_case_temperature = rng.choice(EDGE_CASE_TEMPERATURES)
                rows.append(
                    {
                        "geohash": geohash,
                        "fetched_at": at_hour(math.ceil(hour / 12) * 12 + delay_hours),
                        "datetime": observed_at,
                        "temperature": (
                            edge_case_temperature if rng.random() < 0.1 else temperature
                        ),
                        **{
                            measure: rng.choice(values)
                            for measure, values in MEASURE_VALUES.items()
                        },
                    }
                )
    ids = rng.sample(range(-50, 9_000), len(rows))
    return [{"reading_id": reading_id, **row} for reading_id, row in zip(ids, rows)]


def _random_history_element(rng: random.Random) -> dict:
    observed_at = at_hour(rng.randrange(230, 280))
    if rng.random() < 0.9:
        return element(rng.randrange(230, 280), temperature=rng.choice([None, 1.5, -2]))
    timestamp_variants = [
        observed_at.astimezone(timezone(-timedelta(hours=3, minutes=30))).isoformat(),
        observed_at.strftime("%Y-%m-%d %H:%M"),
        observed_at.strftime("%Y-%m-%dT%H:%MZ"),
        observed_at.strftime("%Y-%m-%dT%H:%M:%S.0000019Z"),
        observed_at.strftime("%Y-%m-%d"),
        int(observed_at.timestamp()),
        str(int(observed_at.timestamp()) * 1000),
    ]
    valid_overrides = [
        {"humidity": "80"},
        {"mslp": 1000.0},
        {"wind_gust": "1e1"},
        {"Humidity": {"a": 1}},
    ]
    invalid_overrides = [
        {"humidity": 80.5},
        {"wind_direction": 5},
        {"datetime": "2026-02-30T00:00:00Z"},
    ]
    record = {
        **element(datetime=rng.choice(timestamp_variants)),
        **rng.choice(valid_overrides * 5 + invalid_overrides),
    }
    return {key: value for key, value in record.items() if rng.random() < 0.995}


def _random_registry_document(rng: random.Random) -> str:
    items = []
    for lat, lon in rng.choices(VALID_COORDINATES[6:11], k=rng.choice([0, 4, 6, 8])):
        item = {"lat": rng.choice([lat, str(lat)]), rng.choice(["lon", "long"]): lon}
        if rng.random() < 0.9:
            item["station_meta"] = rng.choice(
                [None, make_station("b"), *[make_station("a")] * 4]
            )
        if rng.random() < 0.7:
            item["added_to_registry"] = rng.choice(
                [None, "2026-01-02T03:04:05.678901Z", 86_400]
            )
        items.append(item)
    valid_document = json.dumps({"items": items})
    invalid_item = rng.choice(
        [None, {"lat": 91, "lon": 0}, {"lat": 0, "lon": None, "long": 0}]
    )
    with_invalid_item = json.dumps({"items": [*items, invalid_item]})
    invalid_documents = [
        valid_document[:-1],
        valid_document + "}",
        "[]",
        '{"items": null}',
        with_invalid_item,
    ]
    return valid_document if rng.random() < 0.8 else rng.choice(invalid_documents)
