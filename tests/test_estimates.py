"""Sketch-based estimates match exact results within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stationlake.analytics import demand
from stationlake.analytics.metrics import PERCENTILES
from stationlake.plans import places, weather
from stationlake.plans.shared_sql import SHARED_CTES, utc_day_sql
from tests.compare import run_sql
from tests.samples import collect_sorted


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_location_estimates_are_within_tolerance(spark, data_dir):
    locations_by_day = defaultdict(list)
    sql = f"{SHARED_CTES} SELECT {utc_day_sql('requested_at')} AS day, lat, lon FROM requests"
    for row in run_sql(data_dir, sql).to_pylist():
        locations_by_day[row["day"]].append((row["lat"], row["lon"]))

    estimates = collect_sorted(places.approx_distinct_locations(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (day, len(locations_by_day[day])) for day in sorted(locations_by_day)
    ]
    for day, _, daily_estimate, weekly_estimate in estimates:
        weekly_locations = {
            loc
            for d in locations_by_day
            if 0 <= (day - d).days < 7
            for loc in locations_by_day[d]
        }
        assert daily_estimate == pytest.approx(
            len(set(locations_by_day[day])), rel=0.05
        )
        assert weekly_estimate == pytest.approx(len(weekly_locations), rel=0.05)


def test_distinct_location_estimate_is_within_tolerance_at_high_cardinality(spark):
    requests = spark.range(400_000).selectExpr(
        "id % 500 / 10 AS lat",
        "id div 500 / 10 AS lon",
        "timestamp_millis(id) AS requested_at",
    )
    (row,) = demand.approx_distinct_locations(requests).collect()
    assert row.locations_day == pytest.approx(400_000, rel=0.05)


def test_temperature_percentiles_are_within_rank_error(spark, data_dir):
    sql = f"""{SHARED_CTES} SELECT country, utc_day, list(temperature) AS temperatures
        FROM usable LEFT JOIN stations USING (geohash) GROUP BY ALL"""
    groups = {
        (row["country"], row["utc_day"]): row["temperatures"]
        for row in run_sql(data_dir, sql).to_pylist()
    }
    for row in weather.approx_temperature_percentiles(spark, data_dir).collect():
        values = groups.pop((row.country, row.utc_day))
        assert row.n_readings == len(values)
        for name, quantile in PERCENTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.01
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.01
            ) * len(values)
    assert not groups


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.expr("""CASE id % 8 WHEN 0 THEN '' WHEN 1 THEN NULL
        WHEN 2 THEN string(-floor(sqrt(id / 4))) ELSE string(id) END""")
    calls = spark.range(0, 80_000, numPartitions=3).select(key.alias("geohash"))
    counts = Counter(geohash for (geohash,) in calls.dropna().collect())
    total = counts.total()
    heavy_hitters = {
        row.geohash: row
        for row in demand.approx_most_requested_stations(calls).collect()
    }

    assert {
        geohash for geohash, count in counts.items() if count >= 0.001 * total
    } <= set(heavy_hitters)
    for geohash, row in heavy_hitters.items():
        assert counts[geohash] >= 0.0005 * total
        assert abs(row.estimated_calls - counts[geohash]) <= 0.0005 * total
        assert row.total_calls == total
