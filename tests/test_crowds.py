"""Spatial jobs return exact results when their optimisations for dense station clusters apply."""

from __future__ import annotations

import inspect
import random
from collections import Counter

import pytest

from stationlake.plans import inputs, places, readings, weather
from tests.compare import assert_matches_sql
from tests.samples import (
    at_hour,
    great_circle_km,
    plan_nodes,
    collect_sorted,
    write_tables,
)
from tests.test_graphs import assert_minimal_cover


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write co-located and scattered stations, plus two dense clusters just within mutual range."""
    rng = random.Random(11)

    def sample_points(count, lat, stddev_deg):
        return [
            (lat + rng.gauss(0, stddev_deg), rng.gauss(0, stddev_deg))
            for _ in range(count)
        ]

    sites = (
        sample_points(40, 51, 0)
        + sample_points(110, 51, 0.004)
        + sample_points(25, 51.135, 0.004)
    )
    sites += sample_points(120, 51, 0.15)
    points = sample_points(150, 51, 0.01) + sample_points(150, 51, 0.3)
    station_hours = [(f"s{n}", hour) for n in range(len(sites)) for hour in range(8)]

    def sample_temperature(hour):
        return round(rng.choice([0, 0, 5 * hour]) + rng.gauss(0, hour), hour % 2)

    tables = {
        "stations": [(n, *site, f"s{n}", "Moor") for n, site in enumerate(sites)],
        "readings": [
            (
                n,
                geohash,
                at_hour(9),
                at_hour(hour),
                None,
                None,
                None,
                sample_temperature(hour),
            )
            for n, (geohash, hour) in enumerate(rng.sample(station_hours, 2_000))
        ],
        "location_requests": [
            (n, *point, at_hour(9)) for n, point in enumerate(points)
        ],
        "registry_entries": [(n, *point) for n, point in enumerate(points)],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "job",
    [
        readings.neighbour_check,
        places.nearest_station,
        places.station_clusters,
        places.coverage_gaps,
        weather.interpolate_location_temperature,
    ],
)
def test_job_matches_reference_sql(spark, crowded_dir, job):
    result = job(spark, crowded_dir)
    sql = getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL")
    assert_matches_sql(result, crowded_dir, sql)
    assert not result.isEmpty()


def write_two_dense_clusters(base_dir, size):
    """Write two dense clusters one search radius apart, with every reading an outlier candidate."""
    rng = random.Random(size)

    def sample_points():
        cluster_lats = [51, 51.135] * (size // 2)
        return [(lat + rng.random() / 200, rng.random() / 130) for lat in cluster_lats]

    tables = {
        "stations": [
            (n, *site, f"s{n}", "Moor") for n, site in enumerate(sample_points())
        ],
        "readings": [
            (n, f"s{n}", at_hour(0), at_hour(0), None, None, None, n % 47)
            for n in range(size)
        ],
        "registry_entries": [(n, *point) for n, point in enumerate(sample_points())],
    }
    return write_tables(base_dir / str(size), tables)


def test_medians_and_set_cover_are_exact_at_search_radius_boundary(spark, tmp_path):
    data_dir = write_two_dense_clusters(tmp_path, 500)
    outliers = readings.neighbour_check(spark, data_dir)
    assert_matches_sql(outliers, data_dir, readings.NEIGHBOUR_CHECK_SQL)

    points = collect_sorted(inputs.registry(spark, data_dir), "lat", "lon")
    sites = collect_sorted(
        inputs.stations(spark, data_dir), "station_ord", "lat", "lon"
    )
    coverage = {
        n: {point for point in points if great_circle_km(point, site) <= 15}
        for n, *site in sites
    }
    rows = places.minimal_polling_set(spark, data_dir).collect()
    rows_by_station = {int(row.geohash[1:]): row for row in rows}
    assert {n: row.n_covered for n, row in rows_by_station.items()} == {
        n: len(coverage[n]) for n in coverage
    }
    assert_minimal_cover(
        coverage, {n for n, row in rows_by_station.items() if row.is_chosen}
    )


@pytest.mark.parametrize("job", [readings.neighbour_check, places.minimal_polling_set])
def test_shuffle_size_grows_subquadratically(large_scale, tmp_path, monkeypatch, job):
    large_scale.conf.set("spark.sql.adaptive.enabled", "false")
    df_class = type(large_scale.range(0))
    shuffle_bytes = Counter()
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_measure_shuffle(df):
        checkpointed = original_checkpoint(df)
        for node in plan_nodes(df, "Exchange"):
            shuffle_bytes[size] += node.metrics().apply("dataSize").value()
        return checkpointed

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_measure_shuffle)
    for size in (500, 2_000):
        job(large_scale, write_two_dense_clusters(tmp_path, size)).checkpoint()
    assert 0 < shuffle_bytes[2_000] < 10 * shuffle_bytes[500]
