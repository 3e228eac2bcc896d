"""Test spatial joins and clustering against a brute-force pairwise reference."""

from __future__ import annotations

import math
import random

import pytest

from stationlake.operators.clusters import with_clusters
from stationlake.operators.proximity import (
    semi_join_within_radius,
    join_nearest,
    join_within_radius,
)
from tests.samples import make_df, great_circle_km, collect_sorted

POINTS_SCHEMA = "point int, lat double, lon double"
SITES_SCHEMA = "site int, site_lat double, site_lon double"
EDGE_CASE_COORDINATES = [
    (90.0, 0.0),
    (-90.0, 45.0),
    (0.0, 180.0),
    (0.0, -180.0),
    (0.0, 0.0),
    (-0.0, 90.0),
]


def generate_nearby_coordinates(rng, count, lat, lon, spread_deg):
    """Generate coordinates around a centre, wrapped at the antimeridian and clamped at the poles."""
    return [
        (
            max(-90.0, min(90.0, lat + rng.uniform(-spread_deg, spread_deg))),
            (
                lon
                + rng.uniform(-spread_deg, spread_deg) / math.cos(math.radians(lat))
                + 180
            )
            % 360
            - 180,
        )
        for _ in range(count)
    ]


def generate_global_coordinates(rng, count):
    centres = [
        (0, 0, 180),
        (89.9, 0, 0.5),
        (-89.9, 0, 0.5),
        (-20, 180, 0.5),
        (54, -3, 0.5),
    ]
    return EDGE_CASE_COORDINATES + [
        coord
        for centre in centres
        for coord in generate_nearby_coordinates(rng, count, *centre)
    ]


def generate_points_and_sites(scenario):
    rng = random.Random(scenario)
    points = generate_global_coordinates(rng, 40)
    if scenario == "crowded":
        dense_sites = (
            generate_nearby_coordinates(rng, 400, 54, -3, 0.00001) + [(54.0, -3.0)] * 50
        )
        return (
            points + generate_nearby_coordinates(rng, 50, 54, -3, 0.001),
            generate_global_coordinates(rng, 10) + dense_sites,
        )
    if scenario == "antipodal":
        return points + generate_nearby_coordinates(
            rng, 50, -54, 177, 1
        ), generate_nearby_coordinates(rng, 200, 54, -3, 2)
    return (
        points,
        {
            "worldwide": generate_global_coordinates(rng, 60),
            "two sites": EDGE_CASE_COORDINATES[2:4],
        }[scenario],
    )


def create_indexed_df(spark, coords, schema):
    return make_df(
        spark, [(index, *coord) for index, coord in enumerate(coords)], schema
    )


@pytest.mark.parametrize(
    "name, count",
    [
        ("worldwide", 1),
        ("worldwide", 4),
        ("crowded", 3),
        ("antipodal", 1),
        ("two sites", 3),
    ],
)
def test_nearest_join_matches_brute_force(large_scale, name, count):
    points, sites = generate_points_and_sites(name)
    points = list(dict.fromkeys(points))
    expected = [
        (point_id, rank, site_id, distance)
        for point_id, point in enumerate(points)
        for rank, (distance, site_id) in enumerate(
            sorted(
                (great_circle_km(point, site), site_id)
                for site_id, site in enumerate(sites)
            )[:count],
            start=1,
        )
    ]
    input_dfs = create_indexed_df(
        large_scale, points, POINTS_SCHEMA
    ), create_indexed_df(large_scale, sites, SITES_SCHEMA)
    result_df = join_nearest(*input_dfs, "site", count)
    assert (
        collect_sorted(result_df, "point", "site_rank", "site", "distance_km")
        == expected
    )


def test_nearest_join_breaks_rounded_distance_ties_by_site_id(spark):
    sites_df = create_indexed_df(spark, [(0.0, -1.00003), (0.0, 1.00001)], SITES_SCHEMA)
    result_df = join_nearest(
        create_indexed_df(spark, [(0.0, 0.0)], POINTS_SCHEMA), sites_df, "site"
    )
    assert collect_sorted(result_df, "site", "distance_km") == [(0, 111.2)]


def test_nearest_join_preserves_points_when_sites_are_empty(spark):
    input_dfs = create_indexed_df(
        spark, [(0.0, 0.0)], POINTS_SCHEMA
    ), create_indexed_df(spark, [], SITES_SCHEMA)
    result_df = join_nearest(*input_dfs, "site")
    assert collect_sorted(result_df, "point", "site", "distance_km") == [
        (0, None, None)
    ]


@pytest.mark.parametrize("radius", [0, 15, 9_000])
def test_radius_joins_match_brute_force(large_scale, radius):
    points, sites = generate_points_and_sites("worldwide")
    expected = [
        (point_id, site_id, great_circle_km(point, site))
        for point_id, point in enumerate(points)
        for site_id, site in enumerate(sites)
        if great_circle_km(point, site) <= radius
    ]
    input_dfs = create_indexed_df(
        large_scale, points, POINTS_SCHEMA
    ), create_indexed_df(large_scale, sites, SITES_SCHEMA)
    assert (
        collect_sorted(
            join_within_radius(*input_dfs, radius), "point", "site", "distance_km"
        )
        == expected
    )
    matched_points = sorted({pair[:1] for pair in expected})
    assert (
        collect_sorted(semi_join_within_radius(*input_dfs, radius), "point")
        == matched_points
    )


def test_clusters_match_connected_components_across_poles_and_antimeridian(spark):
    chain = [(10.0, 0.0899 * step) for step in range(150)]
    points = (
        generate_global_coordinates(random.Random(5), 90) + chain + [(54.0, -3.0)] * 100
    )
    expected = []
    for point_id, point in enumerate(points):
        connected = [
            group
            for group in expected
            if any(great_circle_km(point, points[n]) <= 10 for n in group)
        ]
        expected = [group for group in expected if group not in connected] + [
            {point_id}.union(*connected)
        ]

    actual = {}
    clustered_df = with_clusters(
        create_indexed_df(spark, points, POINTS_SCHEMA), 10, edges_per_task=300
    )
    for point_id, cluster_id in collect_sorted(clustered_df, "point", "cluster"):
        actual.setdefault(cluster_id, set()).add(point_id)
    assert sorted(actual.values(), key=min) == sorted(expected, key=min)
