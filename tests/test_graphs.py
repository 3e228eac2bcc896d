"""Test that connected components and set cover match sequential results at any task size."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from stationlake.operators.components import with_components
from stationlake.operators.set_cover import greedy_set_cover, drop_redundant_sets
from stationlake.plans import places
from tests.compare import run_sql
from tests.samples import make_df, collect_sorted


def sequential_greedy(sets):
    uncovered, selected_ids = set().union(*sets.values()), set()
    while uncovered:
        best_id = min(sets, key=lambda set_id: (-len(sets[set_id] & uncovered), set_id))
        selected_ids.add(best_id)
        uncovered -= sets[best_id]
    return selected_ids


def make_memberships(spark, sets):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return make_df(spark, rows, "set_id bigint, item int")


def assert_minimal_cover(sets, selected_ids):
    assert set().union(*(sets[set_id] for set_id in selected_ids)) == set().union(
        *sets.values()
    )
    for set_id in selected_ids:
        assert sets[set_id].difference(
            *(sets[other_id] for other_id in selected_ids - {set_id})
        )
    assert selected_ids <= sequential_greedy(sets)


@pytest.mark.parametrize("edges_per_task", [250, 10_000])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, edges_per_task):
    node_ids = random.Random(1).sample(range(-500, 500), 700)
    chain = node_ids[:400]
    star = node_ids[400:650]
    isolated = node_ids[650:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        (isolated[0], isolated[0]),
    ]
    labelled_df = with_components(
        make_df(spark, zip(node_ids), "node bigint"),
        make_df(spark, edges + edges[:20], "node bigint, other bigint"),
        edges_per_task,
    )
    components = [chain, star, *zip(isolated)]
    assert collect_sorted(labelled_df) == sorted(
        (node, min(nodes)) for nodes in components for node in nodes
    )


@pytest.mark.parametrize("members_per_task", [50, 10_000])
def test_greedy_set_cover_matches_sequential_result(spark, members_per_task):
    rng = random.Random(2)
    sets = {
        set_id: {start + rng.randrange(14) for _ in range(rng.randint(1, 9))}
        for set_id, start in enumerate(rng.choices(range(150), k=120))
    }
    selected_df = greedy_set_cover(
        make_memberships(spark, sets), ["item"], members_per_task
    )
    assert collect_sorted(selected_df) == sorted(zip(sequential_greedy(sets)))


def test_keeps_one_of_two_mutually_redundant_sets(spark):
    sets = {
        1: {0, *range(10, 18)},
        2: {0, *range(20, 24)},
        **{3 + n: {10 + n, 14 + n, 20 + n, 30 + n} for n in range(4)},
    }
    assert sequential_greedy(sets) == set(sets)
    selected_ids = {
        set_id
        for (set_id,) in collect_sorted(
            drop_redundant_sets(make_memberships(spark, sets), ["item"])
        )
    }
    assert_minimal_cover(sets, selected_ids)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_polling_set_covers_all_locations_without_redundant_stations(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    coverage_sql = f"""
        SELECT geohash, station_ord, list(entry_id) AS entries
        FROM ({places.STATIONS_WITHIN_RADIUS_SQL}) JOIN stations USING (geohash) GROUP BY ALL"""
    stations = {
        row["geohash"]: row for row in run_sql(data_dir, coverage_sql).to_pylist()
    }
    result = places.minimal_polling_set(spark, data_dir).collect()
    assert {row.geohash: row.n_covered for row in result if row.n_covered} == {
        geohash: len(row["entries"]) for geohash, row in stations.items()
    }
    assert_minimal_cover(
        {row["station_ord"]: set(row["entries"]) for row in stations.values()},
        {stations[row.geohash]["station_ord"] for row in result if row.is_chosen},
    )
