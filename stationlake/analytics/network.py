"""Station network analysis: location coverage and station redundancy.

`locations` must have valid `lat` and `lon` columns. `stations` holds catalogue rows; stations
without valid coordinates are ignored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.grid import DISTANCE_TOLERANCE_KM, clique_cell_id
from stationlake.functions.times import HISTORY_SPAN, in_trailing_window
from stationlake.operators.clusters import with_clusters
from stationlake.operators.coordinates import filter_valid_coordinates
from stationlake.operators.keyed import first_per_key, skew_join
from stationlake.operators.proximity import (
    SITE_COLUMNS,
    count_within_radius,
    join_within_radius,
)
from stationlake.operators.set_cover import greedy_set_cover, drop_redundant_sets
from stationlake.operators.stations import get_station_sites
from stationlake.schemas import COORDINATE_KEY, MEASURES
from stationlake.session import materialize

# A station covers all locations within this distance.
COVERAGE_RADIUS_KM = 15.0
# Stations within this distance can serve as fallbacks for each other.
LINK_KM = 10.0
_PAIRS_PER_ROW = 32


def get_active_stations(
    stations: DataFrame, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return stations with any non-null measure (including NaN) in the 48 hours up to `as_of`."""
    active_geohashes = (
        readings.filter(in_trailing_window("datetime", as_of, HISTORY_SPAN))
        .filter(" OR ".join(f"{measure} IS NOT NULL" for measure in MEASURES))
        .select("geohash")
        .distinct()
    )
    return materialize(stations.join(active_geohashes, "geohash", "semi"))


def stations_within_radius(
    locations: DataFrame, stations: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Return one row per location-station pair within `radius_km`, with its `distance_km`."""
    return join_within_radius(locations, get_station_sites(stations), radius_km).drop(
        *SITE_COLUMNS
    )


def station_clusters(stations: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """Cluster stations by single linkage, labelling each cluster with its lowest `station_ord`."""
    valid_stations = filter_valid_coordinates(stations).select(
        "geohash", "station_ord", *COORDINATE_KEY
    )
    members = materialize(with_clusters(valid_stations, link_km))
    clusters = members.groupBy("cluster").agg(
        F.min("station_ord").alias("cluster_ord"), F.count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, ["cluster"]).select(
        "geohash", "cluster_ord", "cluster_size"
    )


def select_polling_stations(
    locations: DataFrame, stations: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Select a small set of stations that covers every distinct location with a station in range.

    Returns `n_covered` and `is_chosen` for every station. Uses greedy set cover, then prunes
    redundant stations. For dense inputs, the first selections use coverage counts alone, until the
    number of remaining location-station pairs is proportional to the input size.
    """
    sites = get_station_sites(stations)
    # Co-located stations cover the same locations, so only the lowest `station_ord` is a candidate.
    candidate_sites = materialize(
        sites.groupBy(*SITE_COLUMNS).agg(F.min("station_ord").alias("set_id"))
    )
    # Sorting locations by whole degrees first keeps neighbours in the same task.
    binned_locations = materialize(
        locations.selectExpr(
            "floor(lat) AS band", "floor(lon) AS sector", *COORDINATE_KEY
        )
    )

    def build_memberships(items: DataFrame, sets: DataFrame) -> DataFrame:
        return join_within_radius(items, sets, radius_km).select(
            "set_id", *binned_locations.columns
        )

    max_pairs = _PAIRS_PER_ROW * (binned_locations.count() + candidate_sites.count())
    gains = coverage = materialize(
        count_within_radius(binned_locations, candidate_sites, radius_km)
    )
    uncovered = binned_locations
    selected_ids = candidate_sites.select("set_id").limit(0)
    while gains.agg(F.zeroifnull(F.sum("n_within"))).first()[0] > max_pairs:
        local_maxima = materialize(_find_local_gain_maxima(gains, radius_km))
        selected_ids = selected_ids.union(local_maxima.select("set_id"))
        covered = build_memberships(uncovered, local_maxima).select(*COORDINATE_KEY)
        uncovered = materialize(skew_join(uncovered, covered, COORDINATE_KEY, "anti"))
        gains = materialize(count_within_radius(uncovered, candidate_sites, radius_km))
    selected_ids = selected_ids.union(
        greedy_set_cover(
            materialize(build_memberships(uncovered, candidate_sites)),
            binned_locations.columns,
        )
    )

    cover = build_memberships(
        binned_locations, candidate_sites.join(selected_ids, "set_id", "semi")
    )
    chosen_stations = drop_redundant_sets(cover, binned_locations.columns).selectExpr(
        "set_id AS station_ord", "true AS is_chosen"
    )
    return (
        skew_join(sites, coverage, SITE_COLUMNS, "left")
        .join(chosen_stations, "station_ord", "left")
        .selectExpr("geohash", "n_within AS n_covered", "is_chosen")
        .fillna({"n_covered": 0, "is_chosen": False})
    )


def _find_local_gain_maxima(gains: DataFrame, radius_km: float) -> DataFrame:
    """Find sites that outrank, by marginal gain, every site whose coverage could overlap theirs.

    Greedy set cover is guaranteed to select these sites.
    """
    cell_km = radius_km / 3
    ranked_sites = gains.withColumnsRenamed(
        dict(zip(SITE_COLUMNS, COORDINATE_KEY))
    ).withColumns(
        {
            "cell": clique_cell_id(cell_km),
            "rank": F.expr("struct(-n_within AS loss, set_id)"),
        }
    )
    best_per_cell = first_per_key(ranked_sites, ["cell"], ["rank"]).select(
        *COORDINATE_KEY, "rank"
    )
    return (
        join_within_radius(
            best_per_cell,
            best_per_cell.toDF(*SITE_COLUMNS, "rival"),
            2 * (radius_km + DISTANCE_TOLERANCE_KM) + cell_km,
        )
        .groupBy(*COORDINATE_KEY, "rank")
        .agg(F.min("rival").alias("rival"))
        .filter("rank = rival")
        .select(*COORDINATE_KEY, "rank.set_id")
        .toDF(*SITE_COLUMNS, "set_id")
    )
