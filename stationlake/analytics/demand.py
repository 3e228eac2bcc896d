"""Demand analytics: request locations, request volume and coverage by the station network."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import canonical_coordinate
from stationlake.functions.times import utc_day
from stationlake.operators.components import with_components
from stationlake.operators.coordinates import filter_valid_coordinates
from stationlake.operators.proximity import SITE_COLUMNS, semi_join_within_radius
from stationlake.operators.stations import find_nearest_stations, get_station_sites
from stationlake.schemas import COORDINATE_KEY
from stationlake.session import materialize

_CELL_COLUMNS = ["cell_lat", "cell_lon"]
# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15


def station_catchments(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate request counts, distinct coordinates and distances by nearest station."""
    demand = (
        find_nearest_stations(_count_requests_by_coordinate(requests), stations)
        .groupBy("geohash")
        .agg(
            F.sum("n").alias("n_requests"),
            F.count("*").alias("n_locations"),
            F.expr("sum(n * distance_km) / sum(n)").alias("mean_km"),
            F.max("distance_km").alias("max_km"),
        )
    )
    catchments = (
        filter_valid_coordinates(stations)
        .select("geohash")
        .join(demand, "geohash", "left")
    )
    return catchments.fillna({"n_requests": 0, "n_locations": 0})


def coverage_gaps(
    requests: DataFrame,
    stations: DataFrame,
    radius_km: float = 25.0,
    cells_per_degree: int = 2,
) -> DataFrame:
    """Find grid cells containing requests with no station within `radius_km`."""
    request_counts = _count_requests_by_coordinate(requests)
    covered = semi_join_within_radius(
        request_counts,
        get_station_sites(stations).select(*SITE_COLUMNS).distinct(),
        radius_km,
    )
    n_uncovered = F.sum("n") - F.coalesce(F.sum("n_covered"), F.lit(0))
    return (
        request_counts.unionByName(
            covered.withColumnRenamed("n", "n_covered"), allowMissingColumns=True
        )
        .groupBy(*_grid_cell_columns(cells_per_degree))
        .agg(F.sum("n").alias("n_requests"), n_uncovered.alias("n_uncovered"))
        .filter("n_uncovered > 0")
        .withColumn("uncovered_share", F.col("n_uncovered") / F.col("n_requests"))
    )


def request_hotspots(
    requests: DataFrame, cells_per_degree: int = 16, min_requests: int = 5
) -> DataFrame:
    """Find connected components of grid cells that each have at least `min_requests` requests.

    Each hotspot is identified by its first cell. Cells are adjacent if they share an edge or a
    corner, except across the antimeridian.
    """
    # Cell ids are row-major, with padding so that adjacency does not wrap between rows.
    stride = 360 * cells_per_degree + 2
    dense_cells = materialize(
        filter_valid_coordinates(requests)
        .groupBy(*_grid_cell_columns(cells_per_degree))
        .agg(
            F.count("*").alias("n"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
        .filter(F.col("n") >= min_requests)
        .withColumn(
            "node", F.col("cell_lat").cast("bigint") * stride + F.col("cell_lon")
        )
    )
    forward_neighbours = F.array(
        *(F.col("node") + offset for offset in (1, stride - 1, stride, stride + 1))
    )
    edges = dense_cells.select(
        "node", F.explode(forward_neighbours).alias("other")
    ).join(dense_cells.selectExpr("node AS other"), "other", "semi")
    return (
        with_components(dense_cells, edges)
        .groupBy("component")
        .agg(
            *(F.min_by(cell_col, "node").alias(cell_col) for cell_col in _CELL_COLUMNS),
            F.count("*").alias("n_cells"),
            F.sum("n").alias("n_requests"),
            (F.sum("lat") / F.sum("n")).alias("mean_lat"),
            (F.sum("lon") / F.sum("n")).alias("mean_lon"),
        )
        .drop("component")
    )


def approx_distinct_locations(requests: DataFrame) -> DataFrame:
    """Count daily requests and estimate distinct coordinates per day and trailing week.

    A single scan builds one HyperLogLog sketch per day; weekly estimates union seven sketches.
    """
    coordinate_hash = F.xxhash64(*canonical_coordinate().values())
    daily_sketches = (
        filter_valid_coordinates(requests)
        .groupBy(utc_day("requested_at").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(coordinate_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("day", "age").alias("utc_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("n"))).alias("n_requests"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "locations_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("locations_week"),
        )
        .filter(F.col("n_requests").isNotNull())
    )


def approx_most_requested_stations(
    calls: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return all stations with at least `min_share` of the calls, and none below half that share.

    Each task shuffles one frequent-items sketch instead of its keys. The count error is less than
    3 / `max_items_tracked` of all calls, which keeps it below a quarter of `min_share`.
    """
    max_items_tracked = math.ceil(12 / min_share)
    k = math.ceil(2 / min_share)
    top_k = F.expr(f"approx_top_k(geohash, {k}, {max_items_tracked})")
    return (
        calls.filter(F.col("geohash").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_calls"))
        .select(F.inline("top").alias("geohash", "estimated_calls"), "total_calls")
        .filter(F.col("estimated_calls") >= F.col("total_calls") * (0.75 * min_share))
    )


def _count_requests_by_coordinate(requests: DataFrame) -> DataFrame:
    return (
        filter_valid_coordinates(requests)
        .groupBy(*COORDINATE_KEY)
        .agg(F.count("*").alias("n"))
    )


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        F.floor(F.col(coordinate_col) * cells_per_degree).cast("int").alias(cell_col)
        for coordinate_col, cell_col in zip(COORDINATE_KEY, _CELL_COLUMNS)
    ]
