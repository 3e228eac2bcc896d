"""Exact geospatial nearest-neighbour and radius joins, built from equi-joins on grid cells.

Points have the columns `lat` and `lon`; sites have `site_lat` and `site_lon`. All must be valid
coordinates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stationlake.functions import grid
from stationlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from stationlake.functions.grid import DISTANCE_TOLERANCE_KM
from stationlake.operators.keyed import skew_join, top_per_key
from stationlake.session import materialize

SITE_COLUMNS = ("site_lat", "site_lon")

# Cells at these grid levels are about 1600 km, 200 km, 25 km, 3 km, 400 m, 50 m and 6 m wide.
_LEVELS = (3, 6, 9, 12, 15, 18, 21)
_TILE_LEVEL = 9
_FIRST_LEVEL_CELLS = 256
_SITES_PER_CELL = 128
# Cells at these levels are about 3 km, 800 m, 200 m, 50 m and 12 m wide.
_REFINING_LEVELS = (12, 14, 16, 18, 20)
# Upper bound on the distance from a point to its cell centre at the first refining level.
_REFINING_START_KM = 3.0
_POINTS_PER_CELL = 32
_SEARCH_CELL_COLUMNS = ("_x", "_y", "_z")


def join_within_radius(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per point-site pair at most `radius_km` apart, with its `distance_km`."""
    return (
        skew_join(*_assign_search_cells(points, sites, radius_km), _SEARCH_CELL_COLUMNS)
        .drop(*_SEARCH_CELL_COLUMNS)
        .withColumn("distance_km", haversine_km("lat", "lon", *SITE_COLUMNS))
        .filter(F.col("distance_km") <= radius_km)
    )


def semi_join_within_radius(
    points: DataFrame, sites: DataFrame, radius_km: float, matching: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct points that have a site within `radius_km` with equal `matching` columns.

    A semi join stops at the first match, which avoids generating every pair in dense areas.
    """
    is_within_radius = haversine_km("lat", "lon", *SITE_COLUMNS) <= radius_km
    point_cells, site_cells = _assign_search_cells(points, sites, radius_km)
    matched = skew_join(
        point_cells,
        site_cells,
        [*_SEARCH_CELL_COLUMNS, *matching],
        "semi",
        is_within_radius,
    )
    return matched.drop(*_SEARCH_CELL_COLUMNS).distinct()


def find_candidate_cell_pairs(
    points: DataFrame, cell_km: float, radius_km: float
) -> DataFrame:
    """Return the cell pairs (`cell`, `other`) whose points may be within `radius_km` of each other.

    Cells come from `grid.clique_cell_id(cell_km)`. `is_certain` means that all their point pairs
    are in range. Self-pairs are included, and the number of pairs per cell is bounded regardless
    of the number of points.
    """
    point_caps = points.withColumn("spot", grid.point_cap())
    cell = grid.clique_cell_id(cell_km).alias("cell")
    cell_caps = point_caps.groupBy(cell).agg(grid.bounding_cap("spot").alias("cap"))
    cells = materialize(_with_centre(cell_caps))
    maybe_in_range, fully_in_range = grid.caps_within_radius(
        "cap", "other_cap", radius_km
    )
    return (
        join_within_radius(
            cells, cells.toDF("other", "other_cap", *SITE_COLUMNS), radius_km + cell_km
        )
        .filter(maybe_in_range)
        .select("cell", "other", fully_in_range.alias("is_certain"))
    )


def count_within_radius(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return the distinct sites that have points within `radius_km`, with the count in `n_within`.

    Cells fully in range contribute a pre-aggregated count. Only cells on the boundary of the search
    circle are subdivided, level by level, so a site needs about sqrt(n) comparisons for n densely
    packed points.
    """
    point_grid = with_grid_cell(points.select("lat", "lon"), "lat", "lon")
    levels = choose_refining_levels(point_grid) or _REFINING_LEVELS[:1]
    maybe_in_range, fully_in_range = grid.caps_within_radius("cap", "_site", radius_km)

    def aggregate_cells(parent_level: int, level: int) -> DataFrame:
        parent = grid.parent_cell_id("_cell", parent_level)
        child = grid.parent_cell_id("_cell", level)
        return point_grid.groupBy(parent.alias("_rim"), child.alias("_part")).agg(
            grid.bounding_cap("_spot").alias("cap"), F.count("*").alias("_n")
        )

    partial_counts, boundary_cells = [], None
    for parent_level, level in zip((0, *levels), levels):
        if boundary_cells is None:
            pairs = join_within_radius(
                _with_centre(aggregate_cells(0, level)),
                sites,
                radius_km + _REFINING_START_KM,
            )
        else:
            pairs = skew_join(
                boundary_cells, aggregate_cells(parent_level, level), ["_rim"]
            )
        pairs = pairs.withColumn("_site", grid.point_cap(*SITE_COLUMNS))
        partial_counts.append(pairs.filter(fully_in_range).select(*sites.columns, "_n"))
        boundary_cells = pairs.filter(maybe_in_range & ~fully_in_range).selectExpr(
            *sites.columns, "_part AS _rim"
        )
    leaf_points = point_grid.select(
        "lat", "lon", grid.parent_cell_id("_cell", levels[-1]).alias("_rim")
    )
    matched = skew_join(boundary_cells, leaf_points, ["_rim"]).filter(
        haversine_km("lat", "lon", *SITE_COLUMNS) <= radius_km
    )
    all_counts = reduce(
        DataFrame.union, partial_counts, matched.selectExpr(*sites.columns, "1L AS _n")
    )
    return all_counts.groupBy(*sites.columns).agg(F.sum("_n").alias("n_within"))


def with_grid_cell(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add each coordinate's point cap as `_spot` and its finest-level grid cell as `_cell`."""
    return df.withColumns(
        {"_spot": grid.point_cap(lat, lon), "_cell": grid.cell_id(lat, lon)}
    )


def choose_refining_levels(
    gridded: DataFrame, within: Sequence[str] = ()
) -> Sequence[int]:
    """Return the grid levels needed to split dense cells per `within` group, if any are dense."""
    level_stats = _collect_cell_stats(gridded, _REFINING_LEVELS, within)
    dense_depths = [row.depth for row in level_stats if row.crowd > _POINTS_PER_CELL]
    return _REFINING_LEVELS[: max(dense_depths) + 2] if dense_depths else ()


def join_nearest(
    points: DataFrame, sites: DataFrame, tie_break: str, count: int = 1
) -> DataFrame:
    """Join points with distinct coordinates to their `count` nearest sites, at any distance.

    Adds `distance_km` and `site_rank`; ties are broken by the site column `tie_break`. If there
    are no sites, each point gets one row with null site columns. Both inputs are read more than
    once, so materialise them first if they are expensive to compute.

    Points are grouped into tiles. For each tile, the search descends the grid of site cells and
    prunes those that cannot contain a nearest site for any of its points. It goes deeper when
    sites are dense, so each point is compared with few sites in both dense and sparse areas.
    """
    point_grid = with_grid_cell(points, "lat", "lon")
    site_grid = with_grid_cell(sites, *SITE_COLUMNS)
    levels = _choose_grid_levels(sites)

    def build_point_tiles(level: int) -> DataFrame:
        tile = grid.parent_cell_id("_cell", level).alias("_tile")
        return point_grid.groupBy(tile).agg(
            grid.bounding_cap("_spot").alias("_tile_cap")
        )

    def build_site_cells(level: int) -> DataFrame:
        cell = grid.parent_cell_id("_cell", level).alias("_cell")
        return site_grid.groupBy(cell).agg(grid.bounding_cap("_spot").alias("_cap"))

    def refine_candidates(
        pairs: DataFrame, children: DataFrame, parent_level: int
    ) -> DataFrame:
        is_child = grid.parent_cell_id("_cell", parent_level) == F.col("_parent")
        return _prune_candidate_cells(pairs.join(children, is_child), count)

    pairs = build_point_tiles(_TILE_LEVEL).withColumn(
        "_parent", grid.parent_cell_id("_tile", 0)
    )
    for parent_level, level in zip((0, *levels), levels):
        if level > _TILE_LEVEL:
            is_subtile = grid.parent_cell_id("_tile", parent_level) == F.col("_whole")
            pairs = pairs.selectExpr("_tile AS _whole", "_parent").join(
                build_point_tiles(level), is_subtile
            )
        pairs = refine_candidates(
            pairs, build_site_cells(level), parent_level
        ).selectExpr("_tile", "_tile_cap", "_cell AS _parent")
    # Among sites with identical coordinates, only the first `count` can appear in the result.
    eligible_sites = top_per_key(site_grid, SITE_COLUMNS, [tie_break], count, "_rank")
    candidates = refine_candidates(
        pairs, eligible_sites.withColumnRenamed("_spot", "_cap"), levels[-1]
    )

    tiled_points = point_grid.select(
        *points.columns, grid.parent_cell_id("_cell", levels[-1]).alias("_tile")
    )
    distances = (
        skew_join(
            tiled_points,
            candidates.selectExpr("_tile", *sites.columns),
            ["_tile"],
            "left",
        )
        .drop("_tile")
        .withColumn("distance_km", haversine_km("lat", "lon", *SITE_COLUMNS))
    )
    return top_per_key(
        distances, ["lat", "lon"], ["distance_km", tie_break], count, "site_rank"
    )


def _assign_search_cells(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Assign each site to its cell, and each point to every cell its search circle may overlap.

    Cells are as wide as the circle's diameter, so each point needs two cells along each axis.
    """
    width = 2 * (radius_km + DISTANCE_TOLERANCE_KM) / EARTH_RADIUS_KM
    for name, position in zip(_SEARCH_CELL_COLUMNS, grid.unit_vector("lat", "lon")):
        lower = f"floor({position} / {width}D - 0.5)"
        points = points.selectExpr(
            "*", f"explode(array({lower}, {lower} + 1)) AS {name}"
        )
    site_axes = zip(_SEARCH_CELL_COLUMNS, grid.unit_vector(*SITE_COLUMNS))
    return points, sites.selectExpr(
        "*", *(f"floor({p} / {width}D) AS {name}" for name, p in site_axes)
    )


def _with_centre(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "*",
        "degrees(atan2(cap.z, hypot(cap.x, cap.y))) AS lat",
        "degrees(atan2(cap.y, cap.x)) AS lon",
    )


def _collect_cell_stats(
    gridded: DataFrame, levels: Sequence[int], within: Sequence[str] = ()
) -> list[Row]:
    """Collect the non-empty cell count (`n_cells`) and max rows per cell (`crowd`) by `depth`."""
    cells = F.array(*(grid.parent_cell_id("_cell", level) for level in levels))
    return (
        gridded.select(*within, F.posexplode(cells).alias("depth", "cell"))
        .groupBy(*within, "depth", "cell")
        .count()
        .groupBy("depth")
        .agg(F.count("*").alias("n_cells"), F.max("count").alias("crowd"))
        .collect()
    )


def _choose_grid_levels(sites: DataFrame) -> Sequence[int]:
    """Return the levels from the finest one with few cells to the first with no dense cells."""
    level_stats = _collect_cell_stats(
        sites.select(
            *SITE_COLUMNS, grid.cell_id(*SITE_COLUMNS).alias("_cell")
        ).distinct(),
        _LEVELS,
    )
    tile_depth = _LEVELS.index(_TILE_LEVEL)
    coarse_depths = [
        row.depth for row in level_stats if row.n_cells <= _FIRST_LEVEL_CELLS
    ]
    dense_depths = [row.depth for row in level_stats if row.crowd > _SITES_PER_CELL]
    first_depth = min(max(coarse_depths, default=0), tile_depth)
    last_depth = max(max(dense_depths, default=0) + 1, tile_depth)
    return _LEVELS[first_depth : last_depth + 1]


def _prune_candidate_cells(pairs: DataFrame, count: int) -> DataFrame:
    """Drop cells that are guaranteed to be farther than `count` others from every point in a tile."""
    min_distance, max_distance = grid.distance_bounds("_tile_cap", "_cap")
    distance_limit = f"""nth_value(_most, {count}) OVER (
        PARTITION BY _tile ORDER BY _most ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    return (
        pairs.withColumns({"_least": min_distance, "_most": max_distance})
        .selectExpr("*", f"{distance_limit} AS _limit")
        .filter(f"_limit IS NULL OR _least <= _limit + {DISTANCE_TOLERANCE_KM}D")
    )
