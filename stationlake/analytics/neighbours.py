"""Spatial outlier detection: compare each temperature with the exact median of nearby stations.

Joining every reading to every neighbour is quadratic in dense areas. Instead, stations are bucketed
into small grid cells, and per-cell aggregates rule out nearly all readings. The remaining outlier
candidates in a cell share one list of possible neighbours, of which only the middle values affect
the median. Where candidates are dense, the list is refined over progressively smaller tiles. Each
level resolves more readings as in or out of range and so can prune more, until only the two or
three middle values remain for each coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.analytics.network import COVERAGE_RADIUS_KM
from stationlake.functions import grid
from stationlake.functions.geo import haversine_km
from stationlake.functions.measures import is_plausible
from stationlake.functions.times import DAY, time_bucket
from stationlake.operators.coordinates import filter_valid_coordinates
from stationlake.operators.keyed import join_dimension, skew_join
from stationlake.operators.proximity import (
    SITE_COLUMNS,
    find_candidate_cell_pairs,
    with_grid_cell,
    choose_refining_levels,
)
from stationlake.schemas import COORDINATE_KEY, READING_KEY
from stationlake.session import materialize, estimate_num_tasks

_CELLS_PER_RADIUS = 3
# At this grid level a region is 64 cells wide, so a cell's neighbours mostly fall in one region.
_REGION_LEVEL = 15
_READINGS_PER_TASK = 200_000
_CELL_TIME_KEY = ("cell", "datetime")
_COORDINATE_TIME_KEY = (*COORDINATE_KEY, "datetime")


def neighbour_check(
    current_readings: DataFrame,
    stations: DataFrame,
    radius_km: float = COVERAGE_RADIUS_KM,
    min_neighbours: int = 3,
    tolerance: float = 8.0,
) -> DataFrame:
    """Find temperatures more than `tolerance` from the neighbour median at the same timestamp."""

    def is_outlier_candidate(value_col: str) -> Column:
        # If the median differs by more than `tolerance`, so do at least half the neighbours.
        sum_squared_diffs = F.expr(
            f"squares - 2 * {value_col} * total + n * {value_col} * {value_col}"
        )
        neighbour_count_bound = F.greatest(
            F.col("n_certain") - 1, F.lit(min_neighbours)
        )
        return sum_squared_diffs >= neighbour_count_bound / 2 * tolerance**2

    def get_value_excluding_self(index: Column) -> Column:
        # A reading is not its own neighbour, so shift the index by one from its value onwards.
        value = F.get("middle", index)
        return F.when(value < F.col("temperature"), value).otherwise(
            F.get("middle", index + 1)
        )

    cell_km = radius_km / _CELLS_PER_RADIUS
    cell = grid.clique_cell_id(cell_km).alias("cell")
    station_cells = filter_valid_coordinates(stations).select(
        "geohash", *COORDINATE_KEY, cell
    )
    cell_pairs = materialize(
        find_candidate_cell_pairs(station_cells, cell_km, radius_km)
    )
    valid_readings = current_readings.filter(is_plausible("temperature")).select(
        *READING_KEY, "temperature"
    )
    valid_readings = materialize(
        join_dimension(
            valid_readings, station_cells, "geohash", "inner", spread_by="datetime"
        )
    )

    candidate_cells = _aggregate_neighbourhood_stats(valid_readings, cell_pairs).filter(
        (F.col("n") > min_neighbours)
        & (is_outlier_candidate("low") | is_outlier_candidate("high"))
    )
    candidates = materialize(
        skew_join(
            valid_readings,
            candidate_cells,
            _CELL_TIME_KEY,
            "semi",
            is_outlier_candidate("temperature"),
        )
    )
    median = (
        get_value_excluding_self(F.lit(0))
        + get_value_excluding_self(F.size("middle") - 2)
    ) / 2
    return (
        skew_join(
            candidates,
            _compute_neighbourhood_middle_values(
                candidates, cell_pairs, valid_readings, radius_km
            ),
            _COORDINATE_TIME_KEY,
        )
        .select(
            *READING_KEY,
            "temperature",
            "n_neighbours",
            median.alias("neighbour_median"),
        )
        .withColumn(
            "deviation", F.round(F.col("temperature") - F.col("neighbour_median"), 4)
        )
        .filter(
            (F.col("n_neighbours") >= min_neighbours) & (F.abs("deviation") > tolerance)
        )
    )


def _aggregate_neighbourhood_stats(
    valid_readings: DataFrame, cell_pairs: DataFrame
) -> DataFrame:
    """Compute each cell's min and max, and sums over all possibly in-range readings, per timestamp.

    A cell's totals are shuffled once to each region in range, then exploded to neighbouring cells
    and summed within the partition. The exploded rows are never shuffled, and each task aggregates
    whole region-days.
    """
    cell_totals = valid_readings.groupBy(*_CELL_TIME_KEY).agg(
        F.count("*").alias("n"),
        F.sum("temperature").alias("total"),
        F.expr("sum(temperature * temperature) AS squares"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
    )
    region = grid.parent_cell_id("cell", _REGION_LEVEL).alias("region")
    adjacency_lists = cell_pairs.groupBy("other", region).agg(
        F.collect_list(F.struct("cell", "is_certain")).alias("partners")
    )
    # A sort-merge join keeps a cell's rows adjacent, so their identical `partners` compress well.
    return (
        skew_join(
            cell_totals.withColumnRenamed("cell", "other"),
            adjacency_lists.hint("merge"),
            ["other"],
        )
        .withColumn("day", time_bucket("datetime", DAY))
        .repartition(
            estimate_num_tasks(valid_readings, _READINGS_PER_TASK), "region", "day"
        )
        .select("*", F.inline("partners"))
        .groupBy("region", "day", *_CELL_TIME_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
            F.expr("sum(n) FILTER (WHERE is_certain) AS n_certain"),
            F.expr("min(low) FILTER (WHERE cell = other) AS low"),
            F.expr("max(high) FILTER (WHERE cell = other) AS high"),
        )
        .drop("region", "day")
    )


def _compute_neighbourhood_middle_values(
    candidates: DataFrame,
    cell_pairs: DataFrame,
    valid_readings: DataFrame,
    radius_km: float,
) -> DataFrame:
    """Return the `middle` in-range temperatures for each candidate coordinate and timestamp.

    The candidate's own reading counts as in range.
    """
    candidate_cell_pairs = skew_join(
        candidates.select(*_CELL_TIME_KEY).distinct(), cell_pairs, ["cell"]
    )
    readings = valid_readings.select(
        *_CELL_TIME_KEY, *COORDINATE_KEY, "temperature"
    ).toDF("other", "datetime", *SITE_COLUMNS, "neighbour")
    tile_keys = [*_CELL_TIME_KEY, "tile"]
    neighbours = skew_join(readings, candidate_cell_pairs, ["other", "datetime"]).drop(
        "other"
    )
    neighbours = _trim_extremes(
        neighbours.withColumns({"tile": F.expr("0L"), "trim": F.expr("0L")}), tile_keys
    )

    points = with_grid_cell(
        candidates.select("cell", *_COORDINATE_TIME_KEY).distinct(), *COORDINATE_KEY
    )
    parent_level = 0
    for level in choose_refining_levels(points, within=["datetime"]):
        child_tiles = points.groupBy(
            *_CELL_TIME_KEY,
            grid.parent_cell_id("_cell", parent_level).alias("tile"),
            grid.parent_cell_id("_cell", level).alias("part"),
        ).agg(grid.bounding_cap("_spot").alias("cap"))
        possibly_in_range, certainly_in_range = grid.caps_within_radius(
            "cap", "site", radius_km
        )
        child_neighbours = (
            skew_join(neighbours, child_tiles, tile_keys)
            .withColumn("site", grid.point_cap(*SITE_COLUMNS))
            .filter(possibly_in_range)
            .withColumns(
                {
                    "tile": F.col("part"),
                    "is_certain": F.col("is_certain") | certainly_in_range,
                }
            )
        )
        neighbours = materialize(
            _trim_extremes(child_neighbours.select(*neighbours.columns), tile_keys)
        )
        parent_level = level

    points = points.select(
        "cell",
        *_COORDINATE_TIME_KEY,
        grid.parent_cell_id("_cell", parent_level).alias("tile"),
    )
    in_range = skew_join(neighbours, points, tile_keys).filter(
        haversine_km(*COORDINATE_KEY, *SITE_COLUMNS) <= radius_km
    )
    return (
        _trim_extremes(
            in_range.withColumn("is_certain", F.lit(True)), _COORDINATE_TIME_KEY
        )
        .groupBy(*_COORDINATE_TIME_KEY)
        .agg(
            F.sort_array(F.collect_list("neighbour")).alias("middle"),
            (F.count("*") + 2 * F.max("trim") - 1).alias("n_neighbours"),
        )
    )


def _trim_extremes(
    neighbours: DataFrame, keys: tuple[str, ...] | list[str]
) -> DataFrame:
    """Symmetrically trim the readings known to be in range, adding the per-tail count to `trim`.

    Trimmed readings cannot be among the middle three, whichever uncertain readings are in range.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("is_certain"), "neighbour")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "rank": F.row_number().over(rank_window),
        "n_certain": F.count_if("is_certain").over(unbounded_window),
        "n_doubtful": F.count_if(~F.col("is_certain")).over(unbounded_window),
    }
    return (
        neighbours.withColumns(window_columns)
        .withColumn("more", F.expr("greatest((n_certain - n_doubtful) div 2 - 1, 0)"))
        .filter("NOT is_certain OR (rank > more AND rank <= n_certain - more)")
        .withColumn("trim", F.col("trim") + F.col("more"))
        .select(*neighbours.columns)
    )
