"""Single-linkage clustering of geographic points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions import grid
from stationlake.operators.components import EDGES_PER_TASK, with_components
from stationlake.operators.keyed import skew_join
from stationlake.operators.proximity import (
    find_candidate_cell_pairs,
    semi_join_within_radius,
)


def with_clusters(
    points: DataFrame, link_km: float, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a `cluster` id shared by points that are connected by hops of at most `link_km`.

    Graph nodes are grid cells small enough that all points in a cell are connected. Each cell has
    a bounded number of neighbours, so the edge count stays bounded in dense areas.
    """
    points_with_node = points.withColumn("node", grid.clique_cell_id(link_km))
    distinct_points = points_with_node.select("node", "lat", "lon").distinct()
    candidate_pairs = (
        find_candidate_cell_pairs(points, link_km, link_km)
        .filter("cell < other")
        .selectExpr("cell AS node", "other")
    )
    linked = semi_join_within_radius(
        skew_join(distinct_points, candidate_pairs, ["node"]),
        distinct_points.toDF("other", "site_lat", "site_lon"),
        link_km,
        matching=["other"],
    )
    edges = linked.select("node", "other").distinct()
    labelled = with_components(points_with_node, edges, edges_per_task)
    return labelled.drop("node").withColumnRenamed("component", "cluster")
