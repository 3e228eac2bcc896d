"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.keyed import skew_join
from stationlake.session import map_partitions, materialize, estimate_num_tasks

EDGES_PER_TASK = 1_000_000
_LABEL_SCHEMA = "node bigint, component bigint"


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add `component` to `nodes`: the smallest node id reachable via edges (`node`, `other`).

    Edges are range-partitioned with a target size of `edges_per_task`, and each task contracts its
    own partition. Only nodes that span partitions produce edges for the next, much smaller, graph.
    When nearby nodes have nearby ids, this converges in a few rounds for paths of any length.
    """
    labels = _label_graph(edges, edges_per_task)
    return skew_join(nodes, labels, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids in a (2, n) edge array and the smallest id in each node's component.

    Uses vectorised union-find: link roots and compress paths until no edge connects two trees.
    """
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return node_ids, node_ids[parent]


def _label_graph(edges: DataFrame, edges_per_task: int) -> DataFrame:
    edges = materialize(edges.select("node", "other"))
    n_tasks = estimate_num_tasks(edges, edges_per_task)
    if n_tasks == 1:
        return map_partitions(edges.coalesce(1), _label_partition, _LABEL_SCHEMA)

    partitioned_edges = edges.repartitionByRange(n_tasks, "node", "other")
    local_labels = materialize(
        map_partitions(partitioned_edges, _label_partition, _LABEL_SCHEMA)
    )
    min_labels = local_labels.groupBy("node").agg(F.min("component").alias("least"))
    contracted_edges = (
        skew_join(local_labels, min_labels, ["node"])
        .filter("component != least")
        .selectExpr("component AS node", "least AS other")
        .distinct()
    )
    roots = min_labels.selectExpr("node AS member", "least AS node")
    return with_components(roots, contracted_edges, edges_per_task).selectExpr(
        "member AS node", "component"
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, components = find_local_components(np.concatenate(edge_arrays, axis=1))
        yield pa.record_batch({"node": nodes, "component": components})
