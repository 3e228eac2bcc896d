"""Detect near-duplicate embeddings using a forest of random-projection spill trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    from_lists,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    to_lists,
)
from stationlake.llm.frames import (
    Batches,
    Columns,
    ScratchSpace,
    join_side_table,
    map_batches,
)
from stationlake.llm.tiles import compare_in_buckets
from stationlake.operators.components import find_local_components, with_components
from stationlake.operators.keyed import skew_join
from stationlake.session import materialize

_N_DIRECTIONS = 1024
_VALID_EMBEDDING_FILTER = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def find_similar_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    leaf_size: int = 128,
    spill: float = 0.5,
    max_miss: float = 1e-3,
    vectors_per_block: int = 512,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Vectors with the same `label` are linked if their double-precision cosine similarity is at
    least `threshold`. The smallest `vec_id` in each connected component is its id and is kept.

    Each tree node splits its vectors by its own random hyperplane, and vectors near the plane go
    to both children; `spill` is the width of that zone relative to the distance at the threshold.
    Each label's trees are deep enough for leaves of about `leaf_size`, and numerous enough that a
    pair at the threshold shares no leaf with probability at most `max_miss`. All pairs in a leaf
    are compared, in tiles for large leaves, and a pair is counted only in its first shared leaf.

    A vector has no links if it or its label is null, if it is zero or empty, or if it has a null
    or non-finite element. Vectors of different dimensions are never linked. A duplicate row counts
    as an additional copy. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vectors = embeddings.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), "label", "embedding"
    )
    distinct_vectors = (
        vectors.filter(_VALID_EMBEDDING_FILTER)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("forest", F.xxhash64("label", F.size("embedding")))
    )
    assign_leaves = partial(
        _assign_leaves,
        threshold=threshold,
        leaf_size=leaf_size,
        spill=spill,
        miss=max_miss,
    )
    with ScratchSpace(embeddings.sparkSession) as scratch:
        distinct_vectors = scratch.store(distinct_vectors)
        forest_sizes = scratch.store(
            distinct_vectors.groupBy("forest").agg(F.count("*").alias("size"))
        )
        with_sizes = join_side_table(
            distinct_vectors.select("id", "embedding", "forest"),
            forest_sizes,
            "forest",
            "inner",
        )
        leaves = scratch.store(
            map_batches(with_sizes, assign_leaves, "id bigint, leaves array<bigint>")
        )
        members = leaves.select(
            F.explode("leaves").alias("bucket"),
            "id",
            F.lit(1 / vectors_per_block).alias("load"),
            F.lit(False).alias("settled"),
        )
        matches = compare_in_buckets(
            members,
            distinct_vectors.select("id", "copies", "embedding").join(leaves, "id"),
            partial(_link_tile, threshold=threshold),
            "node bigint, other bigint, n_found bigint",
        )
        matches = scratch.store(matches)

        nodes = distinct_vectors.selectExpr(
            "label", "embedding", "id AS node", "copies"
        )
        nodes = nodes.join(
            matches.groupBy("node").agg(F.sum("n_found").alias("n")), "node", "left"
        )
        edges = matches.filter("node != other").select("node", "other").distinct()
        clustered = skew_join(
            vectors, with_components(nodes, edges), ["label", "embedding"], "left"
        )
        result = clustered.selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(n, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        return materialize(result.withColumn("kept", F.expr("vec_id = component_id")))


def compute_forest_params(
    n_vectors: int, threshold: float, leaf_size: int, spill: float, max_miss: float
) -> tuple[int, int, float]:
    """Return the tree count, tree depth and spill margin for a forest of `n_vectors` vectors.

    Along a Gaussian direction, the midpoint and difference of two unit vectors project to
    independent normals. A split separates the pair only if the difference spans the spill zone.
    """
    normal = NormalDist()
    distance = math.sqrt(2 - 2 * threshold)
    margin = spill * distance / 2
    if n_vectors <= leaf_size:
        return 1, 0, margin
    depth = math.ceil(math.log(leaf_size / n_vectors) / math.log(normal.cdf(margin)))
    expected_excess = 2 * distance * (normal.pdf(spill) - spill * normal.cdf(-spill))
    separation_prob = expected_excess * normal.pdf(0) / math.sqrt((1 + threshold) / 2)
    return (
        math.ceil(math.log(max_miss) / math.log1p(-((1 - separation_prob) ** depth))),
        depth,
        margin,
    )


def _assign_leaves(
    batches: Batches, threshold: float, leaf_size: int, spill: float, miss: float
) -> Iterator[Columns]:
    """Yield each vector's leaf ids. Node ids determine directions, so trees need not be stored."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            directions = np.random.default_rng(dim).standard_normal(
                (_N_DIRECTIONS, dim)
            )
            forest_sizes = rows["size"].to_numpy()
            for size in np.unique(forest_sizes).tolist():
                group = rows.filter(forest_sizes == size)
                forest_params = compute_forest_params(
                    size, threshold, leaf_size, spill, miss
                )
                yield group["id"], _traverse_forest(group, directions, *forest_params)


def _traverse_forest(
    batch: pa.RecordBatch,
    directions: np.ndarray,
    n_trees: int,
    depth: int,
    margin: float,
) -> pa.Array:
    vectors = _normalize_vectors(batch)
    leaf_rows, leaves = [], []
    for tree in range(n_trees):
        row_idx = np.arange(len(batch))
        node_ids = mix64(batch["forest"].to_numpy() + tree)
        for _ in range(depth):
            projection = np.einsum(
                "ij,ij->i", vectors[row_idx], directions[node_ids % _N_DIRECTIONS]
            )
            left = projection <= margin
            right = projection >= -margin
            row_idx = np.concatenate([row_idx[left], row_idx[right]])
            node_ids = mix64(np.concatenate([node_ids[left] + 1, node_ids[right] + 2]))
        leaf_rows.append(row_idx)
        leaves.append(node_ids.view(np.int64))
    leaf_rows = np.concatenate(leaf_rows)
    leaves_by_row = np.concatenate(leaves)[np.argsort(leaf_rows, kind="stable")]
    return to_lists(leaves_by_row, sizes_to_offsets(np.bincount(leaf_rows)))


def _normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
    vectors = (
        from_lists(batch["embedding"])[0].astype(np.float64).reshape(len(batch), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _link_tile(
    tile: pa.RecordBatch, n_left: int, threshold: float
) -> Iterator[Columns]:
    """Yield vector ids, local component roots and link counts for links first seen in this leaf."""
    vectors = _normalize_vectors(tile)
    if n_left == len(tile):
        links = np.argwhere(np.triu(vectors @ vectors.T >= threshold, 1)).T
    else:
        links = (
            np.argwhere(vectors[:n_left] @ vectors[n_left:].T >= threshold)
            + [0, n_left]
        ).T
    if links.size:
        links = links[:, ~_shares_earlier_leaf(tile, links)]
    if links.size:
        rows, roots = find_local_components(links)
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, links.ravel(), copies[links[::-1]].ravel())
        yield ids[rows], ids[roots], link_counts[rows]


def _shares_earlier_leaf(tile: pa.RecordBatch, links: np.ndarray) -> np.ndarray:
    """Return a mask of the row pairs that also share a leaf with a smaller id than this tile's."""
    rows, endpoints = np.unique(links, return_inverse=True)
    leaves, offsets = from_lists(tile["leaves"].take(rows))
    is_earlier = leaves < tile["bucket"][0].as_py()
    distinct_leaves, columns = np.unique(leaves[is_earlier], return_inverse=True)
    membership = np.zeros((len(rows), len(distinct_leaves)), np.float32)
    membership[sizes_to_group_ids(np.diff(offsets))[is_earlier], columns] = 1
    return (membership @ membership.T)[tuple(endpoints.reshape(2, -1))] > 0
