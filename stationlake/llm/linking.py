"""Cluster similar shingle sets using LSH banding, without enumerating all pairs in a bucket.

1. Deduplicate identical sets, so exact duplicates add no further work.
2. Compare the members of each band's bucket with the bucket's first member. This takes linear time
   and connects almost all of a large near-duplicate cluster.
3. If a bucket still spans multiple components, compare the members outside its largest component
   with all other members, in tiles. The result matches comparing every candidate pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import from_binary, sum_groups
from stationlake.llm.frames import Columns, ScratchSpace
from stationlake.llm.tiles import compare_in_buckets
from stationlake.operators.components import with_components
from stationlake.operators.keyed import first_per_key, skew_join

# Takes a tile and returns a predicate that marks which candidate rows may be similar to a given row.
CandidateFilter = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

SETS_PER_BLOCK = 256
_SHINGLES_PER_BLOCK = 500_000


def with_similarity_components(
    sketches: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
    *,
    n_bands: int,
    band_bytes: int,
    threshold: float,
    screen: CandidateFilter | None = None,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Add `component`, the smallest `id` reachable via edges of Jaccard similarity >= `threshold`.

    `sketches` is a materialized table with `id`, `n_shingles`, `digest` and `sketch`. Full sets are
    needed only where sketches collide: `load_sets` maps a materialized table of those `id`s to
    `id`, `shingles` and any columns that `screen` reads. Empty sets never match.
    """
    unique_sets = scratch.store(
        first_per_key(sketches.filter("n_shingles > 0"), ["digest"], ["id"])
    )
    followers = scratch.store(
        _get_bucket_followers(unique_sets, n_bands, band_bytes)
    ).withColumn(
        "load",
        F.greatest(
            F.col("n_shingles") / _SHINGLES_PER_BLOCK, F.lit(1 / sets_per_block)
        ),
    )
    candidates = scratch.store(
        followers.selectExpr("explode(array(id, leader)) AS id").distinct()
    )
    sets = scratch.store(load_sets(candidates))
    compare = partial(_link_tile, threshold=Fraction(str(threshold)), screen=screen)

    def find_edges(members: DataFrame, labelled_sets: DataFrame) -> DataFrame:
        edges = compare_in_buckets(
            members, labelled_sets, compare, "node bigint, other bigint"
        )
        return scratch.store(edges)

    leader_edges = find_edges(
        scratch.store(_build_star_buckets(followers)),
        sets.withColumn("label", F.col("id")),
    )
    labels = with_components(candidates.selectExpr("id AS node"), leader_edges)
    labels = scratch.store(labels.selectExpr("node AS id", "component AS label"))
    multi_label = scratch.store(
        _find_multi_label_buckets(skew_join(followers, labels, ["id"]))
    )
    cross_edges = find_edges(
        scratch.store(_merge_buckets_by_label(multi_label)),
        skew_join(sets, labels, ["id"]),
    )
    components = with_components(
        labels.selectExpr("id AS original", "label AS node"), cross_edges
    )

    canonical_ids = unique_sets.selectExpr("digest", "id AS original")
    with_canonical_id = skew_join(
        sketches.drop("sketch"), canonical_ids, ["digest"], "left"
    )
    return (
        skew_join(with_canonical_id, components.drop("node"), ["original"], "left")
        .withColumn("component", F.coalesce("component", "original", "id"))
        .drop("digest", "original")
    )


def _get_bucket_followers(
    sketches: DataFrame, n_bands: int, band_bytes: int
) -> DataFrame:
    """Return the non-leader members of each `bucket`, along with its `leader` (smallest id)."""
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", 1 + band * band_bytes, band_bytes)
        )
        for band in range(n_bands)
    ]
    members = sketches.select(
        "id", "n_shingles", F.explode(F.array(*buckets)).alias("bucket")
    )
    leaders = (
        members.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return skew_join(members, leaders, ["bucket"]).filter("id != leader")


def _build_star_buckets(followers: DataFrame) -> DataFrame:
    """Build one bucket per leader across all bands, so only leader-follower pairs are compared."""
    return followers.selectExpr(
        "leader AS bucket",
        "stack(2, id, load, true, leader, 1D, false) AS (id, load, settled)",
    ).distinct()


def _find_multi_label_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-label buckets, with each bucket's `top` label and `n_blocks`."""
    buckets = (
        members.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "label"))["label"].alias("top"),
            F.ceil(F.sum("load")).alias("n_blocks"),
            F.count("*").alias("n_labels"),
        )
        .filter("n_labels > 1")
    )
    return skew_join(members, buckets, ["bucket"]).selectExpr(
        "bucket", "id", "load", "label = top AS settled", "top", "n_blocks"
    )


def _merge_buckets_by_label(members: DataFrame) -> DataFrame:
    """Merge buckets that share a top label when doing so reduces the comparison cost.

    A large near-duplicate cluster produces a nearly identical bucket in every band. Merging these
    buckets means that its members are compared only once.
    """
    merge_plan = (
        members.groupBy("top", "id")
        .agg(F.max("load").alias("load"), F.expr("sum(load * n_blocks) AS work"))
        .groupBy("top")
        .agg(F.expr("sum(load) * ceil(sum(load)) < sum(work) AS pays"))
    )
    bucket = "IF(pays, xxhash64(top), bucket) AS bucket"
    return (
        skew_join(members, merge_plan, ["top"])
        .selectExpr(bucket, "id", "load", "settled")
        .distinct()
    )


def _link_tile(
    tile: pa.RecordBatch,
    n_left: int,
    threshold: Fraction,
    screen: CandidateFilter | None,
) -> Iterator[Columns]:
    """Yield a spanning forest of the labels connected by exact Jaccard similarity in one tile."""
    shingles, offsets = from_binary(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    encoded = pa.array(shingles).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    labels = tile["label"].to_numpy().copy()
    prefilter = screen(tile) if screen else None
    src_labels, dst_labels = [], []
    for row in range(n_left):
        start = n_left if n_left < len(tile) else row + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if prefilter and candidates.size:
            candidates = candidates[prefilter(row, candidates)]
        if not candidates.size:
            continue
        in_row_set = np.zeros(len(encoded.dictionary), bool)
        in_row_set[codes[offsets[row] : offsets[row + 1]]] = True
        bounds = offsets[candidates[0] : candidates[-1] + 2]
        intersection = sum_groups(
            in_row_set[codes[bounds[0] : bounds[-1]]], bounds - bounds[0]
        )
        intersection = intersection[candidates - candidates[0]]
        union = sizes[row] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        for label in set(labels[matches].tolist()):
            src_labels.append(max(label, labels[row]))
            dst_labels.append(min(label, labels[row]))
            labels[labels == label] = labels[row]
    yield src_labels, dst_labels
