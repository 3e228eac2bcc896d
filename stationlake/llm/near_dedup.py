"""Near-duplicate document detection using SetSketch, verified against full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import from_binary, to_binary
from stationlake.llm.frames import (
    Columns,
    ScratchSpace,
    join_side_table,
    map_texts,
    select_texts,
)
from stationlake.llm.linking import SETS_PER_BLOCK, with_similarity_components
from stationlake.llm.sketches import (
    choose_band_width,
    estimate_jaccard,
    compute_set_digests,
    compute_set_sketches,
)
from stationlake.llm.text import shingle_sets, split_words
from stationlake.operators.components import with_components
from stationlake.operators.keyed import first_per_key, skew_join
from stationlake.session import materialize

# A pair is verified unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_registers: int = 192,
    max_miss: float = 1e-5,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning each document's `n_shingles`, `component_id` and `kept`.

    Two documents match if the Jaccard similarity of their word shingle sets, ignoring ASCII case,
    is at least `threshold`. The smallest `doc_id` in each connected component is its id and is
    marked as kept. Registers are banded so that the false negative probability for a pair at the
    threshold is at most `max_miss`. Candidate pairs are prefiltered using the joint estimator and
    then verified exactly.

    A text with fewer than `shingle_words` words forms a single shingle. A null, empty or blank text
    has no shingles and never matches. Duplicate rows each get the same result. Different texts that
    share an id are treated as one document with all of their matches. Other columns are ignored.
    """
    band_width = choose_band_width(n_registers, threshold, max_miss)
    margin = _STANDARD_ERRORS * math.sqrt(threshold * (1 - threshold) / n_registers)
    texts = select_texts(docs).withColumnRenamed("doc_id", "id")

    def sketch_batch(batch: pa.RecordBatch, full_sets: bool) -> Columns:
        words = split_words(batch["text"])
        sets = shingle_sets(words, words.offsets[:-1], words.counts, shingle_words)
        content = (
            to_binary(*sets) if full_sets else to_binary(compute_set_digests(*sets))
        )
        return (
            batch["id"],
            np.diff(sets[1]),
            to_binary(compute_set_sketches(*sets, n_registers)),
            content,
        )

    def build_sketches(df: DataFrame, content_col: str) -> DataFrame:
        schema = f"id bigint, n_shingles bigint, sketch binary, {content_col} binary"
        return map_texts(
            df, partial(sketch_batch, full_sets=content_col == "shingles"), schema
        )

    with ScratchSpace(docs.sparkSession) as scratch:
        components = with_similarity_components(
            scratch.store(build_sketches(texts, "digest")),
            lambda ids: build_sketches(
                join_side_table(texts, ids, "id", "semi"), "shingles"
            ),
            scratch,
            n_bands=n_registers // band_width,
            band_bytes=2 * band_width,
            threshold=threshold,
            screen=partial(_build_similarity_filter, threshold - margin),
            sets_per_block=sets_per_block,
        )
        components = materialize(components)
    return _merge_components_by_id(components).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id = component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns and one per `doc_id`."""
    id_counts = (
        find_near_duplicates(docs, **options).filter("kept").groupBy("doc_id").count()
    )
    id_counts = materialize(id_counts)
    unique = join_side_table(
        docs, id_counts.filter("count = 1").select("doc_id"), "doc_id", "semi"
    )
    duplicate_ids = id_counts.filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique
    duplicates = join_side_table(docs, duplicate_ids, "doc_id", "semi")
    packed = duplicates.select("doc_id", F.struct("*").alias("row"))
    return unique.union(first_per_key(packed, ["doc_id"], ["row.text"]).select("row.*"))


def _merge_components_by_id(components: DataFrame) -> DataFrame:
    """Merge components that contain different texts with the same id."""
    multi_component_ids = (
        components.groupBy("id")
        .agg(F.min("component").alias("other"), F.max("component").alias("last"))
        .filter("other < last")
    )
    if multi_component_ids.isEmpty():
        return components
    nodes = components.withColumnRenamed("component", "node")
    return with_components(nodes, skew_join(nodes, multi_component_ids, ["id"]))


def _build_similarity_filter(
    least: float, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    registers = from_binary(tile["sketch"], np.uint16)[0].reshape(len(tile), -1)
    sizes = tile["n_shingles"].to_numpy()
    return lambda row, others: (
        estimate_jaccard(registers[row], sizes[row], registers[others], sizes[others])
        >= least
    )
