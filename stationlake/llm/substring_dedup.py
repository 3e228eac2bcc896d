"""Paragraph- and substring-level deduplication across documents.

Paragraphs, delimited by line breaks, are matched approximately: MinHash LSH finds candidates, exact
Jaccard similarity verifies them, and each connected component is kept only in its first document.

Paragraph matching misses passages that are embedded in a longer paragraph or split over short
lines. To catch these, every sliding window of `min_words` words is also bucketed, using a single
MinHash value as its band, and exact duplicates are removed.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.arrays import expand_ranges, to_binary
from stationlake.llm.frames import (
    Columns,
    ScratchSpace,
    join_side_table,
    map_texts,
    select_texts,
)
from stationlake.llm.linking import with_similarity_components
from stationlake.llm.sketches import (
    choose_band_width,
    compute_minhashes,
    compute_set_digests,
)
from stationlake.llm.text import RollingHasher, Words, shingle_sets, split_words
from stationlake.operators.keyed import skew_join
from stationlake.session import materialize

# Byte offsets are only valid for one text, so spans are keyed by text hash as well as document id.
_TEXT_KEY = ("doc_id", "text_hash")
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"
_REMOVED_SPAN_FIELDS = ("start", "end", "kept_in")
_REMOVAL_COLUMNS = (*_TEXT_KEY, *_REMOVED_SPAN_FIELDS)


def find_repeated_spans(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_hashes: int = 64,
    max_miss: float = 1e-3,
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the `removed` spans of each text with duplicate content.

    A span has `start` and `end`, as zero-based UTF-8 byte offsets, and `kept_in`, the smallest
    `doc_id` found to share part of it. Spans are sorted and do not overlap. They cover

    - every paragraph of at least `min_words` words that is connected, by edges with Jaccard
      similarity of at least `threshold`, to a paragraph in a document with a smaller id. The LSH
      bands are tuned for a false negative rate of at most `max_miss` for pairs at the threshold;
    - every sequence of at least `min_words` words that also occurs in a document with a smaller
      id, with no false negatives.

    Matching ignores ASCII case and whitespace type. Duplicates within a document are not reported.
    Rows with the same id count as one document, but each distinct text gets its own spans, keyed
    by its `xxhash64`. Null, empty and short texts have no spans, and long texts are not truncated.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    width = choose_band_width(n_hashes, threshold, max_miss)
    with ScratchSpace(docs.sparkSession) as scratch:
        paragraphs = _find_similar_paragraphs(
            texts, scratch, min_words, shingle_words, threshold, n_hashes, width
        )
        paragraphs = materialize(paragraphs)
    with ScratchSpace(docs.sparkSession) as scratch:
        passages = _find_duplicate_windows(texts, scratch, min_words)
        return materialize(_merge_spans(paragraphs.union(passages)))


def remove_repeated_spans(
    docs: DataFrame, *, listed_in: str = "removed", **options
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text` and list them in `listed_in`.

    All rows and columns are preserved, as is the whitespace around each span. Rows with no spans
    or no id keep their text, even if it is null. An existing `listed_in` column is replaced.
    """
    text = F.col("text")
    removed = F.col(listed_in)
    hash_col = f"hash_{uuid.uuid4().hex}"
    spans = find_repeated_spans(docs, **options).toDF("doc_id", hash_col, listed_in)
    hashed = docs.drop(listed_in).withColumn(hash_col, F.xxhash64(text))
    joined = join_side_table(hashed, spans, ["doc_id", hash_col], "left").drop(hash_col)
    return joined.withColumns(
        {
            "text": F.when(removed.isNull(), text).otherwise(
                _remove_spans(text, removed)
            ),
            listed_in: F.coalesce(removed, F.array()),
        }
    )


def _find_similar_paragraphs(
    texts: DataFrame,
    scratch: ScratchSpace,
    min_words: int,
    shingle_words: int,
    threshold: float,
    n_hashes: int,
    width: int,
) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        bounds = np.union1d(line_starts, words.offsets)
        eligible = np.flatnonzero(np.diff(bounds) >= min_words)
        starts = bounds[eligible]
        ends = bounds[eligible + 1]
        sets = shingle_sets(words, starts, ends - starts, shingle_words)
        digests = to_binary(compute_set_digests(*sets))
        signatures = to_binary(compute_minhashes(*sets, n_hashes))
        return (
            *_to_byte_spans(batch, words, starts, ends),
            np.diff(sets[1]),
            digests,
            signatures,
        )

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        sets = shingle_sets(words, words.offsets[:-1], words.counts, shingle_words)
        return batch["id"], to_binary(*sets)

    def load_shingle_sets(ids: DataFrame) -> DataFrame:
        spans = skew_join(
            paragraphs.select(*_TEXT_KEY, "start", "end", "id"), ids, ["id"], "semi"
        )
        return map_texts(
            _extract_span_texts(texts, spans, scratch),
            compute_shingles,
            "id bigint, shingles binary",
        )

    sketches = map_texts(
        texts,
        compute_signatures,
        f"{_SPAN_SCHEMA}, n_shingles int, digest binary, sketch binary",
    )
    paragraphs = scratch.store(
        sketches.withColumn("id", F.monotonically_increasing_id())
    )
    components = with_similarity_components(
        paragraphs,
        load_shingle_sets,
        scratch,
        n_bands=n_hashes // width,
        band_bytes=4 * width,
        threshold=threshold,
    )
    duplicates = _find_later_occurrences(scratch.store(components), "component")
    return duplicates.withColumnRenamed("first", "kept_in").select(*_REMOVAL_COLUMNS)


def _find_duplicate_windows(
    texts: DataFrame, scratch: ScratchSpace, width: int
) -> DataFrame:
    """Find the windows of `width` words that also occur in an earlier document.

    Adjacent windows usually share a band, so one row represents a whole run of windows. If all runs
    in a bucket have identical content, their windows are resolved together. Only the runs in the
    remaining buckets are expanded into individual windows.
    """
    schema = f"{_SPAN_SCHEMA}, band bigint, content bigint"
    runs = scratch.store(
        map_texts(texts, partial(_find_minimizer_runs, width=width), schema)
    )
    buckets = (
        runs.groupBy("band")
        .agg(
            F.min("doc_id").alias("kept_in"),
            F.max("doc_id").alias("last"),
            (F.min("content") == F.max("content")).alias("uniform"),
        )
        .where("kept_in < last")
    )
    candidates = scratch.store(
        skew_join(runs, buckets, ["band"]).select(*_REMOVAL_COLUMNS, "uniform")
    )
    confirmed = candidates.where("uniform AND doc_id > kept_in")
    unresolved = _extract_span_texts(
        texts, candidates.where("NOT uniform").select(*_REMOVAL_COLUMNS), scratch
    )
    schema = f"{_SPAN_SCHEMA}, kept_in bigint, content bigint"
    windows = scratch.store(
        map_texts(
            unresolved.sortWithinPartitions("kept_in"),
            partial(_expand_windows, width=width),
            schema,
        )
    )
    parts = (
        confirmed,
        windows.where("content IS NULL"),
        _find_later_occurrences(windows, "content"),
    )
    return reduce(
        lambda a, b: a.union(b), (part.select(*_REMOVAL_COLUMNS) for part in parts)
    )


def _find_minimizer_runs(batch: pa.RecordBatch, width: int) -> Columns:
    """Find maximal runs of consecutive windows that share a minimizer (minimum shingle hash)."""
    words = split_words(batch["text"])
    hasher = RollingHasher(words.hashes())
    # This size makes chance matches rare while leaving enough shingles per window for long runs.
    shingle_words = max(1, width // 3)
    positions = np.arange(len(words.starts) - shingle_words + 1)
    minimizers = hasher.hashes(positions, positions + shingle_words)
    covered = 1
    shingles_per_window = width - shingle_words + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    windows = _window_starts(words, width)
    bands = minimizers[windows]
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = bands[1:] != bands[:-1]
    is_boundary[np.searchsorted(windows, words.offsets)] = True
    starts = windows[is_boundary[:-1]]
    ends = windows[is_boundary[1:]] + width
    band = minimizers[starts].view(np.int64)
    content_hashes = hasher.hashes(starts, ends).view(np.int64)
    return *_to_byte_spans(batch, words, starts, ends), band, content_hashes


def _expand_windows(excerpts: pa.RecordBatch, width: int) -> Columns:
    """Expand runs into individual windows, each with its `content` hash.

    Duplicates of an earlier document in the same batch are resolved locally and emitted as merged
    runs with null `content`, so a very common passage is shuffled once per batch, not per document.
    """
    words = split_words(excerpts["text"])
    window_starts = _window_starts(words, width)
    rows = words.texts_at(window_starts)
    content_hashes = (
        RollingHasher(words.hashes())
        .hashes(window_starts, window_starts + width)
        .view(np.int64)
    )
    doc_ids = pd.Series(excerpts["doc_id"].to_numpy()[rows])
    is_duplicate = (
        doc_ids > doc_ids.groupby(content_hashes, sort=False).transform("min")
    ).to_numpy()

    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = ~(is_duplicate[1:] & is_duplicate[:-1]) | (
        rows[1:] != rows[:-1]
    )
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    *text_key, starts, ends = _to_byte_spans(
        excerpts, words, window_starts[is_start], window_starts[is_end] + width
    )
    base_offsets, kept_in = (
        excerpts[name].to_numpy()[rows[is_start]] for name in ("start", "kept_in")
    )
    content_hashes = pa.array(content_hashes[is_start], mask=is_duplicate[is_start])
    return (
        *text_key,
        base_offsets + starts,
        base_offsets + ends,
        kept_in,
        content_hashes,
    )


def _window_starts(words: Words, width: int) -> np.ndarray:
    return expand_ranges(words.offsets[:-1], np.maximum(words.counts - width + 1, 0))


def _to_byte_spans(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert word ranges to their text key and their byte offsets within that text."""
    rows = words.texts_at(starts)
    base_offsets = words.text_offsets[rows]
    text_key = (batch[name].to_numpy()[rows] for name in _TEXT_KEY)
    return (
        *text_key,
        words.starts[starts] - base_offsets,
        words.ends[ends - 1] - base_offsets,
    )


def _extract_span_texts(
    texts: DataFrame, spans: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each span's `text`, extracted in a single pass over the documents."""
    fields = [name for name in spans.columns if name not in _TEXT_KEY]
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(
        F.collect_set(F.struct(*fields)).alias("spans")
    )
    joined = join_side_table(texts, scratch.store(spans_by_text), _TEXT_KEY, "inner")
    encoded = joined.select(
        *_TEXT_KEY, F.col("text").cast("binary").alias("utf8"), "spans"
    )
    excerpt = F.expr("substring(utf8, start + 1, end - start)").cast("string")
    return encoded.select(*_TEXT_KEY, "utf8", F.inline("spans")).select(
        *spans.columns, excerpt.alias("text")
    )


def _find_later_occurrences(spans: DataFrame, key: str) -> DataFrame:
    """Return spans whose `key` also occurs under a smaller `doc_id`, with the smallest as `first`."""
    shared_keys = (
        spans.groupBy(key)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
    )
    return skew_join(spans, shared_keys, [key]).where("doc_id > first")


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("island", F.count_if("opens").over(window_spec))
        .groupBy(*_TEXT_KEY, "island")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("kept_in").alias("kept_in"),
        )
        .groupBy(*_TEXT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct(*_REMOVED_SPAN_FIELDS))).alias(
                "removed"
            )
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))
    utf8 = text.cast("binary")
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(utf8, start + 1, end - start)
    )
    return F.array_join(segments.cast("array<string>"), "")
