"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Words are lowercased runs of letters and digits. A word's weight is its byte length, capped at
eight, because longer words are rarer. A shingle's weight is the sum of its word weights.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import expand_ranges, from_binary, sizes_to_offsets
from stationlake.llm.frames import (
    Columns,
    join_side_table,
    map_texts,
    cache_per_worker,
    select_texts,
)
from stationlake.llm.simhash import HammingIndex, compute_window_fingerprints
from stationlake.llm.text import RollingHasher, is_one_of, split_words_by_mask
from stationlake.session import materialize

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_MAX_WORD_WEIGHT = 8
# Items of similar length share a window size, which limits the number of sizes to scan. Items
# are indexed at every offset, so documents need only one window per stride.
_WINDOW_SIZES = np.unique(np.rint(2 ** (np.arange(37) / 3))).astype(np.int64)
_STRIDES = np.maximum(_WINDOW_SIZES // 6, 1)
# Unigrams are most robust to edits, but long windows in the same language share too many of them.
_MAX_WINDOW_OF_SINGLE_WORDS = 64
_LONG_FEATURE_WORDS = 3
_MATCH_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int = 11,
    shingle_words: int = 3,
    threshold: float = 0.6,
    max_index_entries: int = 2**26,
) -> DataFrame:
    """Return the best matching passage per document and benchmark item; ties go to the earliest.

    `benchmark` has `item_id` and `text`. The result has `doc_id`, `item_id`, and the passage's
    `first_word` (zero-based), `n_words` and `similarity`. Every window within Hamming distance
    `radius` of an item fingerprint is a candidate. The item-sized passage there matches if its
    shingles and the item's have a weighted Jaccard similarity of at least `threshold`. Copies that
    differ only in case, punctuation and whitespace are always found, and lightly edited copies
    are found with high probability.

    The benchmark is broadcast in blocks, each indexed with at most `max_index_entries` plus one
    item's entries. Documents are scanned once per block and never shuffled. A `radius` of 7 or 3
    fits 8 or 137 times as many items into a block, respectively.

    Items with a null id or no words never match; there is no other minimum length. Duplicate
    items count once, while duplicate documents each produce their own matches.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    # Each word takes at least two bytes, and an item has at most one fingerprint per word.
    block_bytes = max(
        1, 2 * max_index_entries // HammingIndex.entries_per_fingerprint(radius)
    )
    texts = select_texts(docs)

    def search_block(block: list[tuple[int, str]]) -> DataFrame:
        get_index = cache_per_worker(
            docs.sparkSession, BenchmarkIndex, block, radius, shingle_words, threshold
        )
        return materialize(
            map_texts(texts, lambda batch: get_index().matches(batch), _MATCH_SCHEMA)
        )

    empty_df = docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
    return reduce(
        lambda a, b: a.union(b),
        map(search_block, _iter_item_blocks(items, block_bytes)),
        empty_df,
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and an array of `matches`."""
    matches = find_benchmark_matches(docs, benchmark, **options)
    sorted_matches = F.sort_array(F.collect_set(F.struct(*matches.columns[1:])))
    matches_by_doc = matches.groupBy("doc_id").agg(sorted_matches.alias("matches"))
    return join_side_table(
        select_texts(docs).select("doc_id"), matches_by_doc, "doc_id", "left"
    ).select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows whose `doc_id` has a benchmark match, keeping all columns and null-id rows."""
    matches = find_benchmark_matches(docs, benchmark, **options)
    return join_side_table(docs, matches.select("doc_id"), "doc_id", "anti")


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        size += len(text.encode()) + 1
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


class WeightedWords:
    """A batch of texts split into words, with a hash and a weight for each word."""

    def __init__(self, texts: pa.Array):
        data, offsets = from_binary(pc.utf8_lower(texts))
        word_mask = is_one_of(data, _WORD_BYTES).copy()
        # U+0080 to U+00BF and U+2000 to U+207F contain common quotes, dashes and special spaces.
        latin_idx = np.flatnonzero(data == 0xC2)
        general_idx = np.flatnonzero(data == 0xE2)
        word_mask[latin_idx[:, None] + np.arange(2)] = False
        word_mask[general_idx[data[general_idx + 1] <= 0x81, None] + np.arange(3)] = (
            False
        )
        self.words = split_words_by_mask(data, offsets, word_mask)
        self._hashes = self.words.hashes()
        self._weights = np.minimum(
            self.words.ends - self.words.starts, _MAX_WORD_WEIGHT
        )

    def fingerprints(
        self, window_starts: list[np.ndarray], window_sizes: np.ndarray
    ) -> list[np.ndarray]:
        """Return SimHash fingerprints at `window_starts` for each size. Sizes must be ascending."""
        widths = np.where(
            window_sizes > _MAX_WINDOW_OF_SINGLE_WORDS, _LONG_FEATURE_WORDS, 1
        )
        fingerprints = []
        for width in np.unique(widths):
            groups = np.flatnonzero(widths == width)
            counts = [len(window_starts[group]) for group in groups]
            starts = np.concatenate([window_starts[group] for group in groups])
            ends = starts + np.repeat(window_sizes[groups] - width + 1, counts)
            flat_fingerprints = compute_window_fingerprints(
                *self.shingles(0, len(self._hashes), width), starts, ends
            )
            fingerprints += np.split(flat_fingerprints, sizes_to_offsets(counts)[1:-1])
        return fingerprints

    def shingles(
        self, start: int, end: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and weight of each shingle in the word range [`start`, `end`)."""
        hashes = self._hashes[start:end]
        weights = self._weights[start:end]
        if width == 1:
            return hashes, weights
        starts = np.arange(len(hashes) - width + 1)
        prefix_sums = sizes_to_offsets(weights)
        return (
            RollingHasher(hashes).hashes(starts, starts + width),
            prefix_sums[width:] - prefix_sums[starts],
        )


class BenchmarkIndex:
    """Search index for one block of benchmark items, with a Hamming index per window size used."""

    def __init__(
        self,
        block: list[tuple[int, str]],
        radius: int,
        shingle_words: int,
        threshold: float,
    ):
        self._ids, texts = zip(*block)
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._items = WeightedWords(pa.array(texts))
        self._lengths, starts = self._items.words.counts, self._items.words.offsets[:-1]
        size_buckets = (
            np.searchsorted(_WINDOW_SIZES + _STRIDES - 1, self._lengths, side="right")
            - 1
        )
        used_buckets = np.unique(size_buckets[size_buckets >= 0])
        self._sizes = _WINDOW_SIZES[used_buckets]
        self._strides = _STRIDES[used_buckets]
        self._firsts = [
            expand_ranges(
                starts[size_buckets == bucket],
                self._lengths[size_buckets == bucket] - size + 1,
            )
            for bucket, size in zip(used_buckets, self._sizes)
        ]
        fingerprints_by_size = self._items.fingerprints(self._firsts, self._sizes)
        self._indexes = [
            HammingIndex(fingerprints, radius) for fingerprints in fingerprints_by_size
        ]

    def matches(self, batch: pa.RecordBatch) -> Columns:
        """Return the verified matches for a batch of documents."""
        docs = WeightedWords(batch["text"])
        doc_ids = batch["doc_id"].to_pylist()
        offsets = docs.words.offsets.tolist()
        best_matches = {}
        for (row, item), starts in sorted(self._candidates(docs).items()):
            spans = np.unique(starts)[:, None] + [0, self._lengths[item]]
            passages = spans.clip(*offsets[row : row + 2])
            similarity, start, end = self._best_passage(docs, item, passages)
            key = row, self._ids[item]
            if similarity >= self._threshold and (
                key not in best_matches or similarity > best_matches[key][-1]
            ):
                best_matches[key] = (
                    doc_ids[row],
                    key[1],
                    start - offsets[row],
                    end - start,
                    similarity,
                )
        return [[match[field] for match in best_matches.values()] for field in range(5)]

    def _best_passage(
        self, docs: WeightedWords, item: int, passages: np.ndarray
    ) -> tuple[float, int, int]:
        """Return the exact similarity, start and end of the best match in the sorted `passages`.

        The weight of a passage's shingles that also occur in the item gives an upper bound on its
        similarity. Prefix sums yield all bounds at once, so weak candidates can be pruned.
        """
        width = min(self._shingle_words, self._lengths[item])
        base_offset = passages[0, 0]
        item_shingles = self._items.shingles(
            *self._items.words.offsets[item : item + 2], width
        )
        item_bag = _build_weighted_bag(*item_shingles)
        item_weight = item_shingles[1].sum()
        hashes, weights = docs.shingles(base_offset, passages[-1, 1], width)
        starts, ends = (
            (passages - [base_offset, base_offset + width - 1]).clip(0, len(hashes)).T
        )
        prefix_sums = sizes_to_offsets(weights), sizes_to_offsets(
            weights * np.isin(hashes, item_shingles[0])
        )
        passage_weights, hit_weights = (
            sums[np.maximum(ends, starts)] - sums[starts] for sums in prefix_sums
        )
        bounds = np.minimum(hit_weights, item_weight) / (
            item_weight + passage_weights - np.minimum(hit_weights, item_weight)
        )

        best = (0.0, 0)
        for idx in np.argsort(-bounds, stable=True):
            if bounds[idx] < self._threshold or (bounds[idx], -idx) < best:
                break
            span = slice(starts[idx], ends[idx])
            intersection = (
                item_bag & _build_weighted_bag(hashes[span], weights[span])
            ).total()
            best = max(
                best,
                (
                    intersection / (item_weight + passage_weights[idx] - intersection),
                    -idx,
                ),
            )
        return best[0], *passages[-best[1]]

    def _candidates(self, docs: WeightedWords) -> dict[tuple[int, int], list[int]]:
        """Return candidate start word offsets for each (row, item) pair with similar windows."""
        starts = docs.words.offsets[:-1]
        lengths = docs.words.counts
        items = self._items.words
        window_starts = [
            expand_ranges(starts, np.maximum((lengths - size) // stride + 1, 0), stride)
            for size, stride in zip(self._sizes, self._strides)
        ]
        candidates = defaultdict(list)
        for group, fingerprints in enumerate(
            docs.fingerprints(window_starts, self._sizes)
        ):
            windows, entries = self._indexes[group].search(fingerprints)
            doc_positions = window_starts[group][windows]
            item_positions = self._firsts[group][entries]
            rows = docs.words.texts_at(doc_positions)
            matched_items = items.texts_at(item_positions)
            passage_starts = doc_positions - (
                item_positions - items.offsets[matched_items]
            )
            for row, item, start in zip(
                rows.tolist(), matched_items.tolist(), passage_starts.tolist()
            ):
                candidates[row, item].append(start)
        return candidates


def _build_weighted_bag(hashes: np.ndarray, weights: np.ndarray) -> Counter[int]:
    bag = Counter()
    for shingle, weight in zip(hashes.tolist(), weights.tolist()):
        bag[shingle] += weight
    return bag
