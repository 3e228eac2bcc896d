"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by one end token. A null or empty text
yields only the end token. The end token also serves as the context for a text's first word.

The model is a Parquet table with one row per n-gram hash range. Each row holds that range's filter
shard and its exact word counts, which are used to compute a unigram baseline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    from_binary,
    mix64,
    sizes_to_offsets,
    sum_groups,
    to_binary,
    to_lists,
)
from stationlake.llm.bloom import (
    LEVEL_COUNTS,
    LogFrequencyFilter,
    build_shard,
    get_shard_ids,
)
from stationlake.llm.frames import (
    Batches,
    Columns,
    ScratchSpace,
    map_batches,
    map_groups,
    map_texts,
    cache_per_worker,
    split_batches_by_size,
    select_texts,
    write_table,
)
from stationlake.llm.text import split_words
from stationlake.operators.keyed import skew_join
from stationlake.session import materialize

_END = GOLDEN_GAMMA
_PSEUDO_COUNT = 0.5
_TEXT_BYTES_PER_SHARD = 2**21
_KEYS_IN_MEMORY = 3_000_000
_BLOCK_BYTES = 2**22
_RANGE_BYTES = 2**24
_MIN_RANGES = 64
# Replicate a shard range only when there are enough lookups to amortize the cost of the copy.
_BLOCKS_PER_TASK = 64
_SHARD = (
    "shard int, n_grams bigint, cells binary, words array<bigint>, counts array<bigint>"
)


class Smoothing(NamedTuple):
    """Smoothing parameters for converting frequency levels to probabilities.

    The unigram probability is (c + 0.5) / `mass`. Each longer context h interpolates the estimate
    towards c(hw) / c(h) with weight `context_weight`, which is reduced when h is rare.
    """

    order: int
    mass: float
    context_weight: float

    def log_probabilities(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, given the levels of its `hash_ngrams` n-grams."""
        capped_levels = levels[0]
        probability = (LEVEL_COUNTS[capped_levels] + _PSEUDO_COUNT) / self.mass
        for ngram_levels in levels[1:]:
            context_levels = np.roll(capped_levels, 1)
            # An n-gram cannot be more frequent than its parts. This removes many false positives.
            capped_levels = np.minimum(
                ngram_levels, np.minimum(capped_levels, context_levels)
            )
            context_counts = LEVEL_COUNTS[context_levels]
            residual = LEVEL_COUNTS[capped_levels] - context_counts * probability
            probability += self.context_weight * residual / (context_counts + 1)
        probability[offsets[:-1]] = 1
        return sum_groups(np.log10(np.minimum(probability, 1)), offsets)


def hash_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes of the n-grams ending at each position, a validity mask, and text offsets.

    Row n - 1 holds the n-grams. Each text is prefixed with an end token used only as context.
    """
    words = split_words(texts)
    offsets = sizes_to_offsets(words.counts + 2)
    keys = np.full((order, offsets[-1]), _END)
    keys[0, expand_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    for row in range(1, order):
        keys[row] = mix64(np.roll(keys[row - 1], 1) * GOLDEN_GAMMA + keys[0])
    return (
        keys,
        expand_ranges(0, words.counts + 2) >= np.arange(order)[:, None],
        offsets,
    )


def train_model(
    docs: DataFrame, path: str, *, order: int = 2, bits_per_entry: int = 12
) -> None:
    """Count all n-grams of up to `order` tokens in `docs` and write the model to a new directory.

    No n-grams are pruned, so the filter grows with the corpus. The default `bits_per_entry` gives a
    false positive rate of about 1% per probe. Duplicate rows are counted each time they occur.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = select_texts(docs)
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    n_shards = 1 + (n_bytes or 0) * order // _TEXT_BYTES_PER_SHARD
    count_fn = partial(_count_ngrams, order=order, n_shards=n_shards)
    counts = map_batches(
        texts, count_fn, "shard int, is_word boolean, keys binary, counts binary"
    )
    shards = map_groups(
        counts, "shard", partial(_build_model_shard, bits=bits_per_entry), _SHARD
    )
    write_table(
        shards.withColumns({"order": F.lit(order), "n_shards": F.lit(n_shards)}), path
    )


def score_texts(
    docs: DataFrame,
    path: str,
    *,
    context_weight: float = 0.3,
    max_filter_bytes: int = 128 * 2**20,
    max_common_words: int = 1_000_000,
) -> DataFrame:
    """Score each row of `docs` with the model at `path`.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (log10 probability from exact unigram counts with add-0.5 smoothing) and `score` (log10
    probability under the smoothed n-gram model). A model trained on an empty corpus scores 0.

    A filter of up to `max_filter_bytes` is broadcast. A larger one stays sharded, and each text
    block's distinct n-grams are shuffled to the shards for lookup. Similarly, exact counts are
    broadcast for up to `max_common_words` words and joined for all rarer words. Neither limit
    affects the results.
    """
    if not 0 <= context_weight <= 1:
        raise ValueError("the context weight must lie between 0 and 1")
    spark = docs.sparkSession
    model = spark.read.parquet(path)
    totals = model.selectExpr(
        "coalesce(max(order), 1) AS order",
        "coalesce(max(n_shards), 1) AS n_shards",
        "coalesce(sum(length(cells)), 0) AS n_bytes",
        "coalesce(sum(size(counts)), 0) AS n_words",
        "coalesce(sum(aggregate(counts, 0L, (sum, count) -> sum + count)), 0) AS n_tokens",
    ).first()
    mass = totals.n_tokens + _PSEUDO_COUNT * (totals.n_words + 1)
    smoothing = Smoothing(totals.order, mass, context_weight)
    vocabulary = model.selectExpr("inline(arrays_zip(words, counts)) AS (word, count)")
    is_common = F.col("count") >= _find_common_word_threshold(
        vocabulary, max_common_words
    )
    common = vocabulary.where(is_common).toArrow()
    bloom = (
        _collect_filter(model, totals.n_shards)
        if totals.n_bytes <= max_filter_bytes
        else None
    )
    scorer = cache_per_worker(
        spark,
        _Scorer,
        common["word"].to_numpy(),
        common["count"].to_numpy(),
        bloom,
        *smoothing,
    )

    with ScratchSpace(spark) as scratch:
        if bloom is None:
            blocks = scratch.store(_pack_text_blocks(select_texts(docs)))
            levels = _probe_shards(
                blocks, model, totals.order, totals.n_shards, totals.n_bytes
            )
            scored = _score_blocks(blocks, scratch.store(levels), scorer)
        else:
            scored = map_texts(
                select_texts(docs), lambda batch: scorer()(batch), _Scorer.SCHEMA
            )
        scored = scratch.store(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words = scored.select("row", F.explode("rare").alias("word"))
        rare_words = (
            skew_join(rare_words, vocabulary.where(~is_common), ["word"])
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") / _PSEUDO_COUNT + 1)).alias("rare_gain"),
            )
        )
        oov_score = F.col("n_tokens") * math.log10(_PSEUDO_COUNT / mass)
        result = scored.join(rare_words, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_common + coalesce(n_rare, 0)").alias("n_known"),
            F.lit(totals.n_tokens).cast("long").alias("train_tokens"),
            (oov_score + F.expr("common_gain + coalesce(rare_gain, 0)")).alias(
                "base_score"
            ),
            "score",
        )
        return materialize(result)


def _count_ngrams(batches: Batches, order: int, n_shards: int) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts per task, so even hot keys are shuffled only a few times."""
    buffers = {True: [], False: []}

    def flush(is_word: bool) -> Columns:
        keys, counts = np.unique(np.concatenate(buffers[is_word]), return_counts=True)
        buffers[is_word].clear()
        shard_ids = get_shard_ids(keys, n_shards)
        shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        offsets = np.append(shard_starts, len(keys))
        packed = to_binary(keys, offsets), to_binary(counts.astype(np.uint32), offsets)
        return shard_ids[shard_starts], np.full(len(shard_starts), is_word), *packed

    for batch in split_batches_by_size(batches):
        keys, is_valid, offsets = hash_ngrams(batch["text"], order)
        buffers[True].append(np.delete(keys[0], offsets[:-1]))
        buffers[False].append(keys[1:][is_valid[1:]])
        for is_word, parts in buffers.items():
            if sum(map(len, parts)) >= _KEYS_IN_MEMORY:
                yield flush(is_word)
    yield from (flush(is_word) for is_word, parts in buffers.items() if parts)


def _build_model_shard(parts: Batches, bits: int) -> Iterator[Columns]:
    tables = []
    for part in parts:
        keys, offsets = from_binary(part["keys"], np.uint64)
        is_word = np.repeat(
            part["is_word"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        counts = from_binary(part["counts"], np.uint32)[0].astype(np.int64)
        tables.append(pa.table({"key": keys, "is_word": is_word, "count": counts}))
        if sum(map(len, tables[1:])) >= _KEYS_IN_MEMORY:
            tables = [_sum_counts(tables)]
    keys, is_word, counts = (
        column.to_numpy() for column in _sum_counts(tables).columns
    )
    cells = build_shard(keys, counts, bits).tobytes()
    words = keys[is_word].view(np.int64)
    yield part["shard"][:1], [counts.sum()], [cells], [words], [counts[is_word]]


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
    sums = grouped.aggregate([("is_word", "any"), ("count", "sum")])
    return sums.select(["key", "is_word_any", "count_sum"]).rename_columns(
        tables[0].column_names
    )


def _find_common_word_threshold(vocabulary: DataFrame, max_words: int) -> int:
    """Return the smallest power-of-two count threshold that at most `max_words` words meet."""
    histogram = vocabulary.groupBy(F.length(F.bin("count")).alias("bits")).agg(
        F.count("*")
    )
    n_words = 0
    for bits, bucket_size in sorted(histogram.collect(), reverse=True):
        n_words += bucket_size
        if n_words > max_words:
            return 2**bits
    return 1


def _collect_filter(model: DataFrame, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect the filter's cells and offsets. The caller must check that it fits in a broadcast."""
    sizes = np.zeros(n_shards, np.int64)
    for shard, n_bytes in model.select("shard", F.length("cells")).collect():
        sizes[shard] = n_bytes // 8
    offsets = sizes_to_offsets(sizes)
    cells = np.empty(offsets[-1], np.uint64)
    for shard, data in model.select("shard", "cells").toLocalIterator():
        cells[offsets[shard] : offsets[shard + 1]] = np.frombuffer(data, np.uint64)
    return cells, offsets


class _Scorer:
    """Scores batches on a worker using the broadcast parts of the model."""

    SCHEMA = """doc_id bigint, n_tokens bigint, n_common bigint, common_gain double,
        rare array<bigint>, score double"""

    def __init__(
        self, words: np.ndarray, counts: np.ndarray, bloom: tuple | None, *smoothing
    ):
        self._words = pd.Index(words)
        # Log10 probability gain over an unseen word. The trailing 0 covers words not in the index.
        self._gains = np.append(np.log10(counts / _PSEUDO_COUNT + 1), 0)
        self._filter = bloom and LogFrequencyFilter(*bloom)
        self._smoothing = Smoothing(*smoothing)

    def __call__(
        self, batch: pa.RecordBatch, probed_levels: np.ndarray | None = None
    ) -> Columns:
        """Score a batch of texts.

        If the filter was not broadcast, `probed_levels` must hold the levels of the batch's
        distinct n-grams, sorted by hash.
        """
        keys, is_valid, offsets = hash_ngrams(batch["text"], self._smoothing.order)
        encoded = pa.array(keys.ravel()).dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy()
        if probed_levels is None:
            levels = self._filter.levels(distinct_keys)
        else:
            levels = np.empty_like(probed_levels)
            levels[np.argsort(distinct_keys)] = probed_levels
        levels = levels[encoded.indices.to_numpy()].reshape(keys.shape) * is_valid
        scores = self._smoothing.log_probabilities(levels, offsets)

        tokens = np.delete(keys[0], offsets[:-1]).view(np.int64)
        n_tokens = np.diff(offsets) - 1
        word_indices = self._words.get_indexer(tokens)
        n_common = sum_groups(word_indices >= 0, sizes_to_offsets(n_tokens))
        gains = sum_groups(self._gains[word_indices], sizes_to_offsets(n_tokens))
        rare_words = to_lists(
            tokens[word_indices < 0], sizes_to_offsets(n_tokens - n_common)
        )
        return batch["doc_id"], n_tokens, n_common, gains, rare_words, scores


def _pack_text_blocks(texts: DataFrame) -> DataFrame:
    """Pack whole texts into rows of a few megabytes, each with a unique `block` id."""

    def pack(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches, _BLOCK_BYTES):
            yield [
                to_lists(column, np.array([0, len(batch)])) for column in batch.columns
            ]

    blocks = map_batches(texts, pack, "doc_id array<bigint>, text array<string>")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _probe_shards(
    blocks: DataFrame, model: DataFrame, order: int, n_shards: int, n_bytes: int
) -> DataFrame:
    """Look up the levels of each block's distinct n-grams in the sharded filter.

    Returns one row per block and shard range, where `shard` is the first shard of the range and
    `levels` is ordered by hash. Each block sends one request row per range and deduplicates its
    n-grams, so hot keys do not cause skew. Ranges are replicated when there are too few of them
    for the number of blocks.
    """
    width = math.ceil(n_shards / max(_MIN_RANGES, n_bytes / _RANGE_BYTES))
    n_copies = 1 + blocks.count() * width // (n_shards * _BLOCKS_PER_TASK)

    def build_probes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for block_id, texts in zip(batch["block"].to_pylist(), batch["text"]):
                keys = np.sort(pd.unique(hash_ngrams(texts.values, order)[0].ravel()))
                range_ids = get_shard_ids(keys, n_shards) // width
                range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
                packed = to_binary(keys, np.append(range_starts, len(keys)))
                yield np.full(len(range_starts), block_id), range_ids[
                    range_starts
                ] * width, packed

    def lookup_levels(parts: Batches) -> Iterator[Columns]:
        loaded, bloom = {}, None
        for part in parts:
            # Shard rows have a null `block`, so they sort before the lookup requests.
            shards = part[: part["block"].null_count]
            requests = part[part["block"].null_count :]
            loaded.update(zip(shards["shard"].to_pylist(), shards["cells"].to_pylist()))
            if not len(requests):
                continue
            if bloom is None:
                start = requests["shard"][0].as_py()
                cells = pa.array(
                    [loaded.pop(shard, b"") for shard in range(start, start + width)]
                )
                bloom = LogFrequencyFilter(
                    *from_binary(cells, np.uint64), start, n_shards
                )
            keys, offsets = from_binary(requests["keys"], np.uint64)
            yield requests["block"], requests["shard"], to_binary(
                bloom.levels(keys), offsets
            )

    probes = map_batches(
        blocks.drop("doc_id"), build_probes, "block bigint, shard int, keys binary"
    )
    probes = probes.withColumn("copy", F.pmod(F.xxhash64("block"), n_copies))
    replicas = model.selectExpr(
        "shard", "cells", f"explode(sequence(0L, {n_copies - 1})) AS copy"
    )
    combined = replicas.unionByName(probes, allowMissingColumns=True).withColumn(
        "meeting", F.expr(f"copy * {n_shards} + shard div {width}")
    )
    schema = "block bigint, shard int, levels binary"
    return map_groups(combined, "meeting", lookup_levels, schema, order=["block"])


def _score_blocks(
    blocks: DataFrame, levels: DataFrame, scorer: Callable[[], _Scorer]
) -> DataFrame:
    """Cogroup each block with its probed n-gram levels and score its texts."""

    def score_block(parts: Batches) -> Iterator[Columns]:
        # The block row has a null `shard`, so it sorts first.
        rows = pa.concat_batches(list(parts))
        texts = pa.record_batch(
            {name: rows[name][0].values for name in ("doc_id", "text")}
        )
        yield scorer()(texts, from_binary(rows["levels"], np.int8)[0])

    combined = blocks.unionByName(levels, allowMissingColumns=True)
    return map_groups(combined, "block", score_block, _Scorer.SCHEMA, order=["shard"])
