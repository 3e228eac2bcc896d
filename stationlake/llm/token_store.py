"""Storage for a corpus as one stream of token ids, ordered by `doc_id`, in range-coded blocks.

A store is a directory with two tables. Parquet is only the container format: it provides atomic
commits on any file system, and splits for parallel reads.

- `segments` has one row per batch of whole documents: their `doc_ids` and `lengths`, their token ids
  as `blocks` in the `range_coder` format, and the segment's `part` and `offset` within that part.
- `parts` has one row per range partition, with its start position in the stream, `part_start`.
  It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlake.llm.arrays import from_binary, sizes_to_offsets, to_binary
from stationlake.llm.frames import (
    Batches,
    Columns,
    join_side_table,
    map_batches,
    cache_per_worker,
    split_batches_by_size,
    select_texts,
    write_table,
)
from stationlake.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from stationlake.llm.text import WHITE_SPACE, is_one_of, split_words_by_mask
from stationlake.llm.word_cache import EncodedWords, WordCache

# A rare word used as a delimiter when many words are tokenized in one call.
_WORD_SEPARATOR = " ~ "
_WORDS_PER_CALL = 200
_PROBE_TEXT = " Two words,  it's 12.5\tthe END.\n\nÉté... ça,va \r\n"


class TextEncoder:
    """Encodes texts to token ids with a `tokenizers` tokenizer, without adding special tokens.

    If the tokenizer drops whitespace and splits words from trailing punctuation, each distinct
    word is tokenized once and cached. Otherwise, texts are tokenized whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        self._divider = self._ids_of(_WORD_SEPARATOR)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = [_PROBE_TEXT, *added_tokens]
        expected_ids, _ = self._one_by_one(probe_texts)
        self._wordwise = np.array_equal(
            self._by_words(*from_binary(pa.array(probe_texts)))[0], expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        if self._wordwise:
            return self._by_words(*from_binary(texts))
        ids, sizes = self._one_by_one(texts.to_pylist())
        return ids, sizes_to_offsets(sizes)

    def _by_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        punctuation = np.flatnonzero(is_one_of(data, b".,"))
        split_points = punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ]
        words = split_words_by_mask(
            data, offsets, ~is_one_of(data, WHITE_SPACE), split_points
        )
        encoded = self._cache.encode(words)
        return encoded.ids, sizes_to_offsets(encoded.sizes)[words.offsets]

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> EncodedWords:
        words = to_binary(data, offsets).cast(pa.large_string()).to_pylist()
        ids, sizes = map(
            np.concatenate, zip(*map(self._together, batched(words, _WORDS_PER_CALL)))
        )
        return EncodedWords(ids, sizes, np.zeros((len(words), 0), np.int64))

    def _together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._divider) == 1:
            ids = self._ids_of(_WORD_SEPARATOR.join(words) + _WORD_SEPARATOR)
            ends = np.flatnonzero(ids == self._divider)
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self._one_by_one(words)

    def _one_by_one(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = list(map(self._ids_of, texts))
        return np.concatenate(ids_per_text), np.array(list(map(len, ids_per_text)))

    def _ids_of(self, text: str) -> np.ndarray:
        # Use a batch of one so the tokenizer does not parallelize beyond the Spark task's core.
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int
) -> None:
    """Tokenize every text, append `end_id` to each, and write the ids to a new store at `path`.

    A null or empty text is stored as just `end_id`. Rows with the same `doc_id` are all stored,
    ordered by text. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = cache_per_worker(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    ordered = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = """part int, offset bigint, n_ids bigint, doc_ids array<bigint>,
        lengths array<bigint>, blocks array<binary>"""
    encode_partition = partial(_encode_batches, encoder=encoder, end_id=end_id)
    write_table(map_batches(ordered, encode_partition, schema), f"{path}/segments")

    sizes = (
        spark.read.parquet(f"{path}/segments")
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n"))
    )
    parts = sizes.selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS part_start")
    parts.write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` position in the stream, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    segments, parts = (
        spark.read.parquet(f"{path}/{name}") for name in ("segments", "parts")
    )
    joined = join_side_table(segments, parts, "part", "inner").selectExpr(
        "part_start + offset AS start", "doc_ids", "lengths", "blocks"
    )
    return map_batches(
        joined,
        _decode_batches,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _encode_batches(
    batches: Batches, encoder: Callable[[], TextEncoder], end_id: int
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for batch in split_batches_by_size(batches):
        ids, offsets = encoder().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        blocks = [
            encode_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)
        ]
        segment = (
            partition_id,
            offset,
            len(ids),
            batch["doc_id"].to_numpy(),
            np.diff(offsets) + 1,
            blocks,
        )
        yield [[value] for value in segment]
        offset += len(ids)


def _decode_batches(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            ids = np.concatenate([decode_block(block) for block in blocks.as_py()])
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            starts = start.as_py() + offsets[:-1]
            yield doc_ids.values, starts, lengths.values, to_binary(ids, offsets)
