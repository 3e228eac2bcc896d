"""Vectorized word splitting, shingling and hashing for batches of texts.

Words and word sequences are identified by 64-bit hashes that are stable across batches.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationlake.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    from_binary,
    mix64,
    sizes_to_offsets,
    sum_groups,
)

WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BYTES = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class Words(NamedTuple):
    """A batch of texts split into words.

    Word `i` is `data[starts[i]:ends[i]]`, and the words of text `t` begin at `offsets[t]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


class RollingHasher:
    """Hashes any range of consecutive words in constant time using polynomial prefix sums."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), GOLDEN_GAMMA).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(len(hashes) + 1, _GOLDEN_INVERSE).cumprod()

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the word ranges from `starts` (inclusive) to `ends` (exclusive)."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def is_one_of(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    """Return a mask of the bytes in `data` that belong to `byte_class`."""
    table = bytes(byte in byte_class for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    data, offsets = from_binary(pc.ascii_lower(texts))
    return split_words_by_mask(data, offsets, ~is_one_of(data, WHITE_SPACE))


def split_words_by_mask(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    split_points: np.ndarray | None = None,
) -> Words:
    """Extract contiguous runs of `word_mask` as words, also splitting before `split_points`."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    if split_points is not None:
        is_continuation[split_points] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of any length, eight bytes at a time."""
    sizes = ends - starts
    hashes = mix64(leading_bytes(data, starts, sizes))
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = expand_ranges(8, n_tail_chunks, 8)
    tail_chunks = leading_bytes(
        data, starts[span_ids] + chunk_offsets, sizes[span_ids] - chunk_offsets
    )
    hashes[long_spans] += sum_groups(
        mix64(tail_chunks + mix64(chunk_offsets)), sizes_to_offsets(n_tail_chunks)
    )
    return mix64(hashes + sizes.astype(np.uint64))


def shingle_spans(
    range_starts: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's start and end word index, and offsets grouping shingles by word range.

    A range of fewer than `width` words yields one shingle, and an empty range yields none.
    """
    n_shingles = np.maximum(counts - width + 1, counts > 0)
    starts = expand_ranges(range_starts, n_shingles)
    return (
        starts,
        starts + np.repeat(np.minimum(counts, width), n_shingles),
        sizes_to_offsets(n_shingles),
    )


def shingle_sets(
    words: Words, range_starts: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each word range, as sorted hashes and offsets."""
    starts, ends, offsets = shingle_spans(range_starts, counts, width)
    shingles = RollingHasher(words.hashes()).hashes(starts, ends)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], sizes_to_offsets(sum_groups(is_new[:-1], offsets))


def byte_class_ratios(
    data: np.ndarray, offsets: np.ndarray, classes: tuple[bytes, ...]
) -> np.ndarray:
    """Return the fraction of each text's bytes that falls in each byte class."""
    counts = [
        sum_groups(is_one_of(data, byte_class), offsets) for byte_class in classes
    ]
    return np.column_stack(counts) / np.maximum(np.diff(offsets), 1)[:, None]
