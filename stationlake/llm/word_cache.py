"""A cache of word encodings, so that a worker encodes each distinct word roughly once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from stationlake.llm.arrays import expand_ranges, sizes_to_offsets
from stationlake.llm.text import Words

_SLOT_BITS = 22
_WORDS_PER_CALL = 20_000


class EncodedWords(NamedTuple):
    """Concatenated token ids, with a token count and a row of `measures` for each word."""

    ids: np.ndarray
    sizes: np.ndarray
    measures: np.ndarray


class WordCache:
    """A direct-mapped cache in front of `encode(data, offsets)`.

    The cache is cleared when the combined number of entries and token ids exceeds `capacity`.
    """

    def __init__(
        self,
        encode: Callable[[np.ndarray, np.ndarray], EncodedWords],
        n_measures: int = 0,
        capacity: int = 5_000_000,
    ):
        self._encode = encode
        self._n_measures = n_measures
        self._capacity = capacity
        self._clear()

    def encode(self, words: Words) -> EncodedWords:
        """Return the encodings of `words`, computing and storing any cache misses."""
        if self._n_ids + self._n_entries > self._capacity:
            self._clear()
        hashes = words.hashes().view(np.int64)
        slots = hashes & (2**_SLOT_BITS - 1)
        entries = self._entries.take(self._slots[slots], axis=0)
        misses = np.flatnonzero(entries[:, 0] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        first_entry = self._n_entries
        for start in range(0, len(unique_misses), _WORDS_PER_CALL):
            chunk = unique_misses[start : start + _WORDS_PER_CALL]
            n_bytes = words.ends[chunk] - words.starts[chunk]
            data = words.data[expand_ranges(words.starts[chunk], n_bytes)]
            self._add(hashes[chunk], self._encode(data, sizes_to_offsets(n_bytes)))
        self._slots[slots[unique_misses]] = first_entry + np.arange(len(unique_misses))
        entries[misses] = self._entries[first_entry + inverse]
        starts, sizes = entries[:, 1], entries[:, 2]
        return EncodedWords(
            self._ids[expand_ranges(starts, sizes)], sizes, entries[:, 3:]
        )

    def _clear(self) -> None:
        # Entry layout: word hash, token id offset, token count, then measures. Entry 0 is a sentinel.
        self._entries, self._n_entries = (
            np.zeros((1, 3 + self._n_measures), np.int64),
            1,
        )
        self._ids, self._n_ids = np.zeros(0, np.int32), 0
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)

    def _add(self, hashes: np.ndarray, encoded: EncodedWords) -> None:
        starts = self._n_ids + sizes_to_offsets(encoded.sizes)[:-1]
        entries = np.column_stack([hashes, starts, encoded.sizes, encoded.measures])
        self._entries, self._n_entries = _append(
            self._entries, self._n_entries, entries
        )
        self._ids, self._n_ids = _append(self._ids, self._n_ids, encoded.ids)


def _append(array: np.ndarray, size: int, values: np.ndarray) -> tuple[np.ndarray, int]:
    new_size = size + len(values)
    if new_size > len(array):
        resized = np.empty((2 * new_size, *array.shape[1:]), array.dtype)
        resized[:size] = array[:size]
        array = resized
    array[size:new_size] = values
    return array, new_size
