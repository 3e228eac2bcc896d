"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

Each count is quantised to a logarithmic level, and its key is inserted once per level up to that
one. A lookup probes successive levels until the first miss, so it can overestimate a level but
never underestimate it. All bits of an entry share a 64-bit cell, so a probe is one memory read.
"""

from __future__ import annotations

import numpy as np

from stationlake.llm.arrays import GOLDEN_GAMMA, mix64

# The minimum count for each level (from 1), and the estimated count for each level (from 0).
LEVEL_LOWER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(104))).astype(np.int64)
LEVEL_COUNTS = np.append(
    0, np.sqrt(LEVEL_LOWER_BOUNDS[:-1] * (LEVEL_LOWER_BOUNDS[1:] - 1.0))
)

_BITS = 1 << np.arange(64, dtype=np.uint64)
_BIT_PAIRS = (_BITS[:, None] | _BITS).ravel()


def get_shard_ids(keys: np.ndarray, n_shards: int | np.ndarray) -> np.ndarray:
    """Map each hash to one of `n_shards` equal ranges. `n_shards` must be less than 2^32."""
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the logarithmic quantisation level of each count."""
    return np.searchsorted(LEVEL_LOWER_BOUNDS[:-1], counts, side="right")


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build the cells of one filter shard, sized to fit the given distinct keys."""
    levels = quantise(counts)
    cells = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    while keys.size:
        keys = keys + GOLDEN_GAMMA
        np.bitwise_or.at(cells, *_get_cells_and_masks(keys, len(cells)))
        has_next_level = levels > 1
        keys = keys[has_next_level]
        levels = levels[has_next_level] - 1
    return cells


class LogFrequencyFilter:
    """A sharded Bloom filter, stored as concatenated cells plus the start offset of each shard.

    Holds either the whole filter or a contiguous subset of its `n_shards`, starting at
    `first_shard`. A partial filter must only be queried for keys in its own shards.
    """

    def __init__(
        self,
        cells: np.ndarray,
        offsets: np.ndarray,
        first_shard: int = 0,
        n_shards: int | None = None,
    ):
        self._cells = cells
        self._first_shard = first_shard
        self._n_shards = n_shards or len(offsets) - 1
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets).astype(np.uint64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level: the number of successful probes before the first miss."""
        levels = np.zeros(len(keys), np.int8)
        shards = get_shard_ids(keys, self._n_shards) - self._first_shard
        active_idx = np.flatnonzero(self._sizes[shards])
        keys = keys[active_idx]
        shards = shards[active_idx]
        for level in range(1, len(LEVEL_COUNTS)):
            keys = keys + GOLDEN_GAMMA
            cell_idx, masks = _get_cells_and_masks(keys, self._sizes[shards])
            hits = np.flatnonzero(
                self._cells[self._starts[shards] + cell_idx] & masks == masks
            )
            if not hits.size:
                break
            active_idx = active_idx[hits]
            keys = keys[hits]
            shards = shards[hits]
            levels[active_idx] = level
        return levels


def _get_cells_and_masks(
    entries: np.ndarray, n_cells: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's cell index and a bitmask with up to six bits set."""
    hashes = mix64(entries)
    mask_a, mask_b, mask_c = (
        _BIT_PAIRS[hashes.view(np.int64) >> shift & 4095] for shift in (0, 12, 24)
    )
    return get_shard_ids(hashes, n_cells), mask_a | mask_b | mask_c
