"""SimHash fingerprints of sliding windows, and an index for Hamming radius search."""

from __future__ import annotations

import numpy as np

from stationlake.llm.arrays import expand_ranges, sizes_to_offsets

_ONES = np.uint64(0x0001_0001_0001_0001)
_N_BLOCKS, _BLOCK_KEYS = 4, 2**16


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash by a strict weighted majority vote on its feature hash bits.

    Prefix sums make the cost independent of window length. Four 16-bit counters are packed into
    each 64-bit sum, so a window's total weight must not exceed 65,534.
    """
    cumulative_weights = sizes_to_offsets(weights)
    # Bias each counter so its top bit is set exactly when it exceeds half the window's weight.
    bias = (
        0x7FFF - (cumulative_weights[ends] - cumulative_weights[starts]) // 2
    ).astype(np.uint64) * _ONES
    weights = weights.astype(np.uint64)
    counters = np.zeros(len(hashes) + 1, np.uint64)
    fingerprints = np.zeros(len(starts), np.uint64)
    for bit in range(16):
        np.cumsum((hashes >> bit & _ONES) * weights, out=counters[1:])
        votes = counters[ends]
        votes -= counters[starts]
        votes += bias
        votes &= _ONES << 15
        fingerprints >>= 1
        fingerprints |= votes
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    Fingerprints within `radius` differ in at most radius // 4 bits of some block. Each is indexed
    under every key within that distance of each of its blocks, so four lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = _bit_flip_masks(radius)
        self._tables = []
        for block in _split_fingerprints(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_KEYS)
            entries = (np.argsort(keys, stable=True) // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), entries)
            )

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        """Return the number of index entries stored per fingerprint."""
        return _N_BLOCKS * len(_bit_flip_masks(radius))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of pairs within the radius; may contain duplicates."""
        matches = []
        for block, (non_empty, offsets, entries) in zip(
            _split_fingerprints(queries), self._tables
        ):
            query_ids = np.flatnonzero(non_empty[block])
            keys = block[query_ids].astype(np.intp)
            starts = offsets[keys]
            sizes = offsets[1:][keys] - starts
            query_ids = np.repeat(query_ids, sizes)
            candidate_ids = entries[expand_ranges(starts, sizes)]
            is_match = (
                np.bitwise_count(queries[query_ids] ^ self._fingerprints[candidate_ids])
                <= self._radius
            )
            matches.append(np.stack([query_ids[is_match], candidate_ids[is_match]]))
        return tuple(np.hstack(matches))


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T


def _bit_flip_masks(radius: int) -> np.ndarray:
    keys = np.arange(_BLOCK_KEYS, dtype=np.uint16)
    return keys[np.bitwise_count(keys) <= radius // _N_BLOCKS]
