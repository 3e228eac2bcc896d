"""MinHash signatures, SetSketch registers and LSH banding for shingle sets.

SetSketch is from Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).
"""

from __future__ import annotations

import numpy as np

from stationlake.llm.arrays import mix64, sum_groups

# The paper's two-byte configuration: the registers' logarithm base and the exponential hash rate.
BASE = 1.001
RATE = 20.0
_MAX_REGISTER = 2**16 - 1


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute a MinHash signature of `n_hashes` 32-bit values per set. Empty sets get zeros."""
    odd_shingles = shingles.astype(np.uint32) | 1
    multipliers = mix64(np.arange(1, n_hashes + 1)).astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    hashed = np.empty_like(odd_shingles)
    signatures = np.zeros((len(offsets) - 1, n_hashes), np.uint32)
    for column, multiplier in enumerate(multipliers):
        signatures[non_empty, column] = np.minimum.reduceat(
            np.multiply(odd_shingles, multiplier, hashed), starts
        )
    return signatures


def compute_set_sketches(
    shingles: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute a SetSketch with `n_registers` registers for each set.

    Registers encode exponentially distributed minima, truncated to powers of `BASE`. A smaller
    minimum gives a larger register, and empty sets get zeros.
    """
    minima = (
        -np.log1p(-(compute_minhashes(shingles, offsets, n_registers) + 0.5) / 2**32)
        / RATE
    )
    registers = np.floor(1 - np.log(minima) / np.log(BASE)).clip(0, _MAX_REGISTER)
    registers[np.diff(offsets) == 0] = 0
    return registers.astype(np.uint16)


def merge(registers: np.ndarray, other_registers: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(registers, other_registers)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return maximum-likelihood Jaccard similarity estimates between one set and several others.

    With relative sizes u + v = 1 and similarity J, a register is larger than the other set's with
    probability u - vJ, smaller with v - uJ, and otherwise equal. Truncation at `BASE` changes these
    by about 1e-4 at most. The likelihood of the three counts is maximised at a root of a quadratic.
    """
    n_registers = len(registers)
    n_larger = np.count_nonzero(registers > other_registers, axis=1)
    n_smaller = np.count_nonzero(registers < other_registers, axis=1)
    size_ratio = size / other_sizes
    term_a = (n_registers - n_larger) * size_ratio
    term_b = (n_registers - n_smaller) / size_ratio
    return (
        term_a + term_b - np.sqrt((term_a - term_b) ** 2 + 4 * n_larger * n_smaller)
    ) / (2 * n_registers)


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 128-bit digest per set for detecting identical sets."""
    return np.column_stack(
        [sum_groups(shingles, offsets), sum_groups(mix64(shingles), offsets)]
    )


def choose_band_width(n_hashes: int, threshold: float, max_miss: float) -> int:
    """Choose the LSH band width for a signature of `n_hashes` values.

    Returns the most selective width whose false negative rate (the probability of sharing no band)
    is at most `max_miss` for a pair with similarity `threshold`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    for width in range(n_hashes, 0, -1):
        if (1 - threshold**width) ** (n_hashes // width) <= max_miss:
            return width
    raise ValueError(
        f"{n_hashes} hash values are too few to miss at most {max_miss} of the pairs"
    )
