"""Batched word splitting, shingling and sketching match their reference definitions."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm import sketches
from stationlake.llm.arrays import mix64, sizes_to_offsets
from stationlake.llm.text import shingle_sets, split_words
from tests.llm.corpus import reference_shingles, reference_words

TEXTS = st.lists(
    st.none() | st.text("aAb é\x00\n\t ", max_size=40) | st.text(), max_size=6
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[set[int]]:
    words = split_words(texts)
    shingles, offsets = shingle_sets(words, words.offsets[:-1], words.counts, width)
    return [set(shingles[start:end].tolist()) for start, end in pairwise(offsets)]


def compute_sketch_registers(*ranges: range, count: int = 192) -> np.ndarray:
    elements = mix64(
        np.concatenate([np.array(members, np.int64) for members in ranges])
    )
    return sketches.compute_set_sketches(
        elements, sizes_to_offsets([len(members) for members in ranges]), count
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in reference_words(text or "")]
    assert [
        words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_overlap_matches_reference_regardless_of_batching(texts, width):
    actual = compute_shingle_sets(pa.array(texts, pa.string()), width)
    expected = [
        reference_shingles(reference_words(text or ""), width) for text in texts
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
    assert actual == [
        compute_shingle_sets(pa.array([text], pa.string()), width)[0] for text in texts
    ]


def test_merged_sketch_equals_sketch_of_union():
    left, right, empty, union = compute_sketch_registers(
        range(1, 70), range(50, 900), range(0), range(1, 900)
    )
    assert np.array_equal(sketches.merge(left, right), union)
    assert np.array_equal(sketches.merge(left, empty), left)


@pytest.mark.parametrize(
    "other", [range(1, 1001), range(80, 1080), range(1, 300), range(900, 5000)]
)
def test_jaccard_estimate_maximises_exact_likelihood(other):
    query = range(1, 1001)
    query_sketch, other_sketch = compute_sketch_registers(query, other, count=1024)
    (estimate,) = sketches.estimate_jaccard(
        query_sketch, len(query), other_sketch[None], np.array([len(other)])
    )

    u, v = np.array([len(query), len(other)]) / (len(query) + len(other))
    grid = np.linspace(0, min(u / v, v / u), 5000, endpoint=False)
    p_greater, p_less = (
        -np.log(1 - fraction * (1 - 1 / sketches.BASE)) / np.log(sketches.BASE)
        for fraction in (u - v * grid, v - u * grid)
    )
    counts = [
        (query_sketch > other_sketch).sum(),
        (query_sketch < other_sketch).sum(),
        (query_sketch == other_sketch).sum(),
    ]
    log_likelihood = counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])
    assert estimate == pytest.approx(grid[log_likelihood.argmax()], abs=0.002)
    assert estimate == pytest.approx(
        len({*query} & {*other}) / len({*query, *other}), abs=0.04
    )


def test_lsh_band_collision_rate_matches_expected_probability():
    starts = range(1, 400_000, 200)
    left = compute_sketch_registers(*(range(start, start + 90) for start in starts))
    right = compute_sketch_registers(
        *(range(start + 10, start + 100) for start in starts)
    )
    width = sketches.choose_band_width(192, 0.8, max_miss=1e-4)
    collisions = (left == right).reshape(len(starts), -1, width).all(axis=2)
    assert collisions.mean() == pytest.approx(0.8**width, rel=0.03)
    assert collisions.any(axis=1).mean() > 0.999
    with pytest.raises(ValueError, match="too few"):
        sketches.choose_band_width(4, 0.5, max_miss=1e-9)
