"""Test that injected benchmark items are flagged and clean texts are not. Items are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm.arrays import mix64
from stationlake.llm.decontamination import (
    BenchmarkIndex,
    find_benchmark_matches,
    flag_contamination,
)
from stationlake.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    rows_with_ids,
    edge_case_rows,
    random_text,
)
from tests.samples import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string, doc_id string"


def search(items, texts):
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    return list(zip(*BenchmarkIndex(list(enumerate(items)), 11, 3, 0.6).matches(batch)))


def test_fingerprints_match_reference_simhash():
    rng = np.random.default_rng(15)
    hashes = mix64(np.arange(20_000))
    weights = rng.integers(1, 9, 20_000)
    starts = rng.integers(0, 15_000, 60)
    ends = starts + rng.choice([1, 2, 10, 4096], 60)
    signs = 2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) - 1
    votes = [weights[start:end] @ signs[start:end] for start, end in zip(starts, ends)]
    expected = [sum(2**bit for bit in range(64) if vote[bit] > 0) for vote in votes]
    assert (
        compute_window_fingerprints(hashes, weights, starts, ends).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 11])
def test_hamming_index_matches_brute_force_search(radius):
    rng = random.Random(16)
    fingerprints = mix64(np.arange(200))
    flip_masks = [
        sum(2**bit for bit in rng.sample(range(64), n % 14)) for n in range(6000)
    ]
    queries = np.tile(fingerprints, 30) ^ np.array(flip_masks, np.uint64)
    within_radius = np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*within_radius.nonzero())
    )


def test_finds_items_of_any_length_at_any_offset():
    rng = random.Random(17)
    items = [
        f"item{size} {random_text(rng, size - 1)}"
        for size in (*range(1, 80), 300, 6000)
    ]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(12)]
    texts = [
        f"{random_text(rng, offset)} {items[item_id]} {random_text(rng, offset % 3)}"
        for item_id, offset in cases
    ]
    assert search(items, texts) == [
        (doc_id, item_id, offset, len(items[item_id].split()), 1.0)
        for doc_id, (item_id, offset) in enumerate(cases)
    ]


def test_finds_most_edited_copies_but_no_fragments_or_shuffled_items():
    rng = random.Random(18)
    items = [random_text(rng, 50) for _ in range(100)]
    edited_copies = [
        f"{random_text(rng, 30)} {replace_random_words(rng, item, 1)} {random_text(rng, 30)}"
        for item in items
    ]
    matches = search(items, edited_copies)
    assert len(matches) >= 95 and all(0.8 < match[-1] < 1 for match in matches)
    fragments = [f"{item[:60]} {random_text(rng, 90)}" for item in items]
    shuffled_items = [" ".join(rng.sample(item.split(), 50)) for item in items]
    assert not search(items, fragments + shuffled_items)


@pytest.mark.parametrize(
    "max_index_entries", [2**26, 1], ids=["one block", "many blocks"]
)
def test_handles_edge_case_documents_and_benchmark_items(spark, max_index_entries):
    question = "Which river's delta, on the École's map, is 12 km wide?"
    items = [
        (1, question),
        (1, question),
        (2, "again " * 20),
        (3, None),
        (4, "?!"),
        (None, "a b"),
    ]
    reformatted = "Quiz:\n“WHICH river’s delta — on the école’s map — is 12 km wide”"
    rows = [(1, f"{reformatted} {question}"), *edge_case_rows()]
    docs_df = make_documents(spark, rows)
    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    actual = flag_contamination(
        docs_df, benchmark_df, max_index_entries=max_index_entries
    ).collect()

    (repetitive_doc_id,) = (
        doc_id for doc_id, text in rows_with_ids(rows) if text.startswith("again")
    )
    assert sorted(row.doc_id for row in actual) == sorted(
        n for n, _ in rows_with_ids(rows)
    )
    assert all(row.contaminated == bool(row.matches) for row in actual)
    assert {row.doc_id: row.matches for row in actual if row.matches} == {
        1: [(1, 1, 13, 1.0)],
        repetitive_doc_id: [(2, 0, 20, 1.0)],
    }


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, rows, items):
    assert find_benchmark_matches(
        make_documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    ).isEmpty()
