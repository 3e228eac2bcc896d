"""Test near-duplicate clusters against a brute-force comparison of all document pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from stationlake.llm.near_dedup import find_near_duplicates
from stationlake.llm.tiles import compare_in_buckets
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    rows_with_ids,
    reference_components,
    edge_case_rows,
    random_text,
    reference_shingles,
    reference_words,
)
from tests.samples import make_df, collect_sorted


def brute_force_clusters(rows, width, threshold_percent):
    shingle_sets = {
        doc_id: reference_shingles(reference_words(text), width)
        for doc_id, text in rows
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]
    component_ids = reference_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n, _ in rows
    )


def test_matches_brute_force_on_dense_clusters_chains_ties_and_edge_cases(spark):
    rng = random.Random(1)
    original = random_text(rng, 150)
    chain = [random_text(rng, 120)]
    boilerplate = random_text(rng, 60)
    while len(chain) < 40:
        chain.append(replace_random_words(rng, chain[-1], 2))
    unique_words = [f"w{i}" for i in range(102)]
    texts = [
        *[original, original.replace(" ", "\n ").replace("k", "K")] * 40,
        # These variants straddle the threshold, so many share an LSH band without matching.
        *(replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(150)),
        *chain,
        *(f"{boilerplate} {random_text(rng, rng.randint(3, 40))}" for _ in range(60)),
        *(
            " ".join(words)
            for words in (unique_words, unique_words[:87], unique_words[16:])
        ),
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    rows = [*zip(ids, texts), *edge_case_rows()]
    options = {"shingle_words": 3, "threshold": 0.85, "sets_per_block": 16}
    actual = collect_sorted(
        find_near_duplicates(make_documents(spark, rows), **options)
    )

    assert actual == brute_force_clusters(rows_with_ids(rows), 3, 85)
    full_text_component, component_at_85, component_at_84 = (
        {row[0]: row[2] for row in actual}[doc_id] for doc_id in ids[-3:]
    )
    assert full_text_component == component_at_85 != component_at_84


def test_empty_table(spark):
    result_df = find_near_duplicates(make_documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("n_open", [1, 25])
def test_tiles_are_bounded_and_compare_each_unresolved_pair_once(spark, n_open):
    def list_pairs(tile, n_left):
        ids = tile["id"].to_pylist()
        cross_pairs = [
            (left_id, right_id) for left_id in ids[:n_left] for right_id in ids[n_left:]
        ]
        pairs = cross_pairs or list(combinations(ids, 2))
        yield [min(pair) for pair in pairs], [max(pair) for pair in pairs], [
            len(ids)
        ] * len(pairs)

    rows = [(7, n, 0.1, n >= n_open) for n in range(200)] + [(8, 0, 0.1, False)]
    members_df = make_df(
        spark, rows, "bucket bigint, id bigint, load double, settled boolean"
    )
    compared_pairs = collect_sorted(
        compare_in_buckets(
            members_df, spark.range(200), list_pairs, "a long, b long, n int"
        )
    )
    assert [row[:2] for row in compared_pairs] == [
        p for p in combinations(range(200), 2) if p[0] < n_open
    ]
    assert max(row[2] for row in compared_pairs) < 40


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rng = random.Random(21)
    first, second, third, unrelated = (random_text(rng, 80) for _ in range(4))
    rows = [(1, first), (2, second), (3, first), (3, second), (3, third), (3, None)]
    rows += [(4, f"{third} more"), (5, unrelated)]
    actual = find_near_duplicates(make_documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert all(row.component_id == (5 if row.doc_id == 5 else 1) for row in actual)
