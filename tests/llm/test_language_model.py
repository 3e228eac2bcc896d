"""Test Bloom filter language model scores against scores computed from exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from stationlake.llm import bloom, language_model
from stationlake.llm.arrays import mix64
from stationlake.llm.language_model import score_texts, train_model
from tests.llm.corpus import (
    make_documents,
    rows_with_ids,
    edge_case_rows,
    random_text,
    reference_words,
)
from tests.samples import collect_sorted

END, ORDER = b" ", 3
RNG = random.Random(8)
PHRASES = [random_text(RNG, 6) for _ in range(40)]
TRAIN_ROWS = [
    *((n, " ".join(RNG.choices(PHRASES, k=8))) for n in range(200)),
    *edge_case_rows(),
]
FLUENT_TEXT = " ".join(PHRASES[:8])
SHUFFLED_TEXT = " ".join(RNG.sample(FLUENT_TEXT.split(), 48))
TEST_ROWS = [
    (1, FLUENT_TEXT),
    (2, SHUFFLED_TEXT),
    (3, "never seen words"),
    (4, random_text(RNG, 99)),
    *edge_case_rows(),
]


def ngrams_ending_at(tokens, index):
    return [tuple(tokens[index - n : index + 1]) for n in range(min(ORDER, index + 1))]


def reference_scores(train_rows, test_rows):
    counts = Counter()
    for _, text in train_rows:
        tokens = [END, *reference_words(text), END]
        counts.update(
            ngram
            for i in range(1, len(tokens))
            for ngram in ngrams_ending_at(tokens, i)
        )
    quantised_counts = Counter(
        dict(zip(counts, bloom.LEVEL_COUNTS[bloom.quantise([*counts.values()])]))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    for doc_id, text in sorted(test_rows):
        tokens, base_score, score = [END, *reference_words(text), END], 0, 0
        for unigram, *higher_order_ngrams in (
            ngrams_ending_at(tokens, i) for i in range(1, len(tokens))
        ):
            base_score += math.log10((counts[unigram] + 0.5) / smoothed_total)
            probability = (quantised_counts[unigram] + 0.5) / smoothed_total
            for ngram in higher_order_ngrams:
                if context_count := quantised_counts[ngram[:-1]]:
                    weight = 0.3 * context_count / (context_count + 1)
                    probability = (
                        weight * quantised_counts[ngram] / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        n_known = sum((token,) in counts for token in tokens[1:])
        yield doc_id, len(tokens) - 1, n_known, sum(unigram_counts), base_score, score


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("language") / "model")
    train_model(
        make_documents(spark, TRAIN_ROWS), path, order=ORDER, bits_per_entry=128
    )
    return path


@pytest.fixture(scope="module")
def scores(spark, model):
    return collect_sorted(score_texts(make_documents(spark, TEST_ROWS), model))


def test_oversized_filter_scores_match_quantised_reference(scores):
    expected = list(
        reference_scores(rows_with_ids(TRAIN_ROWS), rows_with_ids(TEST_ROWS))
    )
    assert [row[:4] for row in scores] == [row[:4] for row in expected]
    assert [row[4] for row in scores] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )
    assert [row[5] for row in scores] == pytest.approx(
        [row[5] for row in expected], rel=1e-3
    )


def test_word_order_affects_model_score_but_not_baseline(scores):
    fluent, shuffled = (row[4:] for row in scores if row[0] in (1, 2))
    assert fluent[0] == pytest.approx(shuffled[0])
    assert fluent[1] > 0.5 * shuffled[1]


def test_join_scoring_matches_broadcast_scoring(spark, model, scores):
    docs_df = make_documents(spark, TEST_ROWS)
    join_scores = collect_sorted(
        score_texts(docs_df, model, max_filter_bytes=0, max_common_words=100)
    )
    assert join_scores == [pytest.approx(row, rel=1e-9) for row in scores]


@pytest.mark.parametrize(
    "training", [TRAIN_ROWS[:200], [(1, "a " * 2000)]], ids=["full", "sparse"]
)
def test_scores_are_unchanged_with_many_blocks_ranges_and_replicas(
    spark, tmp_path, monkeypatch, training
):
    sizes = {
        "_TEXT_BYTES_PER_SHARD": 2**9,
        "_BLOCK_BYTES": 2**12,
        "_RANGE_BYTES": 2**10,
    }
    for name, value in {**sizes, "_MIN_RANGES": 4, "_BLOCKS_PER_TASK": 2}.items():
        monkeypatch.setattr(language_model, name, value)
    path = str(tmp_path / "model")
    train_model(make_documents(spark, training), path, order=ORDER)
    docs_df = make_documents(
        spark, [*TRAIN_ROWS[:200], *TEST_ROWS[:8], *[(7, FLUENT_TEXT)] * 100]
    )
    join_scores = collect_sorted(score_texts(docs_df, path, max_filter_bytes=0))
    assert join_scores == [
        pytest.approx(row, rel=1e-9)
        for row in collect_sorted(score_texts(docs_df, path))
    ]


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    counts = np.random.default_rng(9).zipf(1.7, 50_000)
    keys, absent_keys = np.split(mix64(np.arange(100_000)), 2)
    cells = bloom.build_shard(keys, counts, bits_per_entry=12)
    bloom_filter = bloom.LogFrequencyFilter(cells, np.array([0, len(cells)]))
    errors = bloom_filter.levels(keys) - bloom.quantise(counts)
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
    assert (bloom_filter.levels(absent_keys) > 0).mean() < 0.02
    assert bloom.LEVEL_COUNTS[bloom.quantise(counts)] == pytest.approx(counts, rel=0.25)


def test_empty_tables(spark, model, tmp_path):
    assert score_texts(make_documents(spark, []), model).isEmpty()
    assert score_texts(make_documents(spark, []), model, max_filter_bytes=0).isEmpty()
    train_model(make_documents(spark, []), str(tmp_path / "empty"))
    scored_df = score_texts(
        make_documents(spark, [(1, "a b")]), str(tmp_path / "empty")
    )
    assert collect_sorted(scored_df) == [(1, 3, 0, 0, 0.0, 0.0)]
