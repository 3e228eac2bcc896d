"""Test the named corpus jobs end to end on the sample tables."""

from __future__ import annotations

import os
import zlib
from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stationlake.llm import jobs
from stationlake.llm.inputs import resolve_tokenizer_path
from tests.compare import assert_tables_equal
from tests.llm.corpus import roc_auc, reference_words


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    """Return a function that runs a job once and caches its result."""
    return cache(lambda job: job(spark, medium_dir).toArrow())


@pytest.fixture(scope="module")
def table(medium_dir):
    return cache(lambda name: pd.read_parquet(f"{medium_dir}/{name}.parquet"))


@pytest.fixture
def per_document(result, table):
    """Return a function that joins a job's result to the original texts, sorted by `doc_id`."""

    def join_original_texts(job):
        result_df = result(job).to_pandas()
        docs_df = table("documents")
        assert sorted(result_df.doc_id) == sorted(docs_df.doc_id)
        texts_df = docs_df[["doc_id"]].assign(original=docs_df.text.fillna(""))
        return result_df.merge(texts_df).sort_values("doc_id")

    return join_original_texts


def in_fold(doc_ids, fold, n_folds):
    return [zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in doc_ids]


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.document_duplicates, jobs.DOCUMENT_DUPLICATES_SQL),
        (jobs.embedding_duplicates, jobs.EMBEDDING_DUPLICATES_SQL),
        (jobs.language_model_scores, jobs.UNIGRAM_BASELINE_SQL),
    ],
    ids=["documents", "embeddings", "baseline"],
)
def test_job_matches_reference_sql(result, table, medium_dir, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
    doc_ids = table("documents").doc_id
    connection.register(
        "folds", pa.table({"doc_id": doc_ids, "held_out": in_fold(doc_ids, 1, 5)})
    )
    expected = pa.table(connection.sql(sql))
    assert_tables_equal(result(job).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "job, label, fold",
    [(jobs.toxicity_scores, "toxic", (2, 4)), (jobs.quality_scores, "quality", (0, 5))],
)
def test_predicts_held_out_labels(spark, job, label, fold):
    # Only the largest sample has more than a handful of toxic texts in every language.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    result_df = job(spark, data_dir).toArrow().to_pandas()
    assert list(result_df.held_out) == in_fold(result_df.doc_id, *fold)
    held_out_df = result_df[result_df.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert roc_auc(held_out_df[label], held_out_df.score) >= 0.95
    assert (held_out_df[label] == held_out_df.predicted).mean() >= 0.95


@pytest.mark.parametrize(
    "job, label", [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")]
)
def test_small_training_set_reaches_minimum_auc(per_document, table, job, label):
    held_out_df = per_document(job).query("held_out").merge(table("labels"))
    assert roc_auc(held_out_df[label], held_out_df.score) >= 0.85


@pytest.mark.parametrize(
    "job", [jobs.toxicity_scores, jobs.quality_scores, jobs.language_model_scores]
)
def test_saved_model_scores_unlabelled_dataset(spark, table, medium_dir, tmp_path, job):
    model_path = str(tmp_path / "model")
    original_scores = job(spark, medium_dir, store_at=model_path).toArrow()
    subset_df = table("documents").head(200)
    subset_df.to_parquet(tmp_path / "documents.parquet")
    expected = original_scores.filter(
        np.isin(original_scores["doc_id"], subset_df.doc_id)
    )
    assert_tables_equal(
        job(spark, str(tmp_path), model_at=model_path).toArrow(), expected
    )


def test_language_model_beats_baseline_on_held_out_texts(per_document):
    held_out_df = per_document(jobs.language_model_scores).query("held_out")
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.85


def test_shards_are_balanced_and_preserve_texts(per_document):
    result_df = per_document(jobs.hilbert_shards)
    assert list(result_df.text_crc32) == [
        zlib.crc32(text.encode()) for text in result_df.original
    ]
    assert list(result_df["size"]) == [
        len(text.encode()) + 8 for text in result_df.original
    ]
    slots_by_shard = result_df.groupby("shard").slot.agg(sorted)
    assert (
        list(slots_by_shard.index) == list(range(24))
        and np.ptp(slots_by_shard.map(len)) <= 1
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_token_files_match_reference_tokenizer(per_document):
    result_df = per_document(jobs.token_files)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(
        list(result_df.original), add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    assert list(result_df.ids_crc32) == list(map(zlib.crc32, token_ids))
    assert list(result_df.start + result_df.n_tokens) == list(
        np.cumsum(list(map(len, token_ids)))
    )


def test_substring_removal_deduplicates_long_spans_across_documents(per_document):
    result_df = per_document(jobs.substring_removal)
    doc_id_by_hash = {}
    for row in result_df.itertuples():
        assert len(row.text.encode()) + row.removed_bytes == len(row.original.encode())
        words = reference_words(row.text)
        window_hashes = (hash(tuple(words[i : i + 50])) for i in range(len(words) - 49))
        assert all(
            doc_id_by_hash.setdefault(window_hash, row.doc_id) == row.doc_id
            for window_hash in window_hashes
        )
    assert 0 < (result_df.removed_bytes > 0).mean() < 0.3


def test_flags_all_verbatim_benchmark_matches(per_document, table):
    result_df = per_document(jobs.benchmark_contamination)
    has_exact_match = result_df.original.map(
        lambda text: any(item in text for item in table("benchmark").text)
    )
    assert has_exact_match.any() and result_df.contaminated[has_exact_match].all()
    assert result_df.contaminated[~has_exact_match].mean() < 0.005


def test_piece_segmentation_is_lossless(per_document):
    assert per_document(jobs.piece_segmentations).lossless.all()
