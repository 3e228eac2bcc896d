"""Each corpus pipeline stage changes only the test records injected for that stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from stationlake.llm.inputs import resolve_tokenizer_path
from stationlake.llm.segmentation import decode_pieces
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.samples import make_df, collect_sorted


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": make_documents(spark, rows),
        "labels": make_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": make_df(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"].dtypes


def test_injected_records_are_handled_by_expected_stage(spark, tmp_path):
    rng = random.Random(19)
    texts = {n: random_text(rng, rng.randint(150, 200)) for n in range(100)}
    low_quality = {
        n: random_text(rng, 150).upper().replace(" ", "!! ") for n in range(100, 140)
    }
    benchmark_text = random_text(rng, 30)
    unique_text = random_text(rng, 100)
    passage, other_passage = (" ".join(texts[n].split()[20:100]) for n in (2, 3))
    injected = {
        200: texts[0],
        201: replace_random_words(rng, texts[1], 1),
        202: f"{unique_text} {passage}",
        203: f"{passage}\n{other_passage}",
        204: f"{random_text(rng, 70)} {benchmark_text} {random_text(rng, 70)}",
    }
    edge_cases = dict(edge_case_rows())
    labels = [
        (n, int(n not in low_quality))
        for n in (*texts, *list(low_quality)[:30], *edge_cases)
    ]
    rows = [*texts.items(), *low_quality.items(), *injected.items(), *edge_case_rows()]
    input_dtypes = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    encoded = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), store_at=f"{tmp_path}/stages"
    )

    (uppercase_duplicate_id,) = (
        doc_id for doc_id, text in edge_cases.items() if text == "A"
    )
    expected = rows
    stage_changes = [
        ([None, *low_quality], {}),
        ([200, 201, uppercase_duplicate_id], {}),
        ([203], {202: f"{unique_text} "}),
        ([204], {}),
    ]
    for (name, _), (dropped, changed) in zip(corpus_pipeline.STAGES, stage_changes):
        expected = sorted(
            (n, changed.get(n, text)) for n, text in expected if n not in dropped
        )
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        assert stage_df.dtypes == input_dtypes
        assert collect_sorted(stage_df, "doc_id", "text", "n_chars", "removed") == [
            (n, text, None if text is None else len(text), "extra")
            for n, text in expected
        ]
        expected = sorted(set(expected))
    decoded = decode_pieces(encoded, resolve_tokenizer_path("piece_bpe_32k.model"))
    assert collect_sorted(decoded) == [(n, text or "") for n, text in expected]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tmp_path, name, stage):
    write_corpus(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert stage(spark, docs, str(tmp_path)).isEmpty()
