"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last preserve the columns of `docs`, including extra ones. Null text is treated as empty,
empty input gives empty output, and rows with a null `doc_id` are dropped because no decision can
be traced back to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.decontamination import drop_contaminated
from stationlake.llm.frames import join_side_table
from stationlake.llm.inputs import read_corpus_table, resolve_tokenizer_path
from stationlake.llm.near_dedup import drop_near_duplicates
from stationlake.llm.quality import fit_quality
from stationlake.llm.segmentation import segment_texts
from stationlake.llm.substring_dedup import remove_repeated_spans
from stationlake.session import materialize, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on `labels`. Without labels, keep all."""
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels"), metadata=_lengths(docs)
    )
    rejected_ids = materialize(
        model.score(docs).filter("predicted = 0").select("doc_id")
    )
    return join_side_table(_drop_null_doc_ids(docs), rejected_ids, "doc_id", "anti")


def dedupe_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest `doc_id` in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def dedupe_substrings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents, update `n_chars` and drop documents this empties."""
    spans_col = f"spans_{uuid.uuid4().hex}"
    cleaned = remove_repeated_spans(
        _drop_null_doc_ids(docs), listed_in=spans_col, shingle_words=5, threshold=0.8
    )
    is_unchanged = F.size(spans_col) == 0
    length_updates = {
        name: F.when(is_unchanged, F.col(name)).otherwise(F.length("text"))
        for name in _lengths(docs)
    }
    return (
        cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumns(length_updates)
        .drop(spans_col)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(
        _drop_null_doc_ids(docs), read_corpus_table(spark, data_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, returning its best segmentations as SentencePiece ids."""
    return segment_texts(docs, resolve_tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", dedupe_documents),
    ("substring_dedup", dedupe_substrings),
    ("decontamination", decontaminate),
    ("sentencepiece", encode_pieces),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, *, store_at: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the final output.

    Each stage is checkpointed as Parquet under the new directory `store_at` (by default in the
    shared scratch directory), so losing an executor only recomputes part of one stage.
    """
    output_dir = store_at or new_scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull())


def _lengths(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name == "n_chars"]
