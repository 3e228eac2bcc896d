"""Read input tables and resolve tokenizer paths for corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `benchmark` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str) -> str:
    """Resolve `name` relative to `TOKENIZER_DIR`. Absolute paths are returned unchanged.

    Only the driver opens the file. Executors receive its contents by broadcast.
    """
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
