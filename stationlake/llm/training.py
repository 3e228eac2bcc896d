"""Helpers for sampling training data and persisting model parameters."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.frames import ScratchSpace, join_side_table
from stationlake.operators.keyed import first_per_key
from stationlake.sources.storage import Folder

MAX_TRAINING_ROWS = 20_000


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def sample_labelled_texts(
    texts: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample at most `max_rows` of `texts` by a hash of `doc_id`, each with its `label`.

    Labels other than 0 and 1 are treated as missing. Conflicting labels resolve to 1.
    """
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long"),
            F.col(label_col).try_cast("int").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    sampled = scratch.store(valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows))
    return first_per_key(
        join_side_table(texts, sampled, "doc_id", "inner"), ["doc_id"], ["text"]
    )


def with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    """Add a `predicted` column: 1 where `score` is at least `threshold`, otherwise 0."""
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def save_parameters(
    spark: SparkSession, path: str, model_name: str, parameters: dict
) -> None:
    """Write model parameters as JSON in the directory `path`. Never overwrites a saved model."""
    text = json.dumps(parameters, default=np.ndarray.tolist)
    Folder(spark, path).publish_text(f"{model_name}.json", text)


def load_parameters(spark: SparkSession, path: str, model_name: str) -> dict:
    """Load the parameters written by `save_parameters`. Arrays are returned as lists."""
    return json.loads(Folder(spark, path).read_text(f"{model_name}.json"))
