"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.arrays import sizes_to_group_ids, to_lists
from stationlake.llm.frames import (
    Columns,
    ScratchSpace,
    map_texts,
    cache_per_worker,
    select_texts,
)
from stationlake.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    MAX_OCCURRENCES,
    EVIDENCE_THRESHOLDS,
    Lexicon,
    wilson_lower_bound,
    normalize_words,
    hash_terms,
)
from stationlake.llm.training import (
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
    load_parameters,
    save_parameters,
    with_prediction,
)

_CALIBRATION_FOLDS = 4
_TREE_ROWS_PER_TASK = 10_000
# Weight of the uncalibrated probability, which breaks ties where the calibration curve is flat.
_TIE_BREAK = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by `fit_toxicity`. If `trees` is None, every text scores `prior`.

    `terms` holds the learned term hashes and their occurrence counts in toxic and in all documents.
    """

    prior: float
    insults: str = INSULTS
    terms: Sequence[np.ndarray] = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Score each row's full text, returning `doc_id`, `score` (0 to 1) and `predicted`.

        Scores depend only on the text. Null text is treated as empty, with all features zero.
        """
        texts = select_texts(docs)
        if self.trees is None:
            scores = texts.withColumn("score", F.lit(self.prior))
        else:
            estimates = _with_probability(
                self.trees, _extract_features(texts, self.insults, self.terms)
            )
            blended_score = (1 - _TIE_BREAK) * F.col("calibrated") + _TIE_BREAK * F.col(
                "estimate"
            )
            scores = self.calibration.transform(estimates).withColumn(
                "score", blended_score
            )
        return with_prediction(scores.select("doc_id", "score"), threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, which must be accessible to all executors.

        The lexicon is written last so that a partially saved model cannot be loaded.
        """
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        parameters = {"prior": self.prior, "insults": self.insults, "terms": self.terms}
        save_parameters(spark, path, "toxicity", parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load the model saved at `path`. Its scores are identical to the original's."""
        parameters = load_parameters(spark, path, "toxicity")
        if not parameters["terms"]:
            return cls(parameters["prior"])
        return cls(
            parameters["prior"],
            parameters["insults"],
            [np.array(column, np.int64) for column in parameters["terms"]],
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    insults: str = INSULTS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 200_000,
    n_trees: int = 15,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on a sample of at most `max_training_rows` documents labelled 0 or 1 in `labels`.

    The lexicons are the seed `insults` and up to `max_terms` words and stems most strongly associated
    with toxic documents in the sample. The trees are trained on three quarters of the sample and
    calibrated on the rest; if either split would lack a class, both use the full sample. If the
    sample itself lacks a class, the model always scores the sample's toxic rate (0 if it is empty).
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = sample_labelled_texts(
            select_texts(docs), labels, label, max_training_rows, scratch
        )
        sample = scratch.store(sample)
        is_holdout = F.pmod(F.hash("doc_id"), _CALIBRATION_FOLDS) == 0
        class_counts = (
            sample.groupBy(is_holdout, "label").agg(F.count("*").alias("n")).collect()
        )
        n_rows = sum(row.n for row in class_counts)
        prior = sum(row.n * row.label for row in class_counts) / max(n_rows, 1)
        if prior in (0, 1):
            return ToxicityModel(prior)

        terms = _select_toxic_terms(sample, max_terms)
        features = scratch.store(_extract_features(sample, insults, terms))
        train_set = calibration_set = features.coalesce(
            1 + n_rows // _TREE_ROWS_PER_TASK
        )
        if len(class_counts) == 4:
            train_set, calibration_set = train_set.filter(
                ~is_holdout
            ), calibration_set.filter(is_holdout)
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.2,
            minInstancesPerNode=3,
            seed=0,
        )
        trees = classifier.fit(train_set)
        isotonic = IsotonicRegression(
            featuresCol="estimate", predictionCol="calibrated"
        )
        calibration = isotonic.fit(_with_probability(trees, calibration_set))
        return ToxicityModel(prior, insults, terms, trees, calibration)


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> list[np.ndarray]:
    """Return the top terms by Wilson lower bound, with their toxic and total occurrence counts."""
    counts = (
        map_texts(sample, _count_terms, "term bigint, n_toxic bigint, n_uses bigint")
        .groupBy("term")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_uses").alias("n_uses"))
    )
    evidence = wilson_lower_bound(F.col("n_toxic"), F.col("n_uses"))
    top_terms = (
        counts.filter(evidence >= EVIDENCE_THRESHOLDS[0])
        .orderBy(evidence.desc(), "term")
        .limit(max_terms)
    )
    return [column.to_numpy() for column in top_terms.toArrow().columns]


def _count_terms(batch: pa.RecordBatch) -> Columns:
    words, _ = normalize_words(batch["text"])
    terms = hash_terms(words)
    encoded = pa.array(terms.ravel()).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64).reshape(terms.shape)
    pair_counts = pa.array(
        (codes * len(batch) + sizes_to_group_ids(words.counts)).ravel()
    ).value_counts()
    term_ids, rows = np.divmod(pair_counts.field("values").to_numpy(), len(batch))
    counts = np.minimum(pair_counts.field("counts").to_numpy(), MAX_OCCURRENCES)
    toxic_counts = counts * batch["label"].to_numpy()[rows]
    return encoded.dictionary, *(
        np.bincount(term_ids, n).astype(np.int64) for n in (toxic_counts, counts)
    )


def _extract_features(
    texts: DataFrame, insults: str, terms: Sequence[np.ndarray]
) -> DataFrame:
    """Replace `text` with a `features` vector.

    Rows with a `label` are treated as the lexicon's training data and use leave-one-out counts.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    get_lexicon = cache_per_worker(texts.sparkSession, Lexicon, *terms, insults)

    def featurize(batch: pa.RecordBatch) -> Columns:
        labels = batch["label"].to_numpy() if "label" in passthrough_cols else None
        values = get_lexicon().features(batch["text"], labels).ravel()
        rows = to_lists(values, np.arange(len(batch) + 1) * len(FEATURES))
        return *batch.select(passthrough_cols).columns, rows

    schema = (
        "".join(f"{name} bigint, " for name in passthrough_cols)
        + "features array<double>"
    )
    return map_texts(texts, featurize, schema).withColumn(
        "features", array_to_vector("features")
    )


def _with_probability(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    return trees.transform(features).withColumn(
        "estimate", vector_to_array("probability")[1]
    )
