"""Quality scoring with a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stationlake.llm.arrays import (
    expand_ranges,
    from_binary,
    from_lists,
    sizes_to_offsets,
    sizes_to_group_ids,
    reduce_groups,
    sum_groups,
    to_binary,
)
from stationlake.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from stationlake.llm.frames import (
    Columns,
    ScratchSpace,
    map_texts,
    cache_per_worker,
    select_texts,
)
from stationlake.llm.text import Words, byte_class_ratios, shingle_sets, split_words
from stationlake.llm.training import (
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
    load_parameters,
    save_parameters,
    with_prediction,
)

_WORD_BUCKETS = 2**14
_METADATA_BUCKETS = 2**10
_BINS = 16
_WINDOW_WORDS = 24
_BYTE_CLASSES = tuple(
    chars.encode()
    for chars in (
        string.ascii_uppercase,
        string.digits,
        "\n",
        ".",
        ",",
        string.punctuation.replace(".", "").replace(",", ""),
    )
) + (bytes(range(128, 256)),)


@dataclass(frozen=True)
class FeatureSpace:
    """Feature index layout: bias, statistics, their bins, metadata buckets and word buckets."""

    centres: np.ndarray
    spreads: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, statistics: np.ndarray) -> FeatureSpace:
        """Fit the mean, standard deviation and quantile bin edges of each statistic."""
        edges = np.quantile(statistics, np.arange(1, _BINS) / _BINS, axis=0).T
        return cls(statistics.mean(axis=0), statistics.std(axis=0) + 1e-9, edges)

    @property
    def size(self) -> int:
        """The number of features."""
        return 1 + len(self.edges) * (1 + _BINS) + _METADATA_BUCKETS + _WORD_BUCKETS

    def rows(
        self, word_mask: np.ndarray, statistics: np.ndarray, metadata: np.ndarray
    ) -> SparseRows:
        """Build a sparse feature row per text from word buckets, statistics and metadata buckets."""
        n_rows, n_statistics = statistics.shape
        bin_offsets = 1 + n_statistics + _BINS * np.arange(n_statistics)
        bins = bin_offsets + (statistics[:, :, None] > self.edges).sum(axis=2)
        categorical = np.hstack([bins, bin_offsets[-1] + _BINS + metadata])
        fixed_features = np.hstack(
            [np.tile(np.arange(1 + n_statistics), (n_rows, 1)), categorical]
        )
        z_scores = ((statistics - self.centres) / self.spreads).clip(-4, 4)
        fixed_values = np.hstack(
            [np.full((n_rows, 1), 4), z_scores / 2, np.full(categorical.shape, 0.25)]
        )

        row, bucket = np.divmod(np.flatnonzero(word_mask), _WORD_BUCKETS)
        n_buckets = np.bincount(row, minlength=n_rows)
        offsets = sizes_to_offsets(fixed_features.shape[1] + n_buckets)
        features = np.empty(offsets[-1], np.intp)
        values = np.empty(offsets[-1])
        positions = offsets[:-1, None] + np.arange(fixed_features.shape[1])
        features[positions], values[positions] = fixed_features, fixed_values
        positions = expand_ranges(offsets[:-1] + fixed_features.shape[1], n_buckets)
        features[positions] = self.size - _WORD_BUCKETS + bucket
        values[positions] = (np.maximum(n_buckets, 1) ** -0.5)[row]
        return SparseRows(features, values, offsets)


@dataclass(frozen=True)
class QualityModel:
    """A model trained by `fit_quality`. If `machine` is None, every text scores `prior`."""

    prior: float
    metadata: Sequence[str] = ()
    space: FeatureSpace | None = None
    machine: FactorizationMachine | None = None

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Score each row's full text, returning `doc_id`, `score` (0 to 1) and `predicted`.

        Only the text and the model's metadata columns are used. Null text is treated as empty,
        and null metadata as a separate category.
        """
        if self.machine is None:
            scores = select_texts(docs).select(
                "doc_id", F.lit(self.prior).alias("score")
            )
            return with_prediction(scores, threshold)
        space = self.space
        get_machine = cache_per_worker(
            docs.sparkSession, FactorizationMachine, *self.machine
        )

        def score_batch(batch: pa.RecordBatch) -> Columns:
            rows = space.rows(
                *_extract_text_features(batch["text"]), _to_matrix(batch["metadata"])
            )
            return batch["doc_id"], get_machine().probabilities(rows)

        scores = map_texts(
            _prepare_inputs(docs, self.metadata),
            score_batch,
            "doc_id bigint, score double",
        )
        return with_prediction(scores, threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory on any file system accessible to the session."""
        parameters = {"prior": self.prior, "metadata": list(self.metadata)}
        if self.machine is not None:
            parameters |= {"space": astuple(self.space), "machine": self.machine}
        save_parameters(spark, path, "quality", parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load the model saved at `path`. Its scores are identical to the original's."""
        parameters = load_parameters(spark, path, "quality")
        if "machine" not in parameters:
            return cls(parameters["prior"])
        space = FeatureSpace(*map(np.array, parameters["space"]))
        machine = FactorizationMachine(*map(np.array, parameters["machine"]))
        return cls(parameters["prior"], tuple(parameters["metadata"]), space, machine)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
    rank: int = 4,
    n_steps: int = 400,
    penalty: float = 4.0,
) -> QualityModel:
    """Train on a sample of at most `max_training_rows` documents labelled 0 or 1 in `labels`.

    Executors reduce each sampled text to about 2.2 KB of features regardless of its length, and
    the model is fitted in a single process. `metadata` lists additional feature columns: numeric
    columns are bucketed by order of magnitude, others by value. A single-class sample yields a
    constant model that scores every text with that class. An empty sample yields a model that
    always scores 1, so nothing is rejected.
    """

    def featurise_batch(batch: pa.RecordBatch) -> Columns:
        word_mask, statistics = _extract_text_features(batch["text"])
        packed_features = to_binary(np.packbits(word_mask, axis=1)), to_binary(
            statistics
        )
        return batch["doc_id"], batch["label"], batch["metadata"], *packed_features

    with ScratchSpace(docs.sparkSession) as scratch:
        sample = sample_labelled_texts(
            _prepare_inputs(docs, metadata), labels, label, max_training_rows, scratch
        )
        schema = "doc_id bigint, label int, metadata array<int>, words binary, statistics binary"
        sample = map_texts(sample, featurise_batch, schema).toArrow().sort_by("doc_id")
    targets = sample["label"].to_numpy()
    prior = float(targets.mean()) if len(targets) else 1.0
    if prior in (0, 1):
        return QualityModel(prior)

    (sample,) = sample.combine_chunks().to_batches()
    packed_words = from_binary(sample["words"])[0].reshape(len(sample), -1)
    statistics = from_binary(sample["statistics"], np.float64)[0].reshape(
        len(sample), -1
    )
    metadata_buckets = _to_matrix(sample["metadata"])
    space = FeatureSpace.of(statistics)

    def get_feature_rows(indices: np.ndarray) -> SparseRows:
        word_mask = np.unpackbits(packed_words[indices], axis=1).view(bool)
        return space.rows(word_mask, statistics[indices], metadata_buckets[indices])

    machine = fit_factorization_machine(
        get_feature_rows, targets, space.size, rank, n_steps, penalty
    )
    return QualityModel(prior, tuple(metadata), space, machine)


def _prepare_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Select the texts with a `metadata` array holding each metadata column's hash bucket."""
    buckets = []
    for name in metadata:
        value = docs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.asinh(value))
        buckets.append(F.pmod(F.hash(F.lit(name), value), _METADATA_BUCKETS))
    inputs = docs.select(
        "doc_id", "text", F.array(*buckets).cast("array<int>").alias("metadata")
    )
    return select_texts(inputs, "metadata")


def _to_matrix(lists: pa.Array) -> np.ndarray:
    values, offsets = from_lists(lists)
    return values.reshape(len(lists), offsets[1])


def _extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a multi-hot word bucket mask and structural statistics for each text."""
    words = split_words(texts)
    hashes = words.hashes()
    sizes = words.ends - words.starts
    word_mask = np.zeros((len(texts), _WORD_BUCKETS), bool)
    word_mask[
        sizes_to_group_ids(words.counts), (hashes & (_WORD_BUCKETS - 1)).view(np.int64)
    ] = True

    is_repeat = np.append(hashes == np.roll(hashes, 1), False)
    is_repeat[words.offsets] = False
    n_words = np.maximum(words.counts, 1)
    _, trigram_offsets = shingle_sets(words, words.offsets[:-1], words.counts, 3)
    ratios = [
        byte_class_ratios(*from_binary(texts), _BYTE_CLASSES),
        1 - np.maximum(np.diff(trigram_offsets), 1) / np.maximum(n_words - 2, 1),
    ]
    for mask in (is_repeat[:-1], sizes == 1, sizes >= 4, sizes >= 12):
        ratios += [
            sum_groups(mask, words.offsets) / n_words,
            _max_window_density(words, mask),
        ]
    mean_word_bytes = sum_groups(sizes, words.offsets) / n_words
    return word_mask, np.column_stack(
        [np.log(n_words), np.log1p(mean_word_bytes), *map(np.sqrt, ratios)]
    )


def _max_window_density(words: Words, mask: np.ndarray) -> np.ndarray:
    """Return each text's peak ratio of flagged words per sliding window, to detect local noise."""
    text_indices = sizes_to_group_ids(words.counts)
    ends = np.minimum(
        np.arange(len(mask)) + _WINDOW_WORDS, words.offsets[1:][text_indices]
    )
    prefix_sums = sizes_to_offsets(mask)
    max_counts = reduce_groups(
        np.maximum, prefix_sums[ends] - prefix_sums[:-1], words.offsets
    )
    return max_counts / words.counts.clip(1, _WINDOW_WORDS)
