"""N-best SentencePiece segmentation of full texts, and decoding of piece ids back to text.

Words are split at every boundary that no piece can span: before spaces, but also within scripts
and encoded data without spaces. A text's lattice is therefore a chain of small per-word lattices.
The best path comes from a Viterbi pass over each distinct word. The next N - 1 paths can differ
from it only in the N - 1 words with the smallest score margin over their second-best path, so the
A* search is limited to those words.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    expand_ranges,
    from_binary,
    from_lists,
    sizes_to_offsets,
    sum_groups,
    to_lists,
)
from stationlake.llm.frames import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    cache_per_worker,
    select_texts,
)
from stationlake.llm.piece_lattice import SCORE_UNIT, Lattice, PieceModel
from stationlake.llm.text import Words, split_words_by_mask
from stationlake.llm.word_cache import EncodedWords, WordCache

_PATCH = "struct<position: int, n_replaced: int, ids: array<int>>"
_SCHEMA = f"""doc_id bigint, n_pieces bigint, ids array<int>, score double,
    alternatives array<struct<score: double, patches: array<{_PATCH}>>>, lossless boolean"""
_DECODED_ROWS = 256
# Re-segmenting a word is cheap, so keep the cache small.
_CACHE_CAPACITY = 1_500_000


def segment_texts(docs: DataFrame, model_file: str, *, n_best: int = 4) -> DataFrame:
    """Segment each text, returning `doc_id`, the best `ids`, `n_pieces`, `score` and `alternatives`.

    Scores are natural log probabilities. `alternatives` holds up to `n_best` - 1 next-best
    segmentations in descending score order. Each is stored as patches to `ids`, which `nth_best`
    applies. `lossless` is true if decoding `ids` reproduces the text byte for byte.

    Null or empty text yields no ids, a score of 0 and no alternatives. Ties are broken
    deterministically, so duplicate rows get the same result. Other columns are ignored.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    get_segmenter = cache_per_worker(
        docs.sparkSession, Segmenter, Path(model_file).read_bytes(), n_best
    )
    return map_texts(
        select_texts(docs),
        lambda batch: (batch["doc_id"], *get_segmenter()(batch["text"])),
        _SCHEMA,
    )


def nth_best(rank: int) -> Column:
    """Return the ids at zero-based `rank` in a `segment_texts` row, or null if out of range."""

    def apply_patch(ids: Column, patch: Column) -> Column:
        suffix = F.slice(ids, patch["position"] + patch["n_replaced"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, patch["position"]), patch["ids"], suffix)

    if rank == 0:
        return F.col("ids")
    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 1)["patches"]), F.col("ids"), apply_patch
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null or empty list decodes to an empty string. Control ids are skipped. Null ids, unknown ids
    and invalid UTF-8 bytes decode to the replacement character.
    """
    get_model = cache_per_worker(
        df.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _DECODED_ROWS):
                chunk = batch.slice(start, _DECODED_ROWS)
                yield chunk["doc_id"], get_model().decode(*from_lists(chunk["ids"]))

    return map_batches(
        df.select("doc_id", "ids"), decode_batches, "doc_id bigint, text string"
    )


class Segmenter:
    """Segments batches of texts, caching each word's best path, score and score margin."""

    def __init__(self, serialized_model: bytes, n_best: int):
        self._model = PieceModel(serialized_model)
        self._n_alternatives = n_best - 1
        self._cache = WordCache(self._viterbi, n_measures=2, capacity=_CACHE_CAPACITY)

    def __call__(self, texts: pa.Array) -> Columns:
        words = _split_at_piece_boundaries(texts, self._model)
        best = self._cache.encode(words)
        offsets = sizes_to_offsets(best.sizes)[words.offsets]
        scores = sum_groups(best.measures[:, 0], words.offsets)
        return (
            np.diff(offsets),
            to_lists(best.ids, offsets),
            scores * SCORE_UNIT,
            list(self._alternatives(words, best, scores)),
            pc.equal(self._model.decode(best.ids, offsets), texts),
        )

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> EncodedWords:
        lattice = Lattice(self._model, data, offsets)
        ids, sizes, margins = lattice.best_paths()
        return EncodedWords(
            ids, sizes, np.column_stack([lattice.best[lattice.lasts], margins])
        )

    def _alternatives(
        self, words: Words, best: EncodedWords, scores: np.ndarray
    ) -> Iterator[list]:
        margins = best.measures[:, 1]
        positions = sizes_to_offsets(best.sizes)
        candidates_by_text = [
            start
            + np.sort(
                np.argsort(margins[start:end], stable=True)[: self._n_alternatives]
            )
            for start, end in pairwise(words.offsets.tolist())
        ]
        n_bytes = words.ends - words.starts
        candidates = np.concatenate(candidates_by_text)
        data = words.data[expand_ranges(words.starts[candidates], n_bytes[candidates])]
        word_offsets = sizes_to_offsets(n_bytes[candidates])
        offsets = word_offsets[
            sizes_to_offsets([len(word_indices) for word_indices in candidates_by_text])
        ]
        lattice = Lattice(self._model, data, offsets, word_offsets)

        def iter_alternatives(
            text_index: int, word_indices: np.ndarray
        ) -> Iterator[tuple[float, list]]:
            word_ends = n_bytes[word_indices].cumsum().tolist()
            starts = positions[word_indices].tolist()
            ends = positions[word_indices + 1].tolist()
            best_ids = [
                best.ids[start:end].tolist() for start, end in zip(starts, ends)
            ]
            text_start = int(positions[words.offsets[text_index]])
            for loss, path in lattice.paths(text_index):
                patches = []
                for word, steps in groupby(
                    path, lambda step: bisect_right(word_ends, step[0])
                ):
                    if (ids := [piece for _, piece in steps]) != best_ids[word]:
                        patches.append(
                            (starts[word] - text_start, len(best_ids[word]), ids)
                        )
                if patches:
                    yield (scores[text_index] - loss) * SCORE_UNIT, patches

        for text_index, word_indices in enumerate(candidates_by_text):
            yield list(
                islice(
                    iter_alternatives(text_index, word_indices), self._n_alternatives
                )
            )


def _split_at_piece_boundaries(texts: pa.Array, model: PieceModel) -> Words:
    """Prefix non-empty texts with a space and split where no piece can span, keeping all bytes."""
    data, offsets = from_binary(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + sizes_to_offsets(non_empty)
    return split_words_by_mask(
        data, offsets, np.ones(len(data), bool), model.breaks(data)
    )
