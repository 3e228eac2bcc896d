"""SentencePiece vocabulary lookup and segmentation lattices."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from stationlake.llm.arrays import (
    expand_ranges,
    from_binary,
    sizes_to_offsets,
    sizes_to_group_ids,
    sum_groups,
    to_binary,
)

# Scores are natural logs in fixed point (integer millionths), so sums and ties are exact.
SCORE_UNIT = 1e-6
NO_ALTERNATIVE = 2**62
_SPACE_MARK = "▁"
_NORMALIZATION_PROBE = " ﬁne  A\n"


class PieceModel:
    """The bytes and log probability of each piece, with a byte-level trie for matching.

    The model must use byte fallback and identity normalization, and no piece may span two words.
    Unigram model scores are used as is. A BPE model has only merge ranks, which are converted to
    probabilities using Zipf's law.
    """

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        ids = list(range(model.get_piece_size()))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        special_masks = [
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_byte(ids),
        ]
        vocab = [
            name.replace(_SPACE_MARK, " ").encode() for name in model.id_to_piece(ids)
        ]
        for piece_id in np.flatnonzero(np.any(special_masks, axis=0)):
            vocab[piece_id] = b""
        if (
            not all(model.is_byte(self.byte_ids.tolist()))
            or model.normalize(_NORMALIZATION_PROBE)
            != f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
            or any(b" " in piece.lstrip(b" ") for piece in vocab)
        ):
            raise ValueError(
                "the model must have byte fallback, keep text and split at spaces"
            )

        usable = [
            piece_id
            for piece_id in ids
            if vocab[piece_id] and not model.is_unused(piece_id)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.rint(scores)):
            ranks = np.arange(1, len(usable) + 1)
            scores[usable] = -np.log(ranks * (1 / ranks).sum())
        scores[self.byte_ids] = scores[usable].min()
        self.scores = np.rint(scores / SCORE_UNIT).astype(np.int64)
        self._build_trie({piece_id: vocab[piece_id] for piece_id in usable})
        self._apart = _build_byte_boundary_table(vocab[piece_id] for piece_id in usable)

        for byte, piece_id in enumerate(self.byte_ids):
            vocab[piece_id] = bytes([byte])
        vocab[model.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
        self._unknown = model.unk_id()
        self._bytes, self._offsets = from_binary(pa.array(vocab))

    def breaks(self, data: np.ndarray) -> np.ndarray:
        """Return the character boundaries that no piece can span. Every path splits at these."""
        return (
            np.flatnonzero(self._apart[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1
        )

    def matches(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return all piece matches in `data` as three rows: starts, ends and piece ids.

        No match extends past `limits[start]`. A character without its own piece falls back to one
        piece per byte.
        """
        starts = ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        spans = [np.zeros((3, 0), np.int64)]
        while starts.size:
            nodes = self._steps.get_indexer(256 * nodes + data[ends]) + 1
            ends = ends + 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            spans.append(np.stack([starts[matched], ends[matched], piece_ids[matched]]))
            active = np.flatnonzero((nodes > 0) & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        spans = np.hstack(spans)

        char_indices = np.cumsum(data & 0xC0 != 0x80)
        first_chars = char_indices[spans[0]]
        last_chars = char_indices[spans[1] - 1]
        is_piece = np.zeros(len(data) + 1, bool)
        is_piece[first_chars[first_chars == last_chars]] = True
        fallback = np.flatnonzero(~is_piece[char_indices])
        return np.hstack(
            [np.stack([fallback, fallback + 1, self.byte_ids[data[fallback]]]), spans]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to text, stripping the leading space added during encoding."""
        ids = np.where(
            (ids >= 0) & (ids < len(self.scores)), ids, self._unknown
        ).astype(np.intp)
        starts = self._offsets[ids]
        sizes = self._offsets[1:][ids] - starts
        utf8 = to_binary(
            self._bytes[expand_ranges(starts, sizes)], sizes_to_offsets(sizes)[offsets]
        )
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in utf8.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _build_trie(self, vocab: dict[int, bytes]) -> None:
        """Build the byte trie. The nth transition, keyed by 256 * parent + byte, enters node n."""
        transitions, node_to_piece = {}, {}
        for piece_id, piece in vocab.items():
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[list(node_to_piece)] = list(node_to_piece.values())


def _build_byte_boundary_table(pieces: Iterable[bytes]) -> np.ndarray:
    """Flag byte pairs that occur in no piece or character, indexed by 256 * first + second."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece)}:
        is_boundary[pair] = False
    return is_boundary.ravel()


class Lattice:
    """Segmentation lattices for a batch of strings: one node per byte boundary, one edge per piece.

    The constructor runs the forward Viterbi pass, vectorized across all strings. `best` then holds
    the best path score to each node from the first node of its string. For strings made of multiple
    words, `word_offsets` prevents pieces from crossing word boundaries.
    """

    def __init__(
        self,
        model: PieceModel,
        data: np.ndarray,
        offsets: np.ndarray,
        word_offsets: np.ndarray | None = None,
    ):
        string_ids = sizes_to_group_ids(np.diff(offsets))
        bounds = offsets if word_offsets is None else word_offsets
        starts, ends, piece_ids = model.matches(
            data, np.repeat(bounds[1:], np.diff(bounds))
        )
        depths = ends - offsets[string_ids[starts]]
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), stable=True
        )
        starts = starts[by_depth]
        self._pieces = piece_ids[by_depth]
        self._tails = starts + string_ids[starts]
        self._heads = ends[by_depth] + string_ids[starts]
        self._nodes = offsets + np.arange(len(offsets))
        self.firsts, self.lasts = self._nodes[:-1], self._nodes[1:] - 1

        scores = model.scores[self._pieces]
        self.best = np.full(self._nodes[-1], -NO_ALTERNATIVE)
        self.best[self.firsts] = 0
        for start, end in pairwise(sizes_to_offsets(np.bincount(depths)).tolist()):
            path_scores = self.best[self._tails[start:end]] + scores[start:end]
            np.maximum.at(self.best, self._heads[start:end], path_scores)
        # Score lost by entering a node through this edge instead of its best incoming edge.
        self._losses = self.best[self._heads] - self.best[self._tails] - scores
        self._incoming = None

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each string's best path: piece ids, piece count and margin over the second best.

        Ties are broken in favor of the path whose later pieces are longer.
        """
        tight_edges = np.flatnonzero(self._losses == 0)
        backpointers = np.full(len(self.best), -1)
        np.maximum.at(backpointers, self._heads[tight_edges], tight_edges)
        alt_edges = np.flatnonzero(
            backpointers[self._heads] != np.arange(len(self._heads))
        )
        alt_losses = np.full(len(self.best), NO_ALTERNATIVE)
        np.minimum.at(alt_losses, self._heads[alt_edges], self._losses[alt_edges])

        on_path = np.zeros(len(self.best), bool)
        nodes = self.lasts
        while (nodes := nodes[backpointers[nodes] >= 0]).size:
            on_path[nodes] = True
            nodes = self._tails[backpointers[nodes]]
        margins = np.minimum.reduceat(
            np.where(on_path, alt_losses, NO_ALTERNATIVE), self.firsts
        )
        return (
            self._pieces[backpointers[on_path]],
            sum_groups(on_path, self._nodes),
            margins,
        )

    def paths(self, string_id: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Yield one string's paths, best first, as `(loss, [(byte offset, piece id), ...])`.

        Runs an A* search backwards from the last node. The forward scores are an exact heuristic,
        so a partial path's priority is the sum of its edge losses. Ties are broken in favor of the
        path closest to the start, which keeps them from blowing up the search frontier.
        """
        if self._incoming is None:
            by_head = np.argsort(self._heads, stable=True)
            edges = np.column_stack([self._losses, self._tails, self._pieces])[
                by_head
            ].tolist()
            bounds = sizes_to_offsets(
                np.bincount(self._heads, minlength=len(self.best))
            ).tolist()
            self._incoming = [edges[start:end] for start, end in pairwise(bounds)]
        start_node = int(self.firsts[string_id])
        counter = count()
        heap = [(0, int(self.lasts[string_id]), next(counter), None)]
        while heap:
            loss, node, _, suffix = heapq.heappop(heap)
            for cost, tail, piece_id in self._incoming[node]:
                heapq.heappush(
                    heap, (loss + cost, tail, next(counter), (tail, piece_id, suffix))
                )
            if node == start_node:
                path = []
                while suffix:
                    tail, piece_id, suffix = suffix
                    path.append((tail - start_node, piece_id))
                yield loss, path
