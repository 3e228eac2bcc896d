"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts with an empty model, so it can be decoded independently. Its ids are split into
equal-length lanes, each with its own arithmetic code. The lanes advance in lockstep and update one
shared model, so each step takes a few array operations on tables that fit in the CPU cache. All
arithmetic is on integers, so results are identical across platforms.

Block layout (little-endian):

    uint32  CRC-32 of all subsequent bytes
    uint32  CRC-32 of the ids, as unsigned 32-bit integers
    uint32  number of ids
    uint32  number of distinct ids (the block's alphabet)
    uint8   for each distinct id in ascending order, its gap from the previous one, capped at 255
    uint8   for each lane, the number of digits in its code
    uint32  each gap of 255 or more
    uint32  the digits of all lanes, which encode the ids' ranks in the alphabet
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

from stationlake.llm.arrays import sizes_to_offsets

BLOCK_IDS = 2**19
MAX_ID = 2**24 - 1

_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)
_CHECKSUM_BYTES = 4
_WIDE_GAP = 255
_LANE_IDS = 192
_TOTAL_BITS = 26
_TOTAL = 2**_TOTAL_BITS
# Renormalisation shifts out 32-bit digits to keep each lane's interval width between 2^30 and 2^62.
_LOW_BITS, _DIGIT_BITS = 30, 32
_FULL_WIDTH = 2 ** (_LOW_BITS + _DIGIT_BITS) - 1
_PAIR_SLOTS = 2**17
_N_SELECTIONS, _SHARE_BITS = 16, 7
_PRIOR_CREDITS = ((4,), (1,), (1,))
# Reserve the remainder for order 0 so that every symbol has a nonzero frequency.
_MIXED_TOTAL = _TOTAL - 3 * BLOCK_IDS


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class MixingModel:
    """Models per-lane symbol frequencies as a weighted sum of three predictions.

    Order 0 uses the symbol counts so far. Orders 1 and 2 predict the symbol that last followed the
    same one- or two-symbol context, with a confidence that grows with each correct prediction. The
    two confidences select a weight set, in which each order's weight is its mean share of the
    frequencies of the symbols coded with that set. Contexts are updated after every step; counts
    and weights are recomputed at increasing intervals.
    """

    def __init__(self, n_symbols: int, n_steps: int, n_lanes: int):
        self.history = np.empty((n_steps, n_lanes), np.int32)
        self._selections = np.empty((n_steps, n_lanes), np.int8)
        self._shares = np.empty((2, n_steps, n_lanes), np.int8)
        self._step = self._counted = 0
        self._counts = np.ones(n_symbols, np.int32)
        self._credits = np.repeat(_PRIOR_CREDITS, _N_SELECTIONS, axis=1) << _SHARE_BITS
        # Each entry packs 4 * last successor + confidence (1 to 3); 0 marks an unseen context.
        self._contexts = np.zeros(n_symbols + _PAIR_SLOTS, np.int32)
        self._slots = np.repeat([[0], [n_symbols]], n_lanes, axis=1)
        self._recount()
        self._predict()

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain `targets`."""
        if self._owners is None:
            self._owners = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._counts
            )
        predictions = self._guesses
        count_scale = self._weights[0]
        boosts = self._weights[1:]
        # Subtract both predictions' frequency boosts to map each target onto the order-0 counts.
        offsets = targets - self._below.take(predictions) * count_scale
        first_is_lower = predictions[0] <= predictions[1]
        offsets[0] -= boosts[1] * ~first_is_lower
        offsets[1] -= boosts[0] * first_is_lower
        boosts_below = np.minimum(np.maximum(offsets, 0), boosts)
        return self._owners.take(
            (targets - boosts_below[0] - boosts_below[1]) // count_scale
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each symbol's interval, then update the model."""
        predictions = self._guesses
        count_scale = self._weights[0]
        boosts = self._weights[1:]
        hits = (predictions == symbols).astype(np.int32)
        slots = self._slots
        # When lanes share a context, the last lane's update overwrites the others.
        self._contexts[slots] = np.minimum(self._confidence, 2 * hits) + (
            4 * symbols + 1
        )
        slots[1] = len(self._counts) + (
            (slots[0] * 40_503 + symbols) & (_PAIR_SLOTS - 1)
        )
        slots[0] = self.history[self._step] = symbols

        hit_boosts = boosts * hits
        boosts_below = boosts * (predictions < symbols)
        starts = (
            self._below.take(slots[0]) * count_scale + boosts_below[0] + boosts_below[1]
        )
        sizes = (
            self._counts.take(slots[0]) * count_scale + hit_boosts[0] + hit_boosts[1]
        )
        self._selections[self._step] = self._selection
        self._shares[:, self._step] = hit_boosts // ((sizes >> _SHARE_BITS) + 1)
        self._step += 1
        if 2 * self._step >= 3 * self._counted:
            self._recount()
        self._predict()
        return starts, sizes

    def _predict(self) -> None:
        contexts = self._contexts.take(self._slots)
        self._guesses, self._confidence = contexts >> 2, contexts & 3
        self._selection = 4 * self._confidence[0] + self._confidence[1]
        self._weights = self._all_weights.take(self._selection, axis=1)

    def _recount(self) -> None:
        new_steps = slice(self._counted, self._step)
        self._counts += np.bincount(
            self.history[new_steps].ravel(), minlength=len(self._counts)
        )
        self._below = sizes_to_offsets(self._counts).astype(np.int32)
        selections = self._selections[new_steps].astype(np.intp).ravel()
        self._credits[0] += (
            np.bincount(selections, minlength=_N_SELECTIONS) << _SHARE_BITS
        )
        for order, shares in enumerate(self._shares[:, new_steps], 1):
            contributions = np.bincount(
                selections, shares.ravel(), _N_SELECTIONS
            ).astype(np.int64)
            self._credits[order] += contributions
            self._credits[0] -= contributions
        weights = self._credits * _MIXED_TOTAL // self._credits.sum(axis=0)
        weights[0] = (_TOTAL - weights[1] - weights[2]) // self._below[-1]
        self._all_weights = weights.astype(np.int32, order="C")
        self._counted, self._owners = self._step, None


def encode_block(ids: np.ndarray) -> bytes:
    """Compress 1 to `BLOCK_IDS` ids, each from 0 to `MAX_ID`."""
    if not (0 < len(ids) <= BLOCK_IDS and 0 <= ids.min() <= ids.max() <= MAX_ID):
        raise ValueError(f"a block holds 1 to {BLOCK_IDS} ids from 0 to {MAX_ID}")
    is_present = np.zeros(ids.max() + 1, bool)
    id_to_rank = np.empty(ids.max() + 1, np.int32)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    id_to_rank[alphabet] = np.arange(len(alphabet))
    n_steps, n_lanes = _block_shape(len(ids))
    lanes = np.pad(id_to_rank.take(ids), (0, n_lanes * n_steps - len(ids))).reshape(
        n_lanes, n_steps
    )
    digits, n_digits = _encode_lanes(np.ascontiguousarray(lanes.T), len(alphabet))

    gaps = np.diff(alphabet, prepend=0)
    body = (
        struct.pack(_HEADER, zlib.crc32(ids.astype("<u4")), len(ids), len(alphabet))
        + np.append(np.minimum(gaps, _WIDE_GAP), n_digits).astype(np.uint8).tobytes()
        + np.append(gaps[gaps >= _WIDE_GAP], digits).astype("<u4").tobytes()
    )
    return _checksum(body) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, raising `CorruptBlockError` if it is corrupt."""
    body = block[_CHECKSUM_BYTES:]
    if len(body) < _HEADER_BYTES or not block.startswith(_checksum(body)):
        raise CorruptBlockError("a block's bytes do not match their checksum")
    checksum, n_ids, n_symbols = struct.unpack_from(_HEADER, body)
    n_steps, n_lanes = _block_shape(n_ids)
    uint8_fields = np.frombuffer(
        body, np.uint8, n_symbols + n_lanes, _HEADER_BYTES
    ).astype("<u4")
    gaps, n_digits = np.split(uint8_fields, [n_symbols])
    wide_gap_indices = np.flatnonzero(gaps == _WIDE_GAP)
    uint32_fields = np.frombuffer(body[_HEADER_BYTES + len(uint8_fields) :], "<u4")
    gaps[wide_gap_indices], digits = np.split(uint32_fields, [len(wide_gap_indices)])

    symbols = _decode_lanes(digits, n_digits, n_steps, n_symbols)
    ids = gaps.cumsum(dtype="<u4").take(symbols.T.ravel()[:n_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("a block decodes to other ids than it was made from")
    return ids


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return a block's step and lane counts. Unused positions are padded with the first symbol."""
    n_lanes = math.ceil(n_ids / _LANE_IDS)
    return math.ceil(n_ids / n_lanes), n_lanes


def _encode_lanes(symbols: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-encode all lanes, returning their concatenated digits and the digit count per lane."""
    n_steps, n_lanes = symbols.shape
    model = MixingModel(n_symbols, n_steps, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_WIDTH)
    lanes, digits = [], []
    for step_symbols in symbols:
        starts, sizes = model.advance(step_symbols)
        width >>= _TOTAL_BITS
        low += starts * width
        width *= sizes
        (renorm_lanes,) = (width < 2**_LOW_BITS).nonzero()
        lows = low[renorm_lanes]
        lanes.append(renorm_lanes)
        digits.append(lows >> _LOW_BITS)
        low[renorm_lanes] = (lows & (2**_LOW_BITS - 1)) << _DIGIT_BITS
        width[renorm_lanes] <<= _DIGIT_BITS

    # Flush one more digit per lane so that each code falls inside its final interval.
    lanes = np.concatenate([*lanes, np.arange(n_lanes)]).astype(np.uint16)
    digits = np.concatenate([*digits, -(-low >> _LOW_BITS)])[
        np.argsort(lanes, stable=True)
    ]
    while (carries := digits >> _DIGIT_BITS).any():
        digits &= 2**_DIGIT_BITS - 1
        digits[:-1] += carries[1:]
    return digits, np.bincount(lanes)


def _decode_lanes(
    digits: np.ndarray, n_digits: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    n_lanes = len(n_digits)
    offsets = sizes_to_offsets(n_digits)
    model = MixingModel(n_symbols, n_steps, n_lanes)
    digits = np.insert(digits, offsets[1:], 0)
    cursors = offsets[:-1] + np.arange(n_lanes)
    # The interval is two bits narrower than two digits, so shift the input by two bits to align it.
    digits = np.roll(digits, 1) << _LOW_BITS | digits >> (_DIGIT_BITS - _LOW_BITS)
    code = digits[cursors].astype(np.int64) << _DIGIT_BITS | digits[cursors + 1]
    cursors = cursors + 2
    width = np.full(n_lanes, _FULL_WIDTH)
    for _ in range(n_steps):
        width >>= _TOTAL_BITS
        starts, sizes = model.advance(
            model.symbols_at((code // width).astype(np.int32))
        )
        code -= starts * width
        width *= sizes
        (renorm_lanes,) = (width < 2**_LOW_BITS).nonzero()
        positions = cursors[renorm_lanes]
        code[renorm_lanes], cursors[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | digits[positions],
            positions + 1,
        )
        width[renorm_lanes] <<= _DIGIT_BITS
    return model.history
