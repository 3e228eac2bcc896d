"""N-best segmentations match exhaustive enumeration and decode to the original text."""

from __future__ import annotations

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stationlake.llm import segmentation, word_cache
from stationlake.llm.inputs import resolve_tokenizer_path
from stationlake.llm.piece_lattice import SCORE_UNIT, PieceModel
from stationlake.llm.segmentation import (
    Segmenter,
    decode_pieces,
    nth_best,
    segment_texts,
)
from tests.llm.corpus import make_documents, rows_with_ids, edge_case_rows, random_text
from tests.samples import make_df, collect_sorted

MODEL_FILE = resolve_tokenizer_path("piece_bpe_32k.model")
N_BEST = 6
RNG = random.Random(14)
SHORT_TEXTS = [
    "the the the",
    "aaaaaaaa",
    "  two   gaps ",
    "▁mark▁",
    "\U0010ffff é\n",
    "<s> <0x41>",
]
SHORT_TEXTS += [random_text(RNG, 4)[:14] for _ in range(30)] + ["a b c d e f g h"]
SHORT_TEXTS += ["in1ing2er3s", "the字re,for.e", "一个人\n12ab"]
ROWS = [*enumerate(SHORT_TEXTS), *edge_case_rows()]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def piece_scores():
    return PieceModel(Path(MODEL_FILE).read_bytes()).scores * SCORE_UNIT


@pytest.fixture(scope="module")
def segmented(spark):
    """Return each document's ID, segmentations, scores, and whether its best path is lossless."""
    segmented_df = segment_texts(make_documents(spark, ROWS), MODEL_FILE, n_best=N_BEST)
    paths = F.array_compact(F.array(*map(nth_best, range(N_BEST))))
    scores = F.array_prepend(F.col("alternatives.score"), F.col("score"))
    return collect_sorted(segmented_df.select("doc_id", paths, scores, "lossless"))


def enumerate_segmentations(processor, text):
    if not text:
        return [[]]
    ids = {
        size: processor.piece_to_id(text[:size].replace("▁", "\n").replace(" ", "▁"))
        for size in range(1, len(text) + 1)
    }
    special_checks = (processor.is_unknown, processor.is_control, processor.is_byte)
    prefixes = {
        size: [n]
        for size, n in ids.items()
        if not any(check(n) for check in special_checks)
    }
    prefixes.setdefault(
        1, [processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()]
    )
    return [
        prefix + suffix
        for size, prefix in prefixes.items()
        for suffix in enumerate_segmentations(processor, text[size:])
    ]


def test_n_best_matches_exhaustive_search_on_short_texts(
    segmented, library, piece_scores
):
    for doc_id, paths, scores, _ in segmented:
        if doc_id in range(len(SHORT_TEXTS)):
            candidates = enumerate_segmentations(library, f" {SHORT_TEXTS[doc_id]}")
            best_scores = sorted(
                (piece_scores[ids].sum() for ids in candidates), reverse=True
            )[:N_BEST]
            assert scores == pytest.approx(best_scores, abs=1e-9)
            assert all(ids in candidates for ids in paths)


def test_segmentations_are_distinct_and_decode_with_sentencepiece(
    segmented, library, piece_scores
):
    for (doc_id, text), row in zip(sorted(rows_with_ids(ROWS)), segmented, strict=True):
        _, paths, scores, lossless = row
        assert row[0] == doc_id and lossless
        assert len(set(map(tuple, paths))) == len(paths)
        assert [library.decode(ids) or "" for ids in paths] == [text] * len(paths)
        assert scores == pytest.approx([piece_scores[ids].sum() for ids in paths])
        assert scores == sorted(scores, reverse=True)
        assert text or (paths, scores) == ([[]], [0])


def test_best_path_length_is_close_to_sentencepiece_bpe(segmented, library):
    doc_id, text = max(rows_with_ids(ROWS), key=lambda row: len(row[1]))
    (best_path,) = (paths[0] for n, paths, *_ in segmented if n == doc_id)
    assert len(best_path) < 1.05 * len(library.encode(text))


def test_text_without_spaces_splits_into_short_words():
    model = PieceModel(Path(MODEL_FILE).read_bytes())
    rng = random.Random(22)
    ideographs = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(20_000))
    for data in (ideographs.encode(), base64.b64encode(rng.randbytes(50_000))):
        breaks = model.breaks(np.frombuffer(data, np.uint8))
        assert np.diff([0, *breaks, len(data)]).max() < 50
        assert all(data[offset] & 0xC0 != 0x80 for offset in breaks)


def test_decoding_handles_special_null_and_invalid_ids(spark, library):
    text = " Grüße,\n 字 \U0010ffff"
    id_lists = [
        library.encode(text, add_bos=True, add_eos=True),
        None,
        [],
        [None, -1, 32_000, 0, 250],
    ]
    df = make_df(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    decoded = decode_pieces(df, MODEL_FILE)
    assert collect_sorted(decoded) == list(
        enumerate([text, "", "", "\N{REPLACEMENT CHARACTER}" * 5])
    )


def test_cache_collisions_and_resets_do_not_change_output(monkeypatch):
    batches = [pa.array([random_text(RNG, 300) for _ in range(3)]) for _ in range(4)]

    def segment_batches():
        segmenter = Segmenter(Path(MODEL_FILE).read_bytes(), n_best=1)
        return np.concatenate([segmenter(texts)[1].flatten() for texts in batches])

    expected = segment_batches()
    monkeypatch.setattr(segmentation, "_CACHE_CAPACITY", 2_500)
    for name, value in {"_SLOT_BITS": 4, "_WORDS_PER_CALL": 50}.items():
        monkeypatch.setattr(word_cache, name, value)
    assert np.array_equal(segment_batches(), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    segmented_df = segment_texts(make_documents(spark, rows), MODEL_FILE)
    assert collect_sorted(segmented_df) == [
        (doc_id, 0, [], 0, [], True) for doc_id, _ in rows
    ]
