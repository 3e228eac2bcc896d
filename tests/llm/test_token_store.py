"""Token IDs round-trip losslessly through storage. Block corruption in these tests is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationlake.llm.inputs import resolve_tokenizer_path
from stationlake.llm.range_coder import (
    BLOCK_IDS,
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from stationlake.llm.token_store import TextEncoder, read_token_store, write_token_store
from tests.llm.corpus import make_documents, rows_with_ids, edge_case_rows, random_text
from tests.samples import collect_sorted

WORD_TOKENIZER = "word_bpe_49k.json"


def bits_per_id(ids):
    return 8 * len(encode_block(ids[:BLOCK_IDS])) / BLOCK_IDS


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, MAX_ID), min_size=1), st.integers(1, 40)
)
def test_block_round_trip_preserves_ids(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_edge_case_blocks_decode_independently_in_any_order():
    rng = np.random.default_rng(10)
    blocks = [
        np.zeros(BLOCK_IDS, int),
        rng.permutation(BLOCK_IDS) * 30,
        np.array([MAX_ID]),
    ]
    blocks += [rng.zipf(1.3, size) % 50_000 for size in rng.integers(1, 9_000, 30)]
    blocks += [np.where(rng.random(BLOCK_IDS) < 1e-4, rng.permutation(BLOCK_IDS), 7)]
    encoded = list(map(encode_block, blocks))
    assert all(map(np.array_equal, map(decode_block, encoded[::-1]), blocks[::-1]))


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(11)
    uniform = rng.integers(0, 8, (BLOCK_IDS, 2))
    assert bits_per_id(uniform.ravel()) == pytest.approx(3, abs=0.2)
    assert bits_per_id(np.minimum(rng.geometric(0.5, BLOCK_IDS), 8)) < 2.4
    first_order = np.column_stack([uniform[:, 0], 8 + uniform[:, 0]])
    assert bits_per_id(first_order.ravel()) < 2.4
    second_order = np.column_stack(
        [uniform[:, 0], 8 + uniform[:, 1], 16 + uniform.sum(axis=1) % 8]
    )
    assert bits_per_id(second_order.ravel()) < 3.7


def test_detects_corrupt_blocks():
    block = encode_block(np.arange(400) % 7 * 300)
    bit_flipped = (
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupted in (b"", block[:-4], block + bytes(4), *bit_flipped):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)


@pytest.mark.parametrize("ids", [[], [-1], [MAX_ID + 1], [0] * (BLOCK_IDS + 1)])
def test_rejects_invalid_block_sizes_and_out_of_range_ids(ids):
    with pytest.raises(ValueError, match="a block holds"):
        encode_block(np.array(ids))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_edge_cases(name):
    parts = [
        *"aAsStT'.,~1 \n\x00\x1ć \u0085Σİ字",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
    ]
    rng = random.Random(12)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_token_stream_is_contiguous_and_ordered_by_doc_id(large_scale, tmp_path):
    rng, path = random.Random(13), str(tmp_path)
    rows = [
        (n, random_text(rng, rng.randrange(900)))
        for n in rng.sample(range(-999, 999), 200)
    ]
    rows += [*edge_case_rows(), (rows[0][0], "the same id again")]
    write_token_store(
        make_documents(large_scale, rows),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(rows_with_ids(rows)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert collect_sorted(read_token_store(large_scale, path)) == expected
    assert large_scale.read.parquet(f"{path}/parts").count() > 1


def test_handles_empty_input(spark, tmp_path):
    write_token_store(
        make_documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()
