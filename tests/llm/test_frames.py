"""Test the DataFrame helpers that bound task size and manage intermediate tables."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest

from stationlake.llm import frames
from stationlake.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpus import make_documents, replace_random_words, random_text
from tests.samples import Stop, executed_plan, collect_sorted


def test_batches_are_size_bounded_without_splitting_texts():
    texts = ["", "x" * 3_000_000, *["y" * 100_000] * 40, *[""] * 9_000]
    batches = list(frames.split_batches_by_size([pa.record_batch({"text": texts})]))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert (
        max(map(len, batches)) < 3_000
        and max(batch.nbytes for batch in batches[1:]) < 1.3e6
    )


def test_map_groups_preserves_groups_across_arrow_batches(large_scale):
    large_scale.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def collect_ids(batches):
        yield ([[n for batch in batches for n in batch["id"].to_pylist()]],)

    df = large_scale.range(200).selectExpr("id", "id % 20 AS key")
    groups_df = frames.map_groups(
        df, "key", collect_ids, "ids array<bigint>", order=["id"]
    )
    assert collect_sorted(groups_df) == [
        (list(range(key, 200, 20)),) for key in range(20)
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(Stop), frames.ScratchSpace(spark) as scratch:
        file = Path(urlsplit(scratch.store(spark.range(3)).inputFiles()[0]).path)
        assert file.is_file() and file.is_relative_to(checkpoint_dir)
        raise Stop
    assert checkpoint_dir.is_dir() and not file.exists()


def test_falls_back_to_shuffle_join_above_broadcast_limit(large_scale, monkeypatch):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", 0)
    rng = random.Random(20)
    paragraph = random_text(rng, 200)
    unique_text = random_text(rng, 100)
    rows = [
        (1, paragraph),
        (2, replace_random_words(rng, paragraph, 2)),
        (3, f"{unique_text} {paragraph}"),
    ]
    cleaned_df = remove_repeated_spans(make_documents(large_scale, rows))
    assert "Broadcast" not in executed_plan(cleaned_df)
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (1, paragraph),
        (2, ""),
        (3, f"{unique_text} "),
    ]
