"""Shards are balanced, follow a valid Hilbert curve, and support file skipping."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from stationlake.llm import sharding
from tests.llm.corpus import make_documents, edge_case_rows
from tests.samples import executed_plan, make_df, collect_sorted


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data: one source has half the rows, and a fifth share all clustering values."""
    rng = random.Random(5)
    sources = [None, *(f"site{n}" for n in range(30)), *["hot"] * 30]
    rows = [
        (n, rng.choice(sources), int(100 * rng.paretovariate(3))) for n in range(4001)
    ]
    rows += [(n, "hot", 100) for n in range(5000, 6000)]
    return make_df(
        spark, rows, "doc_id bigint, source string, size bigint"
    ).repartition(5)


@pytest.mark.parametrize("n_axes, bits", [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{n}" for n in range(n_axes)]
    grid = make_df(
        spark,
        product(range(2**bits), repeat=n_axes),
        ", ".join(f"{x} int" for x in axes),
    )
    indexed = sharding.with_hilbert_index(
        grid.withColumn("cell", F.array(*axes)), axes, bits
    )
    indexes, cells = zip(*collect_sorted(indexed, "curve_index", "cell"))
    assert indexes == tuple(range(2 ** (n_axes * bits)))
    assert {sum(abs(a - b) for a, b in zip(*step)) for step in pairwise(cells)} == {1}
    assert max(map(max, cells[: 2**n_axes])) == 1


def test_written_shards_are_balanced_ordered_and_support_file_skipping(
    spark, skewed, tmp_path
):
    sharding.write_shards(skewed, str(tmp_path), ["source", "size"], 24)
    stored = sharding.read_shards(spark, str(tmp_path))
    assert collect_sorted(stored, *skewed.columns) == collect_sorted(skewed)
    assignments = [
        row[2:]
        for row in collect_sorted(stored, "curve_index", "doc_id", "shard", "slot")
    ]
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(24) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts.values()) <= 1

    manifest = sharding.read_manifest(spark, str(tmp_path))
    for name, value in (("source", "'site20'"), ("size", 150)):
        matching_shards = manifest.filter(
            f"{value} BETWEEN least.{name} AND greatest.{name}"
        )
        assert sum(n for (n,) in collect_sorted(matching_shards, "n_rows")) < 0.4 * len(
            assignments
        )


def test_shards_stay_balanced_with_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [(n, f"site{n % 9}", 1 + n % 50) for n in range(300)] * 3
    rows += [(7, "hot", 20)] * 700 + [(None, None, 1 + n % 50) for n in range(401)]
    docs = make_df(
        spark, rows, "doc_id bigint, source string, size bigint"
    ).repartition(5)
    sharding.write_shards(docs, str(tmp_path), ["source"], 24)
    stored = sharding.read_shards(spark, str(tmp_path))
    assert collect_sorted(stored, *docs.columns) == collect_sorted(docs)
    assignments = collect_sorted(stored, "shard", "slot", "curve_index")
    counts = Counter(shard for shard, *_ in assignments)
    contiguous_slots = [
        (shard, slot) for shard in range(24) for slot in range(counts[shard])
    ]
    assert [row[:2] for row in assignments] == contiguous_slots
    assert set(counts.values()) == {83, 84}
    assert all(previous[2] <= current[2] for previous, current in pairwise(assignments))

    weighted = sharding.assign_shards(docs, ["source"], 7, weight=F.col("size"))
    totals = [
        total for _, total in collect_sorted(weighted.groupBy("shard").sum("size"))
    ]
    assert sum(totals) == sum(size for *_, size in rows)
    assert max(abs(total - sum(totals) / 7) for total in totals) < 50


def test_assigned_shards_can_be_filtered_before_writing(skewed):
    sharded = sharding.assign_shards(skewed, ["source", "size"], 3)
    assert sharded.filter("shard = 1 AND curve_index >= 0").count() == 5001 / 3


def test_shards_can_be_balanced_by_weight_without_python_udfs(skewed):
    sharded = sharding.assign_shards(
        skewed, ["source", "size"], 7, weight=F.col("size")
    )
    rows = collect_sorted(sharded, "shard", "size")
    totals = [
        sum(size for _, size in group) for _, group in groupby(rows, lambda row: row[0])
    ]
    assert max(abs(total - sum(totals) / 7) for total in totals) < max(
        size for _, size in rows
    )
    assert not any(
        name in executed_plan(sharded) for name in ("Python", "Arrow", "NestedLoop")
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip_preserves_rows_and_columns(spark, tmp_path, rows):
    docs = make_documents(spark, rows)
    sharding.write_shards(docs, str(tmp_path), ["n_chars", "key"], 24)
    stored = sharding.read_shards(spark, str(tmp_path))
    data_columns = [
        name for name in docs.columns if name not in ("shard", "slot", "curve_index")
    ]
    assert collect_sorted(stored, *data_columns) == collect_sorted(docs, *data_columns)
    assignments = collect_sorted(stored, "shard", "slot")
    assert len(set(assignments)) == len(rows) and all(
        0 <= shard < 24 for shard, _ in assignments
    )
