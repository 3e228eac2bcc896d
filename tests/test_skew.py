"""Tests for the physical plans that prevent data skew from overloading a single task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stationlake.operators.keyed import join_dimension, skew_join
from stationlake.plans import feed, readings, weather
from tests.samples import executed_plan, plan_nodes, collect_sorted


@pytest.mark.parametrize(
    "how, n_rows",
    [("inner", 60_000), ("semi", 60_000), ("left", 90_000), ("anti", 30_000)],
)
def test_skew_join_splits_hot_key_when_joining_aggregate(large_scale, how, n_rows):
    ids_df = large_scale.range(0, 90_000, numPartitions=16)
    skewed_df = ids_df.selectExpr(
        "if(id < 60000, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    counts_df = ids_df.selectExpr("id % 100 AS key").groupBy("key").count()
    joined = skew_join(skewed_df, counts_df, ["key"], how)
    assert len(joined.collect()) == n_rows
    assert "skew=true" in executed_plan(joined)


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_join_dimension_broadcasts_or_salts_based_on_measured_size(
    large_scale, limit, join
):
    large_scale.conf.set("spark.sql.adaptive.enabled", "false")
    ids_df = large_scale.range(0, 9_000, numPartitions=8)
    fact_df = ids_df.selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 0 WHEN id > 0 THEN id END AS key"
    )
    dim_df = large_scale.range(30).selectExpr("id AS key", "id + 1 AS value")
    joined = join_dimension(
        fact_df, dim_df, "key", "left", "id", max_broadcast_bytes=limit
    )

    assert join in executed_plan(joined)
    assert collect_sorted(joined) == collect_sorted(
        fact_df.join(dim_df, "key", "left"), *joined.columns
    )
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("value").alias("n")
    )
    assert max(collect_sorted(partition_counts, "n")) < (2_500,)


def test_polls_are_partially_deduplicated_before_first_shuffle(large_scale, small_dir):
    plan = executed_plan(weather.degree_days(large_scale, small_dir))
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "humidity" not in plan


def test_time_filter_is_pushed_down_below_deduplication(large_scale, small_dir):
    plan = executed_plan(readings.recent_history(large_scale, small_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(datetime", plan)


def test_each_response_body_is_parsed_once(large_scale, small_dir):
    plan = executed_plan(feed.decode_observations(large_scale, small_dir))
    assert plan.count("from_json") == 1


def test_request_time_and_station_filters_apply_before_deduplication(
    large_scale, small_dir
):
    large_scale.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = executed_plan(readings.location_observations(large_scale, small_dir))
    pre_dedup_plan = plan.rpartition("WindowGroupLimit")[2]
    assert re.search(r"BroadcastHashJoin .*LeftSemi", pre_dedup_plan)
    assert re.search(
        r"PushedFilters: .*GreaterThan\(datetime.*LessThanOrEqual\(datetime", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        feed.expect_one,
        feed.expect_some,
        feed.payload_elements,
        feed.normalize_timestamps,
        feed.schema_drift,
        feed.drift_verdicts,
        feed.rejected_answers,
        feed.nightly_service_check,
    ],
)
def test_feed_checks_do_not_shuffle_response_bodies(large_scale, small_dir, job):
    large_scale.conf.set("spark.sql.adaptive.enabled", "false")
    exchanges = plan_nodes(job(large_scale, small_dir), "Exchange")
    shuffle_schemas = " ".join(node.schema().catalogString() for node in exchanges)
    assert (
        shuffle_schemas
        and "binary" not in shuffle_schemas
        and "records" not in shuffle_schemas
    )
