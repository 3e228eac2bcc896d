"""Test that lake jobs can be interrupted, resumed and rerun without losing or duplicating rows."""

from __future__ import annotations

import pytest

from stationlake.lake import refresh
from stationlake.plans import feed, readings, registry
from stationlake.plans import lake as jobs
from stationlake.sources.tables import read_tables
from tests.compare import assert_matches_sql, assert_tables_equal
from tests.samples import (
    Stop,
    at_hour,
    body,
    element,
    make_station,
    collect_sorted,
    write_tables,
)

LAYERS = [
    "bronze/answers",
    "bronze/readings",
    "quarantine",
    "silver/readings",
    "station_days",
]


def test_refresh_resumes_after_interruption_at_each_layer(
    spark, awkward_dir, lake, stop_at
):
    for layer in LAYERS:
        stop_at(layer)
        with pytest.raises(Stop):
            jobs.refresh_lake(spark, awkward_dir, lake_root=lake.root)
    gold_df = jobs.refresh_lake(spark, awkward_dir, lake_root=lake.root)
    assert_matches_sql(gold_df, awkward_dir, jobs.REFRESH_LAKE_SQL)
    ingested_df = jobs.ingest_bronze(spark, awkward_dir, lake_root=lake.root)
    assert_matches_sql(ingested_df, awkward_dir, jobs.INGEST_BRONZE_SQL)
    rejected_df = ingested_df.filter("outcome != 'accepted'")
    assert collect_sorted(lake.quarantine.read(), "response_id") == collect_sorted(
        rejected_df, "response_id"
    )


def test_overlapping_response_batches_produce_same_gold_table(spark, awkward_dir, lake):
    responses_df, entries_df = read_tables(
        spark, awkward_dir, "history_responses", "registry_entries"
    )
    for batch_filter in ("response_id % 3 != 0", "response_id % 3 != 1"):
        refresh.refresh_lake(lake, responses_df.filter(batch_filter), entries_df)
    assert_matches_sql(lake.gold.read(), awkward_dir, jobs.REFRESH_LAKE_SQL)


def test_interrupted_merge_leaves_silver_unchanged(spark, awkward_dir, lake, stop_at):
    stop_at("silver/readings", after=True)
    with pytest.raises(Stop):
        jobs.merge_silver(spark, awkward_dir, lake_root=lake.root)
    initial_snapshot = lake.silver.read().toArrow()
    stop_at("silver/readings")
    with pytest.raises(Stop):
        jobs.merge_silver(spark, awkward_dir, lake_root=lake.root)
    assert_tables_equal(lake.silver.read().toArrow(), initial_snapshot)

    merged_df = jobs.merge_silver(spark, awkward_dir, lake_root=lake.root)
    assert_matches_sql(merged_df, awkward_dir, jobs.MERGE_SILVER_SQL)
    rerun_df = jobs.merge_silver(spark, awkward_dir, lake_root=lake.root)
    all_kept_sql = (
        f"SELECT * REPLACE ('kept' AS merge_action) FROM ({jobs.MERGE_SILVER_SQL})"
    )
    assert_matches_sql(rerun_df, awkward_dir, all_kept_sql)
    rejected_sql = f"""
        SELECT DISTINCT response_id
        FROM history_responses ANTI JOIN ({feed.DECODE_OBSERVATIONS_SQL}) USING (response_id)"""
    assert_matches_sql(
        lake.quarantine.read().select("response_id"), awkward_dir, rejected_sql
    )


def test_interrupted_gold_refresh_can_be_rerun(spark, small_dir, lake, stop_at):
    for stop_after in (True, False, True):
        stop_at("station_days", stop_after)
        with pytest.raises(Stop):
            jobs.refresh_gold(spark, small_dir, lake_root=lake.root)
    refreshed_df = jobs.refresh_gold(spark, small_dir, lake_root=lake.root)
    assert_matches_sql(refreshed_df, small_dir, jobs.REFRESH_GOLD_SQL)
    assert lake.gold.changed_days(since=1) < lake.gold.stored_days()


def test_gold_includes_and_serves_late_arriving_readings(spark, lake, tmp_path):
    def refresh_with_readings(*new_readings):
        rows = [
            (n, geohash, at_hour(hour), at_hour(hour), None, None, None, temp)
            for n, geohash, hour, temp in new_readings
        ]
        data_dir = write_tables(tmp_path / "a folder", {"readings": rows})
        refreshed_df = jobs.refresh_gold(
            spark, data_dir, lake_root=lake.root, last_refresh=at_hour(100)
        )
        return collect_sorted(
            refreshed_df, "geohash", "mean_temperature", "refresh_action"
        )

    def get_served_metrics():
        metrics_df = jobs.serve_metrics(spark, requests_dir, lake_root=lake.root)
        return collect_sorted(metrics_df, "geohash", "outcome", "mean_temperature")

    station_requests = [(1, "a", at_hour(24)), (2, "c", at_hour(24))]
    requests_dir = write_tables(
        tmp_path / "calls", {"station_requests": station_requests}
    )
    initial_result = refresh_with_readings((1, "a", 0, 5.0), (2, "b", 200, 1.0))
    assert initial_result == [("a", 5.0, "kept"), ("b", 1.0, "inserted")]
    assert get_served_metrics() == [
        ("a", "served", 5.0),
        ("c", "unknown_station", None),
    ]

    expected_after_late_data = [
        ("a", 20.0, "recomputed"),
        ("b", 1.0, "kept"),
        ("c", 7.0, "inserted"),
    ]
    assert (
        refresh_with_readings((3, "a", 1, 35.0), (4, "c", 1, 7.0))
        == expected_after_late_data
    )
    assert lake.gold.changed_days(since=2) == {"2026-04-01"}
    assert get_served_metrics() == [("a", "served", 20.0), ("c", "served", 7.0)]
    assert lake.gold.version().number == 3


def test_merge_keeps_existing_reading_when_fetch_times_tie(spark, lake, tmp_path):
    def merge_response(response_id, fetched_hour, temperature):
        response = (
            response_id,
            "a",
            at_hour(fetched_hour),
            200,
            body(element(temperature=temperature)),
        )
        data_dir = write_tables(
            tmp_path / str(response_id), {"history_responses": [response]}
        )
        merged_df = jobs.merge_silver(spark, data_dir, lake_root=lake.root)
        return collect_sorted(merged_df, "temperature", "merge_action")

    assert merge_response(1, 5, 1.0) == [(1.0, "inserted")]
    assert merge_response(2, 5, 9.0) == [(1.0, "kept")]
    assert merge_response(0, 6, None) == [(None, "updated")]


def test_raw_archive_is_plain_parquet_and_reruns_are_idempotent(
    spark, awkward_dir, lake
):
    jobs.lake_io(spark, awkward_dir, lake_root=lake.root)
    rerun_df = jobs.lake_io(spark, awkward_dir, lake_root=lake.root)
    assert_matches_sql(rerun_df, awkward_dir, jobs.LAKE_IO_SQL)
    archive_df = spark.read.parquet(f"{lake.root}/raw_weather/v1")
    assert_matches_sql(archive_df, awkward_dir, "FROM history_responses")


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.silver_observations, jobs.SILVER_OBSERVATIONS_SQL),
        (jobs.weather_metrics, jobs.WEATHER_METRICS_SQL),
    ],
    ids=["silver", "gold"],
)
def test_publishing_overwrites_existing_table(
    spark, small_dir, awkward_dir, lake, job, sql
):
    job(spark, small_dir, lake_root=lake.root)
    assert_matches_sql(job(spark, awkward_dir, lake_root=lake.root), awkward_dir, sql)


def test_poll_ingests_one_response_per_registered_station(spark, lake, tmp_path):
    entries = [
        (n, n, 0.0, make_station(geohash), None) for n, geohash in enumerate("aab")
    ]
    responses = [
        (1, "a", at_hour(0), 200, body(element())),
        (2, "a", at_hour(1), 200, body(element(1), element())),
        (3, "unregistered", at_hour(1), 200, body(element())),
    ]
    data_dir = write_tables(
        tmp_path, {"registry_entries": entries, "history_responses": responses}
    )
    jobs.ingest_live_feed(spark, data_dir, lake_root=lake.root)
    ingested_df = jobs.ingest_live_feed(
        spark, data_dir, lake_root=lake.root, to_gold=True
    )
    assert collect_sorted(ingested_df, "geohash") == collect_sorted(
        registry.station_keys(spark, data_dir), "geohash"
    )
    assert collect_sorted(ingested_df, "status", "outcome", "n_readings") == [
        (200, "accepted", 2),
        (404, "failed", 0),
    ]
    assert collect_sorted(lake.gold.read(), "geohash", "n_readings") == [("a", 2)]
    expected_by_report = {
        readings.recent_history: ("datetime", [(at_hour(0),), (at_hour(1),)]),
        readings.backfill_queue: ("n_missing", [(1,), (48,)]),
    }
    for report, (column, expected) in expected_by_report.items():
        assert (
            collect_sorted(
                report(spark, data_dir, as_of=at_hour(2), lake_root=lake.root), column
            )
            == expected
        )
