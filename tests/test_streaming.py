"""Tests that streaming results match batch results with out-of-order data, restarts and replays."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationlake.plans import streams
from stationlake.plans.shared_sql import VALID_COORDINATE_SQL, SHARED_CTES
from stationlake.schemas import TABLE_SCHEMAS
from stationlake.sources.lake_table import LakeTable
from stationlake.sources.tables import read_table, stream_table
from stationlake.streaming.triggers import process_available_batches
from tests.compare import assert_matches_sql
from tests.samples import at_hour, append_table_file, collect_sorted, write_tables

STATIC_TABLES = ("stations", "registry_entries")


@pytest.fixture
def folders_read(monkeypatch):
    """Record the folders accessed by each lake table read, in call order."""
    reads = []
    original_read_folders = LakeTable.read_folders

    def spy_read_folders(table, folders):
        reads.append(set(folders))
        return original_read_folders(table, folders)

    monkeypatch.setattr(LakeTable, "read_folders", spy_read_folders)
    return reads


@pytest.fixture
def run_in_parts(spark, awkward_dir, lake, tmp_path, stop_at):
    """Run a job on two out-of-order batches, fail it after the second commits, then restart it."""
    landing_dir = tmp_path / "landing"

    def write_batch(batch_index: int) -> None:
        for name in TABLE_SCHEMAS:
            table = pq.read_table(Path(awkward_dir, f"{name}.parquet"))
            if name not in STATIC_TABLES:
                append_table_file(landing_dir, name, table[batch_index::2])
            elif batch_index == 0:
                append_table_file(landing_dir, name, table)

    def run(job, sink_table: str):
        write_batch(0)
        job(spark, str(landing_dir), lake_root=lake.root)
        write_batch(1)
        stop_at(sink_table, after=True)
        with pytest.raises(StreamingQueryException, match="Stop"):
            job(spark, str(landing_dir), lake_root=lake.root)
        return job(spark, str(landing_dir), lake_root=lake.root)

    return run


@pytest.mark.parametrize(
    "name, stored_in",
    [
        ("stream_ingest", "bronze/readings"),
        ("stream_silver_upsert", "silver/readings"),
        ("stream_region_metrics", "region_extremes"),
        ("stream_exposure_alerts", "alerts/exposure"),
        ("stream_silent_stations", "polling_spans"),
        ("stream_match_lookups", "lookup_matches"),
    ],
)
def test_stream_matches_batch_with_late_and_replayed_rows(
    run_in_parts, awkward_dir, name, stored_in
):
    result = run_in_parts(getattr(streams, name), stored_in)
    assert_matches_sql(result, awkward_dir, getattr(streams, f"{name.upper()}_SQL"))


def test_new_locations_and_invalid_requests_are_written_once(
    run_in_parts, awkward_dir, lake
):
    result = run_in_parts(streams.stream_register_locations, "new_locations")
    assert_matches_sql(result, awkward_dir, streams.STREAM_REGISTER_LOCATIONS_SQL)
    invalid_sql = f"SELECT request_id FROM location_requests WHERE ({VALID_COORDINATE_SQL}) IS NOT TRUE"
    assert_matches_sql(
        lake.invalid_requests.read().select("request_id"), awkward_dir, invalid_sql
    )


def test_dedupe_keeps_one_intact_timely_row_per_reading(
    spark, run_in_parts, awkward_dir, lake
):
    result = run_in_parts(streams.stream_dedupe, "distinct_readings")
    expected_keys_sql = f"{SHARED_CTES} SELECT DISTINCT geohash, datetime FROM timely"
    assert_matches_sql(
        result.select("geohash", "datetime"), awkward_dir, expected_keys_sql
    )
    untimely_df = lake.untimely_readings.read().drop("ingest_date")
    assert_matches_sql(
        untimely_df, awkward_dir, f"{SHARED_CTES} FROM readings EXCEPT FROM timely"
    )
    timely_df = read_table(spark, awkward_dir, "readings").subtract(untimely_df)
    assert result.subtract(timely_df.select(*result.columns)).isEmpty()


def test_deduplicates_overlapping_histories_despite_future_timestamp(
    spark, lake, tmp_path
):
    for poll in (0, 1):
        history = [
            (100 * poll + age, "a", at_hour(poll), at_hour(poll - age))
            for age in range(48)
        ]
        write_tables(
            tmp_path, {"readings": [*history, (-1, "b", at_hour(0), at_hour(90_000))]}
        )
        result = streams.stream_dedupe(spark, str(tmp_path), lake_root=lake.root)
    assert result.count() == 49


def test_late_poll_shortens_polling_gap(spark, lake, tmp_path):
    def ingest_and_get_alerts(*polls):
        write_tables(
            tmp_path,
            {"readings": [(h, key, at_hour(h), at_hour(h)) for key, h in polls]},
        )
        return collect_sorted(
            streams.stream_silent_stations(spark, str(tmp_path), lake_root=lake.root)
        )

    assert ingest_and_get_alerts(("a", 0), ("a", 200), ("b", 152)) == [
        ("a", at_hour(0), at_hour(200))
    ]
    assert ingest_and_get_alerts(("a", 48), ("c", 201)) == [
        ("a", at_hour(48), at_hour(200)),
        ("b", at_hour(152), None),
    ]


def test_trigger_prunes_old_span_and_alert_partitions(
    spark, lake, tmp_path, folders_read
):
    def ingest_and_get_alerts(*polls):
        write_tables(
            tmp_path,
            {"readings": [(h, key, at_hour(h), at_hour(h)) for key, h in polls]},
        )
        folders_read.clear()
        return collect_sorted(
            streams.stream_silent_stations(spark, str(tmp_path), lake_root=lake.root)
        )

    initial_alerts = [
        ("a", at_hour(0), at_hour(100)),
        ("a", at_hour(100), at_hour(1000)),
        ("b", at_hour(5), None),
    ]
    assert (
        ingest_and_get_alerts(("a", 0), ("a", 100), ("a", 1000), ("b", 5), ("c", 960))
        == initial_alerts
    )
    assert ingest_and_get_alerts(("b", 1040)) == [
        *initial_alerts[:2],
        ("b", at_hour(5), at_hour(1040)),
        ("c", at_hour(960), None),
    ]
    *trigger_reads, _ = folders_read
    assert trigger_reads and "=2026-04-" not in str(trigger_reads)


def test_trigger_reads_only_partitions_for_requested_areas(
    spark, lake, tmp_path, folders_read
):
    for requests in (
        [(n, n, 0.0, at_hour(9)) for n in range(60)],
        [(99, 7.0, 0.0, at_hour(1))],
    ):
        write_tables(tmp_path, {"location_requests": requests})
        folders_read.clear()
        locations_df = streams.stream_register_locations(
            spark, str(tmp_path), lake_root=lake.root
        )
    expected = [(n, at_hour(1 if n == 7 else 9)) for n in range(60)]
    assert collect_sorted(locations_df, "lat", "first_requested") == expected
    *trigger_reads, all_folders = folders_read
    assert len(set().union(*trigger_reads)) == 1 and len(all_folders) > 16


def test_late_reading_merges_two_exposure_episodes(spark, lake, tmp_path):
    def ingest_and_get_alerts(*hours):
        rows = [
            (hour, "a", at_hour(40), at_hour(hour), None, None, None, -hour)
            for hour in hours
        ]
        write_tables(tmp_path, {"readings": rows})
        alerts_df = streams.stream_exposure_alerts(
            spark, str(tmp_path), lake_root=lake.root
        )
        return collect_sorted(alerts_df, "first_at", "last_at", "peak_temperature")

    assert ingest_and_get_alerts(23, 29) == [
        (at_hour(23), at_hour(23), -23),
        (at_hour(29), at_hour(29), -29),
    ]
    assert ingest_and_get_alerts(26) == [(at_hour(23), at_hour(29), -29)]


def test_ingests_new_file_with_old_modification_time(spark, lake, tmp_path):
    for hour, mtime in enumerate([at_hour(0), at_hour(-9_000)]):
        write_tables(tmp_path, {"readings": [(hour, "a", at_hour(1), at_hour(hour))]})
        for file in tmp_path.glob("readings.parquet/*"):
            os.utime(file, (mtime.timestamp(),) * 2)
        result = streams.stream_silver_upsert(spark, str(tmp_path), lake_root=lake.root)
    assert result.count() == 2


def test_micro_batches_enable_aqe_for_skew_handling(spark, small_dir, lake):
    aqe_settings = []

    def record_aqe_setting(batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    process_available_batches(
        lake, "settings", stream_table(spark, small_dir, "readings"), record_aqe_setting
    )
    assert aqe_settings == ["true"]
