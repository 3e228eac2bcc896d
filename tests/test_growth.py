"""Test that shuffle, sort and scan volumes stay proportional to input size."""

from __future__ import annotations

import json
from itertools import product

import pytest

from stationlake.operators import keyed
from stationlake.plans import lake, models, readings, registry, streams
from tests.compare import assert_matches_sql
from tests.samples import (
    at_hour,
    body,
    element,
    executed_plan,
    plan_nodes,
    make_station,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def steps(large_scale, monkeypatch):
    """Capture every checkpointed or written DataFrame so its execution metrics can be inspected."""
    large_scale.conf.set("spark.sql.adaptive.enabled", "false")
    df_class = type(large_scale.range(0))
    captured_dfs = []
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def capture_and_checkpoint(df):
        captured_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", capture_and_checkpoint)
    monkeypatch.setattr(
        df_class, "write", property(lambda df: write(capture_and_checkpoint(df)))
    )
    return captured_dfs


def find_plan_operators(steps, operator_name, column):
    """Return the physical operators named `operator_name` whose output schema contains `column`."""
    nodes = (node for df in steps for node in plan_nodes(df, operator_name))
    return [node for node in nodes if column in list(node.schema().fieldNames())]


def shuffle_row_counts(steps, column):
    """Return the number of records written by each shuffle whose schema contains `column`."""
    exchanges = find_plan_operators(steps, "Exchange", column)
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]


def make_station_grid(grid_size, n_hours, spike=None):
    """Build a square grid of stations about 4 km apart, with hourly readings.

    Every reading is 10 degrees, except for 30 at the optional `spike` (station index, hour).
    """
    coordinates = [
        (51 + row * 0.036, column * 0.057)
        for row, column in product(range(grid_size), repeat=2)
    ]
    station_hours = product(range(len(coordinates)), range(n_hours))
    return {
        "stations": [
            (n, *lat_lon, f"s{n}", "Moor") for n, lat_lon in enumerate(coordinates)
        ],
        "readings": [
            (
                n,
                f"s{station}",
                at_hour(n_hours),
                at_hour(hour),
                None,
                None,
                None,
                30 if (station, hour) == spike else 10,
            )
            for n, (station, hour) in enumerate(station_hours)
        ],
    }


def test_aggregates_are_replicated_to_neighbouring_cells_after_shuffle(
    large_scale, steps, tmp_path
):
    tables = make_station_grid(15, 4, spike=(112, 2))
    outliers_df = readings.neighbour_check(
        large_scale, write_tables(tmp_path, tables)
    ).checkpoint()
    assert collect_sorted(outliers_df, "geohash", "datetime", "deviation") == [
        ("s112", at_hour(2), 20.0)
    ]
    assert max(shuffle_row_counts(steps, "datetime")) < 3 * len(tables["readings"])


def test_unchanged_readings_are_shuffled_once_per_silver_write(
    large_scale, steps, tmp_path
):
    tables = make_station_grid(7, 20)
    response_body = body(element(19, temperature=11.0), element(20, temperature=12.0))
    data_dir = write_tables(
        tmp_path,
        {**tables, "history_responses": [(1, "s3", at_hour(21), 200, response_body)]},
    )
    merged_df = lake.merge_silver(large_scale, data_dir).checkpoint()
    assert_matches_sql(merged_df, data_dir, lake.MERGE_SILVER_SQL)
    assert sum(shuffle_row_counts(steps, "temperature")) < 2.1 * len(tables["readings"])


def test_undersized_key_filter_splits_rows_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_FILTER_WORDS", 4)
    df = spark.range(1_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 100")
    key_filter = keyed.KeyFilter(keys_df, ["key"])
    candidates_df = key_filter.possible(df)
    excluded_df = key_filter.ruled_out(df)
    assert (
        set(collect_sorted(keys_df))
        < set(collect_sorted(candidates_df))
        < set(collect_sorted(df))
    )
    assert collect_sorted(candidates_df.union(excluded_df)) == collect_sorted(df)


def test_poll_replay_scans_recorded_responses_once_across_batches(
    large_scale, steps, tmp_path
):
    large_scale.conf.set("spark.sql.maxMetadataStringLength", "1000")
    tables = {
        "registry_entries": [
            (n, n, 0.0, make_station(f"s{n}"), None) for n in range(9)
        ],
        "history_responses": [
            (n, f"s{station}", at_hour(hour), 200, body(*map(element, range(hour))))
            for n, (station, hour) in enumerate(product(range(1, 12), (1, 3, 2)))
        ],
    }
    report_df = lake.ingest_live_feed(
        large_scale, write_tables(tmp_path, tables), stations_per_step=3
    )
    assert collect_sorted(report_df, "geohash", "status", "n_readings") == [
        ("s0", 404, 0),
        *((f"s{n}", 200, 3) for n in range(1, 9)),
    ]
    assert sum("history_responses.parquet" in executed_plan(df) for df in steps) == 1


def test_station_quartiles_avoid_shuffling_partial_aggregates_from_every_task(
    large_scale, steps, tmp_path
):
    tables = make_station_grid(10, 48, spike=(4, 20))
    scored_df = models.learn_sensor_anomalies(
        large_scale, write_tables(tmp_path, tables)
    )
    # The spike deviates equally from adjacent hours and peer stations; the tie resolves to "jump".
    assert collect_sorted(scored_df.filter("is_anomaly")) == [
        ("s4", at_hour(20), 50.0, "temperature", "jump", True)
    ]
    assert 0 < sum(shuffle_row_counts(steps, "buf")) <= 2 * len(tables["stations"])


def test_single_folder_registry_records_are_partitioned_by_coordinate(
    large_scale, steps, tmp_path
):
    large_scale.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    items = [
        {"lat": n / 10, "lon": 0, "station_meta": make_station("s")} for n in range(200)
    ]
    files = [
        (n, "team", "registry.json", at_hour(n), json.dumps({"items": items}))
        for n in range(3)
    ]
    data_dir = write_tables(tmp_path, {"registry_files": files})
    history_df = registry.registry_mapping_history(large_scale, data_dir).checkpoint()
    assert collect_sorted(history_df, "lat", "n_versions") == [
        (n / 10, 3) for n in range(200)
    ]
    assert not find_plan_operators(steps, "BroadcastExchange", "geohash")
    rows_per_partition_df = (
        history_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_sorted(rows_per_partition_df, "count")) < (100,)


def test_readings_are_filtered_before_shuffle_when_keys_exceed_broadcast_limit(
    large_scale, steps, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "fits_broadcast", lambda *args: False)
    tables = {
        **make_station_grid(7, 20),
        "location_requests": [(1, 51.0, 0.0, at_hour(20))],
    }
    result_df = readings.location_observations(
        large_scale, write_tables(tmp_path, tables)
    ).checkpoint()
    assert collect_sorted(result_df, "geohash", "datetime") == [
        ("s0", at_hour(hour)) for hour in range(20)
    ]
    assert max(shuffle_row_counts(steps, "temperature")) == 20


def test_micro_batch_is_sorted_in_bounded_ranges_not_by_input_split(
    large_scale, steps, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_ROWS_PER_RANGE", 100, raising=False)
    rows = [
        (n, "busy", at_hour(24 + poll), at_hour(minute / 60), None, None, None, poll)
        for n, (poll, minute) in enumerate(product(range(2), range(1_000)))
    ]
    silver_df = streams.stream_silver_upsert(
        large_scale, write_tables(tmp_path, {"readings": rows})
    )
    assert collect_sorted(silver_df, "datetime", "temperature") == [
        (at_hour(n / 60), 1.0) for n in range(1_000)
    ]
    (written_df,) = steps
    assert "Sort" not in executed_plan(written_df).rpartition("Exchange")[2]
    rows_per_file_df = (
        silver_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(collect_sorted(rows_per_file_df, "count")) <= (100,)
