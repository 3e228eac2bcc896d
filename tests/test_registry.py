"""Tests for loading, saving and maintaining the registry. The malformed files are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from functools import partial
from unittest.mock import Mock

import pytest

from stationlake.lake import registry_store
from stationlake.lake.layout import Lake
from stationlake.operators.checked import RejectedRowsError
from stationlake.plans import inputs, registry
from stationlake.registry import documents, history, records
from stationlake.schemas import REGISTRY_DDL, REGISTRY_FIELDS, STATION_FIELDS
from stationlake.sources.service import NEAREST, RecordedTransport, WeatherService
from tests.samples import (
    Stop,
    at_hour,
    body,
    make_df,
    make_station,
    collect_sorted,
    write_tables,
)

FLATTENED_COLUMNS = ("lat", "lon", "station_meta.*", "added_to_registry")
SUMMARY_COLUMNS = ("lat", "station_meta.geohash", "added_to_registry")


@pytest.fixture
def update(spark, lake, tmp_path):
    """Return a callable that updates a registry seeded with one cached and one incomplete record."""
    seed_rows = [
        (1.0, 0.0, make_station("old"), at_hour(-9)),
        (2.0, 0.0, make_station("half"), None),
    ]
    lake.registry.overwrite(make_df(spark, seed_rows, REGISTRY_DDL))
    responses = [
        (lat, lat, 0.0, at_hour(0), 200, body(make_station("new"))) for lat in (1, 2, 3)
    ]
    transport = RecordedTransport(
        {NEAREST: make_df(spark, responses, "nearest_responses")}
    )
    service = WeatherService(transport, archive=str(tmp_path / "calls"))
    requests_df = make_df(
        spark,
        [(lat, lat, 0.0, at_hour(0)) for lat in (1, 3, 4, 99)],
        "location_requests",
    )
    return partial(registry_store.update_registry, lake, requests_df, service)


def test_document_accepts_long_as_alias_for_lon(spark, tmp_path):
    added_at = datetime(2026, 6, 6, 18, 38, 39, 209063, tzinfo=UTC)
    item = dict(
        lat=50.72,
        long=-3.53,
        station_meta=make_station("a"),
        added_to_registry=str(added_at),
    )
    (tmp_path / "registry.json").write_text(json.dumps({"items": [item]}, indent=2))
    loaded_df = records.flag_cached(documents.load_document(spark, str(tmp_path)))
    assert collect_sorted(loaded_df, "lon", "added_to_registry", "is_cached") == [
        (-3.53, added_at, True)
    ]


def test_missing_document_returns_empty_df_with_registry_schema(spark, lake, tmp_path):
    loaded_df = documents.load_document(spark, str(tmp_path / "nowhere"))
    assert loaded_df.isEmpty()
    assert loaded_df.dtypes == registry_store.load_registry(lake).dtypes


def test_non_directory_path_raises(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(NotADirectoryError):
        documents.load_document(spark, str(tmp_path / "file"))


@pytest.mark.parametrize(
    "text, reason",
    [
        ("", "not_json"),
        ("{}", "no_items"),
        ('{"items": [{"lat": 91, "lon": 0}]}', "bad_item"),
    ],
)
def test_malformed_document_raises(spark, tmp_path, text, reason):
    (tmp_path / "registry.json").write_text(text)
    with pytest.raises(RejectedRowsError, match=reason):
        documents.load_document(spark, str(tmp_path))


def read_exported_lines(export_dir):
    """Return item lines by partition, asserting that each partition is valid JSON sorted by coordinates."""
    lines_by_partition = {}
    for partition in json.loads((export_dir / documents.MANIFEST_NAME).read_text())[
        "parts"
    ]:
        (text,) = (file.read_text() for file in (export_dir / partition).glob("part-*"))
        coords = [(item["lat"], item["lon"]) for item in json.loads(text)["items"]]
        assert coords == sorted(coords)
        lines_by_partition[partition] = {
            line.rstrip(",") for line in text.splitlines()[1:-1]
        }
    return lines_by_partition


@pytest.mark.parametrize("folder", ["empty_dir", "awkward_dir"])
def test_export_import_round_trip(spark, request, lake, folder):
    saved_df = registry.write_registry(
        spark, request.getfixturevalue(folder), lake_root=lake.root
    )
    loaded_df = registry.import_registry(spark, registry_store.get_export_path(lake))
    assert collect_sorted(loaded_df.drop("file_id")) == collect_sorted(
        saved_df.drop("has_station", "item_json")
    )


def test_export_partitioning_is_stable_as_registry_grows(spark, tmp_path):
    def export_and_read(size):
        registry_df = make_df(
            spark, [(n / 1000, 1.0) for n in range(size)], REGISTRY_DDL
        )
        documents.export_documents(registry_df, str(tmp_path / str(size)))
        return read_exported_lines(tmp_path / str(size))

    empty, small, large = map(export_and_read, (0, 40, 25_000))
    assert list(empty) == list(small) == list(large)
    assert all(small[partition] < large[partition] for partition in large)
    assert sum(map(len, large.values())) == 25_000


def test_export_with_missing_partition_is_fully_rejected(spark, tmp_path):
    (tmp_path / "part=0").mkdir()
    (tmp_path / "part=0" / "part-0.txt").write_text('{"items": [{"lat": 1, "lon": 2}]}')
    (tmp_path / documents.MANIFEST_NAME).write_text('{"parts": ["part=0", "part=1"]}')
    result = documents.load_folders(spark, [str(tmp_path)])
    assert result.accepted.isEmpty()
    assert collect_sorted(result.rejected) == [(str(tmp_path), "not_json")]


def test_loads_document_exceeding_variant_size_limit(spark, tmp_path):
    item_sql = """format_string('{"lat": 1, "lon": %d, "note": "%s"}', n, repeat('x', 1000000))"""
    items_sql = f"array_join(transform(sequence(int(id), 139), n -> {item_sql}), ',')"
    files_df = spark.range(1).selectExpr(
        "id AS file_id",
        "'team' AS folder",
        "'registry.json' AS file_name",
        "timestamp_seconds(0) AS saved_at",
        f"""concat('{{"items": [', {items_sql}, ']}}') AS file_text""",
    )
    assert collect_sorted(documents.read_registries(files_df).accepted, "lon") == list(
        zip(range(140))
    )
    assert (
        collect_sorted(history.registry_changes(files_df), "change_kind")
        == [("added",)] * 140
    )


def test_document_must_be_single_json_object_with_valid_items(spark):
    item = '{"lat": 1, "lon": 2}'
    expected_reasons = {
        f' {{"other": [{{"items": 5}}], "items": [{item}]}}\n': None,
        **dict.fromkeys(['{"items": []} x', '{"items": []},{"items": []}'], "not_json"),
        **dict.fromkeys(['{"items": []}]', "{'items': []}"], "not_json"),
        **dict.fromkeys(['{"items": [], "a": NaN}', '{"items": [1,]}'], "not_json"),
        **dict.fromkeys(
            ['[{"items": []}]', "null", '"a"', f'{{"items": {item}}}'], "no_items"
        ),
        **dict.fromkeys(
            ['{"Items": []}', '{"items": ""}', '{"items": "[]"}'], "no_items"
        ),
        **dict.fromkeys(
            [json.dumps({"items": [item]}), '{"items": [null]}'], "bad_item"
        ),
    }
    files_df = make_df(
        spark, enumerate(expected_reasons), "file_id int, file_text string"
    )
    actual_reasons = dict(
        collect_sorted(documents.validate_documents(files_df).rejected)
    )
    assert {
        text: actual_reasons.get(n) for n, text in enumerate(expected_reasons)
    } == expected_reasons


def test_import_inserts_only_new_coordinates_and_reports_invalid_documents(
    spark, lake, tmp_path
):
    def make_document(*entries):
        items = [
            dict(lat=lat, lon=0, station_meta=make_station(geohash))
            for lat, geohash in entries
        ]
        return json.dumps({"items": items})

    files = [
        (
            7,
            "b",
            "registry.json",
            at_hour(0),
            make_document((1, "file"), (2, "second"), (3, "second")),
        ),
        (
            5,
            "a",
            "registry.json",
            at_hour(0),
            make_document((2, "first"), (2, "repeat")),
        ),
        (8, "c", "registry.json", at_hour(0), make_document((6, "older"))),
        (9, "c", "registry.json", at_hour(1), make_document((6, "good"), (91, "bad"))),
    ]
    tables = {"registry_entries": [(1, 1.0, -0.0)], "registry_files": files}
    (tmp_path / "registry.json").write_text(make_document((3, "disk"), (4, "disk")))
    data_dir = write_tables(tmp_path / "data", tables)
    rejects_path = str(tmp_path / "rejects")
    run_import = partial(registry.import_registry, spark, data_dir, lake_root=lake.root)
    with pytest.raises(RejectedRowsError, match="bad_item"):
        run_import(strict=True)
    assert lake.registry.version().number == 0

    expected = [
        (1.0, None, None),
        (2.0, "first", 5),
        (3.0, "second", 7),
        (4.0, "disk", None),
    ]
    imported_df = run_import(folders=[str(tmp_path)], rejects_to=rejects_path)
    assert collect_sorted(imported_df, "lat", "geohash", "file_id") == expected
    assert collect_sorted(spark.read.parquet(rejects_path), "file_id", "reason") == [
        (9, "bad_item")
    ]
    assert collect_sorted(run_import(), "lat", "geohash", "file_id") == expected


def test_snapshot_and_json_match_deduplicated_entries(spark, awkward_dir):
    saved_df = registry.write_registry(spark, awkward_dir)
    expected = collect_sorted(inputs.registry(spark, awkward_dir), *FLATTENED_COLUMNS)
    assert collect_sorted(saved_df.drop("has_station", "item_json")) == expected
    for row in saved_df.toArrow().to_pylist():
        item = json.loads(row["item_json"])
        if item["added_to_registry"]:
            item["added_to_registry"] = datetime.fromisoformat(
                item["added_to_registry"]
            )
        row["station_meta"] = (
            {k: row[k] for k in STATION_FIELDS} if row["has_station"] else None
        )
        assert item == {name: row[name] for name in REGISTRY_FIELDS}
        assert "-0.0," not in row["item_json"]


def test_update_looks_up_only_uncached_locations(spark, lake, update, tmp_path):
    expected = [
        (1.0, "old", at_hour(-9)),
        (2.0, "new", at_hour(1)),
        (3.0, "new", at_hour(1)),
        (4.0, None, None),
    ]
    assert collect_sorted(update(at_hour(1)), *SUMMARY_COLUMNS) == expected
    archived_calls_df = spark.read.parquet(str(tmp_path / "calls/nearest/*"))
    assert collect_sorted(archived_calls_df, "lat") == [(2.0,), (3.0,), (4.0,)]
    assert collect_sorted(lake.registry_rejects.read(), "lat", "stage", "reason") == [
        (4.0, "lookup", "no_answer"),
        (99.0, "request", "bad_lat"),
    ]
    assert collect_sorted(update(at_hour(2)), *SUMMARY_COLUMNS) == expected


def test_failed_or_interrupted_update_preserves_previous_registry(
    lake, update, stop_at
):
    original_rows = collect_sorted(lake.registry.read(), *SUMMARY_COLUMNS)
    with pytest.raises(RejectedRowsError, match="no_answer"):
        update(at_hour(1), strict=True)
    stop_at("registry/records")
    with pytest.raises(Stop):
        update(at_hour(1))
    assert collect_sorted(lake.registry.read(), *SUMMARY_COLUMNS) == original_rows


def test_update_fails_on_concurrent_write_conflict(spark, lake, update, monkeypatch):
    original_resolve = registry_store.resolve_locations

    def resolve_with_concurrent_write(*args):
        lake.registry.overwrite(make_df(spark, [(8.0, 0.0)], REGISTRY_DDL))
        return original_resolve(*args)

    monkeypatch.setattr(
        registry_store, "resolve_locations", resolve_with_concurrent_write
    )
    with pytest.raises(FileExistsError):
        update(at_hour(1))
    assert collect_sorted(lake.registry.read(), "lat") == [(8.0,)]


def test_records_stay_pending_when_station_catalogue_is_empty(spark):
    incomplete_df = make_df(
        spark, [(2.0, 0.0, make_station("half"), None)], REGISTRY_DDL
    )
    refreshed_df = records.refresh_registry(
        incomplete_df, make_df(spark, [], "stations"), at_hour(0)
    )
    assert collect_sorted(refreshed_df, *SUMMARY_COLUMNS, "outcome") == [
        (2.0, "half", None, "pending")
    ]


def test_snapshot_is_not_published_when_export_fails(
    spark, lake, monkeypatch, tmp_path
):
    initial_df = make_df(
        spark, [(1.0, 2.0, make_station("a"), at_hour(0))], REGISTRY_DDL
    )
    registry_store.write_registry(lake, initial_df)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(registry_store, "export_documents", Mock(side_effect=Stop))
        registry_store.write_registry(lake, make_df(spark, [(3.0, 4.0)], REGISTRY_DDL))
    assert collect_sorted(lake.registry.read(), *SUMMARY_COLUMNS) == [
        (1.0, "a", at_hour(0))
    ]

    target_lake = Lake(spark, str(tmp_path / "other"))
    export_path = registry_store.get_export_path(lake)
    registry.import_registry(spark, export_path, lake_root=target_lake.root)
    assert collect_sorted(
        target_lake.registry.read(), *FLATTENED_COLUMNS
    ) == collect_sorted(lake.registry.read(), *FLATTENED_COLUMNS)


def test_update_initializes_missing_registry(spark, tmp_path):
    tables = {
        "location_requests": [(1, 5.0, 0.0, at_hour(0))],
        "nearest_responses": [(1, 5.0, 0.0, at_hour(0), 200, body(make_station("a")))],
    }
    for name, rows in tables.items():
        make_df(spark, rows, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    saved_df = registry.update_registry(spark, str(tmp_path), run_time=at_hour(1))
    assert collect_sorted(saved_df, "geohash", "added_to_registry", "is_new") == [
        ("a", at_hour(1), True)
    ]
