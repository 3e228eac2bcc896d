"""Offline tests for the weather service client. The API key is a dummy value."""

from __future__ import annotations

import io
import socket
import uuid
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest

from stationlake.feed.lookups import fetch_location_observations
from stationlake.lake.bronze import write_bronze
from stationlake.operators.checked import RejectedRowsError
from stationlake.plans import feed, inputs, registry
from stationlake.plans.lake import ingest_live_feed
from stationlake.sources import calls
from stationlake.sources.calls import Response, CallLimits
from stationlake.sources.service import (
    HISTORY,
    NEAREST,
    HttpTransport,
    RecordedTransport,
    WeatherService,
)
from tests.samples import (
    Stop,
    at_hour,
    body,
    element,
    executed_plan,
    make_df,
    make_station,
    collect_sorted,
    write_tables,
)

API_KEY = "made-up-key"


def make_logging_transport(log_dir: Path, response_body: bytes = b"\xff"):
    """Create a fake transport that checks headers and logs request paths to one file per connection."""
    now = at_hour(0)

    class Connection:
        def __init__(self):
            self.paths = []

        def get(self, call, headers):
            self.paths.append(call["path"])
            is_authorized = headers == {"apikey": API_KEY, "accept": "application/json"}
            return Response(now, 200 if is_authorized else 401, response_body)

        def close(self):
            (log_dir / f"{uuid.uuid4().hex}.log").write_text(" ".join(self.paths))

    return SimpleNamespace(
        prepare=lambda df, endpoint: df, connector=lambda: Connection
    )


def read_logged_paths(log_dir: Path) -> list[str]:
    return sorted(
        path for log in log_dir.glob("*.log") for path in log.read_text().split()
    )


def test_requests_each_distinct_key_once_within_concurrency_limit(spark, tmp_path):
    keys_df = make_df(spark, zip(["a", "a", "A", "b c/+", "", None]), "geohash string")
    archive_dir = tmp_path / "archive"
    service = WeatherService(
        make_logging_transport(tmp_path), API_KEY, CallLimits(2), str(archive_dir)
    )
    responses_df = service.fetch_observations(keys_df, strict=True)

    assert collect_sorted(responses_df, "status", "body") == [(200, b"\xff")] * 4
    assert responses_df.select("response_id").distinct().count() == 4
    assert read_logged_paths(tmp_path) == [
        f"/observation-land/1/{key}" for key in ("", "A", "a", "b%20c%2F%2B")
    ]
    assert len(list(tmp_path.glob("*.log"))) <= 2
    assert API_KEY not in repr(service) + executed_plan(responses_df)
    archived_bytes = b"".join(
        file.read_bytes() for file in archive_dir.rglob("*.parquet")
    )
    assert archived_bytes and API_KEY.encode() not in archived_bytes


def test_invalid_coordinates_are_never_sent(spark, tmp_path):
    coords = [(50.72, -3.53), (0.0, 1.0), (-0.0, 1.0), (91.0, 0.0), (None, 0.0)]
    service = WeatherService(make_logging_transport(tmp_path), API_KEY)
    service.fetch_nearest(make_df(spark, coords, "lat double, lon double"))
    assert read_logged_paths(tmp_path) == [
        "/observation-land/1/nearest?lat=0.0&lon=1.0",
        "/observation-land/1/nearest?lat=50.72&lon=-3.53",
    ]


def test_invalid_api_key_returns_401_row_or_raises_in_strict_mode(spark, tmp_path):
    keys_df = make_df(spark, [("a",)], "geohash string")
    service = WeatherService(make_logging_transport(tmp_path), "wrong")
    assert collect_sorted(service.fetch_observations(keys_df), "status") == [(401,)]
    with pytest.raises(RejectedRowsError, match="http_401"):
        service.fetch_observations(keys_df, strict=True)


def test_calls_are_rate_limited_and_retry_only_transient_failures(monkeypatch):
    sleep_durations, start_times = [], []
    monkeypatch.setattr(
        calls,
        "time",
        Mock(monotonic=lambda: sum(sleep_durations), sleep=sleep_durations.append),
    )
    statuses = iter([429, None, 200, 404, 500, 500, 503])

    def fake_get(call, headers):
        start_times.append(sum(sleep_durations))
        return Response(at_hour(0), next(statuses), None)

    (response_batch,) = calls.make_calls(
        iter([pa.record_batch({"geohash": ["a", "b", "c"]})]),
        key=["geohash"],
        connect=lambda: Mock(get=fake_get),
        headers={},
        limits=CallLimits(
            concurrency=2, calls_per_minute=40, retries=2, backoff_seconds=2
        ),
    )
    assert response_batch["status"].to_pylist() == [200, 404, 503]
    assert start_times == [0, 3, 7, 10, 13, 16, 20]


def test_http_transport_reuses_connection_and_recovers_from_network_error(monkeypatch):
    raw_response = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\n[]"
    mock_socket = Mock(makefile=lambda mode: io.BytesIO(raw_response))
    monkeypatch.setattr(
        socket, "create_connection", Mock(side_effect=[TimeoutError, mock_socket])
    )
    connection = HttpTransport("http://weather.example/api/").connector()()
    responses = [connection.get({"path": "/a"}, {"apikey": API_KEY}) for _ in range(3)]

    assert [response[1:] for response in responses] == [
        (None, None),
        (200, b"[]"),
        (200, b"[]"),
    ]
    request = mock_socket.sendall.call_args.args[0].decode()
    assert request.startswith("GET /api/a HTTP/1.1") and f"apikey: {API_KEY}" in request


def test_live_service_requires_url_and_api_key():
    environment = {"WEATHER_API_URL": "https://weather.example"}
    with pytest.raises(ValueError, match="WEATHER_API_KEY"):
        WeatherService.from_environment(environment)
    service = WeatherService.from_environment(
        {**environment, "WEATHER_API_KEY": API_KEY}
    )
    assert service.transport == HttpTransport("https://weather.example")
    assert service.limits.concurrency and service.limits.calls_per_minute


@pytest.fixture
def live_calls(monkeypatch, tmp_path):
    """Patch `live` jobs to use a logging transport and return its log directory."""
    monkeypatch.setenv("WEATHER_API_URL", "https://weather.example")
    monkeypatch.setenv("WEATHER_API_KEY", API_KEY)
    transport = make_logging_transport(tmp_path, body(make_station("a")))
    monkeypatch.setattr(
        "stationlake.sources.service.HttpTransport", lambda url: transport
    )
    return tmp_path


def test_live_job_respects_concurrency_limit_and_uses_wall_clock_time(
    spark, live_calls
):
    requests = [(n, n, 0.0, at_hour(0)) for n in range(20)]
    data_dir = write_tables(live_calls / "data", {"location_requests": requests})
    started_at = datetime.now(UTC)
    saved_df = registry.update_registry(spark, data_dir, live=True, concurrency=2)
    ((added_at,),) = set(collect_sorted(saved_df, "added_to_registry"))
    assert started_at <= added_at <= datetime.now(UTC)
    assert (
        len(read_logged_paths(live_calls)) == 20
        and len(list(live_calls.glob("*.log"))) == 2
    )


def test_replay_respects_job_call_limits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "WeatherService", Mock(wraps=WeatherService))
    data_dir = write_tables(
        tmp_path, {"station_requests": [(n, str(n), at_hour(0)) for n in range(40)]}
    )
    limits = {"concurrency": 3, "calls_per_minute": 60_000.0, "retries": 1}
    feed.fetch_observations(
        spark, data_dir, archive=str(tmp_path / "answers"), **limits
    )
    assert inputs.WeatherService.call_args.kwargs["limits"] == CallLimits(**limits)
    assert len(list((tmp_path / "answers").rglob("*.parquet"))) == 3


def test_interrupted_poll_resumes_without_duplicate_requests(
    spark, lake, live_calls, stop_at
):
    entries = [(n, n, 0.0, make_station(f"s{n:02}"), None) for n in range(12)]
    data_dir = write_tables(live_calls / "data", {"registry_entries": entries})
    options = {"lake_root": lake.root, "live": True, "stations_per_step": 4}
    write_then_interrupt = Mock(
        side_effect=lambda *args: (write_bronze(*args), stop_at("poll_queue", True))
    )
    with patch(
        "stationlake.lake.bronze.write_bronze", write_then_interrupt
    ), pytest.raises(Stop):
        ingest_live_feed(spark, data_dir, **options)
    assert 0 < lake.bronze_answers.read().count() < 12

    assert ingest_live_feed(spark, data_dir, **options).count() == 12
    assert read_logged_paths(live_calls) == [
        f"/observation-land/1/s{n:02}" for n in range(12)
    ]


def test_failed_coordinates_are_reported_with_their_stage(spark):
    nearest_responses = [
        (1, 1.0, 0.0, at_hour(0), 200, body(make_station("good"))),
        (2, 2.0, 0.0, at_hour(0), 200, body(make_station("unrecorded"))),
        (3, 3.0, 0.0, at_hour(0), 200, body(make_station("good"))),
        (4, 3.0, 0.0, at_hour(1), 200, body()),
    ]
    history_responses = [(1, "good", at_hour(0), 200, body(element(0), element(-1)))]
    recordings = {
        NEAREST: make_df(spark, nearest_responses, "nearest_responses"),
        HISTORY: make_df(spark, history_responses, "history_responses"),
    }
    requests_df = make_df(
        spark, [(lat, 0.0) for lat in (1, 2, 3, 4, 99)], "lat double, lon double"
    )
    result = fetch_location_observations(
        requests_df, WeatherService(RecordedTransport(recordings))
    )
    assert collect_sorted(result.accepted, "lat", "datetime") == [
        (1.0, at_hour(-1)),
        (1.0, at_hour(0)),
    ]
    assert collect_sorted(result.rejected, "lat", "stage", "reason") == [
        (2.0, "history", "http_404"),
        (3.0, "nearest", "empty"),
        (4.0, "nearest", "no_answer"),
        (99.0, "validation", "bad_lat"),
    ]
