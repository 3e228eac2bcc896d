"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from stationlake import cli
from tests.samples import at_hour, collect_sorted, write_tables


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    tables = {
        "readings": [
            (hour, "a", at_hour(100), at_hour(hour)) for hour in (0, 1, 48, 49)
        ],
        "location_requests": [(1, 91.0, 0.0, at_hour(0))],
    }
    return write_tables(tmp_path / "data", tables)


def test_passes_options_to_job_and_writes_result(spark, data_dir, tmp_path):
    output = str(tmp_path / "output")
    cli.main(["recent_history", data_dir, "--as-of", "2026-04-03", "--output", output])
    assert collect_sorted(spark.read.parquet(output), "recency", "datetime") == [
        (1, at_hour(48)),
        (2, at_hour(1)),
    ]


def test_writes_rejects_alongside_output(spark, data_dir, tmp_path):
    cli.main(["location_observations", data_dir, "--output", str(tmp_path / "found")])
    rejects = spark.read.parquet(str(tmp_path / "found_rejects"))
    assert collect_sorted(rejects, "request_id", "reason") == [(1, "bad_lat")]


def test_reports_reject_counts_without_output_path(data_dir, capsys):
    cli.main(["register_locations", data_dir])
    assert "1 rejected as bad_lat" in capsys.readouterr().err


def test_nightly_check_fails_for_day_without_responses(data_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["nightly_service_check", data_dir, "--strict", "--day", "2026-04-02"])
    assert "no answers on 2026-04-02" in capsys.readouterr().err


def test_strict_mode_exits_with_rejection_reason(data_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["validate_coordinates", data_dir, "--strict"])
    assert exc_info.value.code == 1
    assert "bad_lat" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
