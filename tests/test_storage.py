"""Tests for storage backends, lake tables and the shared directory. All credentials are fake."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationlake.lake.layout import Lake
from stationlake.session import materialize, new_scratch_path, get_shared_dir
from stationlake.sources import lake_table
from stationlake.sources.storage import Folder, StorageBackend
from tests.samples import Stop, make_df, collect_sorted

SCHEMA = "key string, day date"


def rows(spark, *keys_and_days):
    return make_df(
        spark, [(key, date(2026, 4, day)) for key, day in keys_and_days], SCHEMA
    )


def keys(df):
    return [key for (key,) in collect_sorted(df, "key")]


@pytest.fixture
def table(lake):
    return lake.table("notes", SCHEMA, "day")


@pytest.mark.parametrize("environment", [{}, {"STORAGE_BACKEND": "FiLe"}])
@pytest.mark.parametrize("location", ["/data/lake", "lake", "hdfs://host/lake"])
def test_file_backend_returns_paths_unchanged(environment, location):
    assert StorageBackend.from_environment(environment).uri(location) == location


def test_aws_backend_reads_endpoint_and_credentials(spark):
    storage = StorageBackend.from_environment(
        {
            "STORAGE_BACKEND": "AWS",
            "AWS_ENDPOINT_URL": "http://store.example:9000",
            "AWS_ACCESS_KEY_ID": "made-up-id",
            "AWS_SECRET_ACCESS_KEY": "made-up-secret",
        }
    )
    assert storage.connect(spark, "bucket/lake") == "s3a://bucket/lake"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert hadoop_conf.get("fs.s3a.endpoint") == "http://store.example:9000"
    assert hadoop_conf.get("fs.s3a.secret.key") == "made-up-secret"
    assert "made-up" not in repr(storage)


def test_azure_backend_reads_connection_string():
    environment = {"STORAGE_BACKEND": "azure"}
    with pytest.raises(ValueError, match="AccountName"):
        StorageBackend.from_environment(environment)
    environment["AZURE_STORAGE_CONNECTION_STRING"] = (
        "AccountName=acct;AccountKey=made-up==;"
    )
    storage = StorageBackend.from_environment(environment)
    assert storage.uri("box/lake") == "abfss://box@acct.dfs.core.windows.net/lake"
    assert storage.settings == {
        "fs.azure.account.key.acct.dfs.core.windows.net": "made-up=="
    }


def test_unsupported_backend_raises(spark, monkeypatch):
    monkeypatch.setenv("STORAGE_BACKEND", "tape")
    with pytest.raises(ValueError, match="tape"):
        Lake.open(spark)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > existing_checkpoints
    assert new_scratch_path(spark, "lake").startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "string"), ("day", "date")]
    assert table.read().isEmpty()


def test_earlier_versions_stay_readable(spark, table):
    table.overwrite(rows(spark, ("012", 1)))
    table.overwrite(rows(spark, ("b", 2)))
    table.append(rows(spark, ("c", 2)))
    assert [keys(table.read(version=n)) for n in range(4)] == [
        [],
        ["012"],
        ["b"],
        ["b", "c"],
    ]
    assert keys(table.read_added(since=2, until=3)) == ["c"]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, stop_at):
    table.overwrite(rows(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn("key", F.raise_error("broken").cast("string"))
        )
    stop_at("notes")
    with pytest.raises(Stop):
        table.overwrite(rows(spark, ("b", 1)))
    assert keys(table.read()) == ["a"]


def test_replace_days_overwrites_only_specified_partitions(spark, table):
    table.overwrite(rows(spark, ("a", 1), ("b", 2), ("c", 3)))
    original_files = table.read({"2026-04-01"}).inputFiles()
    table.replace_days(rows(spark, ("d", 2)), {"2026-04-02", "2026-04-03"})
    assert keys(table.read()) == ["a", "d"]
    assert table.read({"2026-04-01"}).inputFiles() == original_files
    assert table.changed_days(since=1) == {"2026-04-02", "2026-04-03"}
    assert [uri[-10:] for uri in table.unused_folders(keep_from=2)] == [
        "2026-04-02",
        "2026-04-03",
    ]
    assert table.unused_folders(keep_from=1) == []


def test_appending_existing_keys_creates_no_new_version(spark, table):
    for batch in ([("a", 1)], [("a", 1), ("b", 1)], [("b", 1)]):
        table.append_new(rows(spark, *batch), ["key"])
    assert keys(table.read()) == ["a", "b"]
    assert table.version().number == 2


def test_merge_fails_on_concurrent_write_without_data_loss(spark, table):
    def merge_with_concurrent_append(combined_df):
        table.append(rows(spark, ("other", 1)))
        return combined_df

    table.append(rows(spark, ("a", 1)))
    with pytest.raises(FileExistsError, match="another job"):
        table.merge(rows(spark, ("b", 1)), merge_with_concurrent_append)
    assert keys(table.read()) == ["a", "other"]
    table.merge(rows(spark, ("b", 1)), lambda df: df)
    assert keys(table.read()) == ["a", "b", "other"]


def test_compaction_does_not_report_existing_rows_as_added(spark, table, monkeypatch):
    monkeypatch.setattr(lake_table, "_APPENDS_PER_FOLD", 2)
    table.append(rows(spark, ("a", 1), ("quiet", 2)))
    for key in "bcde":
        table.append(rows(spark, (key, 1)))
    assert len(table.version().folders) == 3
    assert keys(table.read()) == [*"abcde", "quiet"]
    assert keys(table.read_added(since=1, until=table.version().number)) == [*"bcde"]


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_version_defaults_to_latest(table):
    for upstream_version in range(1, 13):
        table.publish([], upstream_version)
    assert table.version() == (12, [], 12)
