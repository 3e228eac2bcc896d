"""Shared fixtures. `TEST_DATA_DIR` must contain the directories sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from stationlake.lake.layout import Lake
from stationlake.session import build_session
from stationlake.sources.storage import Folder
from tests.awkward import make_edge_case_tables
from tests.samples import Stop, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        # Tests run each plan once on a few rows, so limiting the JIT to C1 is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # A large UTC offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def large_scale(spark):
    """Return a session that simulates large-table plans, with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that injects one failure just before or after a table is published."""
    original_publish = Folder.publish_text

    def inject_failure(folder: str, after: bool = False) -> None:
        def publish_or_fail(self, name, text):
            if not self.uri.endswith(folder):
                return original_publish(self, name, text)
            monkeypatch.setattr(Folder, "publish_text", original_publish)
            if after:
                original_publish(self, name, text)
            raise Stop(folder)

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure
