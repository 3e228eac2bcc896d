"""Lake table definitions and their paths relative to the lake root."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from stationlake.schemas import (
    COORDINATE_KEY,
    READING_DDL,
    READING_KEY,
    REGISTRY_DDL,
    STATION_DDL,
    TABLE_SCHEMAS,
)
from stationlake.session import new_scratch_path
from stationlake.sources.lake_table import LakeTable
from stationlake.sources.storage import StorageBackend
from stationlake.sources.tables import FILE_METADATA_DDL

# Decoding is expensive per stored byte, so raw responses must be splittable into small tasks.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 2**20)}

_RESPONSE_SCHEMA = "response_id bigint, geohash string, fetched_at timestamp"
_TIME_SPAN_SCHEMA = "first_at timestamp, last_at timestamp, last_day date"
_DAILY_METRICS_SCHEMA = (
    "n_readings bigint, min_temperature double, mean_temperature double, max_temperature double, "
    "mean_humidity double, mean_mslp double, mean_wind_speed double, max_wind_gust double, "
    "min_visibility bigint"
)


class Lake:
    """Catalog of the tables under one root path. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str, pins_tables: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pins_tables = pins_tables

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Open the lake at `root` on the configured backend, or a new scratch lake by default."""
        storage = StorageBackend.from_environment()
        return cls(
            spark,
            storage.connect(spark, root) if root else new_scratch_path(spark, "lake"),
        )

    def pinned(self) -> Lake:
        """Return a lake that pins each table's version on first use, for read-modify-write jobs."""
        return (
            self if self._pins_tables else Lake(self.spark, self.root, pins_tables=True)
        )

    def table(
        self,
        folder: str,
        schema: str,
        day: str | None = None,
        order: Sequence[str] = (),
        **write_options: str,
    ) -> LakeTable:
        """Return the table stored in `folder`, relative to the lake root."""
        table = LakeTable(
            self.spark, f"{self.root}/{folder}", schema, day, order, **write_options
        )
        return table.pinned() if self._pins_tables else table

    @cached_property
    def registry(self) -> LakeTable:
        """One record per tracked coordinate; every version is a snapshot."""
        return self.table("registry/records", REGISTRY_DDL, order=COORDINATE_KEY)

    @cached_property
    def registry_rejects(self) -> LakeTable:
        """Coordinates that the latest registry update could not register or resolve."""
        return self.table(
            "registry/rejects", "lat double, lon double, stage string, reason string"
        )

    @property
    def raw_archive(self) -> str:
        """Path to a plain Parquet directory of raw history responses, including duplicates."""
        return f"{self.root}/raw_weather/v1"

    @cached_property
    def poll_queue(self) -> LakeTable:
        """Stations still pending in the current poll, partitioned by batch (`step`)."""
        return self.table("bronze/poll_queue", "geohash string, step bigint", "step")

    @cached_property
    def bronze_answers(self) -> LakeTable:
        """Deduplicated history responses with their raw bytes, partitioned by fetch date."""
        schema = f"{TABLE_SCHEMAS['history_responses']}, ingest_date date"
        return self.table("bronze/answers", schema, "ingest_date", **_SMALL_ROW_GROUPS)

    @cached_property
    def bronze_readings(self) -> LakeTable:
        """Typed readings from all accepted responses, including duplicates from overlapping polls."""
        schema = f"{_RESPONSE_SCHEMA}, pos int, {READING_DDL}, ingest_date date"
        return self.table("bronze/readings", schema, "ingest_date")

    @cached_property
    def quarantine(self) -> LakeTable:
        """Failed or malformed responses, with the rejection reason."""
        schema = f"{_RESPONSE_SCHEMA}, status int, reason string, first_bad_pos int, ingest_date date"
        return self.table("bronze/quarantine", schema, "ingest_date")

    @cached_property
    def silver(self) -> LakeTable:
        """Current reading per station and timestamp, with lineage to its source row or response."""
        schema = f"{_RESPONSE_SCHEMA}, pos int, reading_id bigint, {READING_DDL}, utc_day date"
        return self.table("silver/readings", schema, "utc_day", READING_KEY)

    @cached_property
    def silver_observations(self) -> LakeTable:
        """Current readings enriched with station metadata, published for analysts."""
        schema = (
            f"{STATION_DDL}, reading_id bigint, fetched_at timestamp, {READING_DDL}, "
            "utc_day date"
        )
        return self.table("silver/observations", schema, "utc_day", READING_KEY)

    @cached_property
    def gold(self) -> LakeTable:
        """Weather metrics per station and UTC day."""
        schema = f"geohash string, utc_day date, {_DAILY_METRICS_SCHEMA}"
        return self.table("gold/station_days", schema, "utc_day")

    @cached_property
    def gold_sources(self) -> LakeTable:
        """Source files processed into gold, either fully or up to the `taken_before` cutoff."""
        return self.table(
            "gold/sources", f"{FILE_METADATA_DDL}, taken_before timestamp"
        )

    @cached_property
    def gold_actions(self) -> LakeTable:
        """Station-days affected by the latest gold refresh, with the action applied to each."""
        return self.table(
            "gold/actions", "geohash string, utc_day date, refresh_action string"
        )

    @cached_property
    def weather_metrics(self) -> LakeTable:
        """Daily metrics with region and country, published to the metrics endpoint."""
        schema = f"geohash string, utc_day date, region string, country string, {_DAILY_METRICS_SCHEMA}"
        return self.table("gold/weather_metrics", schema, "utc_day")

    @cached_property
    def distinct_readings(self) -> LakeTable:
        """Deduplicated on-time readings, each appended on first arrival."""
        schema = f"{TABLE_SCHEMAS['readings']}, utc_day date"
        return self.table("silver/distinct_readings", schema, "utc_day")

    @cached_property
    def untimely_readings(self) -> LakeTable:
        """Readings timestamped outside their poll's time window, retained for backfill."""
        schema = f"{TABLE_SCHEMAS['readings']}, ingest_date date"
        return self.table("bronze/untimely_readings", schema, "ingest_date")

    @cached_property
    def region_extremes(self) -> LakeTable:
        """Weather extremes per region and sliding window."""
        schema = (
            "window_start timestamp, country string, region string, min_temperature double, "
            "max_temperature double, max_wind_gust double, utc_day date"
        )
        return self.table("gold/region_extremes", schema, "utc_day")

    @cached_property
    def exposure_alerts(self) -> LakeTable:
        """Frost and heat episodes, partitioned by the date they ended or were last extended."""
        schema = f"geohash string, alert_kind string, {_TIME_SPAN_SCHEMA}, peak_temperature double"
        return self.table("alerts/exposure", schema, "last_day")

    @cached_property
    def polling_spans(self) -> LakeTable:
        """Periods in which each station was polled often enough to avoid data loss."""
        return self.table(
            "alerts/polling_spans", f"geohash string, {_TIME_SPAN_SCHEMA}", "last_day"
        )

    @cached_property
    def silent_stations(self) -> LakeTable:
        """Gaps between and after polling spans, partitioned by end date; open gaps sort last."""
        schema = "geohash string, last_fetched timestamp, resumed_at timestamp, last_day date"
        return self.table("alerts/silences", schema, "last_day")

    @cached_property
    def new_locations(self) -> LakeTable:
        """Requested coordinates missing from the registry, with their nearest station."""
        schema = (
            "lat double, lon double, first_requested timestamp, geohash string, "
            "distance_km double, area bigint"
        )
        return self.table("requests/new_locations", schema, "area", COORDINATE_KEY)

    @cached_property
    def invalid_requests(self) -> LakeTable:
        """Requests with invalid coordinates, with the rejection reason."""
        schema = f"{TABLE_SCHEMAS['location_requests']}, reason string, utc_day date"
        return self.table("requests/invalid", schema, "utc_day")

    @cached_property
    def lookup_answers(self) -> LakeTable:
        """Successful nearest-station lookups, with their response timestamps."""
        schema = "lookup_id bigint, lat double, lon double, fetched_at timestamp, utc_day date"
        return self.table("requests/lookup_answers", schema, "utc_day")

    @cached_property
    def lookup_matches(self) -> LakeTable:
        """Valid requests joined to their matching lookup response, if any."""
        schema = (
            f"{TABLE_SCHEMAS['location_requests']}, lookup_id bigint, wait_micros bigint, "
            "utc_day date"
        )
        return self.table("requests/lookup_matches", schema, "utc_day")


def find_first_written_table(*tables: LakeTable) -> LakeTable | None:
    """Return the first table that has a committed version, or None."""
    return next((table for table in tables if table.version().number), None)
