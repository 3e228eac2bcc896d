"""Client that calls the weather service's two endpoints for DataFrames of keys."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import canonical_coordinate
from stationlake.operators.checked import ValidationResult
from stationlake.operators.coordinates import split_valid_coordinates
from stationlake.operators.keyed import first_per_key, skew_join
from stationlake.schemas import RESPONSE_DDL
from stationlake.session import map_partitions, new_scratch_path
from stationlake.sources.calls import (
    CallLimits,
    Connection,
    HttpConnection,
    ReplayConnection,
    make_calls,
)
from stationlake.sources.lake_table import LakeTable

# Endpoint path templates and the API key header.
HISTORY_PATH = "/observation-land/1/%s"
NEAREST_PATH = "/observation-land/1/nearest?lat=%s&lon=%s"
API_KEY_HEADER = "apikey"

LIVE_LIMITS = CallLimits(concurrency=8, calls_per_minute=600, retries=3)


class Endpoint(NamedTuple):
    """An API endpoint, with its request key columns and response ID column."""

    name: str
    key: tuple[str, ...]
    answer_id: str
    status_if_unknown: int | None


HISTORY = Endpoint("history", ("geohash",), "response_id", 404)
NEAREST = Endpoint("nearest", ("lat", "lon"), "lookup_id", None)


def is_success() -> Column:
    """Return whether a response's `status` is 2xx, or null if no response was received."""
    return F.col("status").between(200, 299)


def failure_reason() -> Column:
    """Return why a request failed, such as 'no_answer' or 'http_404', or null on success."""
    status = F.col("status")
    return F.when(status.isNull(), "no_answer").when(
        ~is_success(), F.concat(F.lit("http_"), status.cast("string"))
    )


class Transport(Protocol):
    """Interface for sending requests to the service."""

    def prepare(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Add any columns that the connection needs to handle these requests."""

    def connector(self) -> Callable[[], Connection]:
        """Return a picklable factory that each task uses to open its connection."""


@dataclass(frozen=True)
class HttpTransport:
    """Calls the service over the network."""

    base_url: str
    timeout_seconds: float = 30.0

    def __post_init__(self):
        if urlsplit(self.base_url).scheme not in ("http", "https"):
            raise ValueError("the service's URL must start with http:// or https://")

    def prepare(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        return requests

    def connector(self) -> Callable[[], Connection]:
        return partial(HttpConnection, self.base_url, self.timeout_seconds)


@dataclass(frozen=True)
class RecordedTransport:
    """Replays each request's latest recorded response offline, including failed responses.

    Recordings are joined to the requests, so they may be of any size. A request without a recording
    gets a fallback timestamped `run_time`: status 404 for a station, and null for a coordinate.
    """

    recordings: Mapping[Endpoint, DataFrame]
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    def prepare(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        latest = self._latest(endpoint).select(
            *endpoint.key, F.struct("fetched_at", "status", "body").alias("recording")
        )
        fallback_response = F.struct(
            F.lit(self.run_time).alias("fetched_at"),
            F.lit(endpoint.status_if_unknown).cast("int").alias("status"),
            F.lit(None).cast("binary").alias("body"),
        )
        return requests.join(latest, list(endpoint.key), "left").withColumn(
            "recording", F.coalesce("recording", fallback_response)
        )

    def connector(self) -> Callable[[], Connection]:
        return ReplayConnection

    def by_step(
        self, requests: DataFrame, endpoint: Endpoint
    ) -> Callable[[str], RecordedTransport]:
        """Partition the recordings for `requests` by `step`, so each step reads only its own."""
        spark = requests.sparkSession
        matched = skew_join(self._latest(endpoint), requests, endpoint.key)
        table = LakeTable(
            spark, new_scratch_path(spark, "recordings"), matched.schema.toDDL(), "step"
        )
        table.overwrite(matched)
        return lambda step: replace(
            self, recordings={endpoint: table.read({step}).drop("step")}
        )

    def _latest(self, endpoint: Endpoint) -> DataFrame:
        latest_first = [F.desc("fetched_at"), F.desc(endpoint.answer_id)]
        return first_per_key(self.recordings[endpoint], endpoint.key, latest_first)


@dataclass(frozen=True)
class WeatherService:
    """Fetches raw responses: one request per distinct key, with failures kept as rows.

    Responses are written under `archive` (by default the shared checkpoint folder) and read back,
    so reusing them or later losing an executor does not repeat any requests. The API key is
    serialized with the task function and never appears in a query plan or table.
    """

    transport: Transport
    api_key: str = field(default="", repr=False)
    limits: CallLimits = CallLimits()
    archive: str | None = None

    @classmethod
    def from_environment(
        cls,
        environment: Mapping[str, str] = os.environ,
        limits: CallLimits = LIVE_LIMITS,
    ) -> WeatherService:
        """Create a client for the live service from `WEATHER_API_URL` and `WEATHER_API_KEY`."""
        url = environment.get("WEATHER_API_URL")
        api_key = environment.get("WEATHER_API_KEY")
        if not (url and api_key):
            raise ValueError(
                "set WEATHER_API_URL and WEATHER_API_KEY to call the live service"
            )
        return cls(HttpTransport(url), api_key.strip(), limits)

    def archiving_to(self, folder: str | None) -> WeatherService:
        """Return a copy of this client that archives raw responses under `folder`."""
        return replace(self, archive=folder)

    def by_step(
        self, requests: DataFrame, endpoint: Endpoint
    ) -> Callable[[str], WeatherService]:
        """Return a factory of per-step clients, given all request keys and their `step`."""
        if not isinstance(self.transport, RecordedTransport):
            return lambda step: self
        transport_factory = self.transport.by_step(requests, endpoint)
        return lambda step: replace(self, transport=transport_factory(step))

    def fetch_observations(self, keys: DataFrame, strict: bool = False) -> DataFrame:
        """Fetch the history of each distinct non-null `geohash`, without normalizing it."""
        keys = keys.select("geohash").dropna().distinct()
        escaped = F.replace(F.url_encode("geohash"), F.lit("+"), F.lit("%20"))
        return self._fetch(
            keys, HISTORY, F.format_string(HISTORY_PATH, escaped), strict
        )

    def fetch_nearest(self, coordinates: DataFrame, strict: bool = False) -> DataFrame:
        """Fetch the nearest station for each distinct coordinate. Invalid ones are never sent."""
        valid = split_valid_coordinates(coordinates.select("lat", "lon")).accepted
        keys = valid.withColumns(canonical_coordinate()).distinct()
        return self._fetch(
            keys, NEAREST, F.format_string(NEAREST_PATH, "lat", "lon"), strict
        )

    def _fetch(
        self, keys: DataFrame, endpoint: Endpoint, path: Column, strict: bool
    ) -> DataFrame:
        spark = keys.sparkSession
        requests = self.transport.prepare(keys.withColumn("path", path), endpoint)
        if self.limits.concurrency:
            requests = requests.repartition(self.limits.concurrency, *endpoint.key)
        fetch_partition = partial(
            make_calls,
            key=keys.columns,
            connect=self.transport.connector(),
            headers={API_KEY_HEADER: self.api_key, "accept": "application/json"},
            limits=self.limits,
        )
        responses = map_partitions(
            requests, fetch_partition, f"{keys.schema.toDDL()}, {RESPONSE_DDL}"
        ).select(F.xxhash64(*endpoint.key, "fetched_at").alias(endpoint.answer_id), "*")

        archive_dir = self.archive or new_scratch_path(spark, "answers")
        output_path = f"{archive_dir}/{endpoint.name}/{uuid.uuid4().hex}"
        responses.write.parquet(output_path)
        archived = spark.read.schema(responses.schema).parquet(output_path)
        ValidationResult.split(archived.withColumn("reason", failure_reason())).settle(
            strict
        )
        return archived
