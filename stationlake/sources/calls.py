"""Executor-side API client: one connection per task, with rate limiting and retries."""

from __future__ import annotations

import http.client
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple, Protocol
from urllib.parse import urlsplit

import pyarrow as pa

_ANSWER_TYPE = pa.struct(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("status", pa.int32()),
        ("body", pa.binary()),
    ]
)
# Maximum number of responses per output batch, which bounds a task's memory usage.
_ANSWERS_PER_BATCH = 500


class Response(NamedTuple):
    """The result of one request. `status` is None if no response was received."""

    fetched_at: datetime
    status: int | None
    body: bytes | None

    @property
    def is_temporary_failure(self) -> bool:
        """Whether the request failed with a retryable error: no response, 429 or 5xx."""
        return self.status is None or self.status == 429 or self.status >= 500


class Connection(Protocol):
    """A per-task connection to the service."""

    def get(self, request: Mapping[str, Any], headers: Mapping[str, str]) -> Response:
        """Send one request, given as a row with the key, `path` and any transport columns."""

    def close(self) -> None:
        """Close the connection."""


@dataclass(frozen=True)
class CallLimits:
    """Job-wide concurrency, rate limit and retry settings. None means no limit."""

    concurrency: int | None = None
    calls_per_minute: float | None = None
    retries: int = 0
    backoff_seconds: float = 1.0

    def __post_init__(self):
        if self.calls_per_minute and not self.concurrency:
            raise ValueError(
                "a call rate can only be shared among a fixed number of tasks"
            )

    @property
    def spacing_seconds(self) -> float:
        """The minimum interval between the starts of consecutive requests in one task."""
        return (
            60 * self.concurrency / self.calls_per_minute
            if self.calls_per_minute
            else 0.0
        )


class HttpConnection:
    """A keep-alive HTTP or HTTPS connection, reopened after a network error."""

    def __init__(self, base_url: str, timeout_seconds: float):
        url = urlsplit(base_url)
        connection_classes = {
            "http": http.client.HTTPConnection,
            "https": http.client.HTTPSConnection,
        }
        self._line = connection_classes[url.scheme](url.netloc, timeout=timeout_seconds)
        self._prefix = url.path.rstrip("/")

    def get(self, request: Mapping[str, Any], headers: Mapping[str, str]) -> Response:
        try:
            self._line.request("GET", self._prefix + request["path"], headers=headers)
            response = self._line.getresponse()
            status, body = response.status, response.read()
        except (OSError, http.client.HTTPException):
            self._line.close()
            status, body = None, None
        return Response(datetime.now(UTC), status, body)

    def close(self) -> None:
        self._line.close()


class ReplayConnection:
    """A connection that replays the recorded response joined to each request row."""

    def get(self, request: Mapping[str, Any], headers: Mapping[str, str]) -> Response:
        return Response(**request["recording"])

    def close(self) -> None:
        pass


def make_calls(
    batches: Iterator[pa.RecordBatch],
    *,
    key: list[str],
    connect: Callable[[], Connection],
    headers: Mapping[str, str],
    limits: CallLimits,
) -> Iterator[pa.RecordBatch]:
    """Send one task's requests sequentially, within its share of the job's rate limit."""
    next_request_at = 0.0

    def fetch_with_retries(
        connection: Connection, request: Mapping[str, Any]
    ) -> Response:
        nonlocal next_request_at
        for attempt in range(limits.retries + 1):
            backoff = limits.backoff_seconds * 2 ** (attempt - 1) if attempt else 0.0
            if (delay := max(backoff, next_request_at - time.monotonic())) > 0:
                time.sleep(delay)
            next_request_at = time.monotonic() + limits.spacing_seconds
            response = connection.get(request, headers)
            if not response.is_temporary_failure:
                break
        return response

    with closing(connect()) as connection:
        for batch in batches:
            for start in range(0, batch.num_rows, _ANSWERS_PER_BATCH):
                requests = batch.slice(start, _ANSWERS_PER_BATCH)
                responses = [
                    fetch_with_retries(connection, request)
                    for request in requests.to_pylist()
                ]
                columns = (
                    requests.select(key).columns
                    + pa.array(responses, _ANSWER_TYPE).flatten()
                )
                yield pa.record_batch(columns, names=[*key, *Response._fields])
