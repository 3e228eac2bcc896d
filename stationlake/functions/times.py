"""Timestamp arithmetic and parsing of the feed's timestamp formats.

All calculations use epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.columns import ColumnOrName, column, let
from stationlake.functions.numbers import NUMBER_PATTERN, whole_number

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
# Lookback period covered by a single weather service response.
HISTORY_SPAN = 48 * HOUR

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
TIMESTAMP_PATTERNS = {
    "zoned": _DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN,
    "naive": _DATE_PATTERN + _TIME_PATTERN,
    "date": _DATE_PATTERN,
    "epoch": NUMBER_PATTERN,
}
# The most common format, which Spark parses correctly with a plain cast.
UTC_TIMESTAMP_PATTERN = r"[12]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+Z"
# Larger epoch values are interpreted as milliseconds.
MAX_EPOCH_SECONDS = 20_000_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_OFFSET_RANGE = (
    datetime.min.replace(tzinfo=UTC) - _EPOCH,
    datetime.max.replace(tzinfo=UTC) - _EPOCH,
)


def micros(span: timedelta) -> int:
    """Convert `span` to microseconds."""
    return span // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `timestamp`."""
    return floor_div(F.unix_micros(timestamp), micros(width))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def shift_timestamp(timestamp: ColumnOrName, span: timedelta) -> Column:
    """Add `span` to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(span))


def in_trailing_window(
    timestamp: ColumnOrName, end: Column | datetime, span: timedelta
) -> Column:
    """Check whether `timestamp` is in the half-open interval (`end` - `span`, `end`]."""
    end = F.lit(end)
    return (column(timestamp) > shift_timestamp(end, -span)) & (
        column(timestamp) <= end
    )


def is_on_dates(timestamp_col: str, days: Iterable[str]) -> Column:
    """Match timestamps on the given ISO dates, using ranges that allow Parquet predicate pushdown."""
    epoch_days = sorted(
        {date.fromisoformat(day).toordinal() - _EPOCH.toordinal() for day in days}
    )
    predicates = []
    for _, consecutive_days in groupby(
        enumerate(epoch_days), key=lambda pair: pair[1] - pair[0]
    ):
        day_starts = [epoch_day * micros(DAY) for _, epoch_day in consecutive_days]
        start = day_starts[0]
        end = day_starts[-1] + micros(DAY)
        predicates.append(
            f"{timestamp_col} >= timestamp_micros({start}) AND {timestamp_col} < timestamp_micros({end})"
        )
    return F.expr(" OR ".join(predicates) or "false")


def detect_timestamp_format(text: ColumnOrName) -> Column:
    """Return the matching `TIMESTAMP_PATTERNS` key, or null. The timestamp may still be invalid."""
    text = column(text)
    return F.coalesce(
        *(
            F.when(text.rlike(rf"\A{pattern}\z"), fmt)
            for fmt, pattern in TIMESTAMP_PATTERNS.items()
        )
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse text to a timestamp truncated to microseconds, returning null if it is invalid.

    Naive timestamps are treated as UTC and bare dates as midnight. Years range from 1 to 9999.
    """
    text = column(text)
    epoch_micros = let(
        detect_timestamp_format(text),
        lambda fmt: F.when(fmt == "epoch", _parse_epoch_micros(text)).when(
            fmt.isNotNull(), _parse_iso_micros(text)
        ),
    )
    bounded_timestamp = let(
        epoch_micros,
        lambda value: F.when(
            value.between(*map(micros, _EPOCH_OFFSET_RANGE)), F.timestamp_micros(value)
        ),
    )
    is_canonical = text.rlike(rf"\A{UTC_TIMESTAMP_PATTERN}\z")
    return F.when(is_canonical, text.try_cast("timestamp")).otherwise(bounded_timestamp)


def _parse_epoch_micros(text: Column) -> Column:
    number = whole_number(text)
    return F.try_multiply(
        number, F.when(number > MAX_EPOCH_SECONDS, 1_000).otherwise(1_000_000)
    )


def _parse_iso_micros(text: Column) -> Column:
    """Return epoch microseconds by parsing the local time as UTC and subtracting the offset.

    A plain cast would use the session time zone and reject an offset directly after the minutes.
    """

    def extract_or_default(pattern: str, default: str) -> Column:
        return F.coalesce(F.regexp_substr(text, F.lit(pattern)), F.lit(default))

    local_time = F.concat(
        F.substring(text, 1, 10),
        extract_or_default(r"[T ]\d\d:\d\d", "T00:00"),
        extract_or_default(r"(?<=:\d\d):[\d.]+", ":00"),
        F.lit("Z"),
    )
    offset_minutes = (
        extract_or_default(r"[+-]\d\d:\d\d\z", "+00:00")
        .try_cast("interval hour to minute")
        .cast("bigint")
    )
    return F.unix_micros(local_time.try_cast("timestamp")) - offset_minutes * micros(
        MINUTE
    )
