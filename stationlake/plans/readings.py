"""Jobs that serve stored readings, and that check how complete and believable they are."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.analytics import completeness, neighbours, observations, quality
from stationlake.functions.measures import COMPASS_POINTS
from stationlake.operators.readings import current_readings
from stationlake.plans import inputs
from stationlake.plans.shared_sql import (
    AS_OF_TIME,
    MEASURE_COLUMNS_SQL,
    RECENT_FILTER_SQL,
    SHARED_CTES,
    distance_km_sql,
)
from stationlake.registry.records import filter_registered, station_keys
from stationlake.schemas import MEASURES
from stationlake.sources.tables import read_table, read_tables


def location_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    rejects_to: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """For each request, what its nearest station recorded in the 48 hours before."""
    requests, stations = read_tables(spark, data_dir, "location_requests", "stations")
    readings = inputs.observed(spark, data_dir, lake_root)
    found = observations.location_observations(
        requests, stations, readings, are_current=bool(lake_root)
    )
    return found.settle(strict, rejects_to)


LOCATION_OBSERVATIONS_SQL = f"""{SHARED_CTES}
SELECT request_id, geohash, distance_km, datetime, {MEASURE_COLUMNS_SQL}
FROM request_stations JOIN latest USING (geohash)
WHERE datetime > requested_at - INTERVAL 48 HOUR AND datetime <= requested_at
"""


def station_history(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Return the whole stored history of every station that users asked for by key."""
    calls = read_table(spark, data_dir, "station_requests")
    readings = inputs.observed(spark, data_dir, lake_root)
    return observations.station_history(calls, readings, are_current=bool(lake_root))


STATION_HISTORY_SQL = f"""{SHARED_CTES}
SELECT geohash, datetime, {MEASURE_COLUMNS_SQL} FROM latest SEMI JOIN station_requests USING (geohash)
"""


def unknown_stations(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Report the station keys that users asked for but that have no stored history."""
    calls = read_table(spark, data_dir, "station_requests")
    return observations.unknown_stations(
        calls, inputs.observed(spark, data_dir, lake_root)
    )


UNKNOWN_STATIONS_SQL = """
SELECT geohash, count(*) AS n_calls, min(requested_at) AS first_requested,
    max(requested_at) AS last_requested
FROM station_requests ANTI JOIN readings USING (geohash) WHERE geohash IS NOT NULL GROUP BY ALL
"""


def registered_observations(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Restrict bronze readings to the registry's stations."""
    readings = inputs.load_polled_readings(spark, data_dir, lake_root)
    return filter_registered(readings, inputs.registry(spark, data_dir))


REGISTERED_OBSERVATIONS_SQL = f"""{SHARED_CTES}
SELECT * FROM readings WHERE geohash IN (SELECT geohash FROM registry)
"""


def recent_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = inputs.AS_OF,
    lake_root: str | None = None,
) -> DataFrame:
    """Give every station's trailing 48 hours of readings, numbered from the newest."""
    return observations.recent_history(
        inputs.load_current_readings(spark, data_dir, lake_root), as_of
    )


RECENT_HISTORY_SQL = f"""{SHARED_CTES}
SELECT geohash, datetime,
    row_number() OVER (PARTITION BY geohash ORDER BY datetime DESC)::INT AS recency, {MEASURE_COLUMNS_SQL}
FROM latest WHERE {RECENT_FILTER_SQL}
"""


def latest_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = inputs.AS_OF,
    lake_root: str | None = None,
) -> DataFrame:
    """Show each station's newest reading, its age, and the last temperature it gave."""
    known = current_readings(
        observations.filter_as_of(
            inputs.load_polled_readings(spark, data_dir, lake_root), as_of
        )
    )
    return observations.latest_conditions(
        inputs.stations(spark, data_dir), known, as_of
    )


LATEST_CONDITIONS_SQL = f"""
SELECT geohash, max(datetime) AS last_datetime,
    (epoch_us({AS_OF_TIME}) - epoch_us(last_datetime)) // 60000000 AS age_minutes,
    arg_max(temperature, datetime) FILTER (temperature BETWEEN -90 AND 60) AS last_temperature,
    max(datetime) FILTER (temperature BETWEEN -90 AND 60) AS temperature_at,
    coalesce(age_minutes >= 2880, true) AS is_stale
FROM stations
LEFT JOIN (
    SELECT * FROM readings WHERE greatest(fetched_at, datetime) <= {AS_OF_TIME}
    QUALIFY row_number() OVER (
        PARTITION BY geohash, datetime ORDER BY fetched_at DESC, reading_id) = 1) USING (geohash)
GROUP BY geohash
"""


def weather_known_at_request(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Reproduce what the lake could have told each caller at the moment of the call."""
    calls = read_table(spark, data_dir, "station_requests")
    return observations.weather_known_at_request(
        calls, inputs.load_polled_readings(spark, data_dir, lake_root)
    )


WEATHER_KNOWN_AT_REQUEST_SQL = """
SELECT call_id, reading_id, datetime, fetched_at, temperature, humidity, wind_speed
FROM station_requests c
LEFT JOIN readings r ON r.geohash = c.geohash AND greatest(fetched_at, datetime) <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY call_id ORDER BY datetime DESC, fetched_at DESC, reading_id) = 1
"""


def hourly_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = inputs.AS_OF,
    lake_root: str | None = None,
) -> DataFrame:
    """Check how many of each station's last 48 hourly slots hold a reading."""
    readings = inputs.observed(spark, data_dir, lake_root)
    return completeness.hourly_coverage(
        inputs.stations(spark, data_dir), readings, as_of
    )


HOURLY_COVERAGE_SQL = f"""
WITH known AS (SELECT geohash FROM stations UNION SELECT geohash FROM readings),
marks AS (
    SELECT geohash, (epoch_us({AS_OF_TIME}) - epoch_us(datetime)) // 3600000000 AS slot
    FROM readings WHERE {RECENT_FILTER_SQL}
    UNION
    SELECT geohash, unnest([-1, 48]) FROM known)
SELECT geohash, (count(*) - 2)::INT AS n_present, 48 - n_present AS n_missing,
    max(gap)::INT AS longest_gap
FROM (SELECT *, slot - lag(slot) OVER (PARTITION BY geohash ORDER BY slot) - 1 AS gap FROM marks)
GROUP BY geohash
"""


def backfill_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = inputs.AS_OF,
    lake_root: str | None = None,
) -> DataFrame:
    """List the registered stations to poll again, and by when, before missing hours are lost."""
    polled = station_keys(inputs.registry(spark, data_dir)).select(
        "geohash", "n_locations"
    )
    return completeness.backfill_queue(
        polled, inputs.load_polled_readings(spark, data_dir, lake_root), as_of
    )


BACKFILL_QUEUE_SQL = f"""{SHARED_CTES},
slots AS (
    SELECT geohash, n_locations, {AS_OF_TIME} - to_hours(unnest(range(48))) AS slot_end
    FROM (SELECT geohash, count(*) AS n_locations FROM registry GROUP BY ALL)
    WHERE geohash IS NOT NULL),
known AS (
    SELECT * FROM readings
    WHERE fetched_at > {AS_OF_TIME} - INTERVAL 48 HOUR AND fetched_at <= {AS_OF_TIME}
        AND datetime > {AS_OF_TIME} - INTERVAL 96 HOUR),
empty AS (
    SELECT *, EXISTS (FROM known p WHERE p.geohash = s.geohash AND fetched_at >= slot_end) AS shown
    FROM slots s
    ANTI JOIN known r
        ON r.geohash = s.geohash AND datetime > slot_end - INTERVAL 1 HOUR AND datetime <= slot_end)
SELECT geohash, n_locations, (count(*) FILTER (NOT shown))::INT AS n_missing,
    min(slot_end) FILTER (NOT shown) + INTERVAL 48 HOUR AS poll_by,
    (count(*) FILTER (shown))::INT AS n_absent
FROM empty GROUP BY ALL HAVING n_missing > 0
"""


def station_outages(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Find every hole in the stations' hourly series."""
    return completeness.station_outages(
        inputs.load_polled_readings(spark, data_dir, lake_root)
    )


STATION_OUTAGES_SQL = """
SELECT geohash, lag(datetime) OVER (PARTITION BY geohash ORDER BY datetime) AS last_before,
    datetime AS first_after,
    ceil((epoch_us(first_after) - epoch_us(last_before)) / 3.6e9)::BIGINT - 1 AS missing_hours
FROM readings WHERE datetime BETWEEN fetched_at - INTERVAL 720 HOUR AND fetched_at
QUALIFY missing_hours > 0
"""


def fill_hourly_gaps(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Give each station a regular hourly temperature series, bridging short gaps."""
    return completeness.fill_hourly_gaps(
        inputs.load_current_readings(spark, data_dir, lake_root)
    )


FILL_HOURLY_GAPS_SQL = f"""{SHARED_CTES},
steps AS (
    SELECT geohash, epoch_us(datetime) AS t0, temperature AS v0,
        lead(epoch_us(datetime)) OVER series AS t1, lead(temperature) OVER series AS v1
    FROM usable WINDOW series AS (PARTITION BY geohash ORDER BY datetime))
SELECT geohash, make_timestamptz(t0) AS hour_at, v0 AS temperature, false AS is_filled
FROM steps WHERE t0 % 3600000000 = 0
UNION ALL
SELECT geohash, make_timestamptz(t), v0 + (v1 - v0) * (t - t0) / (t1 - t0), true
FROM (
    SELECT *, unnest(range((t0 // 3600000000 + 1) * 3600000000, t1, 3600000000)) AS t
    FROM steps WHERE t1 - t0 <= 6 * 3600000000)
"""


def reading_revisions(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """List every value that the service corrected, filled in or withdrew between polls."""
    return quality.reading_revisions(
        inputs.load_polled_readings(spark, data_dir, lake_root)
    )


READING_REVISIONS_SQL = """
WITH polls AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY geohash, datetime, fetched_at ORDER BY reading_id) = 1)
""" + " UNION ALL ".join(
    f"""
    SELECT reading_id, '{measure}' AS measure_name,
        lag(reading_id) OVER fetches AS previous_reading_id, geohash, datetime, fetched_at,
        CASE WHEN {measure} IS NULL THEN 'withdrawn'
            WHEN lag({measure}) OVER fetches IS NULL THEN 'filled'
            ELSE 'corrected' END AS revision_kind
    FROM polls WINDOW fetches AS (PARTITION BY geohash, datetime ORDER BY fetched_at)
    QUALIFY previous_reading_id IS NOT NULL
        AND {measure} IS DISTINCT FROM lag({measure}) OVER fetches"""
    for measure in MEASURES
)


def implausible_readings(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Flag values that pass the type checks but contradict their units and meaning."""
    return quality.implausible_readings(
        inputs.load_current_readings(spark, data_dir, lake_root)
    )


IMPLAUSIBLE_READINGS_SQL = f"""{SHARED_CTES}
SELECT * FROM (
    SELECT reading_id, unnest([
        CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity' END,
        CASE WHEN mslp NOT BETWEEN 850 AND 1100 THEN 'mslp' END,
        CASE WHEN temperature NOT BETWEEN -90 AND 60 THEN 'temperature' END,
        CASE WHEN visibility < 0 THEN 'visibility' END,
        CASE WHEN wind_speed NOT BETWEEN 0 AND 120 THEN 'wind_speed' END,
        CASE WHEN wind_gust NOT BETWEEN 0 AND 120 THEN 'wind_gust' END,
        CASE WHEN wind_direction NOT IN {COMPASS_POINTS} THEN 'wind_direction' END,
        CASE WHEN 0 <= wind_gust AND wind_gust < wind_speed AND wind_speed <= 120
            THEN 'gust_below_speed' END,
        CASE WHEN datetime > fetched_at THEN 'future_time' END]) AS check_name, geohash, datetime
    FROM latest)
WHERE check_name IS NOT NULL
"""


def stuck_sensors(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Find stretches in which a thermometer repeats one value."""
    return quality.find_stuck_sensors(
        inputs.load_current_readings(spark, data_dir, lake_root)
    )


STUCK_SENSORS_SQL = f"""{SHARED_CTES},
marked AS (
    SELECT *, (temperature = lag(temperature) OVER series
        AND datetime <= lag(datetime) OVER series + INTERVAL 2 HOUR) IS NOT TRUE AS starts
    FROM latest WHERE isfinite(temperature)
    WINDOW series AS (PARTITION BY geohash ORDER BY datetime))
SELECT geohash, min(datetime) AS run_start, max(datetime) AS run_end,
    min(temperature) AS temperature, count(*) AS n_readings
FROM (SELECT *, count_if(starts) OVER (PARTITION BY geohash ORDER BY datetime) AS run FROM marked)
GROUP BY geohash, run HAVING n_readings >= 6
"""


def neighbour_check(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Catch spikes and biased thermometers by comparing readings with nearby stations."""
    current = inputs.load_current_readings(spark, data_dir, lake_root, in_ranges=True)
    return neighbours.neighbour_check(current, inputs.stations(spark, data_dir))


NEIGHBOUR_CHECK_SQL = f"""{SHARED_CTES},
neighbours AS (
    SELECT a.geohash, list(b.geohash) AS others
    FROM sites a, sites b WHERE a.geohash <> b.geohash AND {distance_km_sql("a", "b")} <= 15
    GROUP BY ALL)
SELECT own.geohash, own.datetime, own.temperature, count(*) AS n_neighbours,
    median(near.temperature) AS neighbour_median,
    round(own.temperature - neighbour_median, 4) AS deviation
FROM (SELECT usable.*, unnest(others) AS other FROM usable JOIN neighbours USING (geohash)) own
JOIN usable near ON near.geohash = other AND near.datetime = own.datetime
GROUP BY own.geohash, own.datetime, own.temperature
HAVING n_neighbours >= 3 AND abs(deviation) > 8
"""
