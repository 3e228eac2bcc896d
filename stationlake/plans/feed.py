"""Jobs that call the weather service and validate and decode its responses."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.feed import catalogue, lookups, monitoring, payloads, service_check
from stationlake.plans import inputs
from stationlake.plans.shared_sql import (
    FINGERPRINT_SQL,
    MEASURE_COLUMNS_SQL,
    READING_JSON_FIELDS,
    STATION_JSON_FIELDS,
    STATION_COLUMNS_SQL,
    VALID_COORDINATE_SQL,
    SHARED_CTES,
    utc_day_sql,
    json_issue_sql,
    distance_km_sql,
)
from stationlake.schemas import READING_SCHEMA, STATION_SCHEMA
from stationlake.sources.service import HISTORY, NEAREST, Endpoint, is_success
from stationlake.sources.tables import read_table, read_tables


def _summarize_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    ok = is_success().eqNullSafe(True).alias("ok")
    return responses.select(*endpoint.key, "status", ok, *payloads.body_fingerprint())


def fetch_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    live: bool = False,
    strict: bool = False,
    archive: str | None = None,
    concurrency: int = inputs.CONCURRENCY,
    calls_per_minute: float | None = None,
    retries: int | None = None,
) -> DataFrame:
    """Fetch the history of each requested station, writing raw responses to `archive` if set."""
    service = inputs.service(
        spark, data_dir, [HISTORY], live, concurrency, calls_per_minute, retries
    ).archiving_to(archive)
    station_keys = read_table(spark, data_dir, "station_requests")
    return _summarize_responses(
        service.fetch_observations(station_keys, strict), HISTORY
    )


FETCH_OBSERVATIONS_SQL = f"""{SHARED_CTES}
SELECT geohash, if(response_id IS NULL, 404, status) AS status,
    coalesce(status BETWEEN 200 AND 299, false) AS ok, {FINGERPRINT_SQL}
FROM (SELECT DISTINCT geohash FROM station_requests WHERE geohash IS NOT NULL)
LEFT JOIN history_replies USING (geohash)
"""


def fetch_nearest(
    spark: SparkSession,
    data_dir: str,
    *,
    live: bool = False,
    strict: bool = False,
    archive: str | None = None,
    concurrency: int = inputs.CONCURRENCY,
    calls_per_minute: float | None = None,
    retries: int | None = None,
) -> DataFrame:
    """Fetch the nearest station to each valid coordinate, writing raw responses to `archive` if set."""
    service = inputs.service(
        spark, data_dir, [NEAREST], live, concurrency, calls_per_minute, retries
    ).archiving_to(archive)
    coordinates = read_table(spark, data_dir, "location_requests")
    return _summarize_responses(service.fetch_nearest(coordinates, strict), NEAREST)


FETCH_NEAREST_SQL = f"""{SHARED_CTES}
SELECT lat, lon, status, coalesce(status BETWEEN 200 AND 299, false) AS ok, {FINGERPRINT_SQL}
FROM (SELECT DISTINCT lat, lon FROM requests) LEFT JOIN nearest_replies USING (lat, lon)
"""


def feed_location_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    live: bool = False,
    strict: bool = False,
    rejects_to: str | None = None,
    concurrency: int = inputs.CONCURRENCY,
    calls_per_minute: float | None = None,
    retries: int | None = None,
) -> DataFrame:
    """Fetch readings for each requested coordinate using only the weather service."""
    service = inputs.service(
        spark,
        data_dir,
        [NEAREST, HISTORY],
        live,
        concurrency,
        calls_per_minute,
        retries,
    )
    requests = read_table(spark, data_dir, "location_requests")
    return lookups.fetch_location_observations(requests, service).settle(
        strict, rejects_to
    )


FEED_LOCATION_OBSERVATIONS_SQL = f"""{SHARED_CTES}
SELECT lat, lon, geohash, area, history_accepted.pos, datetime, {MEASURE_COLUMNS_SQL}
FROM (SELECT DISTINCT lat, lon FROM requests)
JOIN nearest_accepted USING (lat, lon)
JOIN history_accepted USING (geohash)
WHERE lookup_id IN (SELECT lookup_id FROM nearest_replies)
    AND response_id IN (SELECT response_id FROM history_replies)
"""


def expect_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each nearest-station response body contains exactly one valid station."""
    validated = payloads.expect_one(
        inputs.load_responses(spark, data_dir, NEAREST), STATION_SCHEMA
    )
    return validated.select(
        "lookup_id", "verdict", "n_elements", "record.geohash"
    ).distinct()


EXPECT_ONE_SQL = f"""{SHARED_CTES}
SELECT lookup_id,
    CASE WHEN document IS NULL THEN 'not_json' WHEN items IS NULL THEN 'not_array'
        WHEN len(items) = 0 THEN 'empty' WHEN len(items) > 1 THEN 'too_many'
        WHEN NOT fits THEN 'bad_element' ELSE 'ok' END AS verdict,
    len(items)::INT AS n_elements, if(verdict = 'ok', geohash, NULL) AS geohash
FROM nearest_bodies LEFT JOIN (SELECT * FROM nearest_items WHERE pos = 0) USING (lookup_id)
"""


def expect_some(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the readings in each history response body, and locate the first invalid one."""
    validated = payloads.expect_some(
        inputs.load_responses(spark, data_dir, HISTORY), READING_SCHEMA
    )
    results = validated.select(
        "response_id", "verdict", "n_elements", "n_bad", "first_bad_pos"
    )
    return results.distinct()


EXPECT_SOME_SQL = f"""{SHARED_CTES}
SELECT response_id,
    CASE WHEN document IS NULL THEN 'not_json' WHEN items IS NULL THEN 'not_array'
        WHEN len(items) = 0 THEN 'empty' WHEN n > 0 THEN 'bad_element' ELSE 'ok' END AS verdict,
    len(items)::INT AS n_elements, if(items IS NULL, NULL, coalesce(n, 0))::INT AS n_bad,
    first_bad_pos
FROM history_bodies
LEFT JOIN (
    SELECT response_id, count(*) AS n, min(pos) AS first_bad_pos
    FROM history_items WHERE NOT fits GROUP BY ALL) USING (response_id)
"""


def decode_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    rejects_to: str | None = None,
) -> DataFrame:
    """Decode history responses into typed readings, accepting or rejecting each response in full."""
    responses = inputs.answers(spark, data_dir, HISTORY)
    return payloads.decode_observations(responses).settle(strict, rejects_to)


DECODE_OBSERVATIONS_SQL = f"""{SHARED_CTES}
SELECT response_id, pos, geohash, fetched_at, datetime, {MEASURE_COLUMNS_SQL} FROM history_accepted
"""


def decode_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    rejects_to: str | None = None,
) -> DataFrame:
    """Decode nearest-station responses into typed station records with the requested coordinate."""
    responses = inputs.answers(spark, data_dir, NEAREST)
    return payloads.decode_stations(responses).settle(strict, rejects_to)


DECODE_STATIONS_SQL = f"""{SHARED_CTES}
SELECT lookup_id, lat, lon, fetched_at, {STATION_COLUMNS_SQL} FROM nearest_accepted
"""


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every timestamp in the history responses to UTC, and flag the unparseable ones."""
    return payloads.normalize_timestamps(
        inputs.load_responses(spark, data_dir, HISTORY)
    ).distinct()


NORMALIZE_TIMESTAMPS_SQL = rf"""{SHARED_CTES}
SELECT response_id, pos,
    CASE WHEN datetime IS NULL THEN 'invalid'
        WHEN try_cast(spelling AS DOUBLE) IS NOT NULL THEN 'epoch'
        WHEN length(spelling) = 10 THEN 'date'
        WHEN regexp_matches(spelling, '(Z|[+-]\d\d:\d\d)$') THEN 'zoned'
        ELSE 'naive' END AS time_form,
    datetime
FROM (SELECT *, item ->> 'datetime' AS spelling FROM history_items) WHERE spelling IS NOT NULL
"""


def payload_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract elements by position from each accepted history payload."""
    return payloads.payload_elements(
        inputs.load_responses(spark, data_dir, HISTORY)
    ).distinct()


PAYLOAD_ELEMENTS_SQL = f"""{SHARED_CTES}
SELECT response_id, len(times)::INT AS n_elements,
    times[1] AS first_datetime, temperatures[1] AS first_temperature,
    times[-1] AS last_datetime, temperatures[-1] AS last_temperature,
    times[25] AS datetime_at_24, times[-48] AS datetime_at_minus_48
FROM (
    SELECT response_id, list(datetime ORDER BY pos) AS times,
        list(temperature ORDER BY pos) AS temperatures
    FROM history_accepted GROUP BY ALL)
"""


def encode_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = inputs.AS_OF,
    lake_root: str | None = None,
) -> DataFrame:
    """Encode each station's last 48 hours of readings as a JSON body in the feed's format."""
    return payloads.encode_payloads(
        inputs.load_current_readings(spark, data_dir, lake_root), as_of
    )


def schema_drift(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report schema drift in the responses. If `strict`, raise when an endpoint fails the check."""
    tables = read_tables(spark, data_dir, "history_responses", "nearest_responses")
    return monitoring.check_drift(*tables).settle(strict)


def _issues_sql(
    endpoint: str, id_col: str, field_rules: dict, invalid_length: str
) -> str:
    response_cols = (
        f"'{endpoint}' AS endpoint, {id_col} AS answer_id, fetched_at, status"
    )
    object_items = f"{endpoint}_items WHERE json_type(item) = 'OBJECT'"
    return " UNION ALL ".join(
        [
            f"""SELECT {response_cols}, '$' AS field,
                CASE WHEN document IS NULL THEN 'not_json' WHEN items IS NULL THEN 'not_array'
                    WHEN len(items) {invalid_length} THEN 'wrong_length' END AS issue
                FROM {endpoint}_bodies""",
            f"""SELECT {response_cols}, '$', 'not_object'
                FROM {endpoint}_items WHERE json_type(item) <> 'OBJECT'""",
            f"""SELECT {response_cols},
                unnest(list_filter(json_keys(item), lambda key: key NOT IN {tuple(field_rules)})),
                'unknown_key' FROM {object_items}""",
            *(
                f"SELECT {response_cols}, '{key}', {json_issue_sql(key, *rule)} FROM {object_items}"
                for key, rule in field_rules.items()
            ),
        ]
    )


SCHEMA_DRIFT_SQL = f"""{SHARED_CTES}
SELECT endpoint, {utc_day_sql("fetched_at")} AS utc_day, field, issue,
    count(DISTINCT answer_id) AS n_responses, count(*) AS n_occurrences,
    min(fetched_at) AS first_seen, issue <> 'unknown_key' AS is_breaking
FROM ({_issues_sql("history", "response_id", READING_JSON_FIELDS, "= 0")}
    UNION ALL {_issues_sql("nearest", "lookup_id", STATION_JSON_FIELDS, "<> 1")})
WHERE status BETWEEN 200 AND 299 AND issue IS NOT NULL
GROUP BY ALL
"""


def drift_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass or fail per endpoint; it fails on breaking drift or no successful responses."""
    return monitoring.get_endpoint_drift_status(
        *read_tables(spark, data_dir, "history_responses", "nearest_responses")
    )


DRIFT_VERDICTS_SQL = f"""
SELECT endpoint, if(count(issue) > 0 OR n_checked = 0, 'fail', 'pass') AS verdict,
    coalesce(sum(n_occurrences), 0)::BIGINT AS n_breaking, min(first_seen) AS failing_since,
    n_checked
FROM (
    SELECT 'history' AS endpoint, count(DISTINCT response_id) AS n_checked
    FROM history_responses WHERE status BETWEEN 200 AND 299
    UNION ALL
    SELECT 'nearest', count(DISTINCT lookup_id)
    FROM nearest_responses WHERE status BETWEEN 200 AND 299)
LEFT JOIN (SELECT * FROM ({SCHEMA_DRIFT_SQL}) WHERE is_breaking) USING (endpoint)
GROUP BY endpoint, n_checked
"""


def nightly_service_check(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    strict: bool = False,
    rejects_to: str | None = None,
) -> DataFrame:
    """Check that each day's lookups lead to a valid history. If `strict`, raise unless `day` passes."""
    tables = read_tables(spark, data_dir, "nearest_responses", "history_responses")
    daily_results = service_check.check_service(*tables).settle(rejects_to=rejects_to)
    if strict:
        service_check.require_pass(daily_results, day)
    return daily_results


def _latest_per_day_sql(endpoint: str, key: str, id_col: str) -> str:
    return f"""
    SELECT *, {utc_day_sql("fetched_at")} AS utc_day,
        CASE WHEN (status BETWEEN 200 AND 299) IS NOT TRUE THEN 'failed'
            WHEN {id_col} IN (SELECT {id_col} FROM {endpoint}_accepted) THEN 'ok'
            ELSE 'malformed' END AS state
    FROM {endpoint}_responses
    QUALIFY row_number() OVER (
        PARTITION BY utc_day, {key} ORDER BY fetched_at DESC, {id_col} DESC) = 1"""


NIGHTLY_SERVICE_CHECK_SQL = f"""{SHARED_CTES},
lookups AS ({_latest_per_day_sql("nearest", "lat, lon", "lookup_id")}),
histories AS ({_latest_per_day_sql("history", "geohash", "response_id")})
SELECT utc_day, count(n.state) AS n_probes,
    count(*) FILTER (n.state = 'failed') AS n_nearest_failed,
    count(*) FILTER (n.state = 'malformed') AS n_nearest_malformed,
    count(*) FILTER (n.state = 'ok' AND h.state IS NULL) AS n_history_missing,
    count(*) FILTER (h.state = 'failed') AS n_history_failed,
    count(*) FILTER (h.state = 'malformed') AS n_history_malformed,
    count(*) FILTER (h.state = 'ok') AS n_ok,
    CASE WHEN n_ok = 0 THEN 'unproven'
        WHEN n_nearest_malformed + n_history_malformed > 0 THEN 'drift' ELSE 'pass' END AS verdict
FROM (SELECT utc_day FROM lookups UNION SELECT utc_day FROM histories)
LEFT JOIN lookups n USING (utc_day)
LEFT JOIN (SELECT lookup_id, geohash FROM nearest_accepted) USING (lookup_id)
LEFT JOIN histories h USING (utc_day, geohash)
GROUP BY utc_day
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, failures and peak load per endpoint and day."""
    return monitoring.feed_health(
        *read_tables(spark, data_dir, "history_responses", "nearest_responses")
    )


FEED_HEALTH_SQL = f"""
WITH calls AS (
    SELECT DISTINCT 'history' AS endpoint, response_id, geohash AS target, fetched_at, status, body
    FROM history_responses
    UNION ALL
    SELECT DISTINCT 'nearest', lookup_id, concat(nullif(lat, 0), ' ', nullif(lon, 0)), fetched_at,
        status, body
    FROM nearest_responses)
SELECT endpoint, {utc_day_sql("fetched_at")} AS utc_day, count(*) AS n_calls,
    count(*) FILTER (status BETWEEN 200 AND 299) AS n_ok,
    count(*) FILTER (status = 401) AS n_denied,
    count(*) FILTER (status = 404) AS n_not_found,
    count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status IS NULL) AS n_no_answer,
    n_calls - n_ok - n_denied - n_not_found - n_throttled - n_no_answer AS n_other,
    count(DISTINCT target) AS n_targets,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes, max(in_minute) AS peak_per_minute
FROM (
    SELECT *, count(*) OVER (PARTITION BY endpoint, date_trunc('minute', fetched_at)) AS in_minute
    FROM calls)
GROUP BY endpoint, utc_day
"""


def rejected_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failed or malformed response with its rejection reason, for retry or reporting."""
    return monitoring.rejected_answers(
        *read_tables(spark, data_dir, "history_responses", "nearest_responses")
    )


REJECTED_ANSWERS_SQL = f"""
SELECT DISTINCT endpoint, answer_id, fetched_at,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status BETWEEN 200 AND 299 THEN verdict
        ELSE 'http_' || status END AS reason
FROM (
    SELECT 'history' AS endpoint, response_id AS answer_id, fetched_at, status, verdict
    FROM history_responses JOIN ({EXPECT_SOME_SQL}) USING (response_id)
    UNION ALL
    SELECT 'nearest', lookup_id, fetched_at, status, verdict
    FROM nearest_responses JOIN ({EXPECT_ONE_SQL}) USING (lookup_id))
WHERE reason <> 'ok'
"""


def polling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations that are polled more often than their 48-hour history requires."""
    return monitoring.polling_efficiency(read_table(spark, data_dir, "readings"))


POLLING_EFFICIENCY_SQL = """
WITH polls AS (
    SELECT *, (fetched_at <= INTERVAL 48 HOUR + lag(fetched_at) OVER (
        PARTITION BY geohash ORDER BY fetched_at)) IS NOT TRUE AS starts
    FROM (SELECT DISTINCT geohash, fetched_at FROM readings)),
spans AS (
    SELECT geohash, count(*) AS n,
        n - 1 - ceil(epoch(max(fetched_at) - min(fetched_at)) / 172800) AS spare
    FROM (
        SELECT *, count_if(starts) OVER (PARTITION BY geohash ORDER BY fetched_at) AS span
        FROM polls)
    GROUP BY geohash, span)
SELECT geohash, sum(n)::BIGINT AS n_polls, n_readings,
    n_readings / n_polls AS new_readings_per_poll, sum(spare)::BIGINT AS n_spare_polls
FROM spans
JOIN (SELECT geohash, count(DISTINCT datetime) AS n_readings FROM readings GROUP BY ALL)
    USING (geohash)
GROUP BY geohash, n_readings
"""


def lookup_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stations returned by the service with the nearest in the catalogue, per day."""
    decoded = decode_stations(spark, data_dir)
    stations = inputs.stations(spark, data_dir)
    return catalogue.lookup_agreement(decoded, stations)


LOOKUP_AGREEMENT_SQL = f"""{SHARED_CTES},
answers AS (SELECT lookup_id, lat, lon, fetched_at, geohash FROM nearest_accepted WHERE {VALID_COORDINATE_SQL}),
detours AS (
    SELECT lookup_id, min(km) FILTER (is_chosen) - min(km) AS detour
    FROM (
        SELECT lookup_id, a.geohash = s.geohash AS is_chosen, {distance_km_sql("a", "s")} AS km
        FROM answers a, sites s)
    GROUP BY ALL)
SELECT {utc_day_sql("fetched_at")} AS utc_day, count(*) AS n_answers,
    count(*) FILTER (detour = 0) AS n_nearest, count(*) - count(detour) AS n_unlisted,
    avg(detour) AS mean_detour_km
FROM answers LEFT JOIN detours USING (lookup_id) GROUP BY ALL
"""


def build_station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a station catalogue from service responses, deriving coordinates from each geohash."""
    return catalogue.build_station_catalogue(decode_stations(spark, data_dir))


BUILD_STATION_CATALOGUE_SQL = f"""{SHARED_CTES},
bits AS (
    SELECT geohash, place,
        ((strpos('0123456789bcdefghjkmnpqrstuvwxyz', geohash[place // 5 + 1]) - 1)
            >> (4 - place % 5)) % 2 AS is_set
    FROM (
        SELECT geohash, unnest(range(5 * length(geohash))) AS place
        FROM (SELECT DISTINCT geohash FROM nearest_accepted)
        WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]{{1,12}}'))),
centres AS (
    SELECT geohash,
        sum((is_set - 0.5) * 90 / 2 ^ (place // 2)) FILTER (place % 2 = 1) AS lat,
        sum((is_set - 0.5) * 180 / 2 ^ (place // 2)) FILTER (place % 2 = 0) AS lon
    FROM bits GROUP BY ALL)
SELECT {STATION_COLUMNS_SQL}, c.lat, c.lon, count(*) OVER station AS n_answers,
    min(fetched_at) OVER station AS first_seen, max(fetched_at) OVER station AS last_seen
FROM nearest_accepted LEFT JOIN centres c USING (geohash)
WINDOW station AS (PARTITION BY geohash)
QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY fetched_at DESC, lookup_id DESC) = 1
"""


def station_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the station metadata returned by the service."""
    return catalogue.station_metadata_history(decode_stations(spark, data_dir))


STATION_METADATA_HISTORY_SQL = f"""{SHARED_CTES},
marked AS (
    SELECT *, [area, region, country, olson_time_zone] AS description,
        description IS DISTINCT FROM lag(description) OVER (
            PARTITION BY geohash ORDER BY fetched_at, lookup_id) AS differs
    FROM nearest_accepted),
descriptions AS (
    SELECT geohash, version_no::INT AS version_no, area, region, country, olson_time_zone,
        min(fetched_at) AS valid_from, count(*) AS n_answers
    FROM (
        SELECT *, count_if(differs) OVER (
            PARTITION BY geohash ORDER BY fetched_at, lookup_id) AS version_no
        FROM marked)
    GROUP BY ALL)
SELECT * EXCLUDE (n_answers),
    lead(valid_from) OVER (PARTITION BY geohash ORDER BY version_no) AS valid_to, n_answers
FROM descriptions
"""
