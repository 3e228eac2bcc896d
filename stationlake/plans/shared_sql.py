"""Shared DuckDB SQL fragments used to build each job's reference query.

The SQL favours clarity over performance: it uses cross joins and sorts all rows for each key.
"""

from __future__ import annotations

MEASURE_COLUMNS_SQL = """humidity, mslp, pressure_tendency, temperature, visibility, weather_code,
    wind_direction, wind_gust, wind_speed"""
STATION_COLUMNS_SQL = "geohash, area, region, country, olson_time_zone"
VALID_COORDINATE_SQL = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
AS_OF_TIME = "TIMESTAMPTZ '2026-04-12 00:00:00+00'"
RESOLVE_TIME = "TIMESTAMPTZ '2026-04-16 00:00:00+00'"
RECENT_FILTER_SQL = (
    f"datetime > {AS_OF_TIME} - INTERVAL 48 HOUR AND datetime <= {AS_OF_TIME}"
)
FINGERPRINT_SQL = "octet_length(body) AS body_bytes, sha256(body) AS body_sha256"
DAILY_AGGREGATES_SQL = """count(*) AS n_readings,
    min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
    avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
    max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
    avg(humidity) AS mean_humidity,
    avg(mslp) AS mean_mslp,
    avg(wind_speed) FILTER (isfinite(wind_speed)) AS mean_wind_speed,
    max(wind_gust) FILTER (isfinite(wind_gust)) AS max_wind_gust,
    min(visibility) AS min_visibility"""

# Maps each JSON field name to (type, nullable).
READING_JSON_FIELDS = {
    "datetime": ("time", False),
    "humidity": ("whole", True),
    "mslp": ("whole", True),
    "pressure_tendency": ("string", True),
    "temperature": ("number", True),
    "visibility": ("whole", True),
    "weather_code": ("whole", True),
    "wind_direction": ("string", True),
    "wind_gust": ("number", True),
    "wind_speed": ("number", True),
}
STATION_JSON_FIELDS = {
    "geohash": ("string", False),
    "area": ("string", False),
    "region": ("string", True),
    "country": ("string", True),
    "olson_time_zone": ("string", True),
}


def utc_day_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


def distance_km_sql(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the coordinates of two table aliases."""
    return f"""round(2 * 6371 * asin(least(1, sqrt(
        sin(radians({right}.lat - {left}.lat) / 2) ^ 2
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * sin(radians({right}.lon - {left}.lon) / 2) ^ 2))), 2)"""


def json_value_sql(path: str, field_type: str) -> str:
    """Return SQL that casts the value at `path` in the JSON column `item`, or null if invalid."""
    text = f"json_extract_string(item, '$.{path}')"
    number = (
        rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') "
        f"THEN try_cast({text} AS DOUBLE) END"
    )
    time_pattern = r"[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
    timestamp = rf"""CASE
        WHEN ({number}) % 1 = 0
        THEN try(make_timestamptz({text}::DOUBLE::BIGINT * if({number} > 2e10, 1000, 1000000)))
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d({time_pattern}(Z|[+-]\d\d:\d\d)?)?')
        THEN timezone('UTC', try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(try_cast(
                ltrim(nullif(regexp_extract({text}, '[+-]\d\d:\d\d$'), ''), '+') || ':00'
                AS INTERVAL), INTERVAL 0 HOUR))
        END"""
    return {
        "string": f"CASE json_type(item, '$.{path}') WHEN 'VARCHAR' THEN {text} END",
        "number": number,
        "whole": f"CASE WHEN ({number}) % 1 = 0 THEN try_cast({number} AS BIGINT) END",
        "time": timestamp,
    }[field_type]


def json_issue_sql(path: str, field_type: str, nullable: bool) -> str:
    """Return SQL for the validation error at `path` in `item`, or null if the value is valid."""
    return f"""CASE
        WHEN json_type(item, '$.{path}') IS NULL THEN 'missing'
        WHEN json_type(item, '$.{path}') = 'NULL' THEN {"NULL" if nullable else "'null_value'"}
        WHEN ({json_value_sql(path, field_type)}) IS NULL THEN 'wrong_type' END"""


def _matches_schema_sql(fields: dict[str, tuple[str, bool]], prefix: str = "") -> str:
    issues = ", ".join(
        json_issue_sql(prefix + name, *spec) for name, spec in fields.items()
    )
    return f"coalesce({issues}) IS NULL"


def _decode_ctes_sql(
    endpoint: str,
    id_column: str,
    fields: dict[str, tuple[str, bool]],
    count_condition: str,
) -> str:
    columns = ", ".join(
        f"{json_value_sql(name, field_type)} AS {name}"
        for name, (field_type, _) in fields.items()
    )
    return f"""
{endpoint}_bodies AS (
    SELECT *, try_cast(try(decode(body)) AS JSON) AS document,
        CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT DISTINCT * FROM {endpoint}_responses)),
{endpoint}_items AS (
    SELECT *, {columns}, {_matches_schema_sql(fields)} AS fits
    FROM (
        SELECT * EXCLUDE (body, document, items),
            unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos
        FROM {endpoint}_bodies)),
{endpoint}_accepted AS (
    SELECT * FROM {endpoint}_items WHERE status BETWEEN 200 AND 299
    WINDOW answer AS (PARTITION BY {id_column})
    QUALIFY bool_and(fits) OVER answer AND count(*) OVER answer {count_condition})"""


SHARED_CTES = f"""WITH RECURSIVE
latest AS (
    SELECT *, {utc_day_sql("datetime")} AS utc_day FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY geohash, datetime ORDER BY fetched_at DESC, reading_id) = 1),
usable AS (SELECT * FROM latest WHERE temperature BETWEEN -90 AND 60),
station_days AS (
    SELECT geohash, utc_day, count(*) AS n_readings,
        count(*) FILTER (temperature < 0) AS n_frost, count(*) FILTER (temperature >= 25) AS n_hot,
        min(temperature) AS low, avg(temperature) AS mean, max(temperature) AS high
    FROM usable GROUP BY ALL),
timely AS (
    SELECT * FROM readings WHERE datetime BETWEEN fetched_at - INTERVAL 49 HOUR AND fetched_at),
sites AS (SELECT * FROM stations WHERE {VALID_COORDINATE_SQL}),
requests AS (SELECT * FROM location_requests WHERE {VALID_COORDINATE_SQL}),
registry AS (
    SELECT *, station_meta.geohash AS geohash,
        station_meta IS NOT NULL AND added_to_registry IS NOT NULL AS is_cached,
        count(*) OVER (PARTITION BY lat, lon) AS n_entries
    FROM registry_entries WHERE {VALID_COORDINATE_SQL}
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY entry_id) = 1),
registry_distances AS (
    SELECT entry_id, s.* EXCLUDE (lat, lon), {distance_km_sql("r", "s")} AS distance_km,
        row_number() OVER (PARTITION BY entry_id ORDER BY distance_km, station_ord) AS closeness
    FROM registry r, sites s),
request_stations AS (
    SELECT r.*, s.* EXCLUDE (lat, lon),
        CASE WHEN station_ord IS NOT NULL THEN {distance_km_sql("r", "s")} END AS distance_km
    FROM requests r LEFT JOIN sites s ON true
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance_km, station_ord) = 1),
history_replies AS (
    SELECT * FROM history_responses
    QUALIFY row_number() OVER (
        PARTITION BY geohash ORDER BY fetched_at DESC, response_id DESC) = 1),
nearest_replies AS (
    SELECT * FROM nearest_responses
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, lookup_id DESC) = 1),
{_decode_ctes_sql("history", "response_id", READING_JSON_FIELDS, ">= 1")},
{_decode_ctes_sql("nearest", "lookup_id", STATION_JSON_FIELDS, "= 1")},
documents AS (
    SELECT file_id, folder, saved_at, json_extract(document, '$.items[*]') AS items
    FROM (
        SELECT *, try_cast(file_text AS JSON) AS document
        FROM registry_files WHERE file_name = 'registry.json')
    WHERE json_type(document, '$.items') = 'ARRAY'),
document_items AS (
    SELECT *,
        {json_value_sql("lat", "number")} AS lat,
        if(json_exists(item, '$.lon'), {json_value_sql("lon", "number")},
            {json_value_sql("long", "number")}) AS lon,
        {", ".join(f"{json_value_sql(f'station_meta.{k}', 'string')} AS {k}" for k in STATION_JSON_FIELDS)},
        {json_value_sql("added_to_registry", "time")} AS added_to_registry,
        coalesce({VALID_COORDINATE_SQL}, false)
            AND ((item ->> 'station_meta') IS NULL OR {_matches_schema_sql(STATION_JSON_FIELDS, "station_meta.")})
            AND ((item ->> 'added_to_registry') IS NULL OR added_to_registry IS NOT NULL) AS fits
    FROM (
        SELECT file_id, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos
        FROM documents)),
versions AS (
    SELECT file_id, folder, saved_at,
        row_number() OVER (PARTITION BY folder ORDER BY saved_at, file_id) AS version_no
    FROM documents WHERE file_id NOT IN (SELECT file_id FROM document_items WHERE NOT fits)),
version_records AS (
    SELECT * FROM versions JOIN document_items USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_id, lat, lon ORDER BY pos) = 1)
"""
