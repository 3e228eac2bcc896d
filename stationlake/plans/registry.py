"""Jobs that maintain, publish and audit the registry of tracked coordinates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.lake import registry_store
from stationlake.lake.layout import Lake
from stationlake.operators.stations import with_station_distance
from stationlake.plans import inputs
from stationlake.plans.shared_sql import (
    RESOLVE_TIME,
    STATION_COLUMNS_SQL,
    VALID_COORDINATE_SQL,
    SHARED_CTES,
    distance_km_sql,
)
from stationlake.registry import documents, history, records
from stationlake.schemas import COORDINATE_KEY, REGISTRY_DDL
from stationlake.sources.service import NEAREST
from stationlake.sources.tables import (
    empty_table,
    read_optional_table,
    read_table,
    read_tables,
)

_FLAT_RECORD = (*COORDINATE_KEY, "station_meta.*", "added_to_registry")


def dedupe_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries by coordinate only, keeping the first entry for each valid coordinate."""
    registry = records.dedupe_locations(read_table(spark, data_dir, "registry_entries"))
    return registry.select(
        "entry_id",
        *COORDINATE_KEY,
        "station_meta.geohash",
        "added_to_registry",
        "n_entries",
    )


DEDUPE_LOCATIONS_SQL = f"""{SHARED_CTES}
SELECT entry_id, lat, lon, geohash, added_to_registry, n_entries FROM registry
"""


def flag_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each entry has station metadata and a timestamp; cached entries have both."""
    flagged = records.flag_cached(read_table(spark, data_dir, "registry_entries"))
    return flagged.select("entry_id", "has_station", "has_time", "is_cached")


FLAG_CACHED_SQL = """
SELECT entry_id, station_meta IS NOT NULL AS has_station,
    added_to_registry IS NOT NULL AS has_time, has_station AND has_time AS is_cached
FROM registry_entries
"""


def station_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations to poll, with the number of registered locations mapped to each."""
    return records.station_keys(inputs.registry(spark, data_dir))


STATION_KEYS_SQL = f"""{SHARED_CTES}
SELECT geohash, count(*) AS n_locations, count(*) FILTER (is_cached) AS n_cached
FROM registry WHERE geohash IS NOT NULL GROUP BY ALL
"""


def register_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    rejects_to: str | None = None,
) -> DataFrame:
    """Add new, valid request coordinates to the registry as unresolved entries."""
    requests = read_table(spark, data_dir, "location_requests")
    result = records.register_locations(inputs.registry(spark, data_dir), requests)
    return result.settle(strict, rejects_to).select(
        *COORDINATE_KEY,
        "is_new",
        "entry_id",
        "first_request_id",
        "station_meta.geohash",
        "added_to_registry",
    )


REGISTER_LOCATIONS_SQL = f"""{SHARED_CTES}
SELECT lat, lon, false AS is_new, entry_id, NULL AS first_request_id, geohash, added_to_registry
FROM registry
UNION ALL
SELECT lat, lon, true, NULL, min(request_id), NULL, NULL
FROM requests ANTI JOIN registry USING (lat, lon) GROUP BY lat, lon
"""


def resolve_locations(
    spark: SparkSession, data_dir: str, *, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Build a new registry that maps each requested coordinate to its nearest catalogue station."""
    requests, stations = read_tables(spark, data_dir, "location_requests", "stations")
    result = records.register_locations(empty_table(spark, REGISTRY_DDL), requests)
    return records.refresh_registry(result.accepted, stations, run_time).select(
        *_FLAT_RECORD
    )


RESOLVE_LOCATIONS_SQL = f"""{SHARED_CTES}
SELECT DISTINCT lat, lon, {STATION_COLUMNS_SQL},
    if(geohash IS NULL, NULL, {RESOLVE_TIME}) AS added_to_registry
FROM request_stations
"""


def refresh_registry(
    spark: SparkSession, data_dir: str, *, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Resolve uncached records against the station catalogue, leaving cached records unchanged."""
    refreshed = records.refresh_registry(
        inputs.registry(spark, data_dir), inputs.stations(spark, data_dir), run_time
    )
    return refreshed.select("entry_id", *_FLAT_RECORD, "outcome")


REFRESH_REGISTRY_SQL = f"""{SHARED_CTES},
found AS (
    SELECT entry_id, struct_pack({STATION_COLUMNS_SQL}) AS station
    FROM registry_distances WHERE closeness = 1)
SELECT entry_id, lat, lon, unnest(if(outcome = 'resolved', station, station_meta)),
    if(outcome = 'resolved', {RESOLVE_TIME}, added_to_registry) AS added_to_registry, outcome
FROM (
    SELECT *, CASE WHEN is_cached THEN 'cached' WHEN station IS NULL THEN 'pending'
        ELSE 'resolved' END AS outcome
    FROM registry LEFT JOIN found USING (entry_id))
"""


def update_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    run_time: datetime | None = None,
    live: bool = False,
    strict: bool = False,
    concurrency: int = inputs.CONCURRENCY,
    calls_per_minute: float | None = None,
    retries: int | None = None,
) -> DataFrame:
    """Load the registry, register new coordinates, look up uncached ones and save it atomically."""
    entries = inputs.load_new_entries(spark, data_dir)
    requests = read_table(spark, data_dir, "location_requests")
    run_time = run_time or (datetime.now(UTC) if live else inputs.RUN_TIME)
    service = inputs.service(
        spark, data_dir, [NEAREST], live, concurrency, calls_per_minute, retries
    )
    lake = Lake.open(spark, lake_root)
    registry = registry_store.update_registry(
        lake, requests, service, run_time, entries, strict
    )
    return registry.select(*_FLAT_RECORD, "is_new", "outcome")


UPDATE_REGISTRY_SQL = f"""{SHARED_CTES},
registered AS (
    SELECT lat, lon, station_meta, added_to_registry, is_cached, false AS is_new FROM registry
    UNION ALL
    SELECT DISTINCT lat, lon, NULL, NULL, false, true
    FROM requests ANTI JOIN registry USING (lat, lon)),
found AS (
    SELECT lat, lon, struct_pack({STATION_COLUMNS_SQL}) AS station
    FROM nearest_accepted SEMI JOIN nearest_replies USING (lookup_id))
SELECT lat, lon, unnest(if(outcome = 'resolved', station, station_meta)),
    if(outcome = 'resolved', {RESOLVE_TIME}, added_to_registry) AS added_to_registry,
    is_new, outcome
FROM (
    SELECT *, CASE WHEN is_cached THEN 'cached' WHEN station IS NULL THEN 'pending'
        ELSE 'resolved' END AS outcome
    FROM registered LEFT JOIN found USING (lat, lon))
"""


def write_registry(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Publish the registry as a snapshot with a JSON export, and read the snapshot back."""
    lake = Lake.open(spark, lake_root)
    registry_store.write_registry(lake, inputs.registry(spark, data_dir))
    return records.flag_cached(lake.registry.read()).select(
        *COORDINATE_KEY,
        "has_station",
        "station_meta.*",
        "added_to_registry",
        documents.item_json().alias("item_json"),
    )


def read_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    rejects_to: str | None = None,
) -> DataFrame:
    """Load and validate each team's latest registry document."""
    result = documents.read_registries(read_table(spark, data_dir, "registry_files"))
    return result.settle(strict, rejects_to).select(
        "folder", "pos", "file_id", *_FLAT_RECORD
    )


READ_REGISTRY_SQL = f"""{SHARED_CTES}
SELECT folder, pos, file_id, lat, lon, {STATION_COLUMNS_SQL}, added_to_registry
FROM version_records
WHERE file_id IN (
    SELECT arg_max(file_id, (saved_at, file_id))
    FROM registry_files WHERE file_name = 'registry.json' GROUP BY folder)
"""


def import_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    folders: Sequence[str] = (),
    strict: bool = False,
    rejects_to: str | None = None,
) -> DataFrame:
    """Merge registries from `registry_files`, `data_dir` and `folders` into the lake's registry."""
    result = registry_store.import_registry(
        Lake.open(spark, lake_root),
        read_optional_table(spark, data_dir, "registry_files"),
        [data_dir, *folders],
        inputs.load_new_entries(spark, data_dir),
        strict,
    )
    return result.settle(rejects_to=rejects_to).select(*_FLAT_RECORD, "file_id")


IMPORT_REGISTRY_SQL = f"""
SELECT * EXCLUDE (pos)
FROM (
    ({SHARED_CTES}
    SELECT lat, lon, unnest(station_meta), added_to_registry, NULL::BIGINT AS file_id, 0 AS pos
    FROM registry)
    UNION ALL
    SELECT lat, lon, {STATION_COLUMNS_SQL}, added_to_registry, file_id, pos FROM ({READ_REGISTRY_SQL}))
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY file_id NULLS FIRST, pos) = 1
"""


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes introduced by each saved registry version."""
    return history.registry_changes(read_table(spark, data_dir, "registry_files"))


REGISTRY_CHANGES_SQL = f"""{SHARED_CTES}
SELECT v.file_id, lat, lon, folder, v.saved_at,
    CASE WHEN older.pos IS NULL THEN 'added' WHEN newer.pos IS NULL THEN 'removed'
        WHEN older.geohash IS NULL THEN 'resolved' WHEN newer.geohash IS NULL THEN 'cleared'
        ELSE 'reassigned' END AS change_kind,
    older.geohash AS old_geohash, newer.geohash AS new_geohash
FROM version_records newer
FULL JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM version_records) older
    USING (folder, version_no, lat, lon)
JOIN versions v USING (folder, version_no)
WHERE older.pos IS NULL OR newer.pos IS NULL OR older.geohash IS DISTINCT FROM newer.geohash
"""


def registry_mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location-to-station mapping history with validity intervals (SCD Type 2)."""
    return history.registry_mapping_history(
        read_table(spark, data_dir, "registry_files")
    )


REGISTRY_MAPPING_HISTORY_SQL = f"""{SHARED_CTES},
periods AS (
    SELECT folder, lat, lon, geohash, run, arg_min(file_id, version_no) AS first_file_id,
        min(saved_at) AS valid_from, max(version_no) + 1 AS ended_by, count(*) AS n_versions
    FROM (
        SELECT *, version_no - row_number() OVER (
            PARTITION BY folder, lat, lon, geohash ORDER BY version_no) AS run
        FROM version_records WHERE geohash IS NOT NULL)
    GROUP BY ALL)
SELECT first_file_id, lat, lon, p.folder, geohash, valid_from, v.saved_at AS valid_to, n_versions
FROM periods p LEFT JOIN versions v ON v.folder = p.folder AND v.version_no = p.ended_by
"""


def haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from each registry entry to its assigned station."""
    entries, stations = read_tables(spark, data_dir, "registry_entries", "stations")
    distances = with_station_distance(records.with_station_key(entries), stations)
    return distances.select("entry_id", "geohash", "distance_km")


HAVERSINE_KM_SQL = f"""{SHARED_CTES}
SELECT entry_id, station_meta.geohash AS geohash, distance_km
FROM registry_entries
LEFT JOIN (
    SELECT entry_id, {distance_km_sql("e", "s")} AS distance_km
    FROM (SELECT * FROM registry_entries WHERE {VALID_COORDINATE_SQL}) e
    JOIN sites s ON s.geohash = e.station_meta.geohash) USING (entry_id)
"""


def stale_registry_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached records whose station is no longer in the catalogue or is not the nearest."""
    stale = records.find_stale_records(
        inputs.registry(spark, data_dir), inputs.stations(spark, data_dir)
    )
    return stale.select(
        "entry_id",
        "reason",
        "cached_geohash",
        "cached_km",
        "nearest_geohash",
        "nearest_km",
    )


STALE_REGISTRY_ENTRIES_SQL = f"""{SHARED_CTES}
SELECT r.entry_id, if(own.distance_km IS NULL, 'unlisted', 'farther') AS reason,
    r.geohash AS cached_geohash, own.distance_km AS cached_km,
    best.geohash AS nearest_geohash, best.distance_km AS nearest_km
FROM registry r
LEFT JOIN registry_distances own ON own.entry_id = r.entry_id AND own.geohash = r.geohash
LEFT JOIN registry_distances best ON best.entry_id = r.entry_id AND best.closeness = 1
WHERE is_cached AND (own.distance_km IS NULL OR own.distance_km > best.distance_km)
"""
