"""Geospatial jobs: coordinate validation, nearest-station lookup, coverage and demand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.analytics import demand, network
from stationlake.operators import coordinates
from stationlake.operators.stations import find_nearest_stations, with_nearest_station
from stationlake.plans import inputs
from stationlake.plans.shared_sql import (
    MEASURE_COLUMNS_SQL,
    RECENT_FILTER_SQL,
    STATION_COLUMNS_SQL,
    SHARED_CTES,
    distance_km_sql,
)
from stationlake.schemas import COORDINATE_KEY, STATION_FIELDS
from stationlake.sources.tables import read_table, read_tables


def validate_coordinates(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate the requested coordinates and report a rejection reason for each invalid one."""
    requests = read_table(spark, data_dir, "location_requests").select(
        "request_id", *COORDINATE_KEY
    )
    return coordinates.validate_coordinates(requests, strict)


VALIDATE_COORDINATES_SQL = """
SELECT request_id, lat, lon, reject_reason IS NULL AS is_valid, reject_reason
FROM (
    SELECT *, CASE WHEN lat IS NULL THEN 'missing_lat' WHEN abs(lat) > 90 THEN 'bad_lat'
        WHEN lon IS NULL THEN 'missing_lon' WHEN abs(lon) > 180 THEN 'bad_lon' END AS reject_reason
    FROM location_requests)
"""


def within_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter requests to the service's bounding box."""
    return coordinates.within_bounds(read_table(spark, data_dir, "location_requests"))


WITHIN_BOUNDS_SQL = """
SELECT * FROM location_requests WHERE lat BETWEEN 49 AND 61 AND lon BETWEEN -11 AND 2
"""


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every valid request to its nearest station, with no distance limit."""
    requests, stations = read_tables(spark, data_dir, "location_requests", "stations")
    matched = with_nearest_station(
        coordinates.filter_valid_coordinates(requests), stations
    )
    return matched.select(
        "request_id", *COORDINATE_KEY, "station_ord", *STATION_FIELDS, "distance_km"
    )


NEAREST_STATION_SQL = f"""{SHARED_CTES}
SELECT request_id, lat, lon, station_ord, {STATION_COLUMNS_SQL}, distance_km FROM request_stations
"""


def nearest_active_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = inputs.AS_OF,
    count: int = 3,
    lake_root: str | None = None,
) -> DataFrame:
    """Return the `count` nearest actively reporting stations for each registered location."""
    readings = inputs.observed(spark, data_dir, lake_root)
    active_stations = network.get_active_stations(
        inputs.stations(spark, data_dir), readings, as_of
    )
    ranked = find_nearest_stations(
        inputs.registry(spark, data_dir), active_stations, count
    )
    return ranked.select("entry_id", "station_rank", "geohash", "distance_km").dropna()


NEAREST_ACTIVE_STATIONS_SQL = f"""{SHARED_CTES}
SELECT entry_id, row_number() OVER (PARTITION BY entry_id ORDER BY closeness)::INT AS station_rank,
    geohash, distance_km
FROM registry_distances
WHERE geohash IN (
    SELECT geohash FROM readings
    WHERE {RECENT_FILTER_SQL} AND ({MEASURE_COLUMNS_SQL}) IS DISTINCT FROM ({", ".join(["NULL"] * 9)}))
QUALIFY station_rank <= 3
"""


def stations_within_radius(
    spark: SparkSession, data_dir: str, *, radius_km: float = network.COVERAGE_RADIUS_KM
) -> DataFrame:
    """Find all stations within `radius_km` of each registered location."""
    pairs = network.stations_within_radius(
        inputs.registry(spark, data_dir), inputs.stations(spark, data_dir), radius_km
    )
    return pairs.select("entry_id", "geohash", "distance_km")


STATIONS_WITHIN_RADIUS_SQL = f"""{SHARED_CTES}
SELECT entry_id, geohash, distance_km FROM registry_distances WHERE distance_km <= 15
"""


def station_clusters(
    spark: SparkSession, data_dir: str, *, link_km: float = network.LINK_KM
) -> DataFrame:
    """Cluster stations into connected components for failover, linking pairs within `link_km`."""
    return network.station_clusters(inputs.stations(spark, data_dir), link_km)


STATION_CLUSTERS_SQL = f"""{SHARED_CTES},
links AS (
    SELECT a.station_ord AS one, b.station_ord AS other
    FROM sites a, sites b WHERE {distance_km_sql("a", "b")} <= 10),
reach AS (
    SELECT geohash, station_ord FROM sites
    UNION
    SELECT geohash, other FROM reach JOIN links ON one = station_ord)
SELECT geohash, min(station_ord) AS cluster_ord, count(*) AS cluster_size FROM reach GROUP BY ALL
"""


def minimal_polling_set(
    spark: SparkSession, data_dir: str, *, radius_km: float = network.COVERAGE_RADIUS_KM
) -> DataFrame:
    """Select a small polling set that covers every registered location with a station in range."""
    return network.select_polling_stations(
        inputs.registry(spark, data_dir), inputs.stations(spark, data_dir), radius_km
    )


def station_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each station's request volume and its distance to the requested locations."""
    return demand.station_catchments(
        *read_tables(spark, data_dir, "location_requests", "stations")
    )


STATION_CATCHMENTS_SQL = f"""{SHARED_CTES}
SELECT geohash, count(request_id) AS n_requests,
    count(DISTINCT (r.lat, r.lon)) FILTER (request_id IS NOT NULL) AS n_locations,
    avg(distance_km) AS mean_km, max(distance_km) AS max_km
FROM sites LEFT JOIN request_stations r USING (geohash) GROUP BY ALL
"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with requests too far from any station to get representative readings."""
    return demand.coverage_gaps(
        *read_tables(spark, data_dir, "location_requests", "stations")
    )


COVERAGE_GAPS_SQL = f"""{SHARED_CTES}
SELECT floor(2 * lat)::INT AS cell_lat, floor(2 * lon)::INT AS cell_lon, count(*) AS n_requests,
    count(*) FILTER (distance_km IS NULL OR distance_km > 25) AS n_uncovered,
    n_uncovered / n_requests AS uncovered_share
FROM request_stations GROUP BY cell_lat, cell_lon HAVING n_uncovered > 0
"""


def request_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-demand grid cells and return centroids as registration candidates."""
    return demand.request_hotspots(read_table(spark, data_dir, "location_requests"))


REQUEST_HOTSPOTS_SQL = f"""{SHARED_CTES},
placed AS (SELECT *, floor(16 * lat)::INT AS i, floor(16 * lon)::INT AS j FROM requests),
dense AS (SELECT i, j FROM placed GROUP BY ALL HAVING count(*) >= 5),
reach AS (
    SELECT [i, j] AS origin, i, j FROM dense
    UNION
    SELECT origin, d.i, d.j FROM reach r, dense d WHERE abs(d.i - r.i) < 2 AND abs(d.j - r.j) < 2)
SELECT origin[1] AS cell_lat, origin[2] AS cell_lon, count(DISTINCT (i, j)) AS n_cells,
    count(*) AS n_requests, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM placed JOIN (SELECT i, j, min(origin) AS origin FROM reach GROUP BY i, j) USING (i, j)
GROUP BY ALL
"""


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requested coordinates per day and trailing week, to budget API calls."""
    return demand.approx_distinct_locations(
        read_table(spark, data_dir, "location_requests")
    )


def approx_most_requested_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently requested station keys, as candidates for caching."""
    return demand.approx_most_requested_stations(
        read_table(spark, data_dir, "station_requests")
    )
