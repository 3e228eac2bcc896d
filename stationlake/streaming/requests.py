"""Streaming jobs for users' location requests.

Each job processes all available data and returns its table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import BoundingBox, canonical_coordinate
from stationlake.functions.times import (
    DAY,
    MINUTE,
    floor_div,
    micros,
    shift_timestamp,
    utc_day,
)
from stationlake.lake.layout import Lake
from stationlake.operators.coordinates import (
    split_valid_coordinates,
    filter_valid_coordinates,
)
from stationlake.operators.keyed import deduplicate_by_key, skew_join
from stationlake.operators.sequences import asof_join_max
from stationlake.operators.stations import find_nearest_stations
from stationlake.schemas import COORDINATE_KEY
from stationlake.session import materialize
from stationlake.sources.service import is_success
from stationlake.streaming.triggers import process_available_batches

MAX_WAIT = 10 * MINUTE
# One-degree grid cells are hashed into this many partitions, spreading a busy country across all.
_N_AREAS = 32


def stream_register_locations(
    lake: Lake, requests: DataFrame, registry: DataFrame, stations: DataFrame
) -> DataFrame:
    """Maintain one record, with its nearest station, per requested coordinate not in the registry.

    Each coordinate is resolved once. A late-arriving request only updates its `first_requested`.
    Records are partitioned by `area` and sorted by coordinate, so a trigger reads only the
    partitions of its own requests, and filters those and the registry to their bounding box.
    """
    station_locations = stations.select("station_ord", "geohash", *COORDINATE_KEY)
    area = F.pmod(F.xxhash64(F.floor("lat"), F.floor("lon")), _N_AREAS)

    def process_batch(batch: DataFrame) -> None:
        table = lake.new_locations.pinned()
        valid, invalid = split_valid_coordinates(batch)
        lake.invalid_requests.append_new(
            _with_utc_day(invalid, "requested_at"), ["request_id"]
        )
        requested = materialize(
            valid.withColumns(canonical_coordinate())
            .groupBy(*COORDINATE_KEY)
            .agg(F.min("requested_at").alias("asked_at"))
        )
        bounds = requested.agg(
            F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")
        ).first()
        in_bounds = BoundingBox(bounds[:2], bounds[2:]).contains()
        existing = table.read(table.days_of(requested.withColumn("area", area))).filter(
            in_bounds
        )
        changes = materialize(
            skew_join(
                requested,
                registry.filter(in_bounds).select(*COORDINATE_KEY),
                COORDINATE_KEY,
                "anti",
            )
            .join(existing, list(COORDINATE_KEY), "left")
            .filter("first_requested IS NULL OR asked_at < first_requested")
        )
        inserts = changes.filter("first_requested IS NULL").select(
            *COORDINATE_KEY, "asked_at"
        )
        updates = changes.filter("first_requested IS NOT NULL")
        upserts = (
            find_nearest_stations(inserts, station_locations)
            .unionByName(updates, allowMissingColumns=True)
            .selectExpr(
                *COORDINATE_KEY, "asked_at AS first_requested", "geohash", "distance_km"
            )
        )
        # Rewrite only the partitions that contain updates; append to the others.
        areas_to_rewrite = table.days_of(updates)
        updated_keys = updates.select(*COORDINATE_KEY)
        unchanged = skew_join(
            table.read(areas_to_rewrite), updated_keys, COORDINATE_KEY, "anti"
        )
        table.replace_days(
            unchanged.unionByName(upserts.withColumn("area", area)), areas_to_rewrite
        )

    process_available_batches(lake, "new_locations", requests, process_batch)
    return lake.new_locations.read().drop("area")


def stream_match_lookups(
    lake: Lake, requests: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Match each valid request to its coordinate's first successful lookup within ten minutes.

    Either side may arrive first, so both are stored. A trigger recomputes the matches for the
    days that its own requests and responses can affect.
    """
    valid_requests = filter_valid_coordinates(requests).selectExpr(
        "request_id", *COORDINATE_KEY, "requested_at AS time"
    )
    successful_lookups = lookups.filter(is_success()).selectExpr(
        "lookup_id", *COORDINATE_KEY, "fetched_at AS time"
    )

    def process_batch(batch: DataFrame) -> None:
        matches = lake.lookup_matches.pinned()
        responses = lake.lookup_answers
        new_responses = deduplicate_by_key(
            batch.filter("lookup_id IS NOT NULL"), ["lookup_id"]
        )
        new_responses = _with_utc_day(new_responses, "time").withColumnRenamed(
            "time", "fetched_at"
        )
        responses.append_new(new_responses, ["lookup_id"])

        lookback_bounds = F.explode(
            F.array(shift_timestamp("time", -MAX_WAIT), "time")
        ).alias("time")
        affected_days = matches.days_of(
            _with_utc_day(batch.select(lookback_bounds), "time")
        )
        next_days = {str(date.fromisoformat(day) + DAY) for day in affected_days}
        request_cols = ["request_id", *COORDINATE_KEY, "requested_at"]
        new_requests = batch.filter("request_id IS NOT NULL").withColumnRenamed(
            "time", "requested_at"
        )
        affected_requests = (
            matches.read(affected_days)
            .select(*request_cols)
            .union(new_requests.select(*request_cols))
            .distinct()
        )
        matched = match_lookups(
            affected_requests, responses.read(affected_days | next_days)
        )
        matches.replace_days(_with_utc_day(matched, "requested_at"), affected_days)

    process_available_batches(
        lake,
        "lookup_matches",
        valid_requests.unionByName(successful_lookups, allowMissingColumns=True),
        process_batch,
    )
    return lake.lookup_matches.read().select("request_id", "lookup_id", "wait_micros")


def match_lookups(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the `lookup_id` and `wait_micros` of the first response within ten minutes, if any.

    This is an as-of join on negated timestamps, which avoids a many-to-many join between the
    requests and responses of a frequently requested coordinate.
    """
    left = requests.withColumn("countdown", -F.unix_micros("requested_at"))
    right = responses.withColumn("countdown", -F.unix_micros("fetched_at")).withColumn(
        "next", F.struct("countdown", F.bitwise_not("lookup_id").alias("inverse_id"))
    )
    time_bucket = floor_div(F.col("countdown"), micros(MAX_WAIT))
    wait_micros = F.col("countdown") - F.col("next.countdown")
    within_max_wait = wait_micros <= micros(MAX_WAIT)
    return asof_join_max(
        left, right, COORDINATE_KEY, "countdown", "next", time_bucket
    ).select(
        *requests.columns,
        F.when(within_max_wait, F.bitwise_not("next.inverse_id")).alias("lookup_id"),
        F.when(within_max_wait, wait_micros).alias("wait_micros"),
    )


def _with_utc_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("utc_day", utc_day(time_col))
