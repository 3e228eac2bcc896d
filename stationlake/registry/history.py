"""Change detection and mapping history derived from saved registry versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.times import DAY, floor_div, time_bucket
from stationlake.operators.keyed import join_dimension
from stationlake.operators.sequences import collapse_runs, number_rows
from stationlake.registry.documents import (
    validate_documents,
    extract_document_records,
    filter_saved_documents,
)
from stationlake.schemas import COORDINATE_KEY
from stationlake.session import materialize

_VERSIONS_PER_BLOCK = 10_000


def registry_changes(files: DataFrame) -> DataFrame:
    """Return the coordinates that each version added, removed, resolved, cleared or reassigned.

    Each record is emitted twice: as the new state of its own version and as the old state of the
    next. A single aggregation then pairs the old and new states.
    """

    def build_version_tag(prefix: str, is_new: bool) -> Column:
        return F.struct(
            f"{prefix}file_id", f"{prefix}saved_at", F.lit(is_new).alias("is_new")
        )

    states = _versioned_records(files).select(
        "folder",
        *COORDINATE_KEY,
        "geohash",
        F.inline(
            F.array(
                build_version_tag("", is_new=True),
                build_version_tag("following.", is_new=False),
            )
        ),
    )
    is_new = F.col("is_new")
    old_geohash = F.col("old_geohash")
    new_geohash = F.col("new_geohash")
    change_kind = (
        F.when(~F.col("was_present"), "added")
        .when(~F.col("is_present"), "removed")
        .when(old_geohash.isNull() & new_geohash.isNotNull(), "resolved")
        .when(old_geohash.isNotNull() & new_geohash.isNull(), "cleared")
        .when(old_geohash != new_geohash, "reassigned")
    )
    group_keys = ["file_id", *COORDINATE_KEY, "folder", "saved_at"]
    return (
        states.filter(F.col("file_id").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.bool_or(~is_new).alias("was_present"),
            F.bool_or(is_new).alias("is_present"),
            F.max(F.when(~is_new, F.col("geohash"))).alias("old_geohash"),
            F.max(F.when(is_new, F.col("geohash"))).alias("new_geohash"),
        )
        .select(*group_keys, change_kind.alias("change_kind"), old_geohash, new_geohash)
        .filter(F.col("change_kind").isNotNull())
    )


def registry_mapping_history(files: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of coordinate-to-station mappings.

    Consecutive versions that map a coordinate to the same station form one validity period.
    """

    def continues_run(previous: Column, current: Column) -> Column:
        is_consecutive = current["position"] == previous["position"] + 1
        return is_consecutive & (current["geohash"] == previous["geohash"])

    resolved = _versioned_records(files).filter(F.col("geohash").isNotNull())
    bucket = floor_div(F.col("position"), _VERSIONS_PER_BLOCK)
    periods = collapse_runs(
        resolved, ["folder", *COORDINATE_KEY], ["position"], bucket, continues_run
    )
    return periods.selectExpr(
        "first.file_id AS first_file_id",
        *COORDINATE_KEY,
        "folder",
        "first.geohash",
        "first.saved_at AS valid_from",
        "last.following.saved_at AS valid_to",
        "length AS n_versions",
    )


def _versioned_records(files: DataFrame) -> DataFrame:
    """Return the records of all valid versions, with each version's `position` and `following`."""
    items = validate_documents(filter_saved_documents(files)).accepted
    versions = items.filter("pos IS NULL OR pos = 0").drop("pos", "item")
    bucket = time_bucket("saved_at", DAY)
    numbered_versions = number_rows(
        versions, ["folder"], ["saved_at", "file_id"], bucket
    )
    records = extract_document_records(items).select(
        "file_id", *COORDINATE_KEY, "station_meta.geohash"
    )
    # Size estimates from compressed files make the records look small enough to broadcast, which
    # would concentrate them in the few tasks that hold the versions. Use the measured size of the
    # versions to choose the join strategy instead.
    return join_dimension(
        records, materialize(numbered_versions), "file_id", "inner", spread_by="lon"
    )
