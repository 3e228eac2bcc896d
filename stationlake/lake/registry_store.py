"""Registry persistence: loading, publishing snapshots, and the maintenance job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.feed.payloads import decode_stations
from stationlake.lake.layout import Lake
from stationlake.operators.checked import ValidationResult
from stationlake.operators.coordinates import split_valid_coordinates
from stationlake.operators.keyed import first_per_key, skew_join
from stationlake.registry.documents import (
    export_documents,
    load_folders,
    read_registries,
)
from stationlake.registry.records import (
    dedupe_locations,
    is_cached,
    register_locations,
    resolve_locations,
)
from stationlake.schemas import COORDINATE_KEY, REGISTRY_FIELDS
from stationlake.session import materialize
from stationlake.sources.service import WeatherService

# The leading underscore makes Parquet readers skip the export inside the snapshot directory.
_EXPORT = "_export"


def load_registry(lake: Lake, entries: DataFrame | None = None) -> DataFrame:
    """Load the latest registry snapshot, adding any valid `entries` with new coordinates.

    A lake without a snapshot has an empty registry.
    """
    stored = lake.registry.read()
    return (
        stored
        if entries is None
        else _append_missing_records(stored, dedupe_locations(entries))
    )


def write_registry(lake: Lake, registry: DataFrame) -> None:
    """Publish the registry as a new snapshot, together with its JSON export.

    Both are committed atomically, and earlier snapshots remain readable by version.
    """
    table = lake.registry.pinned()
    (folder,) = table.stage(registry)
    export_documents(table.read_folders([folder]), table.uri_of(f"{folder}/{_EXPORT}"))
    table.publish([folder])


def get_export_path(lake: Lake, version: int | None = None) -> str:
    """Return the path of a snapshot's JSON export, defaulting to the latest version."""
    (folder,) = lake.registry.version(version).folders
    return lake.registry.uri_of(f"{folder}/{_EXPORT}")


def import_registry(
    lake: Lake,
    files: DataFrame,
    folders: Sequence[str] = (),
    entries: DataFrame | None = None,
    strict: bool = False,
) -> ValidationResult:
    """Import records from saved `files`, then from `folders` on disk, and write a new snapshot.

    Records for existing coordinates are left unchanged. Returns the saved records, each with the
    `file_id` of its source file, and the rejected documents. If `strict`, a rejected document
    raises `RejectedRowsError` instead and nothing is written.
    """
    lake = lake.pinned()
    file_result = read_registries(files)
    folder_result = load_folders(lake.spark, folders)
    rejected = file_result.rejected.unionByName(
        folder_result.rejected, allowMissingColumns=True
    )
    candidates = ValidationResult(file_result.accepted, rejected).settle(strict)
    candidates = first_per_key(candidates, COORDINATE_KEY, ["file_id", "pos"])
    if entries is not None:
        candidates = candidates.join(
            dedupe_locations(entries), list(COORDINATE_KEY), "anti"
        )
    candidates = materialize(candidates)
    registry = reduce(
        _append_missing_records,
        [candidates, folder_result.accepted],
        load_registry(lake, entries),
    )
    write_registry(lake, registry)

    content = F.struct("station_meta", "added_to_registry")
    lineage = candidates.select(*COORDINATE_KEY, "file_id", content.alias("offer"))
    with_lineage = skew_join(
        lake.registry.read(), lineage, COORDINATE_KEY, "left", content == F.col("offer")
    )
    return ValidationResult(with_lineage.drop("offer"), rejected)


def update_registry(
    lake: Lake,
    requests: DataFrame,
    service: WeatherService,
    run_time: datetime,
    entries: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Register the requested coordinates, resolve uncached locations, and write a new snapshot.

    Invalid coordinates and failed lookups are reported in `lake.registry_rejects`. If `strict`, a
    failed lookup raises `RejectedRowsError` instead and nothing is written. Returns the saved
    records with `is_new` and `outcome`.
    """
    lake = lake.pinned()
    registered, invalid_requests = register_locations(
        load_registry(lake, entries), requests
    )
    registered = materialize(registered)
    lookups = decode_stations(service.fetch_nearest(registered.filter(~is_cached())))
    updated = materialize(
        resolve_locations(registered, lookups.settle(strict), run_time)
    )

    rejects = _build_rejection_report(invalid_requests, "request").union(
        _build_rejection_report(lookups.rejected, "lookup")
    )
    if entries is not None:
        rejects = rejects.union(
            _build_rejection_report(split_valid_coordinates(entries).rejected, "entry")
        )
    lake.registry_rejects.overwrite(rejects)
    write_registry(lake, updated)
    outcomes = updated.select(*COORDINATE_KEY, "is_new", "outcome")
    return lake.registry.read().join(outcomes, list(COORDINATE_KEY))


def _append_missing_records(stored: DataFrame, others: DataFrame) -> DataFrame:
    new_records = others.select(*REGISTRY_FIELDS).join(
        stored, list(COORDINATE_KEY), "anti"
    )
    return stored.unionByName(new_records)


def _build_rejection_report(rejected: DataFrame, stage: str) -> DataFrame:
    return rejected.selectExpr(*COORDINATE_KEY, f"'{stage}' AS stage", "reason")
