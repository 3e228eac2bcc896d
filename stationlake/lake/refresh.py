"""End-to-end pipeline from the registry and raw responses to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.lake import bronze, gold, silver
from stationlake.lake.layout import Lake
from stationlake.lake.registry_store import load_registry, write_registry


def refresh_lake(
    lake: Lake, responses: DataFrame, entries: DataFrame | None = None
) -> None:
    """Incrementally refresh each layer from its persisted upstream layer.

    `entries` are added to the lake's registry first. Each layer checkpoints its progress, so an
    interrupted run resumes where it left off and a rerun changes no rows.
    """
    lake = lake.pinned()
    if entries is not None:
        write_registry(lake, load_registry(lake, entries))
    bronze.ingest_bronze(lake, lake.registry.read(), responses)
    promote_bronze(lake)


def promote_bronze(lake: Lake) -> None:
    """Propagate new bronze data to silver and gold."""
    silver.sync_silver_from_bronze(lake)
    gold.sync_gold_from_silver(lake)
