"""Bulk loading and export of registry JSON documents (`{"items": [...]}`).

An export is a folder with a fixed number of these documents and a `parts.json` manifest.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import canonical_coordinate
from stationlake.functions.records import (
    read_record,
    split_json_array_field,
    write_json,
)
from stationlake.operators.checked import ValidationResult
from stationlake.operators.keyed import first_per_key, skew_join
from stationlake.schemas import COORDINATE_KEY, REGISTRY_FIELDS, REGISTRY_ITEM_SCHEMA
from stationlake.session import materialize
from stationlake.sources.storage import Folder
from stationlake.sources.tables import empty_table

DOCUMENT_NAME = "registry.json"
MANIFEST_NAME = "parts.json"
EXPORT_PARTS = 16


def validate_documents(files: DataFrame) -> ValidationResult:
    """Return one row per `item` (with its `pos`) in valid files, and one row per rejected file.

    The rejection reason is 'not_json', 'no_items' or 'bad_item'; one invalid item rejects the whole
    file. A valid file with an empty array yields one row with a null item. Each file is split by a
    single task, then its items are rebalanced across partitions and validated as rows.
    """
    file_columns = [name for name in files.columns if name != "file_text"]
    file_error = F.when(~F.col("is_json"), "not_json").when(
        F.col("elements").isNull(), "no_items"
    )
    item_error = F.when(F.col("pos").isNotNull() & F.col("item").isNull(), "bad_item")
    validated = materialize(
        # Filters cannot be pushed down through a generator, so each file is parsed exactly once.
        files.select(
            *file_columns,
            F.inline(F.array(split_json_array_field("file_text", "items"))),
        )
        .withColumn("fault", file_error)
        .select(
            *file_columns,
            "fault",
            F.posexplode_outer("elements").alias("pos", "element"),
        )
        .hint("rebalance")
        .withColumn("item", read_record("element", REGISTRY_ITEM_SCHEMA))
        .select(
            *file_columns,
            "pos",
            "item",
            F.coalesce("fault", item_error).alias("reason"),
        )
    )
    rejected = (
        validated.filter(F.col("reason").isNotNull())
        .select(*file_columns, "reason")
        .distinct()
    )
    return ValidationResult(
        skew_join(validated.drop("reason"), rejected, ["file_id"], "anti"), rejected
    )


def extract_document_records(items: DataFrame) -> DataFrame:
    """Flatten items and deduplicate by `file_id` and coordinate, keeping the lowest `pos`."""
    records = items.filter(F.col("pos").isNotNull()).select("*", "item.*").drop("item")
    records = records.withColumns(canonical_coordinate())
    return first_per_key(records, ["file_id", *COORDINATE_KEY], ["pos"])


def filter_saved_documents(files: DataFrame) -> DataFrame:
    """Keep only completed registry saves, identified by file name."""
    return files.filter(F.col("file_name") == DOCUMENT_NAME).drop("file_name")


def read_registries(files: DataFrame) -> ValidationResult:
    """Read each folder's latest document, with no fallback to an older one if it is rejected."""
    newest_first = [F.desc("saved_at"), F.desc("file_id")]
    latest_files = first_per_key(
        filter_saved_documents(files), ["folder"], newest_first
    )
    items, rejected = validate_documents(latest_files)
    return ValidationResult(extract_document_records(items), rejected)


def load_folders(
    spark: SparkSession, folders: Sequence[str], file_name: str = DOCUMENT_NAME
) -> ValidationResult:
    """Load records from `file_name` in each folder, or from its export parts if that is absent.

    For duplicate coordinates, earlier folders take precedence. A folder with neither a document nor
    an export yields no records. A corrupt or missing part rejects the whole folder.
    """
    files = empty_table(
        spark, "priority int, folder string, file_id string, file_text binary"
    )
    for priority, folder in enumerate(folders):
        for folder_files in _read_document_files(spark, folder, file_name):
            files = files.union(
                folder_files.select(F.lit(priority), F.lit(folder), "path", "content")
            )
    items, rejected = validate_documents(files)
    valid_records = skew_join(
        extract_document_records(items), rejected, ["folder"], "anti"
    )
    records = first_per_key(valid_records, COORDINATE_KEY, ["priority", "file_id"])
    return ValidationResult(
        records.select(*REGISTRY_FIELDS), rejected.select("folder", "reason").distinct()
    )


def load_document(
    spark: SparkSession, folder: str, file_name: str = DOCUMENT_NAME
) -> DataFrame:
    """Load a folder's registry (empty if absent). Raise `RejectedRowsError` if it is corrupt."""
    return load_folders(spark, [folder], file_name).settle(strict=True)


def item_json() -> Column:
    """Serialise a registry record as a JSON document item."""
    return write_json(F.struct(*REGISTRY_FIELDS))


def export_documents(
    registry: DataFrame, folder: str, n_parts: int = EXPORT_PARTS
) -> None:
    """Write the registry to a new folder as `n_parts` documents, then publish the manifest.

    Records are hash-partitioned by coordinate, independently of the registry's size. Items are
    sorted and written one per line, so two exports can be diffed part by part. Lines are streamed
    to the files, so no document is ever held in memory.
    """
    spark = registry.sparkSession
    header = F.format_string(f'{{"part": %d, "of": {n_parts}, "items": [', "id")
    headers = spark.range(n_parts).select(
        F.col("id").alias("part"), header.alias("line")
    )
    part_id = F.pmod(F.xxhash64(*COORDINATE_KEY), n_parts)
    items = registry.select(
        part_id.alias("part"), item_json().alias("line"), *COORDINATE_KEY
    )
    is_last = (
        F.lead("part")
        .over(Window.partitionBy("part").orderBy(*COORDINATE_KEY))
        .isNull()
    )
    suffix = F.when(is_last, "\n]}").when(F.col("lat").isNotNull(), ",").otherwise("")
    lines = (
        headers.unionByName(items, allowMissingColumns=True)
        .withColumn("line", F.concat("line", suffix))
        .sortWithinPartitions("part", *COORDINATE_KEY)
    )
    writer = lines.select("part", "line").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("part").text(folder)
    manifest = {"parts": [f"part={i}" for i in range(n_parts)]}
    Folder(spark, folder).publish_text(MANIFEST_NAME, json.dumps(manifest))


def _read_document_files(
    spark: SparkSession, folder: str, file_name: str
) -> list[DataFrame]:
    """Return up to two DataFrames with the `path` and `content` of a folder's documents."""
    source_dir = Folder(spark, folder)
    if source_dir.is_file():
        raise NotADirectoryError(f"{folder} is a file, not a registry's folder")
    pattern = file_name
    n_expected = len(source_dir.names(file_name))
    if not n_expected and source_dir.names(MANIFEST_NAME):
        parts = json.loads(source_dir.read_text(MANIFEST_NAME))["parts"]
        pattern = f"{{{','.join(parts)}}}/part-*"
        n_expected = len(parts)

    dfs, n_found = [], 0
    if source_dir.names(pattern):
        dfs.append(spark.read.format("binaryFile").load(f"{source_dir.uri}/{pattern}"))
        n_found = dfs[0].count()
    # Spark skips zero-byte files. An empty file or a missing part means the registry is corrupt,
    # so add a placeholder that fails validation.
    if n_found != n_expected:
        dfs.append(
            spark.range(1).select(F.lit(folder), F.lit(b"")).toDF("path", "content")
        )
    return dfs
