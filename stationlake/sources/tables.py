"""Readers that load the input tables with their declared schemas.

A table is the Parquet file or folder `<name>.parquet` inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.schemas import TABLE_SCHEMAS
from stationlake.sources.storage import Folder

FILE_METADATA_DDL = "path string, length bigint, modified_at timestamp"

_STREAM_OPTIONS = {
    # Split a large backlog into micro-batches, so that an interruption loses little work.
    "maxBytesPerTrigger": str(256 * 2**30),
    # By default, a file whose modification time lags the others by a week would be skipped.
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    if Folder(spark, data_dir).names(f"{name}.parquet"):
        return read_table(spark, data_dir, name)
    return empty_table(spark, TABLE_SCHEMAS[name])


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a table's current files as `FILE_METADATA_DDL` rows, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(f"{data_dir}/{name}.parquet")
    return files.selectExpr(
        "_metadata.file_path AS path", "length", "modificationTime AS modified_at"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**_STREAM_OPTIONS)
    # A plain streaming source path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with `schema` that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
