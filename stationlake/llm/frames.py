"""Helpers for running Arrow and NumPy code on Spark and for storing intermediate tables."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake.operators.keyed import JoinType, fits_broadcast, skew_join
from stationlake.session import map_partitions, new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

_BATCH_BYTES = 2**20
_BYTES_PER_ROW = 512
_MAX_BROADCAST_BYTES = 32 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping null ids and filling null text with ''."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which yields the columns of `schema` in order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        # Each running task holds several batches off-heap, at 64 MB each by default.
        conf.set(_ARROW_BATCH_SETTING, "8m")

    def cast_column(column: pa.Array | np.ndarray | list, field: pa.Field) -> pa.Array:
        if isinstance(column, pa.Array):
            return column.cast(field.type)
        return pa.array(column, field.type)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(cast_column, columns, arrow_schema)), schema=arrow_schema
                )
        _release_memory()

    return map_partitions(df, process_partition, schema)


def _release_memory() -> None:
    """Release freed Arrow and NumPy memory to the OS, so the worker does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to batches containing about one megabyte of `text` each."""
    return map_batches(
        df, lambda batches: map(func, split_batches_by_size(batches)), schema
    )


def split_batches_by_size(
    batches: Batches, target_bytes: int = _BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries by `text` size to keep intermediate arrays small."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        yield from _split_batch_by_key(batch, (sizes.cumsum() - sizes) // target_bytes)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group by the integer column `key` and stream each group through `func`, sorted by `order`.

    Many groups share an Arrow batch, which makes small groups far cheaper than with `applyInArrow`.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_batch_by_key(batch, batch[key].to_numpy())
        )
        for _, group in groupby(chunks, lambda chunk: chunk[key][0]):
            yield from func(group)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order), process_partition, schema
    )


def _split_batch_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Batches:
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
        if end > start:
            yield batch.slice(start, end - start)


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Broadcast plain `arguments` and return a getter caching `build(*arguments)` per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_build


def join_side_table(
    df: DataFrame, side: DataFrame, on: str | Sequence[str], how: JoinType
) -> DataFrame:
    """Join wide rows to a narrow, stored table, broadcasting it if small to avoid a shuffle."""
    can_broadcast = fits_broadcast(side, _MAX_BROADCAST_BYTES)
    join_keys = [on] if isinstance(on, str) else on
    return skew_join(df, F.broadcast(side) if can_broadcast else side, join_keys, how)


class ScratchSpace:
    """A temporary directory on shared storage for intermediate tables, deleted on context exit.

    Like a checkpoint, a table stored here survives executor loss. It is also compressed and
    supports column pruning.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "corpus")
        self._n_tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, computing it once and truncating its lineage."""
        self._n_tables += 1
        path = f"{self._folder}/{self._n_tables}"
        write_table(df, path)
        return self._spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table with small row groups, which suits large binary values.

    Its shuffle files are cleaned up immediately rather than at a later garbage collection.
    """
    options = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
