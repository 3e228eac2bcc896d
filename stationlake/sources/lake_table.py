"""Versioned Parquet tables with atomic commits.

An in-place overwrite deletes first, so a job that fails midway would lose data. Instead, every
write is staged in a new folder and then committed as a new version: a small manifest listing the
table's folders. Nothing is ever deleted, so earlier versions stay readable.

Writes use optimistic concurrency control: each commits the version after the one it started from.
If another job has already committed that version, the write raises `FileExistsError` and leaves the
table unchanged, so the job can be retried.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.keyed import repartition_by_key_range, skew_join
from stationlake.sources.storage import Folder
from stationlake.sources.tables import empty_table

# Compact a partition's folders into one when this many accumulate at the same compaction level.
_APPENDS_PER_FOLD = 16
_FOLDED = "folded-"


class TableVersion(NamedTuple):
    """A table snapshot. `upstream` is the version of the source table it was derived from."""

    number: int
    folders: list[str]
    upstream: int


class LakeTable:
    """A table stored under `uri`, optionally partitioned by the date column `day`.

    Any other low-cardinality column can also be the partition column. Each file is sorted by
    `order`, which enables data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str,
        day: str | None = None,
        order: Sequence[str] = (),
        **write_options: str,
    ):
        self.spark = spark
        self.schema = schema
        self.day = day
        self.order = order
        self.write_options = write_options
        self.folder = Folder(spark, uri)
        self._empty = empty_table(spark, schema)
        self._pin: TableVersion | None = None

    def pinned(self) -> LakeTable:
        """Return the table pinned to its current snapshot, seeing only its own later writes.

        A read-modify-write operation should read and write through the same pinned table.
        """
        if self._pin:
            return self
        table = copy.copy(self)
        table._pin = self.version()
        return table

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, by default the pinned or latest one. Version 0 is empty."""
        if number is None and self._pin:
            return self._pin
        if number is None:
            latest_manifest = self.folder.last_name("_versions/*.json")
            number = (
                int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
            )
        if number == 0:
            return TableVersion(0, [], 0)
        return TableVersion(
            **json.loads(self.folder.read_text(_version_file_path(number)))
        )

    def read(
        self, days: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, or only the partitions in `days`. An unwritten table is empty."""
        folders = self.version(version).folders
        if days is not None:
            folders = [name for name in folders if _parse_partition_value(name) in days]
        return self.read_folders(folders)

    def read_added(self, since: int, until: int) -> DataFrame:
        """Read the rows appended after version `since`, up to and including version `until`."""
        referenced = {
            name
            for n in range(since + 1, until + 1)
            for name in self.version(n).folders
        }
        added = referenced - {*self.version(since).folders}
        return self.read_folders({name for name in added if _FOLDED not in name})

    def stored_days(self, version: int | None = None) -> set[str]:
        """Return the values of the non-empty partitions, with dates in ISO format."""
        return {_parse_partition_value(name) for name in self.version(version).folders}

    def changed_days(self, since: int) -> set[str]:
        """Return the partitions that were written or dropped after version `since`."""
        changed = {*self.version().folders} ^ {*self.version(since).folders}
        return {_parse_partition_value(name) for name in changed}

    def days_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in `df`. Low cardinality keeps the result small."""
        days = df.select(self.day).distinct().select(F.col(self.day).cast("string"))
        return {day for (day,) in days.collect()}

    def unused_folders(self, keep_from: int) -> list[str]:
        """List the URIs used only by versions before `keep_from`, for a retention job to expire.

        Retain at least the `upstream` version of every downstream table.
        """
        if keep_from > self.version().number:
            raise ValueError("the newest version must be kept")
        old_folders = {
            name for number in range(keep_from) for name in self.version(number).folders
        }
        return sorted(
            map(self.uri_of, old_folders - {*self.version(keep_from).folders})
        )

    def overwrite(self, df: DataFrame, upstream: int | None = None) -> None:
        """Replace all rows with `df`."""
        self.pinned().publish(self.stage(df), upstream)

    def append(self, df: DataFrame, upstream: int | None = None) -> None:
        """Append `df` to the table."""
        self.replace_days(df, (), upstream)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[str],
        upstream: int | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Drop the partitions in `days` and append `df` in a single commit.

        Other partitions are not read or rewritten, except by compaction.
        """
        table = self.pinned()
        retained = [
            name
            for name in table.version().folders
            if _parse_partition_value(name) not in days
        ]
        table.publish([*retained, *table.stage(df, rebalance=rebalance)], upstream)
        table._fold_appends()

    def drop_days(self, days: Collection[str]) -> None:
        """Drop the partitions in `days` without deleting their files."""
        table = self.pinned()
        table.publish(
            [
                name
                for name in table.version().folders
                if _parse_partition_value(name) not in days
            ]
        )

    def append_new(
        self, df: DataFrame, key: Sequence[str], upstream: int | None = None
    ) -> None:
        """Append the rows whose `key` is not already in their partition. This is idempotent."""
        table = self.pinned()
        if table.version().folders:
            df = skew_join(df, table.read(table.days_of(df)).select(*key), key, "anti")
        table.append(df, upstream)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        upstream: int | None = None,
    ) -> None:
        """Rewrite the partitions in `df` by applying `merge_fn` to their existing and new rows.

        If the table has an `order`, the input is range-partitioned by `day` and `order`, and the
        result is written without rebalancing. Each row is then shuffled only once, provided that
        `merge_fn` groups by those columns.
        """
        table = self.pinned()
        days = table.days_of(df) if table.version().folders else set()
        combined = table.read(days).unionByName(df, allowMissingColumns=True)
        if self.order:
            combined = repartition_by_key_range(
                combined, [self.day, *self.order] if self.day else self.order
            )
        table.replace_days(merge_fn(combined), days, upstream, rebalance=not self.order)

    def stage(
        self, df: DataFrame, prefix: str = "", *, rebalance: bool = True
    ) -> list[str]:
        """Write `df` without committing it, and return the names of the staged folders.

        Rebalancing evens out file sizes: a large partition is split across tasks, and a small one
        gets a single file. Data that is already evenly range-partitioned by day doesn't need it.
        """
        name = f"write={prefix}{uuid.uuid4()}"
        partition_cols = [self.day] if self.day else []
        df = df.selectExpr(*self._empty.columns)
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        if self.order:
            df = df.sortWithinPartitions(*partition_cols, *self.order)
        df.write.options(**self.write_options).partitionBy(partition_cols).parquet(
            self.uri_of(name)
        )
        if not self.day:
            return [name]
        return [
            f"{name}/{partition_dir}"
            for partition_dir in self.folder.names(f"{name}/{self.day}=*")
        ]

    def publish(
        self, folders: list[str], upstream: int | None = None, *, always: bool = False
    ) -> None:
        """Commit `folders` as the next version. No-op commits are skipped unless `always` is set."""
        current = self.version()
        upstream = current.upstream if upstream is None else upstream
        if always or (folders, upstream) != (current.folders, current.upstream):
            new_version = TableVersion(current.number + 1, folders, upstream)
            self.folder.publish_text(
                _version_file_path(new_version.number),
                json.dumps(new_version._asdict()),
            )
            self._pin = self._pin and new_version

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given table folders, whether committed or only staged."""
        if not folders:
            return self._empty
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder.uri)
        return reader.parquet(*map(self.uri_of, sorted(folders))).selectExpr(
            *self._empty.columns
        )

    def uri_of(self, folder: str) -> str:
        """Return the full URI of one of the table's folders."""
        return f"{self.folder.uri}/{folder}"

    def _fold_appends(self, level: int = 0) -> None:
        """Compact each partition's folders at compaction `level` once they reach the threshold."""
        folders = self.version().folders
        candidates = [name for name in folders if name.count(_FOLDED) == level]
        folder_counts = Counter(map(_parse_partition_value, candidates))
        if to_compact := {
            name
            for name in candidates
            if folder_counts[_parse_partition_value(name)] >= _APPENDS_PER_FOLD
        }:
            compacted = self.stage(self.read_folders(to_compact), _FOLDED * (level + 1))
            self.publish(
                [*(name for name in folders if name not in to_compact), *compacted]
            )
            self._fold_appends(level + 1)


def _version_file_path(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
