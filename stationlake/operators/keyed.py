"""Skew-tolerant top-N selection, deduplication and joins by key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import ColumnOrName
from stationlake.session import materialize, estimate_num_tasks

MAX_BROADCAST_BYTES = 64 * 2**20
_HASH_TABLE_BYTES_PER_ROW = 80
_N_SALTS = 16
_ROWS_PER_RANGE = 1_000_000
_FILTER_WORDS = 2**19

JoinType = Literal["inner", "left", "semi", "anti"]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows per key by `order`, numbered from 1 in the column `rank`.

    Spark applies this limit on both sides of the shuffle (`WindowGroupLimit` in the plan), so a
    hot key shuffles at most `count` rows from each input partition.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank) <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order`, pre-filtering each partition before the shuffle."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with equal keys are exact duplicates."""
    return first_per_key(df, keys, keys)


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition a stored or materialised table by `keys`, sizing partitions by row count.

    A window over these keys then needs no further shuffle, and sorts one range at a time instead of
    a whole input split. Only rows that match on all the keys have to share a partition.
    """
    return df.repartitionByRange(estimate_num_tasks(df, _ROWS_PER_RANGE), *keys)


def skew_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys` and an optional `condition`, letting Spark split hot keys across tasks.

    Adaptive query execution broadcasts a side that is small at runtime, and otherwise splits skewed
    shuffle partitions. It cannot split them if a side is already partitioned by the join keys, as
    it is after an aggregation. Adding a hash of the keys to the join condition prevents that case.
    """
    prefix = "_other_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    other_keys = [prefix + key for key in keys]
    predicates = [f"{key} = {other_key}" for key, other_key in zip(keys, other_keys)]
    predicates.append(f"hash({', '.join(keys)}) = hash({', '.join(other_keys)})")
    on = F.expr(" AND ".join(predicates))
    renamed = other.withColumnsRenamed(dict(zip(keys, other_keys)))
    return df.join(renamed, on if condition is None else on & condition, how).drop(
        *other_keys
    )


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a stored or materialised table to estimate whether it is small enough to broadcast."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _HASH_TABLE_BYTES_PER_ROW
    (n_bytes,) = df.agg(F.sum(row_bytes)).first()
    return (n_bytes or 0) <= max_bytes


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType,
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large table to a much smaller, stored or materialised dimension that is unique on `key`.

    If the dimension is small enough, it is broadcast and `df` is not shuffled. Otherwise `df` is
    salted by the column `spread_by`, and the dimension is replicated for each salt value.
    """
    if fits_broadcast(dimension, max_broadcast_bytes):
        return skew_join(df, F.broadcast(dimension), [key], how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), _N_SALTS))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.expr(f"sequence(0L, {_N_SALTS - 1})"))
    )
    return skew_join(salted, replicated, [key, "_salt"], how).drop("_salt")


def semi_join_on_key(
    df: DataFrame, other: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Return the rows whose `key` occurs in `other`, without fan-out from duplicate keys."""
    distinct_keys = materialize(other.select(key).dropna().distinct())
    return join_dimension(df, distinct_keys, key, "semi", spread_by)


class KeyFilter:
    """A single-hash Bloom filter over a table's keys, bounded in size so it can be broadcast.

    It splits another table without shuffling it, provided the key types match. False positives
    are possible, so an exact join must follow.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        key_hash = f"xxhash64({', '.join(keys)})"
        word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {_FILTER_WORDS})")
        bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
        bitmap = df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        self._bitmap = F.broadcast(materialize(bitmap))
        self._is_set = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df.join(self._bitmap, self._is_set, "semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of `possible`."""
        return df.join(self._bitmap, self._is_set, "anti")
