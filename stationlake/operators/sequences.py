"""Skew-resistant window operators over the ordered rows of each key.

A window partitioned only by key would send a hot key to a single task. These operators split each
key into blocks, such as days, and process the blocks in parallel. Only one or two summary rows
per block are then sorted per key, to propagate results across block boundaries.

Keys must not be null and `order` must be unique within a key. `block` must be non-decreasing in
that order; any such expression gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationlake.functions.columns import ColumnOrName
from stationlake.functions.times import (
    HOUR,
    floor_div,
    micros,
    micros_between,
    time_bucket,
)
from stationlake.operators.keyed import skew_join

_HOURS_PER_BLOCK = 2_000


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Add `previous`: the preceding row of the same key as a struct, or null for the first row."""
    boundary_window = _boundary_window(keys, order)
    previous = F.coalesce("previous", F.lag("_row").over(boundary_window))
    return (
        _with_previous_in_block(df, keys, order, block)
        .withColumn(
            "_lane",
            _boundary_partition_key(F.col("previous").isNull() | F.col("_ends_block")),
        )
        .select(*keys, "_row.*", previous.alias("previous"))
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Add each row's 1-based `position` within its key and the `following` row as a struct."""
    block_keys = [*keys, "_block"]
    blocked = _assign_blocks(df, keys, order, block)
    cross_block_window = _window(keys, ["_block"])
    block_boundaries = (
        blocked.groupBy(*block_keys)
        .agg(F.count("*").alias("n"), F.min("_row").alias("first"))
        .select(
            *block_keys,
            (
                F.sum("n").over(_through_current_row(cross_block_window)) - F.col("n")
            ).alias("_offset"),
            F.lead("first").over(cross_block_window).alias("_after"),
        )
    )
    block_window = _window(block_keys, order)
    return blocked.join(block_boundaries, block_keys).select(
        *df.columns,
        (F.col("_offset") + F.row_number().over(block_window)).alias("position"),
        F.coalesce(F.lead("_row").over(block_window), "_after").alias("following"),
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    continues_run: Callable[[Column, Column], Column],
    min_length: int = 1,
) -> DataFrame:
    """Collapse each maximal run of rows where `continues_run(previous, row)` holds into one row.

    Returns the keys, the run's `first` and `last` rows as structs, and its `length`.
    """
    is_continuation = continues_run(F.col("previous"), F.col("_row"))
    partial_runs = (
        _with_previous_in_block(df, keys, order, block)
        .withColumn(
            "_piece", _run_number(is_continuation, _window([*keys, "_block"], order))
        )
        .groupBy(*keys, "_block", "_piece")
        .agg(
            F.min("_row").alias("first"),
            F.max("_row").alias("last"),
            F.count("*").alias("length"),
            F.max("_ends_block").alias("_ends_block"),
        )
    )
    starts_block = F.col("_piece") == 1
    is_boundary = starts_block | F.col("_ends_block")
    boundary_window = _boundary_window(keys, ["_block", "_piece"])
    return (
        partial_runs.filter(is_boundary | (F.col("length") >= min_length))
        .withColumn("_lane", _boundary_partition_key(is_boundary))
        .withColumn(
            "_joins",
            starts_block
            & continues_run(F.lag("last").over(boundary_window), F.col("first")),
        )
        .withColumn("_run", _run_number(F.col("_joins"), boundary_window))
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .filter(F.col("length") >= min_length)
        .drop("_lane", "_run")
    )


def asof_join_max(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    block: Column,
) -> DataFrame:
    """As-of join each probe to the maximum `value_col` of its key's facts at or before its time.

    Both inputs must have the keys and `time_col`; `block` is an expression of `time_col`. The
    inputs are unioned into one timeline and scanned once, which avoids a pairwise range join.
    """
    join_keys = [*keys, time_col]
    block_keys = [*keys, "_block"]
    timeline = (
        facts.select(*join_keys, value_col)
        .unionByName(
            probes.select(*join_keys, F.lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias(value_col), F.max("_asked").alias("_asked"))
        # A non-nullable block needs no null filter, so both uses below share one scan and shuffle.
        .withColumn("_block", F.coalesce(block, F.lit(0)))
    )
    prior_block_maxima = (
        timeline.groupBy(*block_keys)
        .agg(F.max(value_col).alias(value_col), F.max("_asked").alias("_asked"))
        .withColumn(
            "_carried",
            F.max(value_col).over(_preceding_rows(_window(keys, ["_block"]))),
        )
        .filter("_asked")
        .select(*block_keys, "_carried")
    )
    running_max = F.max(value_col).over(
        _through_current_row(_window(block_keys, [time_col]))
    )
    asof_values = (
        timeline.join(prior_block_maxima, block_keys)
        .select(
            *join_keys, "_asked", F.greatest(running_max, "_carried").alias(value_col)
        )
        .filter("_asked")
        .drop("_asked")
    )
    return skew_join(probes, asof_values, join_keys, "left")


def with_hourly_lags(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lags: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """For each `name: (column, hours)`, add the key's value of that column exactly `hours` earlier.

    Negative hours look ahead. Rows only match rows at the same offset within the hour, so a window
    partition holds at most one row per hour of its block and the padding copied into it.
    """
    bucketed = df.withColumns(
        {
            "_hour": time_bucket(time_col, HOUR),
            "_offset": F.pmod(F.unix_micros(time_col), micros(HOUR)),
        }
    )
    window = _window([*keys, "_offset", "_block"], ["_hour"])
    lag_columns = {
        name: F.first(source_col).over(window.rangeBetween(-hours, -hours))
        for name, (source_col, hours) in lags.items()
    }
    lag_hours = [hours for _, hours in lags.values()]
    return _apply_padded_windows(bucketed, "_hour", lag_hours, lag_columns).drop(
        "_hour", "_offset"
    )


def with_recent_value(
    df: DataFrame,
    keys: Sequence[str],
    hour_col: str,
    source_col: str,
    max_hours: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the key's latest `source_col` in the preceding `max_hours`, or null.

    `hour_col` must be an integer column, and `df` must have at most one row per key and hour.
    """
    lookback_window = _window([*keys, "_block"], [hour_col]).rangeBetween(
        -max_hours, -1
    )
    return _apply_padded_windows(
        df,
        hour_col,
        [max_hours],
        {output_col: F.last(source_col).over(lookback_window)},
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's spans (`first_at`, `last_at`) that overlap or are at most `max_gap` apart.

    `aggregates` must be safe to reapply to their own output, such as a maximum. Spans that start
    in the same `max_gap`-wide time bucket always merge. They are pre-aggregated before the
    shuffle, leaving at most one row per key and bucket regardless of the input size.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *aggregates,
    ]
    window = _window(keys, ["first_at"])
    gap = micros_between(F.max("last_at").over(_preceding_rows(window)), "first_at")
    return (
        spans.groupBy(*keys, time_bucket("first_at", max_gap).alias("_slot"))
        .agg(*agg_exprs)
        .withColumn("_joins", gap <= micros(max_gap))
        .withColumn("_run", _run_number(F.col("_joins"), window))
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )


def _window(keys: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _run_number(is_continuation: Column, window: WindowSpec) -> Column:
    """Number runs from 1. The first row always starts a run, regardless of `is_continuation`."""
    starts_run = ~is_continuation.eqNullSafe(True) | (F.row_number().over(window) == 1)
    return F.count_if(starts_run).over(_through_current_row(window))


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Add `_block` and `_row`, a struct of the non-key columns that sorts by `order`."""
    value_cols = [name for name in df.columns if name not in {*keys, *order}]
    return df.withColumns({"_block": block, "_row": F.struct(*order, *value_cols)})


def _with_previous_in_block(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Add the `previous` row within the block, and flag the last row of each block."""
    block_window = _window([*keys, "_block"], order)
    return _assign_blocks(df, keys, order, block).withColumns(
        {
            "previous": F.lag("_row").over(block_window),
            "_ends_block": F.lead(F.lit(False), default=True).over(block_window),
        }
    )


def _apply_padded_windows(
    df: DataFrame,
    hour_col: str,
    lag_hours: Sequence[int],
    columns: Mapping[str, Column],
) -> DataFrame:
    """Add window columns over `_block`, replicating rows into the blocks whose lags need them."""
    first_block, own_block, last_block = (
        floor_div(F.col(hour_col) + hours, _HOURS_PER_BLOCK)
        for hours in (min(0, *lag_hours), 0, max(0, *lag_hours))
    )
    padded = df.withColumn("_block", F.explode(F.sequence(first_block, last_block)))
    return (
        padded.withColumns(columns).filter(F.col("_block") == own_block).drop("_block")
    )


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Put a key's boundary rows in one partition; the rest are final and keep their own block."""
    return F.when(~is_boundary, F.col("_block"))


def _boundary_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return _window([*keys, "_lane"], order)
