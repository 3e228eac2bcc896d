"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Implemented entirely with DataFrame expressions. Shard boundaries are computed from narrow
columns, and the full documents are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.frames import join_side_table
from stationlake.session import materialize

_PLACEMENT_COLUMNS = ("shard", "slot", "curve_index")
_MAX_INDEX_BITS = 62


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index` and a zero-based `shard` column to `docs`.

    Dimensions can have any orderable type and are quantised by exact rank into 2^`bits` cells.
    Shards are contiguous ranges of (`curve_index`, `doc_id`), so a skewed value spans several
    shards. Shard row counts differ by at most one. With a positive integer `weight`, each shard's
    total weight instead differs from the mean by less than the maximum row weight.

    Nulls sort first, including in `doc_id`. Duplicate rows are adjacent and may be split across
    shards to keep them balanced. Existing `shard`, `slot` and `curve_index` columns are dropped.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) <= _MAX_INDEX_BITS:
        raise ValueError(
            f"need a shard, and from 1 to {_MAX_INDEX_BITS} bits in all dimensions"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    source = docs.drop(*_PLACEMENT_COLUMNS).select(
        F.struct("*").alias("row"), weight.alias("weight")
    )

    cells = source
    for axis, dimension in zip(axes, dimensions):
        value = F.col("row")[dimension]
        cells = _with_cell_index(
            cells,
            axis,
            value,
            _compute_weighted_boundaries(source, value, F.lit(1), 2**bits),
            2**bits,
        )
    indexed_df = with_hilbert_index(cells, axes, bits)
    indexed_df = indexed_df.withColumn("place", F.struct("curve_index", "row.doc_id"))
    boundaries = materialize(
        _compute_weighted_boundaries(
            indexed_df, F.col("place"), F.col("weight"), n_shards
        )
    )
    sharded_df = _block_filter_pushdown(
        _with_cell_index(indexed_df, "shard", F.col("place"), boundaries, n_shards),
        "shard",
    )
    tied_keys = boundaries.filter("n_rows > 1").selectExpr(
        "key AS place", "before", "total"
    )
    if not tied_keys.isEmpty():
        sharded_df = _split_ties(sharded_df, tied_keys, n_shards)
    return sharded_df.select("row.*", "curve_index", "shard")


def write_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], n_shards: int, **options
) -> None:
    """Write the output of `assign_shards` to a new directory in curve order, then a manifest.

    Large shards span multiple files. For each `file`, the manifest records `shard`, `first_slot`,
    `n_rows`, and the minimum (`least`) and maximum (`greatest`) of every dimension.
    """
    spark = docs.sparkSession
    sort_columns = ("shard", "curve_index", "doc_id")
    sharded_df = assign_shards(docs, dimensions, n_shards, **options)
    if docs.isEmpty():
        # A partitioned write of an empty DataFrame creates no files, which would lose the schema.
        sharded_df.limit(0).write.parquet(f"{path}/data")
    else:
        sorted_df = sharded_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        sorted_df.write.partitionBy("shard").parquet(f"{path}/data", compression="zstd")

    stored_df = _read_stored_rows(spark, path)
    values = {name: F.col("row")[name] for name in dimensions}
    file_stats = stored_df.groupBy("file", "row.shard").agg(
        F.count("*").alias("n_rows"),
        F.min(F.struct("row.curve_index", "row.doc_id")).alias("first"),
        F.struct(*(F.min(value).alias(name) for name, value in values.items())).alias(
            "least"
        ),
        F.struct(*(F.max(value).alias(name) for name, value in values.items())).alias(
            "greatest"
        ),
    )
    shard_window = Window.partitionBy("shard").orderBy("first", "file")
    manifest = file_stats.withColumn(
        "first_slot", F.sum("n_rows").over(shard_window) - F.col("n_rows")
    )
    manifest.drop("first").write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of files and their min/max statistics written by `write_shards`."""
    return spark.read.parquet(f"{path}/manifest")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read sharded documents, adding `slot`, each row's zero-based position within its shard."""
    first_slots = read_manifest(spark, path).select("file", "first_slot")
    joined_df = join_side_table(
        _read_stored_rows(spark, path), first_slots, "file", "inner"
    )
    return joined_df.selectExpr("row.*", "first_slot + row_index AS slot")


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the `axes` columns, whose values must be below 2^`bits`, with their `curve_index`.

    This follows Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and
    axis swaps, interleave the bits, and decode them as a Gray code.
    """
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            is_set = f"bit_get({axis}, {level}) = 1"
            swap_mask = f"({first_axis} ^ {axis}) & {low_mask}"
            updates = {axis: f"{axis} ^ IF({is_set}, 0, {swap_mask})"}
            updates[first_axis] = (
                f"{first_axis} ^ IF({is_set}, {low_mask}, {swap_mask})"
            )
            df = df.withColumns(
                {name: F.expr(expression) for name, expression in updates.items()}
            )

    interleaved_bits = (
        F.shiftleft(
            F.bit_get(axis, F.lit(level)).cast("long"), level * len(axes) + bit_offset
        )
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn(
        "curve_index", reduce(lambda a, b: a.bitwiseOR(b), interleaved_bits)
    )
    for power in range((bits * len(axes) - 1).bit_length()):
        decoded = F.expr(f"curve_index ^ shiftright(curve_index, {2**power})")
        df = df.withColumn("curve_index", decoded)
    return _block_filter_pushdown(df.drop(*axes), "curve_index")


def _compute_weighted_boundaries(
    df: DataFrame, key: Column, weight: Column, n_cells: int
) -> DataFrame:
    """Compute the boundary keys that split the total weight into `n_cells` equal parts.

    Each `key` is returned with the number of boundaries it covers (`n_cuts`), its `n_rows`, the
    cumulative weight `before` it and the `total` weight. Key ranges are summed in parallel, so only
    one subtotal per range is shuffled to a single task.
    """
    weights = df.groupBy(key.alias("key")).agg(
        F.sum(weight).alias("weight"), F.count("*").alias("n_rows")
    )
    partitioned_df = weights.repartitionByRange("key")
    ranges = materialize(partitioned_df.withColumn("part", F.spark_partition_id()))
    partition_stats = ranges.groupBy("part").agg(
        F.sum("weight").cast("decimal(20)").alias("subtotal")
    )
    partition_stats = partition_stats.selectExpr(
        "part",
        "sum(subtotal) OVER (ORDER BY part) - subtotal AS offset",
        "sum(subtotal) OVER () AS total",
    )
    cumulative_df = ranges.join(partition_stats, "part").withColumn(
        "before",
        F.expr("offset + sum(weight) OVER (PARTITION BY part ORDER BY key) - weight"),
    )
    n_cuts = f"(before + weight) * {n_cells} div total - before * {n_cells} div total"
    boundaries = cumulative_df.selectExpr(
        "key", f"int({n_cuts}) AS n_cuts", "n_rows", "before", "total"
    )
    return boundaries.filter("n_cuts > 0")


def _split_ties(
    sharded_df: DataFrame, tied_keys: DataFrame, n_shards: int
) -> DataFrame:
    """Distribute rows that share a boundary sort key (`place`) across the shards the key spans.

    Rows are counted per input partition, so even a heavily skewed key is never shuffled to a
    single task. There is at most one tied key per shard, which bounds the broadcast size.
    """
    tied_keys = F.broadcast(tied_keys)
    tied_df = materialize(
        sharded_df.join(tied_keys, "place").withColumn("part", F.spark_partition_id())
    )
    partition_stats = tied_df.groupBy("place", "part").agg(
        F.sum("weight").alias("size")
    )
    partition_stats = partition_stats.selectExpr(
        "place",
        "part",
        "sum(size) OVER (PARTITION BY place ORDER BY part) - size AS offset",
    )
    running_weight = "sum(weight) OVER (PARTITION BY place, part ORDER BY weight ROWS UNBOUNDED PRECEDING)"
    shard = F.expr(
        f"int((before + offset + {running_weight} - weight) * {n_shards} div total)"
    )
    # Tied rows have no deterministic order, so a retried task could assign them different shards.
    reassigned_df = materialize(
        tied_df.join(partition_stats, ["place", "part"]).withColumn("shard", shard)
    )
    return sharded_df.join(tied_keys, "place", "anti").unionByName(
        reassigned_df.select(*sharded_df.columns)
    )


def _with_cell_index(
    df: DataFrame, output_col: str, key: Column, boundaries: DataFrame, n_cells: int
) -> DataFrame:
    """Add the number of `boundaries` below `key`, using binary search with a projection per step."""
    exploded_df = boundaries.select(
        F.explode(F.array_repeat(F.struct("key"), F.col("n_cuts")))
    )
    boundary_array = materialize(
        exploded_df.agg(F.sort_array(F.collect_list("col")).alias("cuts"))
    ).scalar()
    df = df.withColumns(
        {
            output_col: F.lit(0),
            "cuts": boundary_array,
            "key": F.struct(key.alias("key")),
        }
    )
    for power in reversed(range((n_cells - 1).bit_length())):
        step = f"IF(get(cuts, {output_col} + {2**power - 1}) < key, {2**power}, 0)"
        df = df.withColumn(output_col, F.expr(f"{output_col} + {step}"))
    return df.drop("cuts", "key")


def _block_filter_pushdown(df: DataFrame, col_name: str) -> DataFrame:
    """Pass a column through a no-op generator to prevent filter pushdown on it.

    The column is computed in steps that each reference the previous one several times. Catalyst
    would inline them all into a pushed-down filter or join, growing the plan exponentially.
    """
    return df.withColumn(col_name, F.explode(F.array(col_name)))


def _read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(f"{path}/data")
    metadata = df.metadataColumn("_metadata")
    return df.select(
        F.struct(*(df[index] for index in range(len(df.columns)))).alias("row"),
        F.concat(F.lit("shard="), "shard", F.lit("/"), metadata["file_name"]).alias(
            "file"
        ),
        metadata["row_index"].alias("row_index"),
    )
