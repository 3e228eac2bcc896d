"""Pairwise comparison within buckets, tiled into tasks of bounded size.

Each bucket is split into blocks, and a tile consists of one or two blocks. Every candidate pair
falls in exactly one tile. Pairs are never materialized as rows: a tile emits only its results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.frames import Batches, Columns, join_side_table, map_groups
from stationlake.operators.keyed import skew_join
from stationlake.session import materialize

Comparison = Callable[[pa.RecordBatch, int], Iterable[Columns]]


def compare_in_buckets(
    members: DataFrame, payloads: DataFrame, compare: Comparison, schema: str
) -> DataFrame:
    """Call `compare(tile, n_left)` on each tile and return its output rows with the given `schema`.

    `members` has `bucket`, `id`, `load` (the fraction of a block the member occupies) and `settled`.
    Members marked `settled` need not be compared with each other, so their cost is linear. A tile
    contains each member's `bucket` and its row from `payloads`. `compare` should compare the first
    `n_left` rows with the remaining rows or, if there are none, with each other.
    """

    def compare_tile(batches: Batches) -> Iterable[Columns]:
        tile = pa.concat_batches(list(batches))
        n_left = tile["right"].false_count
        has_empty_side = tile["two_blocks"][0].as_py() and n_left in (0, len(tile))
        return () if has_empty_side else compare(tile, n_left)

    tiled = join_side_table(
        payloads, materialize(_assign_tiles(members)), "id", "inner"
    )
    return map_groups(tiled, "tile", compare_tile, schema, order=["right"])


def _assign_tiles(members: DataFrame) -> DataFrame:
    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least("load", F.lit(1.0))).otherwise(0.0))
        )

    is_settled = F.col("settled")
    buckets = members.groupBy("bucket").agg(
        F.count_if(~is_settled).alias("n_open"),
        count_blocks(~is_settled).alias("open_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
    )
    candidate_buckets = buckets.filter(
        "n_open > 1 OR (n_open = 1 AND settled_blocks > 0)"
    )
    blocks = skew_join(members, candidate_buckets, ["bucket"]).selectExpr(
        "bucket",
        "id",
        "n_open",
        """IF(settled, open_blocks + pmod(xxhash64(id), settled_blocks),
              pmod(xxhash64(id), open_blocks)) AS block""",
        "explode(sequence(0, open_blocks + IF(settled, 0, settled_blocks) - 1)) AS partner",
    )
    return blocks.filter("block != partner OR n_open > 1").selectExpr(
        "bucket",
        "id",
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "block > partner AS right",
        "block != partner AS two_blocks",
    )
