"""Distributed greedy approximation of the minimum set cover.

The input has one row per membership: a `set_id` and the columns that identify an item. Items
that share sets should sort close together, so that most sets fall within one partition.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.keyed import skew_join
from stationlake.session import map_partitions, materialize, estimate_num_tasks

MEMBERS_PER_TASK = 500_000


def drop_redundant_sets(cover: DataFrame, item: Sequence[str]) -> DataFrame:
    """Iteratively drop redundant sets from a cover's memberships; return the remaining `set_id`s."""
    while True:
        cover = materialize(cover)
        redundant_sets = materialize(_find_redundant_sets(cover, item))
        if redundant_sets.isEmpty():
            return cover.select("set_id").distinct()
        cover = skew_join(cover, redundant_sets, ["set_id"], "anti")


def greedy_set_cover(
    members: DataFrame, item: Sequence[str], members_per_task: int = MEMBERS_PER_TASK
) -> DataFrame:
    """Return the `set_id`s selected by repeatedly taking the set with the most uncovered items.

    Ties are broken by lowest id. Because gains never increase, a set that outranks every set it
    overlaps is selected regardless of other choices. Each task therefore runs the greedy algorithm
    on its own item range, and a set spanning several tasks is selected once they all vote for it.

    `members` is read several times, so it should be stored or materialised.
    """
    selected_sets = members.select("set_id").limit(0)
    while True:
        n_tasks = estimate_num_tasks(members, members_per_task)
        gains = members.groupBy("set_id").agg(F.count("*").alias("gain"))
        partitioned = skew_join(members, gains, ["set_id"]).repartitionByRange(
            n_tasks, *item
        )
        votes = map_partitions(
            partitioned,
            partial(_vote_for_sets, item=item),
            "set_id bigint, gain bigint, votes bigint",
        )
        newly_selected = materialize(
            votes.groupBy("set_id", "gain")
            .agg(F.sum("votes").alias("votes"))
            .where("votes = gain")
            .select("set_id")
        )
        selected_sets = selected_sets.union(newly_selected)
        if n_tasks == 1:
            return selected_sets
        covered = skew_join(members, newly_selected, ["set_id"], "semi").select(*item)
        members = materialize(skew_join(members, covered, item, "anti"))


def _vote_for_sets(
    batches: Iterator[pa.RecordBatch], item: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Vote for the sets that are safe to select in this partition, with one vote per local item.

    A set that spans other partitions cannot be decided locally. Its items are marked as contested,
    and any lower-ranked set containing a contested item is deferred to the next iteration.
    """
    non_empty_batches = [batch for batch in batches if len(batch)]
    if not non_empty_batches:
        return
    members = pa.Table.from_batches(non_empty_batches).sort_by("set_id").to_pandas()
    set_ids, offsets, local_sizes = np.unique(
        members["set_id"], return_index=True, return_counts=True
    )
    items_by_set = np.split(
        members.groupby(list(item)).ngroup().to_numpy(), offsets[1:]
    )
    gains = members["gain"].to_numpy()[offsets]

    queue = list(zip((-gains).tolist(), range(len(gains))))
    heapq.heapify(queue)
    covered, contested = np.zeros((2, len(members)), bool)
    selected = np.zeros(len(gains), bool)
    while queue:
        priority, set_idx = heapq.heappop(queue)
        n_remote = gains[set_idx] - local_sizes[set_idx]
        uncovered = items_by_set[set_idx][~covered[items_by_set[set_idx]]]
        if not uncovered.size:
            continue
        if uncovered.size + n_remote < -priority:
            heapq.heappush(queue, (-(uncovered.size + n_remote), set_idx))
            continue
        selected[set_idx] = not contested[uncovered].any()
        (covered if selected[set_idx] and not n_remote else contested)[uncovered] = True
    yield pa.record_batch(
        {
            "set_id": set_ids[selected],
            "gain": gains[selected],
            "votes": local_sizes[selected],
        }
    )


def _find_redundant_sets(cover: DataFrame, item: Sequence[str]) -> DataFrame:
    """Return sets that are safe to drop together; non-empty whenever any set is redundant.

    Every item retains one of its sets, preferring a set that is the only cover of some item.
    """
    required_sets = (
        cover.groupBy(*item)
        .agg(F.count("*").alias("n_sets"), F.min("set_id").alias("set_id"))
        .where("n_sets = 1")
        .select("set_id", F.lit(True).alias("is_needed"))
        .distinct()
    )
    preferred_set_id = F.coalesce(
        F.min(F.when(F.col("is_needed"), F.col("set_id"))), F.min("set_id")
    )
    retained_sets = (
        skew_join(cover, required_sets, ["set_id"], "left")
        .groupBy(*item)
        .agg(preferred_set_id.alias("set_id"))
        .select("set_id")
        .distinct()
    )
    return skew_join(
        cover.select("set_id").distinct(), retained_sets, ["set_id"], "anti"
    )
