"""Helpers for running streaming queries with an `availableNow` trigger.

Readings can arrive days late, and a watermark would drop them. These jobs therefore keep their
state in lake tables partitioned by day, rather than in Spark's state store: a trigger reads and
rewrites only the affected partitions, and no state accumulates in memory. Batch processing is
idempotent, so Spark can safely replay a micro-batch after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from stationlake.functions.times import HISTORY_SPAN, HOUR, micros, micros_between
from stationlake.lake.layout import Lake


def process_available_batches(
    lake: Lake,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call `process_batch` on each micro-batch of new data since the job's last run, then stop."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: process_batch(batch))
        .option("checkpointLocation", f"{lake.root}/_streams/{job_name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def is_timely() -> Column:
    """Return whether a reading is within its poll's history window, plus a one-hour grace period."""
    return micros_between("datetime", "fetched_at").between(
        0, micros(HISTORY_SPAN + HOUR)
    )
