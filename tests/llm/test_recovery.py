"""Jobs return the same rows when shuffle files and cached blocks are lost mid-run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import functions as F

from stationlake.llm import jobs
from tests.compare import assert_tables_equal

_POLL_SECONDS = 0.02
_MAX_RUNS = 5


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs().keys():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def run_with_executor_loss(spark, action):
    """Run `action`, simulating executor loss during each Spark job.

    Return its result and whether any stage was retried.
    """
    tracker = spark.sparkContext.statusTracker()
    disrupted_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], _POLL_SECONDS).not_done:
            if new_job_ids := set(tracker.getActiveJobsIds()) - disrupted_job_ids:
                simulate_executor_loss(spark)
                disrupted_job_ids |= new_job_ids
    job_infos = filter(None, map(tracker.getJobInfo, disrupted_job_ids))
    stage_ids = {stage for job in job_infos for stage in job.stageIds}
    stages = filter(None, map(tracker.getStageInfo, stage_ids))
    return future.result(), any(stage.currentAttemptId > 0 for stage in stages)


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_duplicates,
        jobs.substring_removal,
        jobs.embedding_duplicates,
        jobs.hilbert_shards,
        jobs.token_files,
        jobs.language_model_scores,
        jobs.toxicity_scores,
    ],
)
def test_executor_loss_does_not_change_result(spark, small_dir, job):
    def run_job():
        df = job(spark, small_dir)
        array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
        return df.withColumns(
            {name: F.to_json(name) for name in array_columns}
        ).toArrow()

    expected = run_job()
    for _ in range(_MAX_RUNS):
        actual, stage_was_retried = run_with_executor_loss(spark, run_job)
        assert_tables_equal(actual, expected)
        if stage_was_retried:
            return
    pytest.fail("no loss came at a moment when its data was still needed")
