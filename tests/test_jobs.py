"""Test each named job against its reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from stationlake.cli import discover_jobs
from tests.compare import assert_tables_equal, run_sql
from tests.samples import executed_plan

JOBS = discover_jobs()
# Operators that compare all pairs of rows, or that call Python row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
SILVER_REPORTS = (
    """location_observations station_history unknown_stations recent_history
    hourly_coverage fill_hourly_gaps implausible_readings stuck_sensors neighbour_check
    regional_metrics local_day_metrics rolling_metrics wind_rose daily_extremes
    apparent_temperature degree_days temperature_spells location_daily_exposure
    interpolate_location_temperature excess_cases""".split()
)


@pytest.fixture(scope="module", autouse=True)
def intermediate_plans_are_checked_too(spark):
    """Check the plan at each checkpoint and write, since the final plan does not include them."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: write(assert_scalable_plan(df)))
        )
        yield


def assert_scalable_plan(df):
    plan = executed_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


def get_reference_sql(job_name):
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def runs(request, spark):
    """Run the selected jobs concurrently to save time and yield the data directory and futures."""
    data_dir = request.getfixturevalue(request.param)

    def run_job(name):
        return assert_scalable_plan(JOBS[name](spark, data_dir)).toArrow()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames and item.callspec.params["runs"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_has_scalable_plan_and_matches_reference_sql(runs, name):
    data_dir, futures = runs
    table = futures[name].result()
    if sql := get_reference_sql(name):
        assert_tables_equal(table, run_sql(data_dir, sql))


def test_reports_read_stored_silver_without_deduplicating_again(
    spark, awkward_dir, lake
):
    JOBS["stream_silver_upsert"](spark, awkward_dir, lake_root=lake.root)

    def check_report(name):
        result_df = JOBS[name](spark, awkward_dir, lake_root=lake.root)
        assert not re.search(
            r"readings\.parquet|fetched_at#\d+ DESC", executed_plan(result_df)
        )
        assert_tables_equal(
            result_df.toArrow(), run_sql(awkward_dir, get_reference_sql(name))
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        list(pool.map(check_report, SILVER_REPORTS))


def test_gold_starts_empty_when_every_reading_is_new(spark, small_dir, lake):
    options = {"lake_root": lake.root, "last_refresh": datetime(1980, 1, 1, tzinfo=UTC)}
    all_inserted_sql = f"SELECT * REPLACE ('inserted' AS refresh_action) FROM ({get_reference_sql('refresh_gold')})"
    for _ in range(2):
        refreshed_df = JOBS["refresh_gold"](spark, small_dir, **options)
        assert_tables_equal(
            refreshed_df.toArrow(), run_sql(small_dir, all_inserted_sql)
        )


def test_report_raises_when_silver_table_is_missing(spark, awkward_dir, lake):
    with pytest.raises(FileNotFoundError, match="silver"):
        JOBS["wind_rose"](spark, awkward_dir, lake_root=lake.root)
