"""Data quality checks for well-formed but suspect readings and for values revised upstream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import (
    COMPASS_POINTS,
    PLAUSIBLE_RANGES,
    finite_or_null,
    is_plausible,
    plausible_or_null,
)
from stationlake.functions.times import DAY, HOUR, micros, micros_between, time_bucket
from stationlake.operators.keyed import first_per_key, skew_join
from stationlake.operators.sequences import collapse_runs, with_previous_row
from stationlake.schemas import MEASURES, READING_KEY


def implausible_readings(current: DataFrame) -> DataFrame:
    """Return one row per reading and failed plausibility check. Nulls never fail a check."""
    checks = {
        **{measure: ~is_plausible(measure) for measure in PLAUSIBLE_RANGES},
        "wind_direction": ~F.col("wind_direction").isin(*COMPASS_POINTS),
        "gust_below_speed": plausible_or_null("wind_gust")
        < plausible_or_null("wind_speed"),
        "future_time": F.col("datetime") > F.col("fetched_at"),
    }
    failed_check = F.explode(
        F.array(*(F.when(fails, name) for name, fails in checks.items()))
    )
    return current.select(
        "reading_id", failed_check.alias("check_name"), *READING_KEY
    ).dropna()


def reading_revisions(readings: DataFrame) -> DataFrame:
    """Return one row per measure 'filled', 'withdrawn' or 'corrected' since the previous poll.

    Most readings are identical across polls, so only those whose content hash changes are sorted.
    """
    content_hash = F.xxhash64(*MEASURES, *map(F.isnull, MEASURES))
    changed_keys = (
        readings.groupBy(*READING_KEY)
        .agg((F.min(content_hash) != F.max(content_hash)).alias("differs"))
        .filter("differs")
    )
    polls = first_per_key(
        skew_join(readings, changed_keys, READING_KEY, "semi"),
        [*READING_KEY, "fetched_at"],
        ["reading_id"],
    )

    def classify_revision(measure: str) -> Column:
        old = F.col(f"previous.{measure}")
        new = F.col(measure)
        kind = (
            F.when(old.isNull(), "filled")
            .when(new.isNull(), "withdrawn")
            .otherwise("corrected")
        )
        return F.when(~old.eqNullSafe(new), kind).alias(measure)

    id_cols = ["reading_id", "previous_reading_id", *READING_KEY, "fetched_at"]
    return (
        with_previous_row(
            polls, READING_KEY, ["fetched_at"], time_bucket("fetched_at", HOUR)
        )
        .filter(F.col("previous").isNotNull())
        .withColumn("previous_reading_id", F.col("previous.reading_id"))
        .select(*id_cols, *map(classify_revision, MEASURES))
        .unpivot(id_cols, list(MEASURES), "measure_name", "revision_kind")
        .filter(F.col("revision_kind").isNotNull())
        .select("reading_id", "measure_name", *id_cols[1:], "revision_kind")
    )


def find_stuck_sensors(
    current: DataFrame, min_readings: int = 6, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Find runs of at least `min_readings` consecutive readings with the same temperature."""

    def continues_run(earlier: Column, later: Column) -> Column:
        within_max_gap = micros_between(
            earlier["datetime"], later["datetime"]
        ) <= micros(max_gap)
        return within_max_gap & (earlier["temperature"] == later["temperature"])

    temperatures = current.filter(finite_or_null("temperature").isNotNull()).select(
        *READING_KEY, "temperature"
    )
    day = time_bucket("datetime", DAY)
    runs = collapse_runs(
        temperatures, ["geohash"], ["datetime"], day, continues_run, min_readings
    )
    return runs.selectExpr(
        "geohash",
        "first.datetime AS run_start",
        "last.datetime AS run_end",
        "first.temperature",
        "length AS n_readings",
    )
