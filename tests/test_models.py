"""Evaluate models on held-out data and check for data leakage."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.models import anomalies, forecasts, health, humidity, zones
from stationlake.plans import inputs, models
from stationlake.plans.shared_sql import SHARED_CTES
from tests.compare import assert_matches_sql, assert_tables_equal, run_sql
from tests.samples import at_hour, make_df, make_station, collect_sorted, write_tables

TEST_PERIOD_FILTER = "r.datetime >= TIMESTAMPTZ '2026-04-08 00:00:00+00'"
FORECAST_ROWS_SQL = f"""{SHARED_CTES}
    SELECT r.geohash, r.datetime, r.temperature AS actual, e.temperature AS baseline
    FROM usable r JOIN usable e
        ON e.geohash = r.geohash AND e.datetime = r.datetime - INTERVAL 6 HOUR AND {TEST_PERIOD_FILTER}"""
FOG_ROWS_SQL = f"""{SHARED_CTES}
    SELECT r.geohash, r.datetime, e.visibility AS earlier_visibility, r.visibility < 1000 AS is_fog
    FROM latest r JOIN latest e
        ON e.geohash = r.geohash AND e.datetime = r.datetime - INTERVAL 3 HOUR AND {TEST_PERIOD_FILTER}
    WHERE r.visibility >= 0 AND e.visibility >= 0"""
HUMIDITY_KINDS_CTE = f"""{SHARED_CTES}, kinds AS (
    SELECT *, CASE WHEN (humidity BETWEEN 0 AND 100) IS NOT TRUE THEN 'missing'
        WHEN epoch_us(datetime) // 3600000000 % 7 = 0 THEN 'held_out' END AS row_kind
    FROM usable)"""
HUMIDITY_ROWS_SQL = f"""{HUMIDITY_KINDS_CTE}
    SELECT geohash, datetime, row_kind, if(row_kind = 'held_out', humidity, NULL) AS actual
    FROM kinds WHERE row_kind IS NOT NULL"""
ZONE_ROWS_SQL = f"""{SHARED_CTES}
    SELECT geohash, avg(temperature) FILTER (temperature BETWEEN -90 AND 60) AS mean_temperature,
        avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity,
        avg(wind_speed) FILTER (wind_speed BETWEEN 0 AND 120) AS mean_wind_speed
    FROM latest GROUP BY ALL
    HAVING mean_temperature + mean_humidity + mean_wind_speed IS NOT NULL"""


@pytest.fixture(scope="module")
def unchanging_dir(spark, tmp_path_factory):
    """Write a single-station dataset with constant readings, so there is no signal to learn."""
    weather = {
        "temperature": 5.0,
        "humidity": 80,
        "visibility": 9_000,
        "wind_speed": 1.0,
    }
    rows = [
        {
            "reading_id": hour,
            "geohash": "a",
            "fetched_at": at_hour(200),
            "datetime": at_hour(hour),
            **weather,
        }
        for hour in range(160, 180)
    ]
    return write_tables(tmp_path_factory.mktemp("unchanging"), {"readings": rows})


def mean_absolute_error(pdf, prediction_col):
    return (pdf[prediction_col] - pdf.actual).abs().mean()


def area_under_roc(labels, scores):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / n_negative
    )


@pytest.mark.parametrize(
    "job, sql, learned, low, high",
    [
        (models.forecast_temperature, FORECAST_ROWS_SQL, "predicted", -200, 200),
        (models.predict_fog, FOG_ROWS_SQL, "fog_probability", 0, 1),
        (models.impute_humidity, HUMIDITY_ROWS_SQL, "estimated", 0, 100),
        (models.climate_zones, ZONE_ROWS_SQL, "zone_no", 0, 3),
    ],
    ids=["temperature", "fog", "humidity", "zones"],
)
@pytest.mark.parametrize("folder", ["awkward_dir", "unchanging_dir"])
def test_every_row_has_prediction_within_bounds(
    spark, request, folder, job, sql, learned, low, high
):
    data_dir = request.getfixturevalue(folder)
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.drop(learned), data_dir, sql)
    assert all(low <= value <= high for (value,) in collect_sorted(result_df, learned))


def test_temperature_forecast_outperforms_persistence_baseline(spark, medium_dir):
    pdf = models.forecast_temperature(spark, medium_dir).toArrow().to_pandas()
    assert mean_absolute_error(pdf, "predicted") <= 0.5 * mean_absolute_error(
        pdf, "baseline"
    )


def test_fog_model_auc_exceeds_visibility_baseline(spark, medium_dir):
    pdf = models.predict_fog(spark, medium_dir).toArrow().to_pandas()
    baseline_auc = area_under_roc(pdf.is_fog, -pdf.earlier_visibility)
    assert area_under_roc(pdf.is_fog, pdf.fog_probability) >= baseline_auc + 0.1


@pytest.mark.parametrize(
    "forecast, lead_hours, learned",
    [
        (forecasts.forecast_temperature, 6, "predicted"),
        (forecasts.predict_fog, 3, "fog_probability"),
    ],
)
def test_forecasts_do_not_leak_future_data(
    spark, small_dir, forecast, lead_hours, learned
):
    current_df = inputs.load_current_readings(spark, small_dir)
    cutoff = inputs.TEST_FROM
    perturbed_df = current_df.withColumns(
        {
            name: F.when(F.col("datetime") < cutoff, F.col(name)).otherwise(
                F.col(name) * 0 + 1
            )
            for name in ("temperature", "humidity", "wind_speed", "visibility")
        }
    )
    within_horizon = F.col("datetime") < cutoff + timedelta(hours=lead_hours)
    original, perturbed = (
        {
            row[:2]: row[learned]
            for row in forecast(df, cutoff).where(within_horizon).collect()
        }
        for df in (current_df, perturbed_df)
    )
    assert original and original == pytest.approx(
        {key: perturbed[key] for key in original}
    )


def test_humidity_imputation_outperforms_station_mean(spark, medium_dir):
    pdf = models.impute_humidity(spark, medium_dir).toArrow().to_pandas()
    sql = f"""{HUMIDITY_KINDS_CTE}
        SELECT geohash, avg(humidity) AS usual FROM kinds WHERE row_kind IS NULL GROUP BY ALL"""
    pdf = pdf.dropna().merge(run_sql(medium_dir, sql).to_pandas())
    assert mean_absolute_error(pdf, "estimated") <= 0.25 * mean_absolute_error(
        pdf, "usual"
    )


def test_held_out_humidity_does_not_leak_into_imputation(spark, small_dir):
    current_df = inputs.load_current_readings(spark, small_dir)
    perturbed_humidity = F.expr(
        "if(unix_seconds(datetime) div 3600 % 7 = 0, 100 - humidity, humidity)"
    )
    original, perturbed = (
        humidity.impute_humidity(df).drop("actual").toArrow()
        for df in (current_df, current_df.withColumn("humidity", perturbed_humidity))
    )
    assert_tables_equal(perturbed, original)


def test_climate_zone_clustering_converges_with_low_inertia(spark, medium_dir):
    pdf = models.climate_zones(spark, medium_dir).toArrow().to_pandas()
    features = pdf.filter(like="mean_")
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(pdf.zone_no).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(squared_distances.argmin(axis=1)) == list(pdf.zone_no)
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.6 * (standardized.to_numpy() ** 2).sum()
    )


def test_four_imbalanced_climates_produce_four_zones(spark):
    temperatures = [0.0] * 40 + [0.01, 0.5, 50.0]
    rows = [(str(n), value, 50, 1.0) for n, value in enumerate(temperatures)]
    schema = "geohash string, temperature double, humidity bigint, wind_speed double"
    zones_df = zones.cluster_climate_zones(make_df(spark, rows, schema))
    assert len(set(collect_sorted(zones_df, "zone_no"))) == 4


def test_flags_injected_sensor_faults_but_not_constant_station_offset(spark):
    rng = random.Random(8)
    faults = {("s1", 50): 9.0, **{("s2", hour): 7.0 for hour in range(120, 140)}}
    rows = [
        {
            "geohash": geohash,
            "datetime": at_hour(hour),
            "humidity": (
                5 if (geohash, hour) == ("unlisted", 70) else rng.randint(78, 82)
            ),
            "temperature": (
                6 * math.sin(hour / 4)
                + rng.gauss(-10 if geohash == "s0" else 0, 0.3)
                + faults.get((geohash, hour), 0)
            ),
        }
        for geohash in ["unlisted", *(f"s{n}" for n in range(7))]
        for hour in range(200)
    ]
    readings_df = make_df(
        spark, [*rows, {"geohash": "blank", "datetime": at_hour(0)}], "readings"
    )
    stations_df = make_df(
        spark, [(n, 51 + n / 100, 1.0, f"s{n}") for n in range(7)], "stations"
    )
    scored_df = anomalies.score_sensor_anomalies(readings_df, stations_df)
    assert scored_df.count() == readings_df.count()
    assert collect_sorted(
        scored_df.where("is_anomaly"), "geohash", "datetime", "measure_name"
    ) == [
        *((geohash, at_hour(hour), "temperature") for geohash, hour in faults),
        ("unlisted", at_hour(70), "humidity"),
    ]


def test_health_association_matches_location_fixed_effects_regression(spark):
    rng = np.random.default_rng(9)
    n_locations, n_days, lag = 6, 40, 2
    temperatures = np.repeat(
        rng.normal(size=(3, n_days)) + [[0], [10], [20]], 2, axis=0
    )
    cases = (
        9 * temperatures.mean(axis=1, keepdims=True)
        - 3 * temperatures
        + rng.normal(size=temperatures.shape)
    )
    days = [date(2026, 1, 1) + timedelta(n) for n in range(n_days + lag)]
    location_days = list(np.ndindex(n_locations, n_days))
    exposure_df = make_df(
        spark,
        [
            (loc, 0.0, str(loc // 2), days[d], temperatures[loc, d], 24, 0, 0)
            for loc, d in location_days
        ],
        "lat double, lon double, geohash string, utc_day date, mean_temperature double, "
        "n_readings int, n_frost int, n_hot int",
    )
    outcomes_df = make_df(
        spark,
        [(loc, 0.0, days[d + lag], cases[loc, d]) for loc, d in location_days]
        + [(None, 0.0, days[0], 1.0)],
        "lat double, lon double, utc_day date, n_cases double",
    )
    effects_df = health.health_outcome_association(exposure_df, outcomes_df)
    effects = {row[:2]: row for row in effects_df.collect()}

    x, y = (
        values - values.mean(axis=1, keepdims=True) for values in (temperatures, cases)
    )
    slope = (x * y).sum() / (x * x).sum()
    station_scores = (x * (y - slope * x)).reshape(3, -1).sum(axis=1)
    effect = effects["mean_temperature", lag]
    assert effect.cases_per_unit == pytest.approx(slope) and slope == pytest.approx(
        -3, abs=0.2
    )
    assert effect.standard_error == pytest.approx(
        np.linalg.norm(station_scores) / (x * x).sum()
    )
    assert abs(effects["mean_temperature", 5].correlation) < 0.3
    assert effects["frost_share", lag].cases_per_unit is None


def test_health_job_recovers_lag_from_revised_and_duplicate_reports(spark, tmp_path):
    rng = random.Random(10)
    temperatures = [(day, rng.randrange(20)) for day in range(30)]
    final_reports = [
        (n, 1.0, 0.0, at_hour(24 * n + 48).date(), 90 - 3 * c, at_hour(999))
        for n, c in temperatures
    ]
    provisional_reports = [
        (100 + row[0], *row[1:4], 0, at_hour(900)) for row in final_reports
    ]
    tables = {
        "registry_entries": [(1, 1.0, 0.0, make_station("a"))],
        "readings": [
            (n, "a", at_hour(999), at_hour(24 * n), None, None, None, c)
            for n, c in temperatures
        ],
        "health_outcomes": [*final_reports, *final_reports[:9], *provisional_reports],
    }
    effects = models.health_outcome_association(
        spark, write_tables(tmp_path, tables)
    ).collect()
    strongest_effect = max(effects, key=lambda row: abs(row.correlation or 0))
    assert strongest_effect[:2] == ("mean_temperature", 2)
    assert strongest_effect.cases_per_unit == pytest.approx(-3)
