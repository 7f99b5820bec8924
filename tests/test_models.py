"""Tests that the models outperform simple baselines on held-out days without data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultline.functions.readings import log_date
from faultline.measurements.shifts import detect_level_shifts
from faultline.models import forecasts, profiles, queries, readings
from faultline.models.expected_sql import READINGS
from faultline.models.remaining_life import estimate_remaining_life
from faultline.operators.log_span import LogSpan
from faultline.plans.expected_sql import FACT
from faultline.plans.gold import build_assets
from faultline.reports.expected_sql import STAR_FAILURES
from faultline.sources.dataset import Dataset
from tests.support import (
    CLOCK_RESET,
    assert_rows,
    make_assets_df,
    at,
    make_failure_row,
    make_relation_df,
    collect_sorted_rows,
    run_duckdb,
    make_silver_logs_df,
)

READING_COLUMNS = ["sensor_code", "log_datetime", "temperature", "vibration"]
LAST_DATE = "(SELECT max(log_datetime)::DATE FROM sensor_logs)"


def table(data) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, casting measurement columns to float."""
    data = (data.toArrow() if hasattr(data, "toArrow") else data).to_pandas()
    return data.astype(
        {column: float for column in ("temperature", "vibration") if column in data}
    )


def predict_sensor_means(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, column: str
) -> pd.Series:
    return test_pdf.sensor_code.map(
        train_pdf.groupby("sensor_code")[column].mean()
    ).fillna(train_pdf[column].mean())


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def compute_mean_squared_error(predictions, actuals: pd.Series) -> float:
    return ((predictions - actuals.astype(float)) ** 2).mean()


def test_classifier_outperforms_excess_temperature_baseline(spark, sample_data):
    complete_readings_sql = (
        f"SELECT * EXCLUDE is_test FROM {READINGS} WHERE vibration IS NOT NULL"
    )
    result_df = queries.failure_reading_classifier(spark, sample_data)
    assert_rows(
        result_df.select(*READING_COLUMNS, "is_failure"),
        run_duckdb(sample_data, f"{complete_readings_sql} AND is_test"),
    )

    train_pdf = table(
        run_duckdb(sample_data, f"{complete_readings_sql} AND NOT is_test")
    )
    test_pdf = table(result_df)
    excess_temperature = test_pdf.temperature - predict_sensor_means(
        train_pdf, test_pdf, "temperature"
    )
    probability = test_pdf.failure_probability
    assert probability.between(0, 1).all()
    assert compute_roc_auc(probability, test_pdf.is_failure) >= compute_roc_auc(
        excess_temperature, test_pdf.is_failure
    )
    assert compute_mean_squared_error(
        probability, test_pdf.is_failure
    ) < compute_mean_squared_error(train_pdf.is_failure.mean(), test_pdf.is_failure)


def test_vibration_estimator_outperforms_sensor_mean_baseline(spark, sample_data):
    result_df = queries.vibration_estimator(spark, sample_data)
    assert_rows(
        result_df.select(READING_COLUMNS),
        run_duckdb(sample_data, f"FROM {READINGS} WHERE is_test").select(
            READING_COLUMNS
        ),
    )

    train_pdf = table(
        run_duckdb(sample_data, f"FROM {READINGS} WHERE NOT is_test")
    ).dropna()
    test_pdf = table(result_df)
    baseline_mae = (
        (predict_sensor_means(train_pdf, test_pdf, "vibration") - test_pdf.vibration)
        .abs()
        .mean()
    )
    assert np.isfinite(test_pdf.estimated_vibration).all()
    assert (
        test_pdf.estimated_vibration - test_pdf.vibration
    ).abs().mean() <= 0.9 * baseline_mae


def test_reading_models_generalize_to_unseen_sensors(spark, sample_data):
    logs_df = Dataset(spark, sample_data).logs
    test_start = LogSpan.of(logs_df).start_of_last(readings.TEST_DAYS)
    sensor_col = F.col("sensor_code")
    readings_df = readings.deduplicate_readings(logs_df)
    renumbered_df = readings_df.withColumn(
        "sensor_code",
        F.when(log_date() >= test_start, -1 - sensor_col).otherwise(sensor_col),
    )
    train_pdf = table(readings_df.where(log_date() < test_start)).dropna()

    test_pdf = table(readings.failure_probabilities(renumbered_df, test_start))
    probability = test_pdf.failure_probability
    labels = test_pdf.is_failure
    assert compute_roc_auc(probability, labels) >= compute_roc_auc(
        test_pdf.temperature, labels
    )
    assert compute_mean_squared_error(probability, labels) < compute_mean_squared_error(
        train_pdf.is_failure.mean(), labels
    )

    test_pdf = table(readings.vibration_estimates(renumbered_df, test_start)).dropna()
    baseline_mae = (train_pdf.vibration.mean() - test_pdf.vibration).abs().mean()
    assert (
        test_pdf.estimated_vibration - test_pdf.vibration
    ).abs().mean() <= 0.9 * baseline_mae


def test_unseen_sensor_vibration_is_estimated_from_temperature(spark):
    train_rows = [
        (sensor, "INFO", 10.0 * sensor + hour % 2, 3.0 * sensor, at(hours=hour))
        for sensor in range(10)
        for hour in range(400)
    ]
    test_rows = [
        (99, "INFO", temperature, None, at(days=20)) for temperature in (20.0, 80.0)
    ]
    readings_df = readings.deduplicate_readings(
        make_silver_logs_df(spark, train_rows + test_rows)
    )
    estimates_df = readings.vibration_estimates(readings_df, at(days=20).date())
    assert_rows(
        estimates_df.select("temperature", "estimated_vibration"),
        [(20, 6.0), (80, 24.0)],
        tolerance=0.1,
    )


def test_forecast_uses_full_history_and_ignores_clock_reset_gap(spark):
    def compute_mean_forecast(*extra_rows):
        logs_df = make_silver_logs_df(
            spark,
            [*(make_failure_row(1, at(days=day)) for day in range(200)), *extra_rows],
        )
        forecast_df = forecasts.forecast_group_failures(
            logs_df, make_relation_df(spark, [(1, 1)]), assets_df, LogSpan.of(logs_df)
        )
        return forecast_df.agg(F.avg("forecast_failures")).first()[0]

    assets_df = make_assets_df(spark, [(1, "a", "g")])
    assert compute_mean_forecast(make_failure_row(1, CLOCK_RESET)) == pytest.approx(1)
    assert (
        compute_mean_forecast(
            *[make_failure_row(1, at(days=day)) for day in range(60)] * 50
        )
        > 1.1
    )


def test_next_day_risk_outperforms_historical_failure_rate_baseline(spark, sample_data):
    baseline_sql = f"""
        WITH days AS (
            SELECT asset_id, log_date, bool_or(log_type = 'ERROR') IS TRUE AS failed
            FROM {FACT} WHERE asset_id IS NOT NULL GROUP BY ALL),
        shares AS (
            SELECT asset_id, {LAST_DATE} - unnest(range(14))::INT AS log_date,
                   count_if(failed) / ({LAST_DATE} - 13 - (SELECT min(log_datetime)::DATE FROM sensor_logs)) AS share
            FROM days WHERE days.log_date <= {LAST_DATE} - 14 GROUP BY asset_id)
        SELECT asset_id, log_date, failed IS TRUE AS failed, share
        FROM shares LEFT JOIN days USING (asset_id, log_date)"""
    result_pdf = table(queries.next_day_failure_risk(spark, sample_data))
    daily_pdf = result_pdf.merge(
        table(run_duckdb(sample_data, baseline_sql)), how="outer", validate="1:1"
    )
    assert daily_pdf.risk.between(0, 1).all() and daily_pdf.share.notna().all()
    assert compute_mean_squared_error(
        daily_pdf.risk, daily_pdf.failed
    ) <= 0.98 * compute_mean_squared_error(daily_pdf.share, daily_pdf.failed)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_data):
    baseline_sql = f"""
        SELECT group_name, d AS log_date, count_if(f.log_date = d)::BIGINT AS actual_failures,
               count_if(f.log_date = d - 7)::BIGINT AS week_before
        FROM (SELECT *, {LAST_DATE} - unnest(range(7))::INT AS d FROM {STAR_FAILURES}) f
        GROUP BY group_name, d HAVING min(f.log_date) <= {LAST_DATE} - 7"""
    result_pdf = table(queries.group_failure_forecast(spark, sample_data))
    daily_pdf = result_pdf.merge(
        table(run_duckdb(sample_data, baseline_sql)), how="outer", validate="1:1"
    )
    assert (
        daily_pdf.forecast_failures >= 0
    ).all() and daily_pdf.week_before.notna().all()
    forecast, baseline, actual = map(
        np.log1p,
        (daily_pdf.forecast_failures, daily_pdf.week_before, daily_pdf.actual_failures),
    )
    assert compute_mean_squared_error(
        forecast, actual
    ) <= 0.9 * compute_mean_squared_error(baseline, actual)


@pytest.mark.parametrize("fixture", ["sample_data", "awkward_data"])
def test_clusters_converge_and_outperform_temperature_quartiles(
    spark, request, fixture
):
    sensors_pdf = table(
        queries.sensor_profile_clusters(spark, request.getfixturevalue(fixture))
    )
    sensors_pdf = sensors_pdf.sort_values(["mean_temperature", "sensor_code"])
    means = sensors_pdf[["mean_temperature", "mean_abs_vibration"]].to_numpy()
    labels = sensors_pdf.profile.to_numpy()
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    clusters = [points[labels == label] for label in range(4)]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert set(labels) == {0, 1, 2, 3}
    nearest_centroid = np.argmin(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters],
        axis=0,
    )
    assert (nearest_centroid == labels).mean() >= 0.99
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))


@pytest.mark.parametrize("levels", [[5.0] * 6, [1.0] * 30 + [2.0, 3.0, 900.0]])
def test_cluster_count_is_limited_by_distinct_points(spark, levels):
    logs_df = make_silver_logs_df(
        spark,
        [(sensor, None, level, -1.0, None) for sensor, level in enumerate(levels)],
    )
    assert profiles.cluster_sensors(logs_df).select(
        "profile"
    ).distinct().count() == len(set(levels))


@pytest.mark.parametrize(
    ("model", "answer", "tampered"),
    [
        (readings.failure_probabilities, "is_failure", "NOT is_failure"),
        (
            readings.vibration_estimates,
            "vibration",
            "CAST(vibration / -7 AS DECIMAL(10, 3))",
        ),
    ],
)
def test_reading_models_do_not_leak_test_labels(
    spark, awkward_data, model, answer, tampered
):
    logs_df = Dataset(spark, awkward_data).logs
    test_start = LogSpan.of(logs_df).start_of_last(readings.TEST_DAYS)
    original_df = readings.deduplicate_readings(logs_df)
    perturbed_df = original_df.withColumn(
        answer,
        F.when(log_date() >= test_start, F.expr(tampered)).otherwise(F.col(answer)),
    )
    predictions = collect_sorted_rows(model(original_df, test_start).drop(answer))
    assert predictions and np.isfinite([row[-1] for row in predictions]).all()
    assert_rows(
        model(perturbed_df, test_start).drop(answer), predictions, tolerance=1e-6
    )


def test_forecasts_have_no_lookahead_bias(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    span = LogSpan.of(dataset.logs)
    assets_df = build_assets(dataset.equipments)
    cutoff_date = span.start_of_last(2)

    def predict(logs_df):
        risks_df = (
            forecasts.predict_next_day_risk(logs_df, dataset.relation, span)
            .where(F.col("log_date") <= cutoff_date)
            .drop("failed")
        )
        return risks_df, forecasts.forecast_group_failures(
            logs_df, dataset.relation, assets_df, span
        ).drop("actual_failures")

    for truncated_result_df, full_result_df in zip(
        predict(dataset.logs.where(log_date() < cutoff_date)), predict(dataset.logs)
    ):
        assert not full_result_df.isEmpty()
        assert_rows(truncated_result_df, full_result_df, tolerance=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        queries.failure_reading_classifier,
        queries.vibration_estimator,
        queries.next_day_failure_risk,
        queries.group_failure_forecast,
        queries.sensor_profile_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_frequent_incidents_and_temperature_drift_reduce_remaining_life(spark):
    def generate_logs(sensor, days_between_failures, drift_per_day):
        for day in range(60):
            yield sensor, "INFO", 50.0 + drift_per_day * day + (-1) ** day, 1.0, at(
                days=day
            )
            if day % days_between_failures == 0:
                yield sensor, "ERROR", 90.0, 1.0, at(days=day, hours=1)

    clock_reset_row = (3, "INFO", 49.5, 1.0, CLOCK_RESET)
    logs_df = make_silver_logs_df(
        spark,
        [
            *generate_logs(1, 20, 0),
            *generate_logs(2, 2, 0),
            *generate_logs(3, 20, 0.5),
            clock_reset_row,
        ],
    )
    assets_df = make_assets_df(
        spark,
        [
            (1, "sound", "g"),
            (2, "fragile", "g"),
            (3, "warming", "g"),
            (4, "no logs", None),
        ],
    )
    healthy, failure_prone, drifting, unobserved = sorted(
        estimate_remaining_life(
            logs_df,
            make_relation_df(spark, [(1, 1), (2, 2), (3, 3)]),
            assets_df,
            incident_budget=74,
        ).collect()
    )
    assert [asset.main_wear for asset in (healthy, failure_prone, drifting)] == [
        "incidents",
        "incidents",
        "drift",
    ]
    assert 0 < failure_prone.remaining_days < healthy.remaining_days / 3
    assert healthy.earliest_days < healthy.remaining_days < healthy.latest_days
    # A drift of 0.5 degrees per day has consumed 1/80 of the asset's lifetime per day for 59 days.
    # The asset has also used 3 of its 74 budgeted incidents, with a projected rate of about 0.08 per day.
    assert drifting.remaining_days == pytest.approx(
        (1 - 59 / 80 - 3 / 74) / (1 / 80 + 0.08 / 74), abs=1
    )
    assert (unobserved.main_wear, unobserved.remaining_days) == (None, None)


def test_remaining_life_decreases_with_incidents_across_groups_and_ignores_clock_reset(
    spark,
):
    # Over 50 days, one asset has 500 incidents and the other has 2. Each is the only asset in its group.
    logs = [make_failure_row(1, at(days=i / 10)) for i in range(500)] + [
        make_failure_row(2, at(days=day)) for day in (0, 25)
    ]
    logs += [
        (sensor, "INFO", 1.0, 1.0, timestamp)
        for sensor in (1, 2)
        for timestamp in (CLOCK_RESET, at(days=50))
    ]
    assets_df = make_assets_df(spark, [(1, "fragile", "one"), (2, "sound", "other")])
    estimates_df = estimate_remaining_life(
        make_silver_logs_df(spark, logs),
        make_relation_df(spark, [(1, 1), (2, 2)]),
        assets_df,
        incident_budget=1000,
    )
    assert_rows(
        estimates_df.select("asset_id", "observed_days", "remaining_days"),
        [(1, 50, 50.0), (2, 50, 998 * 25.0)],
    )


def test_estimated_incident_rate_outperforms_fleet_rate_on_held_out_weeks(
    spark, sample_data
):
    dataset = Dataset(spark, sample_data)
    assets_df = build_assets(dataset.equipments)
    is_train = log_date() < LogSpan.of(dataset.logs).start_of_last(21)
    train_pdf, test_pdf = (
        table(
            estimate_remaining_life(
                dataset.logs.where(period_filter), dataset.relation, assets_df
            )
        ).set_index("asset_id")
        for period_filter in (is_train, ~is_train)
    )
    fleet_rate = train_pdf.incidents.sum() / train_pdf.observed_days.sum()
    baseline_mse = compute_mean_squared_error(21 * fleet_rate, test_pdf.incidents)
    assert (
        compute_mean_squared_error(21 * train_pdf.incidents_per_day, test_pdf.incidents)
        < 0.5 * baseline_mse
    )


def test_detects_level_shift_date_and_ignores_noise_and_linear_drift(spark):
    rng = random.Random(5)
    logs = [
        (
            sensor,
            "INFO",
            rng.gauss(50 + (step if hour >= 24 * 12 else 0), 2),
            1.0,
            at(hours=hour),
        )
        for sensor, step in {1: 0, 2: -9}.items()
        for hour in range(0, 24 * 30, 4)
    ]
    for sensor, noise in {3: 0, 4: 2, 5: 2}.items():
        logs += [
            (sensor, "INFO", rng.gauss(hour / 30, noise), 1.0, at(hours=hour))
            for hour in range(0, 24 * 30, 4)
        ]
    logs.append((5, "INFO", 12.0, 1.0, CLOCK_RESET))
    [shift] = detect_level_shifts(make_silver_logs_df(spark, logs)).collect()
    assert (shift.sensor_code, shift.shifted_on) == (2, at(days=12).date())
    assert shift.temperature_after - shift.temperature_before == pytest.approx(
        -9, abs=1
    )
