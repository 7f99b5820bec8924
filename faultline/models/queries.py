"""Model entry points. Each trains and applies a model on the silver tables of a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from faultline.models import forecasts, profiles, readings
from faultline.models.remaining_life import estimate_remaining_life
from faultline.operators.log_span import LogSpan
from faultline.plans.gold import build_assets
from faultline.sources.dataset import Dataset
from faultline.sources.scratch import materialize


def sensor_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster sensors into four operating profiles so that alarm limits can be set per profile."""
    return profiles.cluster_sensors(Dataset(spark, sf_dir).logs)


def sensor_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the last two weeks of readings by their distance from the sensor's normal range."""
    logs = Dataset(spark, sf_dir).logs
    return readings.compute_anomaly_scores(
        readings.deduplicate_readings(logs), _test_start(logs)
    )


def alarm_limit_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest each candidate temperature limit on the last two weeks for detected failures and false alarms."""
    logs = Dataset(spark, sf_dir).logs
    return readings.backtest_alarm_limits(
        readings.deduplicate_readings(logs), _test_start(logs)
    )


def failure_reading_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the failure probability of each reading in the last two weeks, regardless of its logged label."""
    logs = Dataset(spark, sf_dir).logs
    return readings.failure_probabilities(
        materialize(readings.deduplicate_readings(logs)), _test_start(logs)
    )


def vibration_estimator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate vibration for each reading in the last two weeks, whether or not it was measured."""
    logs = Dataset(spark, sf_dir).logs
    return readings.vibration_estimates(
        materialize(readings.deduplicate_readings(logs)), _test_start(logs)
    )


def next_day_failure_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each asset's next-day failure risk for each day of the last two weeks."""
    dataset = Dataset(spark, sf_dir)
    return forecasts.predict_next_day_risk(
        dataset.logs, dataset.relation, LogSpan.of(dataset.logs)
    )


def group_failure_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each group's week-ahead forecast and actual daily failure counts for the last week."""
    dataset = Dataset(spark, sf_dir)
    return forecasts.forecast_group_failures(
        dataset.logs,
        dataset.relation,
        build_assets(dataset.equipments),
        LogSpan.of(dataset.logs),
    )


def remaining_useful_life(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the days until each asset needs an overhaul, based on its incidents and temperature drift."""
    dataset = Dataset(spark, sf_dir)
    return estimate_remaining_life(
        dataset.logs, dataset.relation, build_assets(dataset.equipments)
    )


def _test_start(logs: DataFrame) -> datetime.date:
    return LogSpan.of(logs).start_of_last(readings.TEST_DAYS)
