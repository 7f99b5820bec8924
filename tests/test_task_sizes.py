"""Test that task count, not task size, grows with log volume, even when the session has few shuffle partitions."""

import random
import re

import pytest

from faultline.functions.clock import HOUR
from faultline.measurements import anomalies, expected_sql, outliers
from faultline.operators import sizing
from faultline.sources.dataset import Dataset
from tests.support import assert_matches_sql, at, get_physical_plan, write_dataset

ROWS_PER_TASK = 1000


@pytest.fixture
def fleet(spark, tmp_path, monkeypatch):
    """Write enough logs for five tasks per core, 20 per sensor, with stuck temperatures and vibration outliers."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    rng = random.Random(5)
    num_sensors = 5 * spark.sparkContext.defaultParallelism * ROWS_PER_TASK // 20
    logs = [
        (sensor, "INFO", rng.choice([20.0, 20.5]), rng.paretovariate(2), at(days=day))
        for sensor in range(num_sensors)
        for day in range(20)
    ]
    return write_dataset(tmp_path, sensor_logs=logs)


def get_min_shuffle_partitions(df):
    """Return the smallest partition count among the hash-partitioned shuffles in the physical plan."""
    return min(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)))
    )


def test_stuck_run_detection_has_bounded_task_size(spark, fleet):
    logs = Dataset(spark, fleet).logs
    runs = anomalies.detect_stuck_runs(logs)
    assert logs.count() / get_min_shuffle_partitions(runs) <= ROWS_PER_TASK
    assert assert_matches_sql(runs, fleet, expected_sql.STUCK_SENSORS)


@pytest.mark.parametrize("small_group", [0, 300])
def test_stuck_runs_match_sql_for_high_volume_sensors(spark, awkward_data, small_group):
    runs = anomalies.detect_stuck_runs(
        Dataset(spark, awkward_data).logs, HOUR, small_group
    )
    assert assert_matches_sql(runs, awkward_data, expected_sql.STUCK_SENSORS)


def test_vibration_outlier_detection_has_bounded_task_size(spark, fleet):
    logs = Dataset(spark, fleet).logs
    vibration_outliers = outliers.detect_vibration_outliers(logs)
    assert (
        logs.count() / get_min_shuffle_partitions(vibration_outliers) <= ROWS_PER_TASK
    )
    assert assert_matches_sql(
        vibration_outliers, fleet, expected_sql.SENSOR_VIBRATION_OUTLIERS
    )
