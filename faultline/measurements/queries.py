"""Entry points for the measurement analyses. Each runs on the stored silver tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from faultline.measurements import anomalies, filling, outliers, shifts, summaries
from faultline.sources.dataset import Dataset
from faultline.sources.warehouse import Warehouse


def asset_measurement_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each asset's temperature and vibration statistics for failure and non-failure logs."""
    dataset = Dataset(spark, sf_dir)
    return summaries.compute_asset_statistics(dataset.logs, dataset.relation)


def failure_rate_by_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the failure rate by temperature and vibration band."""
    return summaries.compute_failure_rate_by_band(Dataset(spark, sf_dir).logs)


def sensor_daily_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store one summary row per sensor and day."""
    return Warehouse.scratch(spark).store(
        summaries.SENSOR_DAILY_ROLLUP_TABLE,
        summaries.build_sensor_daily_rollup(Dataset(spark, sf_dir).logs),
    )


def sensor_temperature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each sensor's temperature drift, excluding failure logs."""
    return summaries.compute_temperature_drift(Dataset(spark, sf_dir).logs)


def sensor_level_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sensors whose baseline temperature shifted to a new level, with the date of the shift."""
    return shifts.detect_level_shifts(Dataset(spark, sf_dir).logs)


def err_value_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing measurements from the same sensor's neighbouring readings."""
    return filling.fill_missing_values(Dataset(spark, sf_dir).logs)


def sensor_vibration_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return vibration readings that are outliers relative to their sensor's median."""
    return outliers.detect_vibration_outliers(Dataset(spark, sf_dir).logs)


def temperature_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return temperatures that spike above their sensor's trailing 24-hour mean."""
    return anomalies.detect_temperature_spikes(Dataset(spark, sf_dir).logs)


def stuck_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return runs of consecutive identical temperatures for each sensor."""
    return anomalies.detect_stuck_runs(Dataset(spark, sf_dir).logs)
