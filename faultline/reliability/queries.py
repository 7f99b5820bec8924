"""Reliability queries over the silver tables stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from faultline.plans.gold import build_assets
from faultline.reliability import (
    cofailure,
    incidents,
    lifetimes,
    origins,
    sensor_events,
    track_record,
)
from faultline.sources.dataset import Dataset


def failure_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each asset's failure logs into incidents."""
    data = Dataset(spark, sf_dir)
    return incidents.summarise_incidents(data.logs, data.relation)


def asset_time_between_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each asset's mean and median time between incidents, and its mean incident duration."""
    data = Dataset(spark, sf_dir)
    return incidents.compute_time_between_incidents(data.logs, data.relation)


def pre_incident_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise an asset's sensor logs over the hour before each incident."""
    data = Dataset(spark, sf_dir)
    return incidents.summarise_pre_incident_conditions(data.logs, data.relation)


def weekly_asset_availability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each asset's weekly availability: the fraction of observed time outside incidents."""
    data = Dataset(spark, sf_dir)
    return track_record.compute_weekly_availability(data.logs, data.relation)


def asset_incident_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each asset's incident rate as worsening, improving or steady."""
    data = Dataset(spark, sf_dir)
    return track_record.compute_incident_trend(data.logs, data.relation)


def group_warning_effectiveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the precision, recall and lift of warnings as incident predictors, per group."""
    data = Dataset(spark, sf_dir)
    return track_record.compute_warning_effectiveness(
        data.logs, data.relation, build_assets(data.equipments)
    )


def group_survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the probability that uptime after an incident exceeds a given number of hours, per group."""
    return lifetimes.compute_survival_curves(
        _load_uptime_intervals(Dataset(spark, sf_dir))
    )


def group_weibull_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each group's times between incidents."""
    return lifetimes.fit_weibull(_load_uptime_intervals(Dataset(spark, sf_dir)))


def sensor_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each sensor's runs of consecutive failures and their recovery times."""
    return sensor_events.find_outages(Dataset(spark, sf_dir).logs)


def warning_lead_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the lead time from the most recent warning to each failure."""
    return sensor_events.compute_warning_lead_times(Dataset(spark, sf_dir).logs)


def sensor_reporting_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of more than a week between a sensor's consecutive logs."""
    return sensor_events.find_reporting_gaps(Dataset(spark, sf_dir).logs)


def silent_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find installed sensors that never reported or have stopped, making their assets look healthier than they are."""
    data = Dataset(spark, sf_dir)
    return sensor_events.find_silent_sensors(data.logs, data.relation)


def sensor_cofailure_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of sensors on the same asset that repeatedly fail together."""
    data = Dataset(spark, sf_dir)
    return cofailure.find_cofailure_pairs(
        cofailure.get_failure_slots(data.logs, data.relation)
    )


def cofailure_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clusters of sensors linked directly or transitively by co-failures, which may share a root cause."""
    data = Dataset(spark, sf_dir)
    return cofailure.find_cofailure_clusters(
        cofailure.get_failure_slots(data.logs, data.relation)
    )


def failure_origin_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PageRank scores that distinguish sensors where failures originate from those that fail afterwards."""
    data = Dataset(spark, sf_dir)
    return origins.compute_origin_scores(data.logs, data.relation)


def _load_uptime_intervals(data: Dataset) -> DataFrame:
    return lifetimes.compute_uptime_intervals(
        data.logs, data.relation, build_assets(data.equipments)
    )
