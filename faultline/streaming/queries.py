"""Queries that replay a dataset through a streaming job, with restarts, and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from faultline.plans.gold import build_assets
from faultline.sources.dataset import Dataset
from faultline.sources.warehouse import Warehouse
from faultline.streaming import assets, escalations, loads, sensors
from faultline.streaming.replay import (
    replay_log_files,
    replay_log_lines,
    replay_silver_logs,
)
from faultline.tables import GOLD_FACT, SILVER_LOGS


def stream_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest log files into the silver table as they arrive, processing each line exactly once."""
    warehouse = Warehouse.scratch(spark)
    replay_log_files(
        Dataset(spark, sf_dir), lambda lines: loads.ingest_logs(lines, warehouse)
    )
    return warehouse.read(SILVER_LOGS)


def stream_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally load the gold fact table from the silver logs."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    replay_silver_logs(
        dataset,
        lambda logs: loads.feed_fact(
            logs, warehouse, dataset.relation, history=dataset.logs
        ),
    )
    return warehouse.read(GOLD_FACT)


def stream_log_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate log records, since gateways may resend individual lines or entire files."""
    warehouse = Warehouse.scratch(spark)
    replay_log_lines(
        Dataset(spark, sf_dir), lambda lines: loads.pass_unique_logs(lines, warehouse)
    )
    return warehouse.read(loads.UNIQUE_LOGS).drop("log_date")


def stream_sensor_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each asset's top ten sensors by failure count."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    asset_dim = build_assets(dataset.equipments)
    replay_silver_logs(
        dataset,
        lambda logs: sensors.keep_top_sensors(
            logs, warehouse, dataset.relation, asset_dim
        ),
    )
    return warehouse.read(sensors.TOP_SENSORS).drop("ranked_in", "shard")


def stream_latest_sensor_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each sensor's latest state, without letting a late-arriving row overwrite a newer one."""
    warehouse = Warehouse.scratch(spark)
    replay_silver_logs(
        Dataset(spark, sf_dir), lambda logs: sensors.keep_sensor_state(logs, warehouse)
    )
    return warehouse.read(sensors.SENSOR_STATE).drop(
        "temperature_at", "vibration_at", "shard"
    )


def stream_hourly_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each asset's failures per hour from raw lines. Those over two days late are counted separately."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    replay_log_lines(
        dataset,
        lambda lines: assets.keep_hourly_failures(lines, warehouse, dataset.relation),
    )
    return warehouse.read(assets.HOURLY_FAILURES)


def stream_burst_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each ten-minute sliding window in which an asset logs at least ten failures."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    replay_silver_logs(
        dataset,
        lambda logs: assets.keep_burst_alerts(logs, warehouse, dataset.relation),
    )
    return warehouse.read(assets.BURST_ALERTS)


def stream_failure_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each asset's failures into incidents, extending and merging them as failures arrive."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    replay_silver_logs(
        dataset, lambda logs: assets.keep_incidents(logs, warehouse, dataset.relation)
    )
    return warehouse.read(assets.INCIDENTS)


def stream_warning_escalations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report warnings that escalated to a failure within 30 minutes."""
    warehouse = Warehouse.scratch(spark)
    replay_silver_logs(
        Dataset(spark, sf_dir),
        lambda logs: escalations.keep_escalations(logs, warehouse),
    )
    return warehouse.read(escalations.ESCALATIONS)
