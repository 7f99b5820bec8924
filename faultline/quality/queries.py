"""Entry points that run each data quality check on the tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.log_span import LogSpan
from faultline.plans.gold import build_assets, build_fact
from faultline.quality import deliveries, log_lines, master_data, schema_audit, volumes
from faultline.sources.dataset import Dataset
from faultline.sources.warehouse import Warehouse
from faultline.tables import (
    GOLD_ASSETS,
    GOLD_FACT,
    SILVER_EQUIPMENTS,
    SILVER_LOGS,
    SILVER_RELATION,
)


def log_field_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each log line's raw string fields for debugging format problems."""
    return log_lines.extract_fields(Dataset(spark, sf_dir).log_lines)


def log_date_standardisation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct date string in the raw logs with its standardised form."""
    return log_lines.profile_date_strings(Dataset(spark, sf_dir).log_lines)


def log_format_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile log line patterns and when each appeared, to detect gateway format drift."""
    return log_lines.profile_line_patterns(Dataset(spark, sf_dir).log_lines)


def log_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid and invalid lines to separate tables, and return the invalid ones with their source and reason."""
    warehouse = Warehouse.scratch(spark)
    log_lines.quarantine_lines(warehouse, Dataset(spark, sf_dir).log_lines)
    return warehouse.read(log_lines.QUARANTINE)


def sensor_err_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how often each sensor reports 'err' instead of a measurement."""
    return log_lines.compute_sensor_err_rates(Dataset(spark, sf_dir).log_lines)


def log_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return audit statistics for each delivered log file, flagging duplicate deliveries."""
    return deliveries.audit_files(Dataset(spark, sf_dir).log_lines)


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile late-arriving lines to size the lookback window for daily loads."""
    return deliveries.profile_late_arrivals(Dataset(spark, sf_dir).log_lines)


def log_volume_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when an asset's log volume fell far below its baseline, so its failures may be undercounted."""
    dataset = Dataset(spark, sf_dir)
    return volumes.detect_volume_drops(
        dataset.logs, dataset.relation, LogSpan.of(dataset.logs)
    )


def repeated_log_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the deduplicated silver logs with the number of times each row was delivered."""
    deduplicated = deliveries.distinct_logs(Dataset(spark, sf_dir).logs)
    return Warehouse.scratch(spark).store(deliveries.DISTINCT_LOGS, deduplicated)


def master_data_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate, conflicting, unknown and null keys in the equipment register and equipment-sensor relation."""
    dataset = Dataset(spark, sf_dir)
    return master_data.find_key_violations(dataset.relation, dataset.equipments)


def orphan_sensor_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sensors whose logs are dropped by the joins, with the reason for each."""
    dataset = Dataset(spark, sf_dir)
    return master_data.find_orphan_sensors(
        dataset.logs, dataset.relation, dataset.equipments
    )


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily failure counts across silver, the fact table and reports."""
    dataset = Dataset(spark, sf_dir)
    return master_data.reconcile_layers(
        dataset.logs, dataset.relation, dataset.equipments
    )


def failure_count_inflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much duplicate logs, relation rows and register rows inflate each asset's failure count."""
    dataset = Dataset(spark, sf_dir)
    return master_data.compute_count_inflation(
        dataset.logs, dataset.relation, dataset.equipments
    )


def warehouse_schema_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the gold tables, then validate and profile them along with the three silver tables."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_all(
        {
            GOLD_ASSETS: build_assets(dataset.equipments),
            GOLD_FACT: build_fact(dataset.logs, dataset.relation),
        }
    )
    locations = {
        SILVER_LOGS: dataset.path("sensor_logs"),
        SILVER_RELATION: dataset.path("equipment_sensors"),
        SILVER_EQUIPMENTS: dataset.path("equipments"),
        GOLD_ASSETS: warehouse.path(GOLD_ASSETS),
        GOLD_FACT: warehouse.path(GOLD_FACT),
    }
    return schema_audit.audit_tables(spark, locations)
