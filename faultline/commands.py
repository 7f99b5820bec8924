"""Job entry points for schedulers and operators. Jobs take paths and write warehouse tables or return a result.

Each function is a :mod:`faultline.cli` subcommand. Its parameters define the options and its docstring the help text.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from faultline.plans import (
    compaction,
    daily,
    daily_summary,
    gold,
    incremental,
    registers,
    restatement,
    retention,
    silver,
)
from faultline.quality import log_lines, schema_audit
from faultline.queries import QUERIES
from faultline.reports import answers, star
from faultline.sources import archive, csv_export, metastore, raw_files
from faultline.sources.dataset import Dataset
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import Warehouse
from faultline.streaming import live
from faultline.tables import GOLD_ASSETS, GOLD_FACT, SILVER_RELATION, WAREHOUSE_TABLES


def load_logs(warehouse: Warehouse, logs: str) -> None:
    """Overwrite the silver logs table from the *.log files in a directory."""
    silver.load_failure_logs(warehouse, logs)


def load_relation(warehouse: Warehouse, relation: str) -> None:
    """Overwrite the silver sensor-to-equipment mapping from a CSV export."""
    silver.load_relation(warehouse, relation)


def load_equipments(warehouse: Warehouse, register: str) -> None:
    """Overwrite the silver equipment register from a JSON Lines export."""
    silver.load_equipments(warehouse, register)


def build_assets(warehouse: Warehouse) -> None:
    """Rebuild the gold asset dimension from the silver equipment register."""
    gold.load_assets(warehouse)


def build_fact(warehouse: Warehouse) -> None:
    """Rebuild the gold fact table from the silver logs and sensor mapping."""
    gold.load_fact(warehouse)


def daily_equipments(
    warehouse: Warehouse,
    register: str,
    run_id: str | None = None,
    retry_delay: float = daily.RETRY_DELAY_SECONDS,
) -> None:
    """Load the equipment register, then build the asset dimension, with retries."""
    run = daily.DailyRun(
        warehouse, run_id or daily.generate_run_id(), retry_delay_seconds=retry_delay
    )
    run.execute(daily.build_equipment_loads(register))


def daily_sensors(
    warehouse: Warehouse,
    logs: str,
    relation: str,
    run_id: str | None = None,
    retry_delay: float = daily.RETRY_DELAY_SECONDS,
) -> None:
    """Load the logs and sensor mapping, then build the fact table, with retries."""
    run = daily.DailyRun(
        warehouse, run_id or daily.generate_run_id(), retry_delay_seconds=retry_delay
    )
    run.execute(daily.build_sensor_loads(logs, relation))


def daily_all(
    warehouse: Warehouse,
    logs: str,
    relation: str,
    register: str,
    run_id: str | None = None,
    retry_delay: float = daily.RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run both daily pipelines and answer the four failure questions from the refreshed tables."""
    run = daily.DailyRun(
        warehouse, run_id or daily.generate_run_id(), retry_delay_seconds=retry_delay
    )
    run.execute(daily.build_all_loads(logs, relation, register))
    return answer(warehouse)


def convert_registers(warehouse: Warehouse, arrays: str, target: str) -> None:
    """Convert equipment registers from JSON arrays to a directory of JSON Lines files."""
    registers.convert_registers(
        warehouse, raw_files.read_documents(warehouse.spark, arrays), target
    )


def catch_up(warehouse: Warehouse, logs: str) -> None:
    """Merge new log files into silver and rebuild only the affected date partitions of the fact table."""
    incremental.catch_up(
        warehouse,
        silver.parse_log_lines(raw_files.read_log_lines(warehouse.spark, logs)),
    )


def upsert_assets(warehouse: Warehouse, register: str) -> DataFrame:
    """Upsert a register export into the asset dimension and return row counts by merge action."""
    entries_df = silver.parse_register_lines(
        archive.archive_files(warehouse.spark, register)
    )
    return (
        incremental.upsert_assets(warehouse, entries_df).groupBy("merge_action").count()
    )


def refresh_summary(warehouse: Warehouse) -> None:
    """Incrementally update the daily asset summary from unprocessed archived log files."""
    daily_summary.refresh_summary(
        warehouse,
        _get_archive_dataset(warehouse).log_lines,
        warehouse.read(SILVER_RELATION),
    )


def compact(warehouse: Warehouse) -> None:
    """Compact each date partition of the fact table into files of the target size."""
    compaction.compact_fact(warehouse)


def restate_fact(warehouse: Warehouse, relation: str) -> DataFrame:
    """Load a sensor mapping export, restate the full history of changed sensors, and report the change per asset."""
    return restatement.apply_relation(warehouse, relation)


def archive_fact(warehouse: Warehouse, keep_from: datetime.date) -> None:
    """Move old fact table partitions to the archive; archived failures still count in the answers."""
    retention.archive_days(warehouse, keep_from)


def archive_deliveries(
    warehouse: Warehouse,
    logs: str | None = None,
    relation: str | None = None,
    register: str | None = None,
    arrays: str | None = None,
) -> None:
    """Archive raw files as tables for data quality checks. New logs are appended; exports are overwritten."""
    spark = warehouse.spark
    dataset = _get_archive_dataset(warehouse)
    if logs:
        dataset.add_log_lines(archive.archive_files(spark, logs))
    if relation:
        dataset.replace("relation_csv_lines", archive.archive_files(spark, relation))
    if register:
        dataset.replace("equipment_json_lines", archive.archive_files(spark, register))
    if arrays:
        dataset.replace(
            "equipment_json_arrays", raw_files.read_documents(spark, arrays)
        )


def snapshot_relation(warehouse: Warehouse, day: datetime.date) -> None:
    """Save a dated snapshot of the silver sensor mapping to track assignment history."""
    _get_archive_dataset(warehouse).add_relation_snapshot(day)


def quarantine(warehouse: Warehouse) -> DataFrame:
    """Write valid and invalid archived log lines separately and count the invalid lines by reason."""
    log_lines.quarantine_lines(warehouse, _get_archive_dataset(warehouse).log_lines)
    return warehouse.read(log_lines.QUARANTINE).groupBy("reason").count()


def audit(warehouse: Warehouse) -> DataFrame:
    """Fail if any of the five tables differs from its declared schema; otherwise profile every column."""
    return schema_audit.audit_tables(
        warehouse.spark, {table: warehouse.path(table) for table in WAREHOUSE_TABLES}
    )


def answer(warehouse: Warehouse) -> DataFrame:
    """Answer the four failure questions from the gold tables."""
    counts_df = materialize(retention.get_failure_counts(warehouse))
    return answers.build_all_answers(counts_df, warehouse.read(GOLD_ASSETS)).orderBy(
        "question", "asset_id", "rnk", "failures"
    )


def export_top_sensors(warehouse: Warehouse, target: str) -> None:
    """Export each asset's top ten sensors by failure count as CSV."""
    counts_df = retention.get_failure_counts(warehouse)
    csv_export.write_csv(
        answers.build_top_sensors_sheet(counts_df, warehouse.read(GOLD_ASSETS)), target
    )


def failures(
    warehouse: Warehouse, first: datetime.date, last: datetime.date
) -> DataFrame:
    """List the failures in a date range, using partition pruning on the fact table."""
    return star.get_failure_details(
        warehouse.read(GOLD_FACT), warehouse.read(GOLD_ASSETS), first, last
    )


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL over the five tables, named with or without their layer: gold.dm_assets or dm_assets."""
    with metastore.tables_by_name(warehouse) as session:
        return session.sql(statement)


def register_tables(warehouse: Warehouse) -> None:
    """Register the five tables in the session catalog, with one database per layer."""
    metastore.register_tables(warehouse)


def follow_files(
    warehouse: Warehouse, file_job: str, logs: str, every: int | None = None
) -> None:
    """Run a streaming job on the *.log files in a landing directory."""
    live.run(
        live.FILE_JOBS[file_job](
            raw_files.watch_log_lines(warehouse.spark, logs), warehouse
        ),
        every,
    )


def follow_silver(
    warehouse: Warehouse, silver_job: str, every: int | None = None
) -> None:
    """Run a streaming job on rows appended to the silver logs table."""
    live.run(
        live.SILVER_JOBS[silver_job](
            live.read_silver_logs_stream(warehouse), warehouse
        ),
        every,
    )


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a built-in query on a warehouse or data directory. Use 'list' to see the available queries."""
    return QUERIES[name](spark, data)


def _get_archive_dataset(warehouse: Warehouse) -> Dataset:
    return Dataset(warehouse.spark, warehouse.root)
