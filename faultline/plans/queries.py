"""Warehouse jobs that each load a data folder into a new scratch warehouse and read the result back.

They dry-run a load on archived source files without touching production tables. The CLI runs the
same jobs on user-specified locations.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.readings import is_failure
from faultline.operators.log_span import LogSpan
from faultline.plans import (
    assignments,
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
from faultline.reports import answers
from faultline.session import run_concurrently
from faultline.sources import archive
from faultline.sources.dataset import Dataset
from faultline.sources.scratch import materialize, new_scratch_folder
from faultline.sources.warehouse import Warehouse
from faultline.tables import (
    GOLD_ASSETS,
    GOLD_FACT,
    SILVER_EQUIPMENTS,
    SILVER_LOGS,
    SILVER_RELATION,
    WAREHOUSE_TABLES,
    Table,
)

SUMMARY_REFRESHES = 3
SENSOR_TABLES = (SILVER_LOGS, SILVER_RELATION, GOLD_FACT)


def restore_logs(data: Dataset) -> str:
    """Restore the archived log files, including leftover files, and return their folder."""
    return archive.restore_files(
        data.read("log_lines"), new_scratch_folder(data.spark, "logs")
    )


def restore_relation(data: Dataset) -> str:
    """Restore the archived relation export and return its folder."""
    return archive.restore_csv_files(
        data.read("relation_csv_lines"), new_scratch_folder(data.spark, "relation")
    )


def restore_register(data: Dataset) -> str:
    """Restore the archived equipment register and return its folder."""
    return archive.restore_files(
        data.read("equipment_json_lines"), new_scratch_folder(data.spark, "register")
    )


def silver_failure_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw log files into the typed silver log table."""
    warehouse = Warehouse.scratch(spark)
    silver.load_failure_logs(warehouse, restore_logs(Dataset(spark, sf_dir)))
    return warehouse.read(SILVER_LOGS)


def silver_sensor_relation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV export of sensor assignments, rejecting files with an invalid header."""
    warehouse = Warehouse.scratch(spark)
    silver.load_relation(warehouse, restore_relation(Dataset(spark, sf_dir)))
    return warehouse.read(SILVER_RELATION)


def silver_equipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the JSON Lines equipment register into its silver table."""
    warehouse = Warehouse.scratch(spark)
    silver.load_equipments(warehouse, restore_register(Dataset(spark, sf_dir)))
    return warehouse.read(SILVER_EQUIPMENTS)


def equipment_array_to_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert JSON array registers to JSON Lines, and return each line as the silver load would parse it."""
    documents_df = Dataset(spark, sf_dir).read("equipment_json_arrays")
    lines_df = registers.convert_registers(
        Warehouse.scratch(spark), documents_df, new_scratch_folder(spark, "register")
    )
    return silver.parse_register_lines(lines_df).select(
        "file_name", "element_no", *SILVER_EQUIPMENTS.columns
    )


def consolidated_register(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the overlapping site registers by majority vote, and compare the result with the stored register."""
    data = Dataset(spark, sf_dir)
    return registers.consolidate_registers(
        data.read("equipment_json_arrays"), data.equipments
    )


def gold_dm_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the asset dimension from the silver register and store it."""
    return Warehouse.scratch(spark).store(
        GOLD_ASSETS, gold.build_assets(Dataset(spark, sf_dir).equipments)
    )


def gold_fact_sensor_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the date-partitioned fact table from the silver logs and relation and store it."""
    data = Dataset(spark, sf_dir)
    return Warehouse.scratch(spark).store(
        GOLD_FACT, gold.build_fact(data.logs, data.relation)
    )


def daily_equipment_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily equipment loads against the previous day's tables, and return the updated dimension."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(SILVER_EQUIPMENTS, data.equipments)
    gold.load_assets(warehouse)
    _run_loads(warehouse, daily.build_equipment_loads(restore_register(data)))
    return warehouse.read(GOLD_ASSETS)


def daily_sensor_failures_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily sensor loads, and return the new fact table."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    logs_dir, relation_dir = run_concurrently(
        spark, partial(restore_logs, data), partial(restore_relation, data)
    )
    _run_loads(warehouse, daily.build_sensor_loads(logs_dir, relation_dir))
    return warehouse.read(GOLD_FACT)


def raw_files_to_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all five tables from raw files, and answer the four failure questions from the gold tables."""
    warehouse = Warehouse.scratch(spark)
    _run_loads(warehouse, build_restored_loads(Dataset(spark, sf_dir)))
    failure_counts_df = materialize(
        answers.count_failures_in_fact(warehouse.read(GOLD_FACT))
    )
    return answers.build_all_answers(failure_counts_df, warehouse.read(GOLD_ASSETS))


def silver_log_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge newly landed log lines into the stored silver logs, skipping those already loaded."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(SILVER_LOGS, data.logs)
    return incremental.merge_logs(warehouse, silver.parse_log_lines(data.log_lines))


def fact_day_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the fact table's date partitions affected by new log lines, and report totals for every day."""
    data = Dataset(spark, sf_dir)
    warehouse = create_seeded_warehouse(data, SENSOR_TABLES)
    reloaded_df = incremental.reload_days(
        warehouse, silver.parse_log_lines(data.log_lines)
    )
    return _join_on_log_date(
        _aggregate_daily_totals(warehouse.read(GOLD_FACT)), reloaded_df
    ).select(
        "log_date",
        F.isnotnull("new_rows").alias("reloaded"),
        F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
        "fact_rows",
        "failures",
        "temperature_sum",
    )


def warehouse_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally load new lines into the silver and fact tables, skipping duplicates, and report daily totals."""
    data = Dataset(spark, sf_dir)
    warehouse = create_seeded_warehouse(data, SENSOR_TABLES)
    incremental.catch_up(warehouse, silver.parse_log_lines(data.log_lines))
    return _aggregate_daily_totals(warehouse.read(GOLD_FACT))


def daily_summary_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the daily asset summary after each batch of log files, passing in all files landed so far."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    lines_df = archive.with_landing_batch(data.log_lines, SUMMARY_REFRESHES)
    for batch_index in range(SUMMARY_REFRESHES):
        daily_summary.refresh_summary(
            warehouse, lines_df.filter(F.col("wave") <= batch_index), data.relation
        )
    return warehouse.read(daily_summary.ASSET_DAILY_SUMMARY).drop("week")


def dm_assets_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the new register into the stored dimension, and report each row's change type."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(GOLD_ASSETS, gold.build_assets(data.equipments))
    return incremental.upsert_assets(
        warehouse, silver.parse_register_lines(data.read("equipment_json_lines"))
    )


def relation_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview which sensors the new relation export would add, remove or reassign."""
    data = Dataset(spark, sf_dir)
    return assignments.relation_changes(
        data.relation, silver.parse_relation_lines(data.read("relation_csv_lines"))
    )


def sensor_assignment_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sensor-to-equipment assignment history from dated relation snapshots and store it."""
    history_df = assignments.build_assignment_history(
        Dataset(spark, sf_dir).read("relation_snapshots")
    )
    return Warehouse.scratch(spark).store(assignments.ASSIGNMENT_HISTORY, history_df)


def failures_by_past_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute failures to assets by both the point-in-time and the current sensor assignment."""
    data = Dataset(spark, sf_dir)
    return assignments.count_failures_by_historical_assignment(
        data.logs, data.read("relation_snapshots"), data.relation
    )


def fact_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each day's deliveries to the fact table, compact it, and report daily totals and file counts."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    compaction.append_deliveries(warehouse, data.log_lines, data.relation)
    stats_before_df = materialize(compaction.get_daily_file_stats(warehouse))
    compaction.compact_fact(warehouse)

    report_df = _join_on_log_date(
        _aggregate_daily_totals(warehouse.read(GOLD_FACT)),
        stats_before_df.withColumnRenamed("files", "files_before"),
    )
    report_df = _join_on_log_date(
        report_df,
        compaction.get_daily_file_stats(warehouse).withColumnRenamed(
            "files", "files_after"
        ),
    )
    return report_df.select(
        "log_date",
        "fact_rows",
        "sensors",
        "temperature_sum",
        "files_before",
        "files_after",
    )


def fact_relation_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restate the fact table's full history with the new relation export, and report the change per asset."""
    data = Dataset(spark, sf_dir)
    return restatement.apply_relation(
        create_seeded_warehouse(data, SENSOR_TABLES), restore_relation(data)
    )


def fact_retention(spark: SparkSession, sf_dir: str, kept_days: int = 28) -> DataFrame:
    """Archive fact partitions before the retention window, and count live and archived rows per asset and sensor."""
    data = Dataset(spark, sf_dir)
    warehouse = create_seeded_warehouse(data, [GOLD_FACT])
    retention.archive_days(warehouse, LogSpan.of(data.logs).start_of_last(kept_days))
    return retention.build_retention_report(warehouse)


def build_restored_loads(data: Dataset) -> daily.Loads:
    """Restore a data folder's source files and build the loads for both daily runs."""
    restore_tasks = (
        partial(restore, data)
        for restore in (restore_logs, restore_relation, restore_register)
    )
    return daily.build_all_loads(*run_concurrently(data.spark, *restore_tasks))


def create_seeded_warehouse(
    data: Dataset, tables: Collection[Table] = WAREHOUSE_TABLES
) -> Warehouse:
    """Create a scratch warehouse and seed the given tables with a data folder's previously loaded data."""
    table_builders = {
        SILVER_LOGS: lambda: data.logs,
        SILVER_RELATION: lambda: data.relation,
        SILVER_EQUIPMENTS: lambda: data.equipments,
        GOLD_ASSETS: lambda: gold.build_assets(data.equipments),
        GOLD_FACT: lambda: gold.build_fact(data.logs, data.relation),
    }
    warehouse = Warehouse.scratch(data.spark)
    warehouse.replace_all({table: table_builders[table]() for table in tables})
    return warehouse


def _run_loads(warehouse: Warehouse, loads: daily.Loads) -> None:
    daily.DailyRun(warehouse, run_id="rehearsal", retry_delay_seconds=0).execute(loads)


def _aggregate_daily_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("log_date").agg(
        F.count("*").alias("fact_rows"),
        F.count_if(is_failure()).alias("failures"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.sum(F.col("temperature").cast("decimal(18,3)")).alias("temperature_sum"),
    )


def _join_on_log_date(days: DataFrame, other_df: DataFrame) -> DataFrame:
    renamed_df = other_df.withColumnRenamed("log_date", "same_date")
    return days.join(
        renamed_df, F.col("log_date").eqNullSafe(F.col("same_date")), "left"
    ).drop("same_date")
