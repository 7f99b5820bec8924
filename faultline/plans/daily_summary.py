"""A per-asset daily summary, refreshed incrementally from newly landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import week_start
from faultline.functions.readings import is_failure, log_date, measure
from faultline.operators.joins import filter_by_keys
from faultline.plans.gold import attach_assets
from faultline.plans.silver import parse_log_lines
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import TableChange, Warehouse, get_partition_values
from faultline.tables import Table

ASSET_DAILY_SUMMARY = Table(
    "gold.asset_daily_summary",
    {
        "asset_id": "bigint",
        "log_date": "date",
        "logs": "bigint",
        "failures": "bigint",
        "max_temperature": "decimal(10,3)",
        "last_landed_at": "timestamp_ntz",
        "week": "date",
    },
    partition_by="week",
)

SUMMARY_FILES = Table(
    "state.asset_daily_summary_files",
    {"file_name": "string", "refresh_no": "int"},
    partition_by="refresh_no",
)


def refresh_summary(
    warehouse: Warehouse, lines: DataFrame, relation: DataFrame
) -> None:
    """Merge unprocessed files into the summary; late-arriving lines update the earlier dates they belong to.

    Each refresh records its files under a refresh number, then applies them as an idempotent change keyed by
    that number. If a refresh is interrupted, the next one starts by replaying the recorded files.
    """
    warehouse.ensure(SUMMARY_FILES)
    warehouse.ensure(ASSET_DAILY_SUMMARY)
    recorded_files = warehouse.read(SUMMARY_FILES)
    last_refresh_no = recorded_files.agg(F.max("refresh_no")).first()[0] or 0
    if last_refresh_no:
        _merge_into_summary(warehouse, lines, relation, last_refresh_no)

    new_files = (
        lines.select("file_name")
        .distinct()
        .join(recorded_files, "file_name", "left_anti")
    )
    manifest = materialize(
        new_files.withColumn("refresh_no", F.lit(last_refresh_no + 1))
    )
    if not manifest.isEmpty():
        warehouse.append(SUMMARY_FILES, manifest, arranged=True)
        _merge_into_summary(warehouse, lines, relation, last_refresh_no + 1)


def summarise_lines(lines: DataFrame, relation: DataFrame) -> DataFrame:
    """Aggregate archived log lines into :data:`ASSET_DAILY_SUMMARY` rows."""
    sensor_daily_rollup = (
        parse_log_lines(
            lines,
            ["sensor_code", "log_type", "temperature", "log_datetime", "landed_at"],
        )
        .groupBy("sensor_code", log_date().alias("log_date"))
        .agg(
            F.count("*").alias("logs"),
            F.count_if(is_failure()).alias("failures"),
            F.max(measure("temperature")).alias("max_temperature"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.isnotnull("log_date"))
    )
    weighted_counts = {
        column: F.col(column) * F.col("listings") for column in ("logs", "failures")
    }
    return _combine_summaries(
        attach_assets(sensor_daily_rollup, relation).withColumns(weighted_counts)
    )


def _merge_into_summary(
    warehouse: Warehouse, lines: DataFrame, relation: DataFrame, refresh_no: int
) -> None:
    def plan_merge() -> TableChange:
        new_lines = filter_by_keys(
            lines, warehouse.read(SUMMARY_FILES, [refresh_no]), "file_name"
        )
        updates = materialize(summarise_lines(new_lines, relation))
        weeks = get_partition_values(updates, ASSET_DAILY_SUMMARY)
        return TableChange(
            _combine_summaries(
                warehouse.read(ASSET_DAILY_SUMMARY, weeks).unionByName(updates)
            ),
            weeks,
        )

    warehouse.change(ASSET_DAILY_SUMMARY, plan_merge, change_id=f"refresh-{refresh_no}")


def _combine_summaries(partial_summaries: DataFrame) -> DataFrame:
    return partial_summaries.groupBy("asset_id", "log_date").agg(
        F.sum("logs").alias("logs"),
        F.sum("failures").alias("failures"),
        F.max("max_temperature").alias("max_temperature"),
        F.max("last_landed_at").alias("last_landed_at"),
        week_start(F.col("log_date")).alias("week"),
    )
