"""Fact table file management: append deliveries and compact the resulting small files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.plans.gold import build_fact
from faultline.plans.silver import parse_log_lines
from faultline.sources.warehouse import TableChange, Partition, Warehouse
from faultline.tables import GOLD_FACT, SILVER_LOGS

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Files with the same row count still vary slightly in size.
SIZE_TOLERANCE = 1.1
LINES_PER_TASK = 5_000_000


def append_deliveries(
    warehouse: Warehouse, lines: DataFrame, relation: DataFrame
) -> None:
    """Append fact rows for archived log lines in a single job, simulating one append per landing date.

    Each file holds a single landing date, so late-arriving lines spread a date partition across many files.
    """
    landed_lines = lines.withColumn("landing_date", F.col("landed_at").cast("date"))
    tasks_per_day = dict(
        landed_lines.groupBy("landing_date")
        .agg(F.ceil(F.count("*") / LINES_PER_TASK))
        .collect()
    )
    lineage_cols = ["landing_date", "file_name", "line_no"]
    fact = build_fact(
        parse_log_lines(landed_lines, [*SILVER_LOGS.columns, *lineage_cols]),
        relation,
        *lineage_cols,
    )
    repartitioned = _repartition_by_day(
        fact, F.col("landing_date"), tasks_per_day, F.xxhash64("file_name", "line_no")
    )
    warehouse.ensure(GOLD_FACT)
    warehouse.append(GOLD_FACT, repartitioned, arranged=True)


def get_daily_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's number of ``files``, total ``bytes`` and ``largest`` file size per ``log_date``."""
    by_date = warehouse.list_files(GOLD_FACT).groupBy("log_date")
    return by_date.agg(
        F.count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest"),
    )


def compact_fact(warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact date partitions into evenly sized files, merging or splitting them based on ``target_bytes``."""

    def plan_compaction() -> TableChange:
        file_stats = get_daily_file_stats(warehouse).withColumn(
            "needed", F.ceil(F.col("bytes") / target_bytes)
        )
        is_compacted = (F.col("files") == F.col("needed")) & (
            F.col("largest") <= target_bytes * SIZE_TOLERANCE
        )
        num_files = dict(
            file_stats.filter(~is_compacted).select("log_date", "needed").collect()
        )
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        compacted = _repartition_by_day(
            warehouse.read(GOLD_FACT, num_files), F.col("log_date"), num_files, row_hash
        )
        return TableChange(compacted, num_files, arranged=True)

    warehouse.change(GOLD_FACT, plan_compaction)


def _repartition_by_day(
    df: DataFrame, day: Column, tasks_per_day: dict[Partition, int], row_hash: Column
) -> DataFrame:
    """Distribute each day's rows evenly across a dedicated range of tasks, sized by ``tasks_per_day``.

    The assignment is deterministic given ``row_hash``, so a retried task receives the same rows.
    """
    task_ranges, total_tasks = [], 0
    for partition_value, task_count in tasks_per_day.items():
        task_ranges.append((partition_value, total_tasks, task_count))
        total_tasks += task_count
    task_ranges_df = df.sparkSession.createDataFrame(
        task_ranges, "share_day date, first_task int, task_count int"
    )
    partition_id = F.col("first_task") + F.pmod("row_identity", "task_count").cast(
        "int"
    )
    return (
        df.withColumn("row_identity", row_hash)
        .join(F.broadcast(task_ranges_df), day.eqNullSafe(F.col("share_day")))
        .repartitionById(max(total_tasks, 1), partition_id)
    )
