"""Retention: archive old fact partitions and keep their failure counts in a summary table.

Every fact row is in either the fact table or the archive, never both. A move updates three tables, so it is recorded
in a state file first and each step is idempotent on the move ID. The next job to run completes an interrupted move.
"""

import datetime
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.readings import is_failure
from faultline.sources.warehouse import (
    TableChange,
    IncompleteTableError,
    Warehouse,
    get_partition_values,
)
from faultline.tables import GOLD_FACT, SILVER_LOGS, Table

ARCHIVED_FACT = Table(
    "archive.fact_sensor_log", GOLD_FACT.columns, partition_by="log_date"
)
ARCHIVED_FAILURES = Table(
    "gold.archived_failures",
    {"asset_id": "bigint", "sensor_id": "bigint", "failures": "bigint"},
)

_ASSET_SENSOR_KEYS = ["asset_id", "sensor_id"]


def archive_days(warehouse: Warehouse, cutoff_date: datetime.date) -> None:
    """Archive facts dated before ``cutoff_date``. Null-dated facts are retained, and no retained file is opened."""
    complete_pending_move(warehouse)
    warehouse.recover(GOLD_FACT)
    expired = warehouse.read_parts(GOLD_FACT, F.col("log_date") < cutoff_date)
    warehouse.ensure(ARCHIVED_FAILURES)
    warehouse.ensure(ARCHIVED_FACT)
    _move_partitions(warehouse, expired, to_archive=True)


def restore_archived_days(warehouse: Warehouse, logs: DataFrame) -> None:
    """Restore archived partitions for the dates in ``logs``, so a load can rebuild them without creating duplicates."""
    if _has_archive(warehouse):
        complete_pending_move(warehouse)
        _move_partitions(
            warehouse, _read_archive_for_logs(warehouse, logs), to_archive=False
        )


def complete_pending_move(warehouse: Warehouse) -> None:
    """Complete the pending partition move, if any. Safe to interrupt and retry."""
    if not (
        state := warehouse.storage.read_note(_state_file_path(warehouse, "pending"))
    ):
        return
    source, target, sign = (
        (GOLD_FACT, ARCHIVED_FACT, 1)
        if state["to_archive"]
        else (ARCHIVED_FACT, GOLD_FACT, -1)
    )
    move_id = state["move_id"]
    days = [datetime.date.fromisoformat(day) for day in state["days"]]
    warehouse.recover(source)
    facts = warehouse.read(source, days)

    def build_summary_change() -> TableChange:
        return TableChange(
            _sum_failures(
                warehouse.read(ARCHIVED_FAILURES).union(
                    _select_weighted_failures(facts, sign)
                )
            )
        )

    warehouse.append(target, facts, change_id=move_id)
    warehouse.change(ARCHIVED_FAILURES, build_summary_change, move_id)
    warehouse.change(source, lambda: TableChange(facts.limit(0), days), move_id)
    warehouse.storage.rename(
        _state_file_path(warehouse, "pending"),
        _state_file_path(warehouse, f"finished/{move_id}"),
    )


def get_failure_counts(warehouse: Warehouse) -> DataFrame:
    """Count retained and archived ``failures`` per ``asset_id`` and ``sensor_id`` without scanning the archive."""
    if warehouse.storage.exists(_state_file_path(warehouse, "pending")):
        raise IncompleteTableError(
            f"days are half-moved between the fact and its archive in {warehouse.root}"
        )
    failures = _select_weighted_failures(warehouse.read(GOLD_FACT))
    if _has_archive(warehouse):
        failures = failures.union(warehouse.read(ARCHIVED_FAILURES))
    return _sum_failures(failures.filter(F.isnotnull("asset_id")))


def read_fact_with_archive(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Return the fact table as it would be after :func:`restore_archived_days`, without moving any data."""
    fact = warehouse.read(GOLD_FACT)
    return (
        fact.union(_read_archive_for_logs(warehouse, logs))
        if _has_archive(warehouse)
        else fact
    )


def list_archived_days(warehouse: Warehouse) -> list[datetime.date]:
    """Return the dates that have facts in the archive."""
    return (
        get_partition_values(warehouse.read(ARCHIVED_FACT), ARCHIVED_FACT)
        if _has_archive(warehouse)
        else []
    )


def build_retention_report(warehouse: Warehouse) -> DataFrame:
    """Count retained and archived rows and failures per asset and sensor. Archived failures come from the summary."""
    retained = warehouse.read(GOLD_FACT).select(
        *_ASSET_SENSOR_KEYS,
        F.lit(1).alias("kept_rows"),
        is_failure().cast("int").alias("kept_failures"),
    )
    archived = warehouse.read(ARCHIVED_FACT).select(
        *_ASSET_SENSOR_KEYS, F.lit(1).alias("archived_rows")
    )
    summary = warehouse.read(ARCHIVED_FAILURES).withColumnRenamed(
        "failures", "archived_failures"
    )
    combined = retained.unionByName(archived, allowMissingColumns=True).unionByName(
        summary, allowMissingColumns=True
    )
    metrics = [name for name in combined.columns if name not in _ASSET_SENSOR_KEYS]
    return (
        combined.fillna(0, metrics)
        .groupBy(_ASSET_SENSOR_KEYS)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def _move_partitions(warehouse: Warehouse, facts: DataFrame, to_archive: bool) -> None:
    if days := [day.isoformat() for day in get_partition_values(facts, GOLD_FACT)]:
        state = {"move_id": uuid.uuid4().hex, "to_archive": to_archive, "days": days}
        warehouse.storage.write_note(_state_file_path(warehouse, "pending"), state)
        complete_pending_move(warehouse)


def _read_archive_for_logs(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    return warehouse.read(ARCHIVED_FACT, get_partition_values(logs, SILVER_LOGS))


def _select_weighted_failures(facts: DataFrame, weight: int = 1) -> DataFrame:
    return facts.filter(is_failure()).select(
        *_ASSET_SENSOR_KEYS, F.lit(weight).cast("bigint").alias("failures")
    )


def _sum_failures(failures: DataFrame) -> DataFrame:
    return (
        failures.groupBy(_ASSET_SENSOR_KEYS)
        .agg(F.sum("failures").alias("failures"))
        .filter(F.col("failures") != 0)
    )


def _has_archive(warehouse: Warehouse) -> bool:
    return warehouse.storage.exists(warehouse.path(ARCHIVED_FACT))


def _state_file_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_retention/{name}.json"
