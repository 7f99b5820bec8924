"""Load new deliveries into existing tables incrementally. All jobs in this module are idempotent."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.joins import look_up, distinct_anti_join
from faultline.plans.gold import build_fact
from faultline.plans.retention import restore_archived_days
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import (
    TableChange,
    Partition,
    Warehouse,
    is_appended_by,
    get_partition_values,
)
from faultline.tables import GOLD_ASSETS, GOLD_FACT, SILVER_LOGS, SILVER_RELATION, Table

LAST_ASSET_UPSERT = Table(
    "quality.last_asset_upsert", GOLD_ASSETS.columns | {"merge_action": "string"}
)


def merge_logs(warehouse: Warehouse, new_logs: DataFrame) -> DataFrame:
    """Insert the distinct logs not already in silver, and return the full table with an ``is_new`` flag."""
    merge_id = uuid.uuid4().hex
    insert_new_logs(warehouse, new_logs, merge_id)
    return warehouse.read(SILVER_LOGS).withColumn("is_new", is_appended_by(merge_id))


def insert_new_logs(
    warehouse: Warehouse, new_logs: DataFrame, change_id: str | None = None
) -> list[Partition]:
    """Deduplicate ``new_logs`` and append those not already stored. Return all date partitions in ``new_logs``.

    Only those partitions are read, and no existing files are rewritten.
    """
    candidates = materialize(SILVER_LOGS.conform(new_logs))
    dates = get_partition_values(candidates, SILVER_LOGS)
    warehouse.recover(SILVER_LOGS)
    warehouse.append(
        SILVER_LOGS,
        distinct_anti_join(candidates, warehouse.read(SILVER_LOGS, dates)),
        change_id=change_id,
    )
    return dates


def reload_days(warehouse: Warehouse, new_logs: DataFrame) -> DataFrame:
    """Rebuild the fact partitions affected by ``new_logs``, and return ``new_rows`` per ``log_date``.

    Each partition is rebuilt from the stored silver logs plus the new logs, never from the fact table itself,
    so a rerun cannot duplicate rows. Other partitions are neither read nor written.
    """
    relation = warehouse.read(SILVER_RELATION)
    new_fact = materialize(build_fact(materialize(new_logs), relation))
    dates = get_partition_values(new_fact, GOLD_FACT)
    old_fact = build_fact(warehouse.read(SILVER_LOGS, dates), relation)
    restore_archived_days(warehouse, new_fact)
    warehouse.replace_partitions(GOLD_FACT, old_fact.unionByName(new_fact))
    return new_fact.groupBy("log_date").agg(F.count("*").alias("new_rows"))


def catch_up(warehouse: Warehouse, new_logs: DataFrame) -> None:
    """Run the incremental daily load: merge new logs into silver, then rebuild the affected fact partitions.

    Partitions are derived from the whole delivery, not just the inserted rows, so a rerun completes an interrupted run.
    """
    logs = warehouse.read(SILVER_LOGS, insert_new_logs(warehouse, new_logs))
    restore_archived_days(warehouse, logs)
    warehouse.replace_partitions(
        GOLD_FACT, build_fact(logs, warehouse.read(SILVER_RELATION))
    )


def upsert_assets(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Upsert register entries into the asset dimension, and return its rows with their ``merge_action``.

    Assets missing from the export are retained so that their historical fact rows still join.
    """
    warehouse.ensure(GOLD_ASSETS)
    merged = warehouse.store(
        LAST_ASSET_UPSERT, merge_assets(warehouse.read(GOLD_ASSETS), entries)
    )
    warehouse.change(GOLD_ASSETS, lambda: TableChange(merged))
    return merged


def merge_assets(assets: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the merged dimension, where the latest entry for each ID replaces all existing rows with that ID."""
    attributes = F.struct("name", "group_name")
    updates = (
        entries.filter(F.isnotnull("equipment_id"))
        .groupBy(F.col("equipment_id").alias("asset_id"))
        .agg(
            F.max_by(attributes, F.struct("file_name", "line_no", "entry_no")).alias(
                "new"
            )
        )
    )
    # All existing rows for an ID match the latest entry if and only if both their min and max do.
    existing = assets.groupBy("asset_id").agg(
        F.min(attributes).alias("least"), F.max(attributes).alias("greatest")
    )
    action = (
        F.when(F.isnull("least"), "inserted")
        .when(
            (F.col("least") == F.col("new")) & (F.col("greatest") == F.col("new")),
            "unchanged",
        )
        .otherwise("updated")
    )
    upserted = updates.join(existing, "asset_id", "left").select(
        "asset_id", "new.*", action.alias("merge_action")
    )
    unmatched_assets = look_up(
        assets, updates.select("asset_id"), ["asset_id"], "left_anti"
    )
    return upserted.unionByName(
        unmatched_assets.withColumn("merge_action", F.lit("kept"))
    )
