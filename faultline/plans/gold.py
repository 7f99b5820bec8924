"""The gold star schema: a fact table with one row per log and asset, and the asset dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.readings import gold_measures, log_date
from faultline.operators.joins import JOIN_TASK, look_up, skew_aware_join
from faultline.plans.retention import restore_archived_days
from faultline.sources.warehouse import Warehouse
from faultline.tables import (
    GOLD_ASSETS,
    GOLD_FACT,
    SILVER_EQUIPMENTS,
    SILVER_LOGS,
    SILVER_RELATION,
)


def build_assets(equipments: DataFrame) -> DataFrame:
    """Build the asset dimension from all register rows, using the gold column names."""
    return equipments.select(
        F.col("equipment_id").alias("asset_id"), "name", "group_name"
    )


def build_fact(
    logs: DataFrame,
    relation: DataFrame,
    *extra_cols: str,
    history: DataFrame | None = None
) -> DataFrame:
    """Build fact rows by joining logs to the relation on sensor, passing through the logs' ``extra_cols``.

    The relation grows with the fleet. Spark broadcasts it while it is below the session's threshold; above that,
    skewed sensor keys are joined separately. For streaming logs, pass stored logs as ``history`` to detect those keys.
    Include ``JOIN_TASK`` in ``extra_cols`` to group fact rows within the join's tasks; see :func:`skew_aware_join`.
    """
    sensor_assets = relation.select(
        F.col("sensor_id").alias("sensor_code"), F.col("equipment_id").alias("asset_id")
    )
    return (
        skew_aware_join(
            logs, sensor_assets, "sensor_code", history, grouped=JOIN_TASK in extra_cols
        )
        .withColumns(
            {
                "sensor_id": F.col("sensor_code"),
                **gold_measures(),
                "log_date": log_date(),
            }
        )
        .select(*GOLD_FACT.columns, *extra_cols)
    )


def count_sensor_assignments(relation: DataFrame) -> DataFrame:
    """Count relation rows per ``sensor_id`` and ``asset_id`` as ``listings``, excluding null keys."""
    pairs = relation.dropna().groupBy(
        "sensor_id", F.col("equipment_id").alias("asset_id")
    )
    return pairs.agg(F.count("*").alias("listings"))


def attach_assets(summaries: DataFrame, relation: DataFrame) -> DataFrame:
    """Add ``asset_id`` to per-sensor aggregates, and rename ``sensor_code`` to ``sensor_id``.

    This is cheaper than aggregating the fact table: a skewed sensor key is reduced to a few rows before the join.
    ``listings`` is the number of relation rows for the pair, and therefore the number of fact rows per log.
    Relation rows with a null ``equipment_id`` are excluded.
    """
    return look_up(
        count_sensor_assignments(relation),
        summaries.withColumnRenamed("sensor_code", "sensor_id"),
        ["sensor_id"],
    )


def load_assets(warehouse: Warehouse) -> None:
    """Rebuild the asset dimension from the stored silver register."""
    warehouse.replace(GOLD_ASSETS, build_assets(warehouse.read(SILVER_EQUIPMENTS)))


def load_fact(warehouse: Warehouse) -> None:
    """Rebuild the date-partitioned fact table from the silver logs and relation, including archived dates in silver."""
    logs = warehouse.read(SILVER_LOGS)
    restore_archived_days(warehouse, logs)
    warehouse.replace(GOLD_FACT, build_fact(logs, warehouse.read(SILVER_RELATION)))
