"""Restate historical facts when sensors are added, removed or reassigned in the equipment-sensor relation.

A sensor is restated if its stored fact count for any asset differs from the count now expected from silver. This
needs no snapshot of the old relation, so the next run repairs an interrupted one, even with a newer export.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.readings import is_failure
from faultline.operators.joins import look_up, filter_by_keys
from faultline.plans import retention, silver
from faultline.plans.gold import build_fact
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import (
    Partition,
    Warehouse,
    isin_null_safe,
    get_partition_values,
)
from faultline.tables import GOLD_FACT, SILVER_LOGS, SILVER_RELATION

_ASSET_SENSOR_KEYS = ["asset_id", "sensor_id"]


def apply_relation(warehouse: Warehouse, location: str) -> DataFrame:
    """Overwrite the silver relation with a CSV export, then run :func:`restate_fact`."""
    silver.load_relation(warehouse, location)
    return restate_fact(warehouse)


def restate_fact(warehouse: Warehouse) -> DataFrame:
    """Rebuild all facts for sensors whose asset mappings changed, and return a change summary per asset.

    Only those sensors' logs are rejoined, and only the date partitions containing their facts are rewritten.
    If an earlier partition swap was interrupted, all unarchived partitions are first rebuilt from silver.
    """
    warehouse.recover(GOLD_FACT)
    logs = warehouse.read(SILVER_LOGS)
    relation = warehouse.read(SILVER_RELATION)
    if warehouse.is_half_swapped(GOLD_FACT):
        warehouse.replace(
            GOLD_FACT,
            _exclude_days(
                build_fact(logs, relation), retention.list_archived_days(warehouse)
            ),
        )
    retention.complete_pending_move(warehouse)
    stored = retention.read_fact_with_archive(warehouse, logs)
    before = materialize(_count_facts(stored, "before"))
    changed_sensors = materialize(_find_changed_sensors(before, logs, relation))

    # Spark estimates a filtered table at its unfiltered size. Materialize it so the join is planned on its actual size.
    changed_mappings = materialize(
        filter_by_keys(relation, changed_sensors, "sensor_id")
    )
    restated = materialize(build_fact(logs, changed_mappings))
    affected_partitions = _find_affected_partitions(stored, restated, changed_sensors)
    retention.restore_archived_days(
        warehouse, warehouse.read(SILVER_LOGS, affected_partitions)
    )

    unchanged = look_up(
        warehouse.read(GOLD_FACT, affected_partitions),
        changed_sensors,
        ["sensor_id"],
        "left_anti",
    )
    warehouse.rewrite_partitions(
        GOLD_FACT, unchanged.union(restated), affected_partitions
    )
    return _summarise_asset_changes(
        before, _count_facts(retention.read_fact_with_archive(warehouse, logs), "after")
    )


def _count_facts(fact: DataFrame, suffix: str) -> DataFrame:
    counts = [
        F.count("*").alias(f"facts_{suffix}"),
        F.count_if(is_failure()).alias(f"failures_{suffix}"),
    ]
    return fact.groupBy(_ASSET_SENSOR_KEYS).agg(*counts)


def _find_changed_sensors(
    before: DataFrame, logs: DataFrame, relation: DataFrame
) -> DataFrame:
    log_counts = logs.groupBy(F.col("sensor_code").alias("sensor_id")).agg(
        F.count("*").alias("missing")
    )
    expected = look_up(
        relation.withColumnRenamed("equipment_id", "asset_id"),
        log_counts,
        ["sensor_id"],
    )
    deltas = expected.unionByName(
        before.select(*_ASSET_SENSOR_KEYS, (-F.col("facts_before")).alias("missing"))
    )
    mismatched = (
        deltas.groupBy(_ASSET_SENSOR_KEYS)
        .agg(F.sum("missing").alias("missing"))
        .filter(F.col("missing") != 0)
    )
    return mismatched.select("sensor_id").distinct()


def _find_affected_partitions(
    stored: DataFrame, restated: DataFrame, sensors: DataFrame
) -> list[Partition]:
    """Return partitions that gain or lose facts. Those gaining facts are rewritten anyway, so the scan skips them."""
    targets = get_partition_values(restated, GOLD_FACT)
    return targets + get_partition_values(
        filter_by_keys(_exclude_days(stored, targets), sensors, "sensor_id"), GOLD_FACT
    )


def _exclude_days(facts: DataFrame, days: list[Partition]) -> DataFrame:
    return facts.filter(
        ~F.coalesce(isin_null_safe(F.col("log_date"), days), F.lit(False))
    )


def _summarise_asset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    metrics = ["facts_before", "facts_after", "failures_before", "failures_after"]
    sums = [F.sum(name).alias(name) for name in metrics]
    per_sensor = (
        before.unionByName(after, allowMissingColumns=True)
        .fillna(0, metrics)
        .groupBy(_ASSET_SENSOR_KEYS)
        .agg(*sums)
    )
    delta = F.col("facts_after") - F.col("facts_before")
    added = F.sum(F.greatest(delta, F.lit(0)))
    removed = F.sum(F.greatest(-delta, F.lit(0)))
    per_asset = per_sensor.groupBy("asset_id").agg(
        *sums, added.alias("added_facts"), removed.alias("removed_facts")
    )
    return per_asset.select(
        "asset_id", "facts_before", "added_facts", "removed_facts", *metrics[1:]
    )
