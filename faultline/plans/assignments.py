"""Change tracking for sensor-to-equipment assignments, and the effect of those changes on failure counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.readings import is_failure, has_sensor_and_time, log_date
from faultline.tables import Table

ASSIGNMENT_HISTORY = Table(
    "gold.sensor_assignment_history",
    {
        "sensor_id": "bigint",
        "equipment_id": "bigint",
        "valid_from": "date",
        "valid_to": "date",
    },
)


def relation_changes(old_relation: DataFrame, new_relation: DataFrame) -> DataFrame:
    """Return the sensors 'added', 'removed' or 'reassigned' between two relations, with old and new equipment IDs."""

    def collect_equipment_ids(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("equipment_id"))))

    old_ids = F.col("old_equipment_ids")
    new_ids = F.col("new_equipment_ids")
    change_kind = (
        F.when(F.size(old_ids) == 0, "added")
        .when(F.size(new_ids) == 0, "removed")
        .otherwise("reassigned")
    )
    return (
        old_relation.withColumn("is_new", F.lit(False))
        .unionByName(new_relation.withColumn("is_new", F.lit(True)))
        .dropna()
        .groupBy("sensor_id")
        .agg(
            collect_equipment_ids(~F.col("is_new")).alias("old_equipment_ids"),
            collect_equipment_ids(F.col("is_new")).alias("new_equipment_ids"),
        )
        .filter(old_ids != new_ids)
        .select("sensor_id", change_kind.alias("change_kind"), old_ids, new_ids)
    )


def build_assignment_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per sensor-equipment pair and run of consecutive snapshots.

    ``valid_to`` is the date of the first snapshot without the pair, or null if the latest snapshot still has it.
    """
    pair_window = Window.partitionBy("sensor_id", "equipment_id").orderBy(
        "snapshot_date"
    )
    return (
        snapshots.dropna()
        .distinct()
        .join(F.broadcast(_build_snapshot_calendar(snapshots)), "snapshot_date")
        .withColumn(
            "snapshots_missed", F.col("snapshot_no") - F.row_number().over(pair_window)
        )
        .groupBy("sensor_id", "equipment_id", "snapshots_missed")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
        .drop("snapshots_missed")
    )


def count_failures_by_historical_assignment(
    logs: DataFrame, snapshots: DataFrame, relation: DataFrame
) -> DataFrame:
    """Count failures per asset by point-in-time (``failures_then``) and current (``failures_now``) sensor assignment.

    The point-in-time assignment comes from the latest snapshot on or before the failure date. Failures of
    unassigned sensors are counted under a null ``asset_id``.
    """
    daily_failures = (
        logs.filter(is_failure() & has_sensor_and_time())
        .groupBy(F.col("sensor_code").alias("sensor_id"), log_date().alias("day"))
        .agg(F.count("*").alias("failures"))
    )
    calendar = _build_snapshot_calendar(snapshots)
    days_valid = F.coalesce(F.datediff("next_date", "snapshot_date"), F.lit(1))
    snapshot_by_day = calendar.withColumn(
        "age", F.explode(F.sequence(F.lit(0), days_valid - 1))
    ).select("snapshot_date", F.date_add("snapshot_date", "age").alias("day"))
    failures_by_snapshot = (
        daily_failures.withColumn(
            "day", F.least("day", snapshots.agg(F.max("snapshot_date")).scalar())
        )
        .join(F.broadcast(snapshot_by_day), "day", "left")
        .groupBy("sensor_id", "snapshot_date")
        .agg(F.sum("failures").alias("failures_then"))
    )
    failures_by_sensor = daily_failures.groupBy("sensor_id").agg(
        F.sum("failures").alias("failures_now")
    )

    historical_df = failures_by_snapshot.join(
        snapshots.dropna().distinct(), ["sensor_id", "snapshot_date"], "left"
    )
    current_df = failures_by_sensor.join(
        relation.dropna().distinct(), "sensor_id", "left"
    )
    return (
        historical_df.unionByName(current_df, allowMissingColumns=True)
        .groupBy(F.col("equipment_id").alias("asset_id"))
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("failures_then", "failures_now")
            )
        )
    )


def _build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot date with its index and the next date. At most one row per day, so it can be broadcast."""
    dates = snapshots.agg(F.sort_array(F.collect_set("snapshot_date")).alias("dates"))
    indexed_dates = dates.select(
        "dates", F.posexplode("dates").alias("snapshot_no", "snapshot_date")
    )
    return indexed_dates.withColumn(
        "next_date", F.get("dates", F.col("snapshot_no") + 1)
    ).drop("dates")
