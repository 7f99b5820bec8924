"""Fleet-wide reports. Logs are pre-aggregated per sensor, so only the counts are joined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.readings import is_failure, is_warning
from faultline.operators.ordering import compute_rank_offsets
from faultline.plans.gold import attach_assets


def build_failure_rollup(
    logs: DataFrame, relation: DataFrame, assets: DataFrame
) -> DataFrame:
    """Roll up logs, failures, failing sensors and failure rate at the 'sensor', 'asset', 'group' and 'fleet' levels."""
    per_sensor = logs.groupBy("sensor_code").agg(
        F.count("*").alias("logs"), F.count_if(is_failure()).alias("failures")
    )
    dim_row_counts = assets.groupBy("asset_id", "group_name").agg(
        F.count("*").alias("entries")
    )
    join_fanout = F.col("listings") * F.col("entries")
    rollup_level = (
        F.when(F.grouping("group_name") == 1, "fleet")
        .when(F.grouping("asset_id") == 1, "group")
        .when(F.grouping("sensor_id") == 1, "asset")
        .otherwise("sensor")
    )
    # A rollup of empty input returns no rows, so add a row of zeros to guarantee a fleet-level row.
    zero_row = logs.sparkSession.range(1).select(
        F.lit(0).alias("logs"), F.lit(0).alias("failures")
    )
    return (
        attach_assets(per_sensor, relation)
        .join(dim_row_counts, "asset_id")
        .withColumns(
            {
                "logs": F.col("logs") * join_fanout,
                "failures": F.col("failures") * join_fanout,
            }
        )
        .unionByName(zero_row, allowMissingColumns=True)
        .withColumn("failing_sensor", F.when(F.col("failures") > 0, F.col("sensor_id")))
        .rollup("group_name", "asset_id", "sensor_id")
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("logs").alias("logs"),
            F.sum("failures").alias("failures"),
            F.count_distinct("failing_sensor").alias("failing_sensors"),
        )
        .select(
            "rollup_level",
            "group_name",
            "asset_id",
            "sensor_id",
            "logs",
            "failures",
            "failing_sensors",
        )
        .filter((F.col("logs") > 0) | (F.col("rollup_level") == "fleet"))
        .withColumn("failure_rate", F.try_divide("failures", "logs"))
    )


def build_asset_scorecard(
    logs: DataFrame, relation: DataFrame, assets: DataFrame
) -> DataFrame:
    """Build one row of maintenance metrics per registered asset, including assets with no logs or no failures."""
    failed_at = F.when(is_failure(), F.col("log_datetime"))
    sensor_day_counts = logs.groupBy(
        "sensor_code", failed_at.cast("date").alias("failing_day")
    ).agg(
        F.count_if(is_failure()).alias("failures"),
        F.count_if(is_warning()).alias("warnings"),
        F.count_if(~is_failure() & ~is_warning()).alias("other_logs"),
        F.max(failed_at).alias("last_failure"),
    )
    count_cols = ("failures", "warnings", "other_logs")
    sensor_and_day_totals = (
        attach_assets(sensor_day_counts, relation)
        .groupingSets(
            [["asset_id", "sensor_id"], ["asset_id", "failing_day"]],
            "asset_id",
            "sensor_id",
            "failing_day",
        )
        .agg(
            *(
                F.sum(F.col(name) * F.col("listings")).alias(name)
                for name in count_cols
            ),
            F.max("last_failure").alias("last_failure"),
        )
    )
    is_sensor_row = F.isnotnull("sensor_id")
    is_failing_sensor = is_sensor_row & (F.col("failures") > 0)
    sensor_sort_key = F.when(
        is_failing_sensor, F.struct(-F.col("failures"), "sensor_id")
    )
    asset_metrics = sensor_and_day_totals.groupBy("asset_id").agg(
        *(F.sum(F.when(is_sensor_row, F.col(name))).alias(name) for name in count_cols),
        F.count_if(is_failing_sensor).alias("failing_sensors"),
        F.count("failing_day").alias("failing_days"),
        F.max("last_failure").alias("last_failure"),
        F.min_by("sensor_id", sensor_sort_key).alias("worst_sensor_id"),
    )
    installed_sensor_counts = relation.groupBy(
        F.col("equipment_id").alias("asset_id")
    ).agg(F.count_distinct("sensor_id").alias("sensors"))
    return (
        assets.select("asset_id")
        .dropna()
        .distinct()
        .join(installed_sensor_counts, "asset_id", "left")
        .join(asset_metrics, "asset_id", "left")
        .fillna(0, ["sensors", *count_cols, "failing_sensors", "failing_days"])
    )


def build_failure_pareto(logs: DataFrame) -> DataFrame:
    """Rank all failing sensors by failure count, with the cumulative shares of failures and sensors at each rank."""
    per_sensor = (
        logs.filter(is_failure() & F.isnotnull("sensor_code"))
        .groupBy("sensor_code")
        .agg(F.count("*").alias("failures"))
    )
    cumulative_window = Window.orderBy(F.desc("failures"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_share(amount: Column) -> Column:
        return F.sum(amount).over(cumulative_window) / F.sum(amount).over(total_window)

    ranks = compute_rank_offsets(per_sensor, [], "failures").select(
        "failures",
        (F.col("ahead") + 1).alias("rnk"),
        cumulative_share(F.col("failures") * F.col("tied")).alias("cumulative_share"),
        cumulative_share(F.col("tied")).alias("sensor_share"),
    )
    # Safe to broadcast: there are fewer than sqrt(2 * total failures) distinct counts; see compute_rank_offsets.
    return per_sensor.join(F.broadcast(ranks), "failures").select(
        "sensor_code", *ranks.columns
    )
