"""Per-asset failure trends. Window functions run over one row per day or week, regardless of log volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import week_start
from faultline.functions.readings import is_failure, has_sensor_and_time, log_date
from faultline.operators.ordering import compute_rank_offsets
from faultline.plans.gold import attach_assets

MOVING_AVERAGE_DAYS = 7


def count_asset_failures_by_period(
    period: Column, period_alias: str, logs: DataFrame, relation: DataFrame
) -> DataFrame:
    """Count ``failures`` for each asset and period that has a timestamped log of any type.

    The period column is named ``period_alias``.
    """
    per_sensor = (
        logs.filter(has_sensor_and_time())
        .groupBy("sensor_code", period.alias(period_alias))
        .agg(F.count_if(is_failure()).alias("failures"))
    )
    return (
        attach_assets(per_sensor, relation)
        .groupBy("asset_id", period_alias)
        .agg(F.sum(F.col("failures") * F.col("listings")).alias("failures"))
    )


def compute_daily_failure_trend(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Compute zero-filled daily failures per asset, with day-over-day change, 7-day average and running total."""
    daily_window = Window.partitionBy("asset_id").orderBy("log_date")
    days_to_next = F.coalesce(
        F.datediff(F.lead("log_date").over(daily_window), "log_date"), F.lit(1)
    )
    daily_failures = (
        count_asset_failures_by_period(log_date(), "log_date", logs, relation)
        .withColumn("days_to_next", days_to_next)
        .withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.col("days_to_next") - 1))
        )
        .select(
            "asset_id",
            F.date_add("log_date", "days_on").alias("log_date"),
            F.when(F.col("days_on") == 0, F.col("failures"))
            .otherwise(0)
            .alias("failures"),
        )
    )
    return daily_failures.withColumns(
        {
            "change_from_previous": F.col("failures")
            - F.lag("failures").over(daily_window),
            "average_7d": F.avg("failures").over(
                daily_window.rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
            ),
            "running_failures": F.sum("failures").over(daily_window),
        }
    )


def compute_weekly_asset_rank_shift(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Rank failing assets by weekly failure count and compute the week-over-week rank change."""
    weekly_failures = count_asset_failures_by_period(
        week_start(F.col("log_datetime")),
        "week_start",
        logs.filter(is_failure()),
        relation,
    )
    weekly_window = Window.partitionBy("asset_id").orderBy("week_start")
    failed_previous_week = F.lag("week_start").over(weekly_window) == F.date_sub(
        "week_start", 7
    )
    return (
        weekly_failures.join(
            compute_rank_offsets(weekly_failures, ["week_start"], "failures"),
            ["week_start", "failures"],
        )
        .select("week_start", "asset_id", "failures", (F.col("ahead") + 1).alias("rnk"))
        .withColumn(
            "previous_rnk",
            F.when(failed_previous_week, F.lag("rnk").over(weekly_window)),
        )
        .withColumn("places_climbed", F.col("previous_rnk") - F.col("rnk"))
    )
