"""Detect days with abnormally low log volume, which make an asset look healthier than it was."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.readings import has_sensor_and_time, log_date
from faultline.operators.calendar import fill_calendar
from faultline.operators.log_span import LogSpan
from faultline.plans.gold import attach_assets
from faultline.sources.scratch import materialize

BASELINE_WEEKS = 3
MIN_BASELINE_LOGS = 10
DROP_THRESHOLD_RATIO = 0.25


def detect_volume_drops(
    logs: DataFrame, relation: DataFrame, span: LogSpan
) -> DataFrame:
    """Return the days on which an asset's log count fell below 25% of its baseline.

    The baseline is the median count for the same weekday over the previous three weeks. Days with no logs are
    included if they fall within the span's date ranges. Baselines under ten logs a day are too noisy and are skipped.
    Each log counts once per asset, even if the relation has duplicate rows for that sensor and asset.
    """
    sensor_counts = (
        logs.filter(has_sensor_and_time())
        .groupBy("sensor_code", log_date().alias("log_date"))
        .count()
    )
    asset_counts = materialize(
        attach_assets(sensor_counts, relation)
        .groupBy("asset_id", "log_date")
        .agg(F.sum("count").alias("logs"))
    )
    first_days = asset_counts.groupBy("asset_id").agg(
        F.min("log_date").alias("first_day")
    )
    weekday_window = Window.partitionBy("asset_id", F.weekday("log_date"))
    baseline_window = weekday_window.orderBy(F.unix_date("log_date")).rangeBetween(
        -7 * BASELINE_WEEKS, -1
    )
    baseline = F.col("usual_logs")
    return (
        fill_calendar(asset_counts, first_days, "asset_id", span)
        .withColumn(
            "earlier", F.sort_array(F.collect_list("logs").over(baseline_window))
        )
        .filter(F.size("earlier") == BASELINE_WEEKS)
        .select(
            "asset_id",
            "log_date",
            "logs",
            F.get("earlier", BASELINE_WEEKS // 2).alias("usual_logs"),
        )
        .filter(
            (baseline >= MIN_BASELINE_LOGS)
            & (F.col("logs") < DROP_THRESHOLD_RATIO * baseline)
        )
    )
