"""Detect level shifts in a sensor's baseline temperature, e.g. after a probe replacement or operating point change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.readings import (
    is_failure,
    has_sensor_and_time,
    log_date,
    to_thousandths,
)
from faultline.operators.ordering import exclusive_running_sum

MIN_READINGS_PER_SIDE = 10
# Minimum fraction of the sensor's temperature variance that the step model must explain.
MIN_EXPLAINED_VARIANCE = 0.4
# Required gain in 2 * log-likelihood over a linear fit; searching many candidate dates yields some gain by chance.
MIN_ADVANTAGE = 10


def detect_level_shifts(logs: DataFrame) -> DataFrame:
    """Return sensors with a level shift in their non-failure temperatures, and the date of the shift.

    Each date with a reading is a candidate change point (the first day of the new level). The lowest squared error
    is selected, with ties going to the earliest date. Daily aggregates suffice, so windows process one row per day.

    To exclude gradual drift, the step model must fit clearly better than linear regressions on both the date and
    the date rank. Using the rank prevents a misdated row from becoming a high-leverage point.
    """
    sensor_window = Window.partitionBy("sensor_code")
    date_window = sensor_window.orderBy("shifted_on")
    value = F.col("value")
    daily_stats = (
        logs.filter(has_sensor_and_time() & ~is_failure())
        .withColumn("value", to_thousandths("temperature").cast("double"))
        .filter(value.isNotNull())
        .groupBy("sensor_code", log_date().alias("shifted_on"))
        .agg(
            F.count("*").alias("n"),
            F.sum(value).alias("total"),
            F.var_pop(value).alias("variance"),
        )
    )
    overall_count = F.sum("n").over(sensor_window)
    overall_total = F.sum("total").over(sensor_window)
    preceding_count = exclusive_running_sum("n", date_window)
    preceding_total = exclusive_running_sum("total", date_window)

    def subtract_weighted_mean(time: Column) -> Column:
        return (
            time
            - F.sum(F.col("n") * time.cast("double")).over(sensor_window)
            / overall_count
        )

    def linear_r_squared(time: Column) -> Column:
        cross_product_sum = F.sum(F.col("n") * time * F.col("off_centre")).over(
            sensor_window
        )
        return F.try_divide(
            cross_product_sum**2,
            F.sum(F.col("n") * time * time).over(sensor_window) * total_sum_of_squares,
        )

    candidate_splits = daily_stats.withColumn(
        "day_no", F.row_number().over(date_window)
    ).withColumns(
        {
            "readings_before": preceding_count,
            "readings_after": overall_count - preceding_count,
            "before": F.try_divide(preceding_total, preceding_count),
            "after": (overall_total - preceding_total)
            / (overall_count - preceding_count),
            "off_centre": F.col("total") / F.col("n") - overall_total / overall_count,
            "date_no": subtract_weighted_mean(F.unix_date("shifted_on")),
            "day_no": subtract_weighted_mean(F.col("day_no")),
        }
    )
    n_before = F.col("readings_before")
    n_after = F.col("readings_after")
    step_size = F.col("after") - F.col("before")
    total_sum_of_squares = F.sum(
        F.col("n") * (F.col("variance") + F.col("off_centre") ** 2)
    ).over(sensor_window)
    outperforms_linear_fit = (
        1 - F.col("explained")
        < (1 - F.col("linear")) * F.exp(-MIN_ADVANTAGE / (n_before + n_after)) - 1e-9
    )
    return (
        candidate_splits.withColumn(
            "explained",
            F.try_divide(
                step_size * step_size * n_before * n_after / (n_before + n_after),
                total_sum_of_squares,
            ),
        )
        .withColumn(
            "linear",
            F.greatest(
                *(
                    linear_r_squared(F.col(time_column))
                    for time_column in ("date_no", "day_no")
                )
            ),
        )
        .filter(
            (F.least(n_before, n_after) >= MIN_READINGS_PER_SIDE)
            & (F.col("explained") >= MIN_EXPLAINED_VARIANCE)
            & outperforms_linear_fit
        )
        .withColumn(
            "place",
            F.row_number().over(
                sensor_window.orderBy(F.desc("explained"), "shifted_on")
            ),
        )
        .filter(F.col("place") == 1)
        .select(
            "sensor_code",
            "shifted_on",
            n_before,
            n_after,
            (F.col("before") / 1000).alias("temperature_before"),
            (F.col("after") / 1000).alias("temperature_after"),
            "explained",
        )
    )
