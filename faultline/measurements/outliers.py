"""Detect vibration outliers per sensor using the median absolute deviation (MAD), which is robust to outliers.

A reading is a distinct (sensor, timestamp, non-null vibration). Values are integer thousandths, so medians are
multiples of 0.5 and MADs are multiples of 0.25; doubles represent and compare both exactly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.readings import (
    from_thousandths,
    has_sensor_and_time,
    to_thousandths,
)
from faultline.operators.joins import look_up
from faultline.operators.percentiles import (
    MAX_SMALL_GROUP_ROWS,
    percentiles_by_blocks,
    split_by_group_size,
)
from faultline.operators.sizing import estimate_num_partitions
from faultline.sources.scratch import materialize

MAX_DEVIATIONS = 6
MIN_READINGS = 10

_SENSOR_KEY = ["sensor_code"]


def detect_vibration_outliers(
    logs: DataFrame, max_small_group_rows: int = MAX_SMALL_GROUP_ROWS
) -> DataFrame:
    """Return readings more than six MADs from their sensor's median. Both the median and the MAD are exact.

    Sensors with fewer than ten readings or a MAD of 0 have no usable baseline and yield no outliers.
    """
    vibrations = (
        logs.filter(has_sensor_and_time())
        .select(
            *_SENSOR_KEY, "log_datetime", to_thousandths("vibration").alias("value")
        )
        .dropna()
    )
    regular_rows, hot_key_rows = split_by_group_size(
        vibrations,
        logs.dropna(subset=_SENSOR_KEY).groupBy(_SENSOR_KEY).count(),
        max_small_group_rows,
    )
    readings = _with_medians_by_window(regular_rows, estimate_num_partitions(logs))
    if hot_key_rows is not None:
        readings = readings.unionByName(_with_medians_by_blocks(hot_key_rows))

    has_baseline = (F.col("n") >= MIN_READINGS) & (F.col("deviation") > 0)
    is_outlier = F.abs(F.col("value") - F.col("median")) > MAX_DEVIATIONS * F.col(
        "deviation"
    )
    return readings.filter(has_baseline & is_outlier).select(
        *_SENSOR_KEY,
        "log_datetime",
        from_thousandths(F.col("value")).alias("vibration"),
        (F.col("median") / 1000).alias("median_vibration"),
        (F.col("deviation") / 1000).alias("median_deviation"),
    )


def _with_medians_by_window(vibrations: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate readings and add each sensor's ``n``, ``median`` and ``deviation`` (MAD) in a single shuffle."""
    sensor_window = Window.partitionBy(_SENSOR_KEY)
    return (
        vibrations.repartition(num_partitions, *_SENSOR_KEY)
        .distinct()
        .withColumns(
            {
                "n": F.count("*").over(sensor_window),
                "median": F.percentile("value", 0.5).over(sensor_window),
            }
        )
        .withColumn(
            "deviation",
            F.percentile(F.abs(F.col("value") - F.col("median")), 0.5).over(
                sensor_window
            ),
        )
    )


def _with_medians_by_blocks(vibrations: DataFrame) -> DataFrame:
    """Like :func:`_with_medians_by_window`, but uses value counts to scale to sensors of any size."""
    readings = vibrations.distinct()
    value_counts = materialize(readings.groupBy(*_SENSOR_KEY, "value").count())
    medians = materialize(
        percentiles_by_blocks(value_counts, _SENSOR_KEY, {"median": 50})
    )
    doubled_deviation = (2 * F.abs(F.col("value") - F.col("median"))).cast("bigint")
    deviation_counts = (
        look_up(value_counts, medians, _SENSOR_KEY)
        .groupBy(*_SENSOR_KEY, "median", doubled_deviation.alias("value"))
        .agg(F.sum("count").alias("count"))
    )
    sensor_stats = percentiles_by_blocks(
        deviation_counts, [*_SENSOR_KEY, "median"], {"deviation": 50}
    )
    return look_up(
        readings,
        materialize(sensor_stats.withColumn("deviation", F.col("deviation") / 2)),
        _SENSOR_KEY,
    )
