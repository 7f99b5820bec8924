"""Detect temperature spikes and stuck values against each sensor's recent history.

A reading is a distinct (sensor, timestamp, non-null temperature) of any log type, so duplicate logs have no effect.
Temperatures are processed as integer thousandths of a degree to keep sums and comparisons exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import DAY, WEEK, log_micros, period_index
from faultline.functions.readings import (
    from_thousandths,
    has_sensor_and_time,
    to_thousandths,
)
from faultline.operators.joins import look_up
from faultline.operators.percentiles import MAX_SMALL_GROUP_ROWS, split_by_group_size
from faultline.operators.sizing import estimate_num_partitions
from faultline.operators.timeline import with_trailing_sums
from faultline.sources.scratch import materialize

SPIKE_BASELINE_WINDOW = DAY
SPIKE_DEGREES = 40
SPIKE_MIN_READINGS = 3

STUCK_MIN_READINGS = 5
# For hot sensors, split each time bucket into this many smaller ones to limit skew.
HOT_SENSOR_BUCKETS = 7


def detect_temperature_spikes(logs: DataFrame) -> DataFrame:
    """Return temperatures over 40 degrees above the mean of at least three readings in the preceding 24 hours."""
    timestamp_keys = ["sensor_code", "log_datetime"]
    temperatures = _select_valid_temperatures(logs)
    timestamp_stats = (
        temperatures.distinct()
        .groupBy(timestamp_keys)
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature").alias("total"),
            F.max("temperature").alias("hottest"),
        )
        .withColumn("at", log_micros())
    )
    sum_columns = {"baseline_readings": "readings", "baseline_total": "total"}
    baseline_count = F.col("baseline_readings")
    baseline_total = F.col("baseline_total")

    def is_spike(column_name: str) -> Column:
        return (baseline_count >= SPIKE_MIN_READINGS) & (
            (F.col(column_name) - 1000 * SPIKE_DEGREES) * baseline_count
            > baseline_total
        )

    spike_timestamps = materialize(
        with_trailing_sums(
            timestamp_stats, "sensor_code", SPIKE_BASELINE_WINDOW, sum_columns
        ).filter(is_spike("hottest"))
    )
    return (
        look_up(temperatures, spike_timestamps, timestamp_keys)
        .filter(is_spike("temperature"))
        .select(
            *timestamp_keys,
            _temperature_in_degrees(),
            baseline_count,
            (baseline_total / baseline_count / 1000).alias("baseline_mean")
        )
        .distinct()
    )


def detect_stuck_runs(
    logs: DataFrame,
    stretch: int = WEEK,
    max_small_group_rows: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return runs of five or more consecutive identical temperatures, which indicate a stuck sensor.

    Readings are ordered by timestamp, then temperature. Runs are first found per sensor within time buckets of
    length ``stretch``. Only runs at a bucket boundary can span buckets, so only those are considered for merging.
    The partition count scales with the input size to keep the rows per task bounded.
    """
    num_partitions = estimate_num_partitions(logs)
    at_bucket_boundary = F.col("opens_stretch") | F.col("closes_stretch")
    partial_runs = (
        _find_runs_within_buckets(
            _assign_time_buckets(logs, stretch, max_small_group_rows), num_partitions
        )
        .filter(at_bucket_boundary | (F.col("readings") >= STUCK_MIN_READINGS))
        .withColumn("inside_stretch", F.when(~at_bucket_boundary, F.col("stretch")))
        .repartition(num_partitions, "sensor_code", "inside_stretch")
    )
    run_window = Window.partitionBy("sensor_code", "inside_stretch").orderBy(
        "stretch", "piece_no"
    )
    continues_run = F.col("opens_stretch") & F.lag("temperature").over(
        run_window
    ).eqNullSafe(F.col("temperature"))
    return (
        partial_runs.withColumn("begins", ~continues_run)
        .withColumn("run_no", F.count_if("begins").over(run_window))
        .groupBy("sensor_code", "inside_stretch", "run_no", "temperature")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
        )
        .filter(F.col("readings") >= STUCK_MIN_READINGS)
        .select(
            "sensor_code",
            "started_at",
            "ended_at",
            _temperature_in_degrees(),
            "readings",
        )
    )


def _assign_time_buckets(
    logs: DataFrame, stretch: int, max_small_group_rows: int
) -> DataFrame:
    """Return temperatures with their bucket index in ``stretch``. Hot sensors keep at most two rows per timestamp."""
    sensor_counts = logs.dropna(subset="sensor_code").groupBy("sensor_code").count()
    regular_rows, hot_key_rows = split_by_group_size(
        _select_valid_temperatures(logs), sensor_counts, max_small_group_rows
    )
    bucketed = regular_rows.withColumn("stretch", period_index(log_micros(), stretch))
    if hot_key_rows is None:
        return bucketed
    hot_key_bucket = period_index(log_micros(), max(1, stretch // HOT_SENSOR_BUCKETS))
    return bucketed.unionByName(
        _select_boundary_readings(hot_key_rows).withColumn("stretch", hot_key_bucket)
    )


def _select_boundary_readings(temperatures: DataFrame) -> DataFrame:
    """Keep the min and max per sensor and timestamp: only the min can continue a run and only the max can start one."""
    timestamp_keys = temperatures.drop("temperature").columns
    return (
        temperatures.groupBy(timestamp_keys)
        .agg(
            F.array_distinct(F.array(F.min("temperature"), F.max("temperature"))).alias(
                "outer"
            )
        )
        .select(*timestamp_keys, F.explode("outer").alias("temperature"))
    )


def _find_runs_within_buckets(
    temperatures: DataFrame, num_partitions: int
) -> DataFrame:
    boundary_readings = _select_boundary_readings(
        temperatures.repartition(num_partitions, "sensor_code", "stretch")
    )
    bucket_window = Window.partitionBy("sensor_code", "stretch").orderBy(
        "log_datetime", "temperature"
    )
    neighbours = {
        "before": F.lag("temperature").over(bucket_window),
        "after": F.lead("temperature").over(bucket_window),
    }
    return (
        boundary_readings.withColumns(neighbours)
        .withColumn(
            "piece_no",
            F.count_if(F.col("before") != F.col("temperature")).over(bucket_window),
        )
        .groupBy("sensor_code", "stretch", "piece_no", "temperature")
        .agg(
            F.min("log_datetime").alias("started_at"),
            F.max("log_datetime").alias("ended_at"),
            F.count("*").alias("readings"),
            F.bool_or(F.isnull("before")).alias("opens_stretch"),
            F.bool_or(F.isnull("after")).alias("closes_stretch"),
        )
    )


def _select_valid_temperatures(logs: DataFrame) -> DataFrame:
    temperature = to_thousandths("temperature").alias("temperature")
    return (
        logs.filter(has_sensor_and_time())
        .select("sensor_code", "log_datetime", temperature)
        .filter(F.isnotnull("temperature"))
    )


def _temperature_in_degrees() -> Column:
    return from_thousandths(F.col("temperature")).alias("temperature")
