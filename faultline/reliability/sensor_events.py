"""Per-sensor event analysis: outages, warning lead times and reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import (
    HOUR,
    from_micros,
    log_micros,
    period_index,
    micros_to_seconds,
)
from faultline.functions.readings import is_failure, has_sensor_and_time, is_warning
from faultline.operators.log_span import latest_log_time
from faultline.operators.timeline import with_nearest_non_null

MAX_REPORTING_GAP = 168 * HOUR


def aggregate_sensor_events(logs: DataFrame) -> DataFrame:
    """Aggregate logs by sensor and timestamp ``at`` (microseconds) into a ``failures`` count and a ``warned`` flag."""
    return (
        logs.filter(has_sensor_and_time())
        .groupBy("sensor_code", log_micros().alias("at"))
        .agg(
            F.count_if(is_failure()).alias("failures"),
            F.bool_or(is_warning()).alias("warned"),
        )
    )


def find_outages(logs: DataFrame) -> DataFrame:
    """Group each sensor's consecutive failure events into outages, with recovery at the next non-failure event."""
    has_failure = F.col("failures") > 0
    # Failure events belong to the same outage if and only if they share the same next non-failure event.
    return (
        with_nearest_non_null(
            aggregate_sensor_events(logs),
            "sensor_code",
            later={"recovered": F.when(~has_failure, F.col("at"))},
        )
        .filter(has_failure)
        .groupBy("sensor_code", "recovered")
        .agg(
            F.min("at").alias("started"),
            F.max("at").alias("last_failed"),
            F.sum("failures").alias("failures"),
        )
        .select(
            "sensor_code",
            from_micros(F.col("started")).alias("started_at"),
            from_micros(F.col("last_failed")).alias("last_failed_at"),
            "failures",
            from_micros(F.col("recovered")).alias("recovered_at"),
            micros_to_seconds(F.col("recovered") - F.col("started")).alias(
                "recovery_seconds"
            ),
        )
    )


def compute_warning_lead_times(logs: DataFrame) -> DataFrame:
    """Compute the lead time to each failure event from the sensor's latest strictly earlier warning.

    ``first_since_warning`` is true if that warning exists and no other failure occurred in between.
    """
    event_time = F.col("at")
    has_failure = F.col("failures") > 0
    last_warning = F.col("last_warning")
    events = aggregate_sensor_events(logs.filter(is_failure() | is_warning()))
    lookback_exprs = {
        "last_warning": F.when(F.col("warned"), event_time),
        "last_failure": F.when(has_failure, event_time),
    }
    failed_since_warning = F.coalesce(
        F.col("last_failure") > last_warning, F.lit(False)
    )
    return (
        with_nearest_non_null(events, "sensor_code", earlier=lookback_exprs)
        .filter(has_failure)
        .select(
            "sensor_code",
            from_micros(event_time).alias("failed_at"),
            from_micros(last_warning).alias("warned_at"),
            micros_to_seconds(event_time - last_warning).alias("lead_seconds"),
            (last_warning.isNotNull() & ~failed_since_warning).alias(
                "first_since_warning"
            ),
        )
    )


def find_reporting_gaps(logs: DataFrame, max_gap: int = MAX_REPORTING_GAP) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a sensor's consecutive logs.

    Such a gap cannot fit in a time bucket of size ``max_gap``, so only each bucket's first and last logs are compared.
    """
    event_time = F.col("at")
    gap_start = F.col("last_at")
    gap_end = F.col("resumed_at")
    return (
        logs.filter(has_sensor_and_time())
        .withColumn("at", log_micros())
        .groupBy("sensor_code", period_index(event_time, max_gap))
        .agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            F.max(F.when(is_failure(), event_time)).alias("failed"),
        )
        .withColumn(
            "resumed_at",
            F.lead("first_at").over(
                Window.partitionBy("sensor_code").orderBy("first_at")
            ),
        )
        .filter(gap_end - gap_start > max_gap)
        .select(
            "sensor_code",
            from_micros(gap_start).alias("gap_start"),
            from_micros(gap_end).alias("gap_end"),
            micros_to_seconds(gap_end - gap_start).alias("gap_seconds"),
            F.col("failed").eqNullSafe(gap_start).alias("after_failure"),
        )
    )


def find_silent_sensors(
    logs: DataFrame, relation: DataFrame, max_gap: int = MAX_REPORTING_GAP
) -> DataFrame:
    """Find installed sensors with no logs at all, or none within ``max_gap`` of the latest log overall."""
    installed_sensors = (
        relation.filter(F.isnotnull("sensor_id"))
        .groupBy("sensor_id")
        .agg(F.sort_array(F.collect_set("equipment_id")).alias("equipment_ids"))
    )
    last_log_times = logs.groupBy(F.col("sensor_code").alias("sensor_id")).agg(
        F.max("log_datetime").alias("log_datetime")
    )
    return (
        installed_sensors.join(last_log_times, "sensor_id", "left")
        .withColumn("silence", latest_log_time(logs) - log_micros())
        .filter(F.isnull("silence") | (F.col("silence") > max_gap))
        .select(
            "sensor_id",
            "equipment_ids",
            F.col("log_datetime").alias("last_seen"),
            micros_to_seconds(F.col("silence")).alias("silent_seconds"),
        )
    )
