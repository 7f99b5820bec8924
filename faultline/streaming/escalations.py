"""Warnings followed by a failure of the same sensor within 30 minutes, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.clock import (
    MINUTE,
    from_micros,
    period_index,
    micros_to_seconds,
)
from faultline.functions.readings import is_failure, is_warning
from faultline.operators.joins import prefilter_by_batch_keys
from faultline.reliability.sensor_events import aggregate_sensor_events
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import Warehouse, get_partition_values
from faultline.streaming.batches import create_batch_writer
from faultline.tables import Table

MAX_LEAD = 30 * MINUTE


def _get_earliest_failures(matches: DataFrame) -> DataFrame:
    by_warning = matches.groupBy("sensor_code", "warned_at")
    return by_warning.agg(
        F.min("failed_at").alias("failed_at"),
        F.min("lead_seconds").alias("lead_seconds"),
    )


def _merge_alarm_events(parts: DataFrame) -> DataFrame:
    by_event = parts.groupBy("sensor_code", "at", "day")
    return by_event.agg(
        F.sum("failures").alias("failures"), F.bool_or("warned").alias("warned")
    )


ALARM_EVENTS = Table(
    "state.alarm_moments",
    {
        "sensor_code": "bigint",
        "at": "bigint",
        "failures": "bigint",
        "warned": "boolean",
        "day": "date",
    },
    partition_by="day",
    combine=_merge_alarm_events,
)

ESCALATIONS = Table(
    "live.warning_escalations",
    {
        "sensor_code": "bigint",
        "warned_at": "timestamp_ntz",
        "failed_at": "timestamp_ntz",
        "lead_seconds": "bigint",
    },
    partition_by="day",
    day_of="warned_at",
    combine=_get_earliest_failures,
)


def keep_escalations(logs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update :data:`ESCALATIONS`.

    Each micro-batch is unioned with the stored events in the same and adjacent 30-minute buckets. A warning
    is therefore matched to a failure as soon as both have arrived, and the earliest failure is retained.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_events = materialize(
            aggregate_sensor_events(batch_df).withColumn(
                "day", _micros_to_date(F.col("at"))
            )
        )
        bucket = period_index(F.col("at"), MAX_LEAD)
        bucket_keys = new_events.select(
            "sensor_code",
            F.explode(F.sequence(bucket - 1, bucket + 1)).alias("half_hour"),
        )
        days = get_partition_values(
            bucket_keys.withColumn(
                "day", _micros_to_date(F.col("half_hour") * MAX_LEAD)
            ),
            ALARM_EVENTS,
        )
        stored_events = prefilter_by_batch_keys(
            warehouse.read_parts(ALARM_EVENTS, days), new_events, ["sensor_code"]
        )
        candidates = stored_events.withColumn("half_hour", bucket).join(
            bucket_keys.distinct(), bucket_keys.columns, "left_semi"
        )
        matches = match_warnings_to_failures(
            candidates.drop("half_hour").unionByName(new_events)
        )
        warehouse.append(ESCALATIONS, matches, change_id=batch_name)
        warehouse.append(ALARM_EVENTS, new_events, change_id=batch_name)

    alarms = logs.filter(is_failure() | is_warning()).select(
        "sensor_code", "log_type", "log_datetime"
    )
    return create_batch_writer(
        alarms, warehouse, [ESCALATIONS, ALARM_EVENTS], process_batch
    )


def match_warnings_to_failures(events: DataFrame) -> DataFrame:
    """Match each warning to the same sensor's next failure within :data:`MAX_LEAD`.

    Failures are replicated into the preceding 30-minute bucket. A window partitioned by sensor and bucket then
    finds every match, without joining all warnings to all failures.
    """
    event_time = F.col("at")
    next_failure_time = F.col("failed")
    bucket = period_index(event_time, MAX_LEAD)
    warnings = events.filter("warned").select(
        "sensor_code", event_time, bucket.alias("half_hour")
    )
    failures = events.filter(F.col("failures") > 0).select(
        "sensor_code",
        event_time,
        F.explode(F.array(bucket - 1, bucket)).alias("half_hour"),
        event_time.alias("failure_at"),
    )
    latest_first = Window.partitionBy("sensor_code", "half_hour").orderBy(
        event_time.desc()
    )
    lookahead_window = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    return (
        warnings.unionByName(failures, allowMissingColumns=True)
        .withColumn("failed", F.min("failure_at").over(lookahead_window))
        .filter(F.isnull("failure_at") & (next_failure_time - event_time <= MAX_LEAD))
        .select(
            "sensor_code",
            from_micros(event_time).alias("warned_at"),
            from_micros(next_failure_time).alias("failed_at"),
            micros_to_seconds(next_failure_time - event_time).alias("lead_seconds"),
        )
    )


def _micros_to_date(micros: Column) -> Column:
    return from_micros(micros).cast("date")
