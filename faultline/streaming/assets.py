"""Live asset tables: hourly failure counts, burst alerts and incidents, partitioned by event date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.clock import HOUR, from_micros, log_micros, to_micros
from faultline.functions.readings import is_failure, has_sensor_and_time
from faultline.operators.joins import look_up
from faultline.plans.gold import attach_assets, build_fact
from faultline.plans.silver import parse_log_lines
from faultline.reliability.incidents import (
    INCIDENT_GAP,
    merge_spans_into_incidents,
    build_failure_spans,
)
from faultline.session import run_concurrently
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import Warehouse, get_partition_values
from faultline.streaming.batches import create_batch_writer
from faultline.tables import GOLD_FACT, SILVER_LOGS, Table

LATENESS_THRESHOLD = 48 * HOUR

BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"
BURST_FAILURE_THRESHOLD = 10

_WINDOW_KEYS = ["asset_id", "window_start", "window_end"]


def _sum_hourly_failures(parts: DataFrame) -> DataFrame:
    by_hour = parts.groupBy("asset_id", "hour_start")
    return by_hour.agg(
        F.sum("failures").alias("failures"),
        F.sum("late_failures").alias("late_failures"),
    )


def _sum_window_failures(parts: DataFrame) -> DataFrame:
    return parts.groupBy(_WINDOW_KEYS).agg(F.sum("failures").alias("failures"))


def _get_latest_alerts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(_WINDOW_KEYS).agg(F.max("failures").alias("failures"))


def _merge_incident_deltas(parts: DataFrame) -> DataFrame:
    """Sum incident deltas. A delta with the same timestamps and a negated count retracts a superseded incident."""
    totals = parts.groupBy("asset_id", "started_at", "ended_at").agg(
        F.sum("failures").alias("failures")
    )
    return totals.filter(F.col("failures") != 0)


HOURLY_FAILURES = Table(
    "live.hourly_failures",
    {
        "asset_id": "bigint",
        "hour_start": "timestamp_ntz",
        "failures": "bigint",
        "late_failures": "bigint",
    },
    partition_by="day",
    day_of="hour_start",
    combine=_sum_hourly_failures,
)

LATE_FAILURES = Table(
    "quality.late_failures",
    GOLD_FACT.columns | {"landed_at": "timestamp_ntz"},
    partition_by="landing_date",
    day_of="landed_at",
)

WINDOW_FAILURES = Table(
    "state.window_failures",
    {
        "asset_id": "bigint",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "failures": "bigint",
    },
    partition_by="day",
    day_of="window_start",
    combine=_sum_window_failures,
)

BURST_ALERTS = Table(
    "live.burst_alerts",
    WINDOW_FAILURES.columns,
    partition_by="day",
    day_of="window_start",
    combine=_get_latest_alerts,
)

INCIDENTS = Table(
    "live.incidents",
    {
        "asset_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "failures": "bigint",
    },
    partition_by="day",
    day_of="ended_at",
    combine=_merge_incident_deltas,
)


def keep_hourly_failures(
    lines: DataFrame, warehouse: Warehouse, relation: DataFrame
) -> DataStreamWriter:
    """Incrementally update :data:`HOURLY_FAILURES` from a stream of raw lines with their ``landed_at``.

    Failures that land over two days after their event time are counted separately and stored in :data:`LATE_FAILURES`.
    """
    is_late = to_micros(F.col("landed_at")) - log_micros() > LATENESS_THRESHOLD
    hour_start = from_micros(log_micros() - F.pmod(log_micros(), F.lit(HOUR)))

    def update_tables(batch_df: DataFrame, batch_name: str) -> None:
        failures = build_fact(materialize(batch_df), relation.dropna(), "landed_at")
        new_counts = failures.groupBy("asset_id", hour_start.alias("hour_start")).agg(
            F.count_if(~is_late).alias("failures"),
            F.count_if(is_late).alias("late_failures"),
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                LATE_FAILURES, failures.filter(is_late), change_id=batch_name
            ),
            lambda: warehouse.append(HOURLY_FAILURES, new_counts, change_id=batch_name),
        )

    failure_logs = parse_log_lines(lines, [*SILVER_LOGS.columns, "landed_at"]).filter(
        is_failure() & has_sensor_and_time()
    )
    return create_batch_writer(
        failure_logs, warehouse, [HOURLY_FAILURES, LATE_FAILURES], update_tables
    )


def keep_burst_alerts(
    logs: DataFrame, warehouse: Warehouse, relation: DataFrame
) -> DataStreamWriter:
    """Maintain one row in :data:`BURST_ALERTS` for each sliding window in which an asset had a burst of failures.

    Windows below the threshold are also counted, because late failures may still push them over it. Each micro-batch
    re-aggregates only the windows in which it has failures.
    """

    def update_tables(batch_df: DataFrame, batch_name: str) -> None:
        sensor_counts = batch_df.groupBy(
            "sensor_code", F.window("log_datetime", BURST_WINDOW, BURST_SLIDE)
        ).count()
        fact_counts = attach_assets(sensor_counts, relation).select(
            "asset_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            (F.col("count") * F.col("listings")).alias("failures"),
        )
        new_counts = materialize(_sum_window_failures(fact_counts))
        warehouse.append(WINDOW_FAILURES, new_counts, change_id=batch_name)
        stored_counts = warehouse.read_parts(
            WINDOW_FAILURES, get_partition_values(new_counts, WINDOW_FAILURES)
        )
        totals = _sum_window_failures(
            stored_counts.join(new_counts, _WINDOW_KEYS, "left_semi")
        )
        warehouse.append(
            BURST_ALERTS,
            totals.filter(F.col("failures") >= BURST_FAILURE_THRESHOLD),
            change_id=batch_name,
        )

    return create_batch_writer(
        logs.filter(is_failure()),
        warehouse,
        [BURST_ALERTS, WINDOW_FAILURES],
        update_tables,
    )


def keep_incidents(
    logs: DataFrame, warehouse: Warehouse, relation: DataFrame
) -> DataStreamWriter:
    """Incrementally update :data:`INCIDENTS`. A late failure may extend an incident or merge two into one.

    Incidents are partitioned by end date. New failures cannot affect incidents that ended more than ``INCIDENT_GAP``
    before them, so earlier partitions are pruned. Only changed incidents are written.
    """

    def to_deltas(spans: DataFrame, sign: int) -> DataFrame:
        time_columns = {
            "started_at": from_micros(F.col("first_at")),
            "ended_at": from_micros(F.col("last_at")),
        }
        return INCIDENTS.conform(
            spans.withColumns(time_columns | {"failures": sign * F.col("failures")})
        )

    def update_tables(batch_df: DataFrame, batch_name: str) -> None:
        new_df = materialize(
            merge_spans_into_incidents(build_failure_spans(batch_df, relation))
        )
        time_bounds = new_df.groupBy("asset_id").agg(
            (F.min("first_at") - INCIDENT_GAP).alias("earliest"),
            (F.max("last_at") + INCIDENT_GAP).alias("latest"),
        )
        if (
            first_day := time_bounds.agg(
                from_micros(F.min("earliest")).cast("date")
            ).first()[0]
        ) is None:
            return
        stored_deltas = warehouse.read_parts(
            INCIDENTS, F.col(INCIDENTS.partition_by) >= first_day
        )
        first_at = to_micros(F.col("started_at"))
        last_at = to_micros(F.col("ended_at"))
        overlaps_bounds = (last_at >= F.col("earliest")) & (first_at <= F.col("latest"))
        old_df = _merge_incident_deltas(
            look_up(stored_deltas, time_bounds, ["asset_id"]).filter(overlaps_bounds)
        )
        old_df = old_df.select(
            "asset_id", first_at.alias("first_at"), last_at.alias("last_at"), "failures"
        )
        deltas = to_deltas(
            merge_spans_into_incidents(old_df.unionByName(new_df)), sign=1
        ).union(to_deltas(old_df, sign=-1))
        warehouse.append(
            INCIDENTS, _merge_incident_deltas(deltas), change_id=batch_name
        )

    return create_batch_writer(
        logs.filter(is_failure()), warehouse, [INCIDENTS], update_tables
    )
