"""Sessionise each asset's failures into incidents, with at most 30 minutes between consecutive failures.

One breakdown produces many errors from many sensors, so maintenance counts incidents rather than log lines.
Failures in the same half-hour bucket always belong to the same incident, so they are pre-aggregated to one span
per asset and bucket before sorting. This caps each asset at 48 rows a day, however skewed the logs are.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    from_micros,
    log_micros,
    period_index,
)
from faultline.functions.readings import (
    is_failure,
    has_sensor_and_time,
    is_warning,
    measure,
)
from faultline.operators.joins import JOIN_TASK, requires_shuffle_join, look_up
from faultline.operators.timeline import with_run_start
from faultline.plans.gold import attach_assets, build_fact
from faultline.sources.scratch import materialize

INCIDENT_GAP = 30 * MINUTE
LEAD_UP = HOUR
# An asset's array of incident starts is copied to each sensor and scanned for each fact. This caps it at 2 KB.
MAX_LISTED_STARTS = 256


def build_failure_spans(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Return ``first_at``, ``last_at`` (in microseconds) and ``failures`` per asset and ``half_hour``."""
    return _aggregate_spans_by_asset(_build_sensor_spans(logs, relation))


def merge_spans_into_incidents(spans: DataFrame) -> DataFrame:
    """Merge failure spans into one span per incident: (asset_id, first_at, last_at, failures)."""
    return (
        with_run_start(spans, "asset_id", INCIDENT_GAP)
        .groupBy("asset_id", F.col("run_start").alias("first_at"))
        .agg(F.max("last_at").alias("last_at"), F.sum("failures").alias("failures"))
    )


def build_incident_timeline(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Return one span per incident, with the start of the asset's next incident as ``next_at``."""
    asset_window = Window.partitionBy("asset_id").orderBy("first_at")
    return merge_spans_into_incidents(build_failure_spans(logs, relation)).withColumn(
        "next_at", F.lead("first_at").over(asset_window)
    )


def summarise_incidents(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Return one row per incident with its failure and sensor counts, first failing sensor and peak temperature."""
    sensor_spans = materialize(_build_sensor_spans(logs, relation))
    incident_starts = with_run_start(
        _aggregate_spans_by_asset(sensor_spans), "asset_id", INCIDENT_GAP
    )
    return (
        sensor_spans.join(
            incident_starts.select("asset_id", "half_hour", "run_start"),
            ["asset_id", "half_hour"],
        )
        .groupBy("asset_id", from_micros(F.col("run_start")).alias("started_at"))
        .agg(
            from_micros(F.max("last_at")).alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.min(
                F.when(F.col("first_at") == F.col("run_start"), F.col("sensor_id"))
            ).alias("first_sensor_id"),
            F.max("peak_temperature").alias("peak_temperature"),
        )
    )


def compute_time_between_incidents(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Compute each asset's incident count, mean incident duration, and mean and median time between incidents."""
    gap_seconds = (F.col("next_at") - F.col("last_at")) / SECOND
    return (
        build_incident_timeline(logs, relation)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("incidents"),
            F.avg((F.col("last_at") - F.col("first_at")) / SECOND).alias(
                "mean_incident_seconds"
            ),
            F.avg(gap_seconds).alias("mean_gap_seconds"),
            F.median(gap_seconds).alias("median_gap_seconds"),
        )
    )


def summarise_pre_incident_conditions(
    logs: DataFrame, relation: DataFrame
) -> DataFrame:
    """Aggregate the logs from all of an asset's sensors over the hour before each of its incidents.

    The range join is implemented as an equi-join on hourly buckets. A lookback window overlaps two buckets and at
    most two incidents start in each, so a fact matches at most four candidates. Facts are pre-aggregated by sensor
    and timestamp so that a burst of them does not skew one bucket's task. When the logs are shuffle-joined to the
    relation, the join tasks pre-aggregate, which avoids another full shuffle, and drop facts far from any incident.
    """
    incidents = materialize(
        merge_spans_into_incidents(build_failure_spans(logs, relation)).select(
            "asset_id", "first_at"
        )
    )
    start = F.col("first_at")
    start_hour = period_index(F.col("first_at"), LEAD_UP)
    lookback_buckets = incidents.withColumn(
        "hour", F.explode(F.array(start_hour - 1, start_hour))
    )
    join_condition = (F.col("asset_id") == F.col("failed_asset")) & (
        period_index(F.col("at"), LEAD_UP) == F.col("hour")
    )
    aggregated_facts = (
        _find_pre_incident_candidates(logs, relation, incidents)
        .groupBy(JOIN_TASK, "asset_id", "sensor_id", "at")
        .agg(
            F.count("*").alias("logs"),
            F.count_if(is_warning()).alias("warnings"),
            F.count("temperature").alias("readings"),
            F.sum(F.col("temperature").cast("double")).alias("total"),
            F.max(F.abs("vibration")).alias("peak_vibration"),
        )
    )
    conditions = (
        aggregated_facts.join(
            lookback_buckets.withColumnRenamed("asset_id", "failed_asset"),
            join_condition,
        )
        .filter((F.col("at") >= start - LEAD_UP) & (F.col("at") < start))
        .groupBy("asset_id", "first_at")
        .agg(
            F.sum("logs").alias("logs"),
            F.sum("warnings").alias("warnings"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.try_divide(F.sum("total"), F.sum("readings")).alias("mean_temperature"),
            F.max("peak_vibration").alias("peak_vibration"),
        )
    )
    return (
        incidents.join(conditions, ["asset_id", "first_at"], "left")
        .fillna(0, ["logs", "warnings", "sensors"])
        .withColumn("first_at", from_micros(start))
        .withColumnRenamed("first_at", "started_at")
    )


def _find_pre_incident_candidates(
    logs: DataFrame, relation: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return a superset of the facts in any lookback window, with their timestamp ``at`` and ``JOIN_TASK``.

    The half-hour buckets in which an asset's incidents start are carried through the join with the logs. A fact is
    kept if an incident starts in its own bucket or one of the next two. A failure's own bucket is ignored, since the
    failure belongs to that incident. Assets with more than ``MAX_LISTED_STARTS`` incidents keep all their facts.
    Filtering is also skipped when the relation is broadcast: the facts are shuffled only once anyway, and the
    arrays would increase the broadcast size.
    """
    logs = logs.withColumn("at", log_micros())
    if not requires_shuffle_join(relation):
        return build_fact(logs, relation, JOIN_TASK, "at")

    collected_starts = F.collect_list(period_index(F.col("first_at"), INCIDENT_GAP))
    starts_by_asset = incidents.groupBy(F.col("asset_id").alias("equipment_id")).agg(
        F.when(F.count("*") <= MAX_LISTED_STARTS, collected_starts).alias("starts")
    )
    relation_with_starts = look_up(relation, starts_by_asset, ["equipment_id"])
    packed_relation = relation_with_starts.withColumn(
        "equipment_id", F.struct("equipment_id", "starts")
    )
    facts = build_fact(logs, packed_relation, JOIN_TASK, "at")

    start_buckets = F.col("asset_id.starts")
    half_hour = period_index(F.col("at"), INCIDENT_GAP)
    return facts.filter(
        start_buckets.isNull()
        | (~is_failure() & F.array_contains(start_buckets, half_hour))
        | F.array_contains(start_buckets, half_hour + 1)
        | F.array_contains(start_buckets, half_hour + 2)
    ).withColumn("asset_id", F.col("asset_id.equipment_id"))


def _build_sensor_spans(logs: DataFrame, relation: DataFrame) -> DataFrame:
    sensor_spans = (
        logs.filter(is_failure() & has_sensor_and_time())
        .withColumn("at", log_micros())
        .groupBy(
            "sensor_code", period_index(F.col("at"), INCIDENT_GAP).alias("half_hour")
        )
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.count("*").alias("failures"),
            F.max(measure("temperature")).alias("peak_temperature"),
        )
    )
    return attach_assets(sensor_spans, relation).withColumn(
        "failures", F.col("failures") * F.col("listings")
    )


def _aggregate_spans_by_asset(sensor_spans: DataFrame) -> DataFrame:
    return sensor_spans.groupBy("asset_id", "half_hour").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("failures").alias("failures"),
    )
