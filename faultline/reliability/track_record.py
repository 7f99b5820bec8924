"""Reliability metrics over each asset's observed periods: availability, incident trend and warning effectiveness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    WEEK,
    from_micros,
    log_micros,
    period_index,
    to_micros,
    week_start,
)
from faultline.functions.readings import has_sensor_and_time, is_warning
from faultline.operators.log_span import MAX_GAP_DAYS, latest_log_time
from faultline.operators.ordering import exclusive_running_sum
from faultline.operators.timeline import with_run_start
from faultline.plans.gold import attach_assets
from faultline.reliability.incidents import (
    merge_spans_into_incidents,
    build_failure_spans,
)
from faultline.sources.scratch import materialize

MAX_REPORTING_GAP = MAX_GAP_DAYS * DAY
WARNING_HORIZON = HOUR

MIN_TREND_INCIDENTS = 5
# Two-sided critical value: at a constant incident rate, 5% of assets have a Laplace score beyond it.
TREND_Z_THRESHOLD = 1.96


def find_observed_periods(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Sessionize each asset's logs into observed periods (``since``, ``until``), splitting on gaps over 30 days.

    The last period extends to the fleet's latest log if that log is within the same gap limit. Each row includes
    the observed time in earlier periods (``before``) and the asset's total ``observed`` and ``unobserved`` time
    from its first log to the fleet's latest.
    """
    event_time = log_micros()
    since = F.col("since")
    until = F.col("until")
    latest_time = F.col("now")
    per_sensor = logs.filter(has_sensor_and_time()).groupBy(
        "sensor_code", period_index(event_time, MAX_REPORTING_GAP).alias("period")
    )
    spans = (
        attach_assets(
            per_sensor.agg(
                F.min(event_time).alias("first_at"), F.max(event_time).alias("last_at")
            ),
            relation,
        )
        .groupBy("asset_id", "period")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )
    asset_window = Window.partitionBy("asset_id")
    total_observed = F.sum(until - since).over(asset_window)
    return (
        with_run_start(spans, "asset_id", MAX_REPORTING_GAP)
        .groupBy("asset_id", F.col("run_start").alias("since"))
        .agg(F.max("last_at").alias("until"))
        .withColumn("now", latest_log_time(logs))
        .withColumn(
            "until",
            F.when(latest_time - until <= MAX_REPORTING_GAP, latest_time).otherwise(
                until
            ),
        )
        .select(
            "asset_id",
            since,
            until,
            exclusive_running_sum(until - since, asset_window.orderBy(since)).alias(
                "before"
            ),
            total_observed.alias("observed"),
            (latest_time - F.min(since).over(asset_window) - total_observed).alias(
                "unobserved"
            ),
        )
    )


def compute_weekly_availability(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Compute new incidents and availability (share of observed time outside incidents) per asset and observed week."""
    observed_weeks = _split_periods_by_week(
        find_observed_periods(logs, relation), "since", "until"
    )
    downtime = (
        _split_periods_by_week(
            merge_spans_into_incidents(build_failure_spans(logs, relation)),
            "first_at",
            "last_at",
        )
        .groupBy("asset_id", "week_start")
        .agg(F.count_if("begins").alias("incidents"), F.sum("length").alias("down"))
    )
    return (
        observed_weeks.join(downtime, ["asset_id", "week_start"], "left")
        .fillna(0, ["incidents", "down"])
        .filter((F.col("length") > 0) | (F.col("incidents") > 0))
        .select(
            "asset_id",
            "week_start",
            "incidents",
            (F.col("length") / SECOND).alias("observed_seconds"),
            ((WEEK - F.col("length")) / SECOND).alias("unobserved_seconds"),
            (F.col("down") / SECOND).alias("down_seconds"),
            (1 - F.try_divide("down", "length")).alias("availability"),
        )
    )


def compute_incident_trend(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Classify each asset's incident rate as 'worsening' (increasing), 'improving' (decreasing) or 'steady'.

    The Laplace trend test checks whether incidents occur later or earlier than expected at a constant rate.
    ``growth_exponent`` is the fitted b in "cumulative incidents = a * time ^ b" (Crow, 1974), so 1 is a constant
    rate. Elapsed time excludes unobserved gaps. Incidents at the exact start of an observed period carry no timing
    information and are excluded.
    """
    incident_count = F.count("*")
    score = F.col("laplace_score")
    elapsed_fraction = (F.col("before") + F.col("first_at") - F.col("since")) / F.col(
        "observed"
    )
    trend = (
        F.when(score > TREND_Z_THRESHOLD, "worsening")
        .when(score < -TREND_Z_THRESHOLD, "improving")
        .otherwise("steady")
    )
    return (
        merge_spans_into_incidents(build_failure_spans(logs, relation))
        .join(find_observed_periods(logs, relation), "asset_id")
        .filter(
            (F.col("first_at") > F.col("since")) & (F.col("first_at") <= F.col("until"))
        )
        .groupBy(
            "asset_id",
            *(
                (F.col(duration_col) / DAY).alias(f"{duration_col}_days")
                for duration_col in ("observed", "unobserved")
            ),
        )
        .agg(
            incident_count.alias("incidents"),
            ((F.avg(elapsed_fraction) - 0.5) * F.sqrt(12 * incident_count)).alias(
                "laplace_score"
            ),
            F.try_divide(incident_count, -F.sum(F.log(elapsed_fraction))).alias(
                "growth_exponent"
            ),
        )
        .filter(F.col("incidents") >= MIN_TREND_INCIDENTS)
        .withColumn("trend", trend)
    )


def compute_warning_effectiveness(
    logs: DataFrame, relation: DataFrame, assets: DataFrame
) -> DataFrame:
    """Measure, per group, how well warnings predict incidents that start within the following hour.

    Warnings are deduplicated by asset and timestamp. ``precision`` is the share of warnings followed by an incident,
    and ``recall`` is the share of incidents preceded by a warning. ``lift`` is precision divided by the base rate,
    the share of observed time in which a warning would be a true positive; a lift of 1 means no predictive value.
    An asset counts toward every group it is registered in. The range join runs as an equi-join on hourly buckets,
    where each warning matches at most four incidents.
    """
    incident_start = F.col("first_at")
    lead_time = F.col("first_at") - F.col("at")
    periods = materialize(find_observed_periods(logs, relation))
    previous_start = F.lag(incident_start).over(
        Window.partitionBy("asset_id").orderBy(incident_start)
    )
    incidents = materialize(
        merge_spans_into_incidents(build_failure_spans(logs, relation))
        .join(periods, "asset_id")
        .filter(incident_start.between(F.col("since"), F.col("until")))
        .select(
            "asset_id",
            incident_start,
            (
                incident_start
                - F.greatest(incident_start - WARNING_HORIZON, previous_start, "since")
            ).alias("lead_up"),
        )
    )
    sensor_warnings = (
        logs.filter(is_warning() & has_sensor_and_time())
        .select("sensor_code", log_micros().alias("at"))
        .distinct()
    )
    asset_warnings = materialize(
        attach_assets(sensor_warnings, relation).select("asset_id", "at").distinct()
    )
    hour_buckets = F.explode(
        F.array(
            period_index(incident_start, WARNING_HORIZON) - 1,
            period_index(incident_start, WARNING_HORIZON),
        )
    )
    true_positives = (
        asset_warnings.withColumn("hour", period_index(F.col("at"), WARNING_HORIZON))
        .join(incidents.withColumn("hour", hour_buckets), ["asset_id", "hour"])
        .filter((lead_time > 0) & (lead_time <= WARNING_HORIZON))
    )

    aggregations = [
        (periods, {"observed_hours": F.max("observed") / HOUR}),
        (asset_warnings, {"warnings": F.count("*")}),
        (
            incidents,
            {"incidents": F.count("*"), "lead_up_hours": F.sum("lead_up") / HOUR},
        ),
        (
            true_positives,
            {
                "true_warnings": F.count_distinct("at"),
                "foretold_incidents": F.count_distinct(incident_start),
            },
        ),
    ]
    per_asset = assets.select("asset_id", "group_name").distinct()
    for df, metrics in aggregations:
        asset_metrics = df.groupBy("asset_id").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        per_asset = per_asset.join(
            asset_metrics, "asset_id", "inner" if df is periods else "left"
        )
    precision = F.try_divide("true_warnings", "warnings")
    return (
        per_asset.groupBy("group_name")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for _, metrics in aggregations
                for name in metrics
            )
        )
        .withColumns(
            {
                "precision": precision,
                "recall": F.try_divide("foretold_incidents", "incidents"),
                "lift": F.try_divide(
                    precision * F.col("observed_hours"), "lead_up_hours"
                ),
            }
        )
    )


def _split_periods_by_week(
    periods: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each period into one row per week, with the overlap ``length`` and a ``begins`` flag on the first week."""
    first_monday = to_micros(
        week_start(from_micros(F.col(start_col))).cast("timestamp_ntz")
    )
    monday = F.col("monday")
    return periods.withColumn(
        "monday", F.explode(F.sequence(first_monday, end_col, F.lit(WEEK)))
    ).select(
        "asset_id",
        from_micros(monday).cast("date").alias("week_start"),
        (F.least(end_col, monday + WEEK) - F.greatest(start_col, monday)).alias(
            "length"
        ),
        (monday <= F.col(start_col)).alias("begins"),
    )
