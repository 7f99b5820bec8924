"""Remaining useful life: how long each asset can run before it needs an overhaul.

The logs contain no overhauls to train on, so this is a cumulative damage model. An asset is assumed to be freshly
overhauled at its first log entry. From then on, two additive kinds of wear each consume a fraction of its life:

* *incidents*: a full life is a fixed budget of incidents, the same for every group.
* *drift*: a full life is a fixed shift in normal temperature, averaged over the asset's sensors. One drifting
  sensor among many healthy ones therefore has little effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import DAY
from faultline.measurements.summaries import compute_temperature_drift
from faultline.operators.joins import look_up
from faultline.operators.log_span import LogSpan
from faultline.plans.gold import attach_assets
from faultline.reliability.incidents import (
    merge_spans_into_incidents,
    build_failure_spans,
)
from faultline.reliability.track_record import find_observed_periods
from faultline.sources.scratch import materialize

INCIDENT_BUDGET = 1000
TOLERATED_DRIFT_DEGREES = 40

# An asset's own history outweighs the prior (its group's incident rate) after this many days.
GROUP_PRIOR_DAYS = 14
# Minimum absolute t-statistic for a trend. Set high because testing a whole fleet invites false positives.
DRIFT_SIGNIFICANCE = 4.5
# Z-score for a two-sided 80% interval.
INTERVAL_Z_SCORE = 1.2816


def estimate_remaining_life(
    logs: DataFrame,
    relation: DataFrame,
    assets: DataFrame,
    incident_budget: float = INCIDENT_BUDGET,
    tolerated_drift: float = TOLERATED_DRIFT_DEGREES,
) -> DataFrame:
    """Estimate each registered asset's ``remaining_days`` at its current wear rate, with supporting metrics.

    ``earliest_days`` and ``latest_days`` reflect the uncertainty of the incident rate. All three are null when the
    wear rate is zero. An asset registered in several groups is assigned to the first in alphabetical order.
    """
    asset_history = materialize(_summarise_asset_history(logs, relation, assets))
    group_rates = asset_history.groupBy("group").agg(
        F.try_divide(F.sum("incidents"), F.sum("observed_days")).alias("group_rate")
    )

    smoothed_incidents = F.col("incidents") + F.col("group_rate") * GROUP_PRIOR_DAYS
    incident_wear = F.zeroifnull("incidents_per_day") / incident_budget
    drift_wear = F.col("drift_per_day") / tolerated_drift
    uncertainty = F.pow(
        1 + F.zeroifnull(F.try_divide(F.lit(1), F.sqrt(smoothed_incidents))),
        INTERVAL_Z_SCORE,
    )

    def remaining_days(wear_per_day: Column) -> Column:
        return F.try_divide(
            F.greatest(1 - F.col("life_used"), F.lit(0.0)), wear_per_day
        )

    return (
        look_up(asset_history, group_rates, ["group"])
        .withColumn(
            "incidents_per_day",
            smoothed_incidents / (F.col("observed_days") + GROUP_PRIOR_DAYS),
        )
        .withColumn(
            "life_used",
            F.col("incidents") / incident_budget + drift_wear * F.col("observed_days"),
        )
        .select(
            "asset_id",
            "group.group_name",
            remaining_days(incident_wear + drift_wear).alias("remaining_days"),
            remaining_days(incident_wear * uncertainty + drift_wear).alias(
                "earliest_days"
            ),
            remaining_days(incident_wear / uncertainty + drift_wear).alias(
                "latest_days"
            ),
            F.when(drift_wear > incident_wear, "drift")
            .when(incident_wear > 0, "incidents")
            .alias("main_wear"),
            "life_used",
            "observed_days",
            "unobserved_days",
            "incidents",
            "incidents_per_day",
            "drift_per_day",
        )
    )


def _summarise_asset_history(
    logs: DataFrame, relation: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return each registered asset's ``group``, observed/unobserved days, ``incidents`` and mean ``drift_per_day``."""
    duration_exprs = [
        (F.max(name) / DAY).alias(f"{name}_days") for name in ("observed", "unobserved")
    ]
    incident_counts = (
        merge_spans_into_incidents(build_failure_spans(logs, relation))
        .groupBy("asset_id")
        .agg(F.count("*").alias("incidents"))
    )

    r_squared = F.col("correlation") ** 2
    is_significant = r_squared * (F.col("readings") - 2) >= DRIFT_SIGNIFICANCE**2 * (
        1 - r_squared
    )
    gap_adjusted_logs = logs.withColumn(
        "log_datetime", LogSpan.of(logs).without_silences(F.col("log_datetime"))
    )
    drift = (
        attach_assets(compute_temperature_drift(gap_adjusted_logs), relation)
        .groupBy("asset_id")
        .agg(
            F.avg(F.when(is_significant, F.abs("slope_per_day")).otherwise(0.0)).alias(
                "drift_per_day"
            )
        )
    )
    # Wrap the group name in a struct to make it a null-safe join key.
    return (
        assets.filter(F.isnotnull("asset_id"))
        .groupBy("asset_id")
        .agg(F.struct(F.min("group_name").alias("group_name")).alias("group"))
        .join(
            find_observed_periods(logs, relation)
            .groupBy("asset_id")
            .agg(*duration_exprs),
            "asset_id",
            "left",
        )
        .join(incident_counts, "asset_id", "left")
        .join(drift, "asset_id", "left")
        .fillna(0, ["observed_days", "unobserved_days", "incidents", "drift_per_day"])
    )
