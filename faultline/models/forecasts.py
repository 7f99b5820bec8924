"""Daily forecasts: next-day failure risk per asset and next-week failure counts per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.readings import (
    is_failure,
    has_sensor_and_time,
    is_warning,
    log_date,
)
from faultline.models.logistic import fit_logistic, logit
from faultline.operators.calendar import fill_calendar
from faultline.operators.log_span import LogSpan
from faultline.plans.gold import attach_assets
from faultline.reports.trends import count_asset_failures_by_period
from faultline.sources.scratch import materialize

RISK_TEST_DAYS = 14
HORIZON_DAYS = 7

# Forecasts train on all earlier days, with weights that decay exponentially at this half-life.
LEVEL_HALF_LIFE_DAYS = 28


def predict_next_day_risk(
    logs: DataFrame, relation: DataFrame, span: LogSpan
) -> DataFrame:
    """Predict each asset's failure ``risk`` for each of the last 14 days, alongside the ``failed`` label.

    Fits a logistic regression on the earlier days using the asset's historical failure rate, recent failures,
    previous-day warnings and the day of the week. A day's own logs never leak into its prediction.
    """
    test_start = span.start_of_last(RISK_TEST_DAYS)
    daily_features = materialize(
        _with_history_features(_build_asset_calendar(logs, relation, span))
    )

    failure_log_odds = logit((F.col("failing_days") + 0.5) / (F.col("days") + 2))
    # Short histories are noisy, so let the model weight the historical failure rate more as the history grows.
    history_weight = F.col("days") / (F.col("days") + 10)
    features = [
        failure_log_odds,
        failure_log_odds * history_weight,
        history_weight,
        *(F.col(f"failed_{ago}_ago") for ago in (1, 2, 3)),
        F.col("failing_last_week") / 7,
        F.log1p("warnings_yesterday"),
        *((F.weekday("log_date") == weekday).cast("double") for weekday in (0, 5, 6)),
    ]
    training_data = daily_features.filter(
        (F.col("log_date") < test_start) & (F.col("days") > 0)
    )
    risk = fit_logistic(
        training_data.withColumns(
            {"trials": F.lit(1), "hits": F.col("failed").cast("int")}
        ),
        features,
    )
    return daily_features.filter(F.col("log_date") >= test_start).select(
        "asset_id", "log_date", "failed", risk.alias("risk")
    )


def forecast_group_failures(
    logs: DataFrame, relation: DataFrame, assets: DataFrame, span: LogSpan
) -> DataFrame:
    """Return each group's forecast and actual failures for the last seven days, training on the earlier days.

    Failures are bursty, so the model predicts ln(1 + failures) as the group's recent level plus a weekday effect.
    The weekday effect is pooled across groups, which gives a much more reliable estimate than one per group.
    """
    horizon_start = span.start_of_last(HORIZON_DAYS)
    day = F.col("log_date")
    asset_entry_counts = assets.groupBy("asset_id", "group_name").agg(
        F.count("*").alias("entries")
    )
    daily_failures = materialize(
        count_asset_failures_by_period(
            log_date(), "log_date", logs.filter(is_failure()), relation
        )
        .join(asset_entry_counts, "asset_id")
        .groupBy("group_name", "log_date")
        .agg(F.sum(F.col("failures") * F.col("entries")).alias("failures"))
    )
    group_start_dates = (
        daily_failures.filter(day < horizon_start)
        .groupBy("group_name")
        .agg(F.min(day).alias("first_day"))
    )
    group_calendar = fill_calendar(
        daily_failures, group_start_dates, "group_name", span, HORIZON_DAYS
    )

    group_window = Window.partitionBy("group_name")
    observed = F.when(day < horizon_start, F.log1p("failures"))
    weight = F.when(
        day < horizon_start,
        F.pow(0.5, F.datediff(F.lit(horizon_start), day) / LEVEL_HALF_LIFE_DAYS),
    )
    level = F.zeroifnull(
        F.try_divide(
            F.sum(observed * weight).over(group_window),
            F.sum(weight).over(group_window),
        )
    )
    calendar_with_level = group_calendar.withColumns(
        {"level": level, "weekday": F.weekday(day)}
    )
    # One pseudo-observation shrinks the effect towards zero for weekdays with few observations.
    weekday_effect = F.zeroifnull(
        F.sum((observed - F.col("level")) * weight) / (F.sum(weight) + 1)
    )
    effects_by_weekday = calendar_with_level.groupBy("weekday").agg(
        weekday_effect.alias("effect")
    )
    forecast = F.greatest(F.expm1(F.col("level") + F.col("effect")), F.lit(0.0))
    return (
        calendar_with_level.filter(day >= horizon_start)
        .join(F.broadcast(effects_by_weekday), "weekday")
        .select(
            "group_name",
            day,
            F.col("failures").alias("actual_failures"),
            forecast.alias("forecast_failures"),
        )
    )


def _build_asset_calendar(
    logs: DataFrame, relation: DataFrame, span: LogSpan
) -> DataFrame:
    """Count failures and warnings for every day since an asset's first log, for assets seen before the test period."""
    sensor_daily_counts = (
        logs.filter(has_sensor_and_time())
        .groupBy("sensor_code", log_date().alias("log_date"))
        .agg(
            F.count_if(is_failure()).alias("failures"),
            F.count_if(is_warning()).alias("warnings"),
        )
    )
    asset_daily_counts = materialize(
        attach_assets(sensor_daily_counts, relation)
        .groupBy("asset_id", "log_date")
        .agg(F.sum("failures").alias("failures"), F.sum("warnings").alias("warnings"))
    )
    asset_start_dates = asset_daily_counts.groupBy("asset_id").agg(
        F.min("log_date").alias("first_day")
    )
    eligible_assets = asset_start_dates.filter(
        F.col("first_day") < span.start_of_last(RISK_TEST_DAYS)
    )
    return fill_calendar(
        asset_daily_counts, eligible_assets, "asset_id", span, RISK_TEST_DAYS
    )


def _with_history_features(asset_calendar: DataFrame) -> DataFrame:
    """Return the ``failed`` label per asset and day, with features computed from earlier days only."""
    asset_window = Window.partitionBy("asset_id").orderBy("log_date")
    failed = (F.col("failures") > 0).cast("int")

    def count_prior_failure_days(frame_start: int) -> Column:
        return F.coalesce(
            F.sum(failed).over(asset_window.rowsBetween(frame_start, -1)), F.lit(0)
        )

    return asset_calendar.select(
        "asset_id",
        "log_date",
        (F.col("failures") > 0).alias("failed"),
        (F.row_number().over(asset_window) - 1).alias("days"),
        count_prior_failure_days(Window.unboundedPreceding).alias("failing_days"),
        count_prior_failure_days(-7).alias("failing_last_week"),
        *(
            F.lag(failed, ago, 0).over(asset_window).alias(f"failed_{ago}_ago")
            for ago in (1, 2, 3)
        ),
        F.lag("warnings", 1, 0).over(asset_window).alias("warnings_yesterday"),
    )
