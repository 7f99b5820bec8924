"""Reading-level models: failure classification, anomaly scoring and vibration estimation.

Each model takes the readings and the first date of the test period. It trains only on readings before that
date and scores the readings on or after it.
"""

import datetime
import math
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.readings import (
    MEASURES,
    gold_measures,
    is_failure,
    has_sensor_and_time,
    log_date,
)
from faultline.models.logistic import fit_logistic, logit
from faultline.operators.joins import look_up
from faultline.sources.scratch import materialize

TEST_DAYS = 14

MIN_NORMAL_READINGS = 10
MAX_CORRELATION = 0.999
ALARM_DEVIATIONS = (1, 2, 3, 4, 5, 6)

# The classifier's spline knots, in standard deviations from a sensor's baseline. The response is flat beyond them.
SPLINE_KNOTS = (-4, 0, 1, 2, 3, 4, 6, 10, 20)

# Number of training readings at which a temperature bucket's estimate has the same weight as the prior.
SHRINKAGE_PRIOR_READINGS = 10

_READING_KEY = ["sensor_code", "log_datetime", *MEASURES]
_SENSOR_KEY = ["sensor_code"]


def deduplicate_readings(logs: DataFrame) -> DataFrame:
    """Return one row per sensor, time, temperature and (nullable) vibration, with an ``is_failure`` flag."""
    return (
        logs.filter(has_sensor_and_time())
        .withColumns(gold_measures())
        .filter(F.isnotnull("temperature"))
        .groupBy(*_READING_KEY)
        .agg(F.bool_or(is_failure()).alias("is_failure"))
    )


def compute_anomaly_scores(readings: DataFrame, test_start: datetime.date) -> DataFrame:
    """Compute the Mahalanobis distance of each reading from its sensor's normal readings.

    A sensor is scored only if it has at least ten normal training readings that are neither constant nor collinear.
    """
    train_df, test_df = _train_test_split(
        readings.filter(F.isnotnull("vibration")), test_start
    )
    t, v = (F.col(name).cast("double") for name in MEASURES)
    sensor_stats = (
        train_df.filter(~F.col("is_failure"))
        .groupBy("sensor_code")
        .agg(
            F.count("*").alias("training_readings"),
            F.avg(t).alias("mean_t"),
            F.avg(v).alias("mean_v"),
            F.stddev(t).alias("spread_t"),
            F.stddev(v).alias("spread_v"),
            F.try_divide(F.covar_samp(t, v), F.stddev(t) * F.stddev(v)).alias("r"),
            ((F.min(t) < F.max(t)) & (F.min(v) < F.max(v))).alias("varies"),
        )
        .filter(
            F.col("varies")
            & (F.col("training_readings") >= MIN_NORMAL_READINGS)
            & (F.abs("r") < MAX_CORRELATION)
        )
    )
    z_t = (t - F.col("mean_t")) / F.col("spread_t")
    z_v = (v - F.col("mean_v")) / F.col("spread_v")
    r = F.col("r")
    distance = F.sqrt(z_t * z_t + F.pow(z_v - r * z_t, 2) / (1 - r * r))
    return look_up(test_df, sensor_stats, _SENSOR_KEY).select(
        *_READING_KEY, "training_readings", distance.alias("anomaly_score")
    )


def backtest_alarm_limits(readings: DataFrame, test_start: datetime.date) -> DataFrame:
    """Backtest alarm limits set ``deviations`` standard deviations above each sensor's normal temperature.

    ``precision`` is the fraction of alarms that were failures, and ``recall`` the fraction of failures that raised
    an alarm. Only sensors with at least ten normal training readings and nonzero variance have a limit.
    """
    train_df, test_df = _train_test_split(readings, test_start)
    temperature = F.col("temperature").cast("double")
    failed = F.col("is_failure")
    normal_ranges = (
        train_df.filter(~failed)
        .groupBy("sensor_code")
        .agg(
            F.count("*").alias("n"),
            F.avg(temperature).alias("mean"),
            F.stddev(temperature).alias("spread"),
        )
        .filter((F.col("n") >= MIN_NORMAL_READINGS) & (F.col("spread") > 0))
    )
    # Pre-aggregate readings by the highest limit they exceed before exploding over the candidate limits.
    max_limit_exceeded = (
        F.ceil(
            _clamp(
                F.try_divide(temperature - F.col("mean"), "spread"),
                0,
                max(ALARM_DEVIATIONS) + 1,
            )
        )
        - 1
    )
    is_alarm = F.col("exceeded") >= F.col("deviations")
    count_conditions = {
        "readings": F.lit(True),
        "failures": failed,
        "alarms": is_alarm,
        "true_alarms": is_alarm & failed,
    }
    return (
        look_up(test_df, normal_ranges, _SENSOR_KEY)
        .groupBy(max_limit_exceeded.alias("exceeded"), failed)
        .count()
        .withColumn("deviations", F.explode(F.lit(list(ALARM_DEVIATIONS))))
        .groupBy("deviations")
        .agg(
            *(
                F.sum(F.col("count") * condition.cast("int")).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("precision", F.try_divide("true_alarms", "alarms"))
        .withColumn("recall", F.try_divide("true_alarms", "failures"))
    )


def failure_probabilities(readings: DataFrame, test_start: datetime.date) -> DataFrame:
    """Predict each reading's failure probability using only its measurements and its sensor's history.

    Baselines vary widely between sensors, so the features are the deviations of temperature and vibration magnitude
    from the sensor's baseline, plus its historical failure rate. Training readings are binned on these three
    features, so the regression input does not grow with the logs. Sensors without normal readings fall back to a
    second model, which uses deviations from the fleet-wide baseline.
    """
    train_df, test_df = _train_test_split(
        readings.filter(F.isnotnull("vibration")), test_start
    )
    signals = {
        "heat": _clip_outliers(train_df, "temperature"),
        "shake": F.log1p(F.abs("vibration")),
    }
    train_df = train_df.withColumns(signals)
    test_df = test_df.withColumns(signals)

    is_normal = ~F.col("is_failure")
    sensor_stats = materialize(
        train_df.groupBy("sensor_code").agg(
            F.count_if(is_normal).alias("normals"),
            F.count_if(~is_normal).alias("failures"),
            *(
                F.sum(F.when(is_normal, F.col(name))).alias(f"{name}_total")
                for name in signals
            ),
            *(
                F.stddev(F.when(is_normal, F.col(name))).alias(f"{name}_spread")
                for name in signals
            ),
        )
    )
    fleet_stats = sensor_stats.agg(
        (
            (F.sum("failures") + 1) / (F.sum(F.col("failures") + F.col("normals")) + 2)
        ).alias("failure_share"),
        *(F.percentile_approx(f"{name}_spread", 0.5).alias(name) for name in signals),
        *(
            F.avg(F.try_divide(f"{name}_total", "normals")).alias(f"{name}_level")
            for name in signals
        ),
        *(
            F.stddev(F.try_divide(f"{name}_total", "normals")).alias(f"{name}_range")
            for name in signals
        ),
    ).first()

    def add_sensor_features(
        df: DataFrame, excluded_normals: Column, excluded_failures: Column
    ) -> DataFrame:
        """Add features relative to each sensor's history, using leave-one-out statistics for training readings."""
        normal_count = F.zeroifnull("normals") - excluded_normals
        failure_count = F.zeroifnull("failures") - excluded_failures
        features = {
            "habit": logit(
                (failure_count + 5 * (fleet_stats.failure_share or 0.5))
                / (failure_count + normal_count + 5)
            )
        }
        for name in signals:
            baseline = F.try_divide(
                F.col(f"{name}_total") - excluded_normals * F.col(name), normal_count
            )
            z_score = (F.col(name) - baseline) / (fleet_stats[name] or 1.0)
            features[name] = F.when(
                normal_count > 0, _clamp(z_score, SPLINE_KNOTS[0], SPLINE_KNOTS[-1])
            )
        return look_up(df, sensor_stats, _SENSOR_KEY, "left").withColumns(features)

    def bin_features(df: DataFrame, names: list[str]) -> DataFrame:
        bins = df.groupBy(
            *((F.rint(F.col(name) * 2) / 2).alias(name) for name in names)
        )
        return bins.agg(
            F.count("*").alias("trials"), F.count_if("is_failure").alias("hits")
        )

    def fleet_z_score(name: str) -> Column:
        stddev = (
            math.hypot(fleet_stats[name] or 0.0, fleet_stats[f"{name}_range"] or 0.0)
            or 1.0
        )
        return _clamp(
            (F.col(name) - (fleet_stats[f"{name}_level"] or 0.0)) / stddev,
            SPLINE_KNOTS[0],
            SPLINE_KNOTS[-1],
        )

    def build_spline_basis(names: Iterable[str]) -> list[Column]:
        return [
            _clamp(F.zeroifnull(name), low, high)
            for name in names
            for low, high in pairwise(SPLINE_KNOTS)
        ]

    fleet_features = {f"fleet_{name}": fleet_z_score(name) for name in signals}
    sensor_bins = bin_features(
        add_sensor_features(train_df, is_normal.cast("int"), (~is_normal).cast("int")),
        ["habit", *signals],
    )
    sensor_probability = fit_logistic(
        sensor_bins,
        [F.col("habit"), F.isnull("heat").cast("double"), *build_spline_basis(signals)],
    )
    fleet_probability = fit_logistic(
        bin_features(train_df.withColumns(fleet_features), list(fleet_features)),
        build_spline_basis(fleet_features),
    )
    probability = (
        F.when(F.isnull("heat"), fleet_probability)
        .otherwise(sensor_probability)
        .alias("failure_probability")
    )
    return add_sensor_features(
        test_df.withColumns(fleet_features), F.lit(0), F.lit(0)
    ).select(*_READING_KEY, "is_failure", probability)


def vibration_estimates(readings: DataFrame, test_start: datetime.date) -> DataFrame:
    """Estimate each reading's vibration from its sensor and temperature, for imputing missing values.

    The estimate is the sensor's mean vibration times a factor that depends on the deviation from its mean
    temperature. The factors are fleet-wide medians, so sensors with few readings benefit from pooled data and the
    curve is robust to outliers. Unseen sensors fall back to the fleet's median vibration at that temperature.
    """
    train_df, test_df = _train_test_split(readings, test_start)
    train_df = train_df.filter(F.isnotnull("vibration"))
    temperature = _clip_outliers(train_df, "temperature")
    sensor_stats = materialize(
        train_df.groupBy("sensor_code").agg(
            F.avg(temperature).alias("usual_temperature"),
            F.stddev(temperature).alias("spread"),
            F.avg(_clip_outliers(train_df, "vibration")).alias("usual_vibration"),
        )
    )
    median_exprs = [
        F.percentile_approx(name, 0.5)
        for name in ("usual_temperature", "spread", "usual_vibration")
    ]
    median_temp, median_stddev, prior_vibration = sensor_stats.agg(
        *median_exprs
    ).first()
    # Steps are 0.25 median standard deviations wide and bands 1.0. At most 201 of each, so they can be broadcast.
    step = F.rint(
        _clamp(
            4 * (temperature - F.col("usual_temperature")) / (median_stddev or 1.0),
            -100,
            100,
        )
    ).cast("int")
    ratio = F.try_divide(F.col("vibration").cast("double"), "usual_vibration")
    weight = F.count(ratio) / (F.count(ratio) + SHRINKAGE_PRIOR_READINGS)
    factor_curve = (
        look_up(train_df, sensor_stats, _SENSOR_KEY)
        .groupBy(step.alias("step"))
        .agg((1 + weight * (F.percentile_approx(ratio, 0.5, 1000) - 1)).alias("factor"))
    )
    band = F.rint(
        _clamp((temperature - (median_temp or 0.0)) / (median_stddev or 1.0), -100, 100)
    ).cast("int")
    band_median = F.percentile_approx(F.col("vibration").cast("double"), 0.5, 1000)
    smoothed_median = (
        F.count("*") * band_median + SHRINKAGE_PRIOR_READINGS * (prior_vibration or 0.0)
    ) / (F.count("*") + SHRINKAGE_PRIOR_READINGS)
    fleet_curve = train_df.groupBy(band.alias("band")).agg(
        smoothed_median.alias("fleet_vibration")
    )
    sensor_estimate = F.col("usual_vibration") * F.coalesce("factor", F.lit(1.0))
    estimate = F.coalesce(
        sensor_estimate, "fleet_vibration", F.lit(prior_vibration or 0.0)
    )
    return (
        look_up(test_df, sensor_stats, _SENSOR_KEY, "left")
        .withColumns({"step": step, "band": band})
        .join(F.broadcast(factor_curve), "step", "left")
        .join(F.broadcast(fleet_curve), "band", "left")
        .select(*_READING_KEY, estimate.alias("estimated_vibration"))
    )


def _train_test_split(
    readings: DataFrame, test_start: datetime.date
) -> tuple[DataFrame, DataFrame]:
    is_test = log_date() >= test_start
    return readings.filter(~is_test), readings.filter(is_test)


def _clip_outliers(train_df: DataFrame, col_name: str) -> Column:
    """Clip a measurement to its training p1-p99 range, padded by its width, so outliers do not distort means."""
    value = F.col(col_name).cast("double")
    low, high = train_df.agg(F.percentile_approx(value, [0.01, 0.99], 1000)).first()[
        0
    ] or (0.0, 0.0)
    return _clamp(value, low - (high - low), high + (high - low))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
