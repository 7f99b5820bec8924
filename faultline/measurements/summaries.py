"""Summary statistics and trends for sensor measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import DAY, log_micros
from faultline.functions.readings import (
    MEASURES,
    from_thousandths,
    is_failure,
    has_sensor_and_time,
    log_date,
    rounded_measure,
    to_thousandths,
)
from faultline.operators.joins import skew_aware_join
from faultline.operators.percentiles import (
    MAX_SMALL_GROUP_ROWS,
    percentiles_by_blocks,
    split_by_group_size,
)
from faultline.plans.gold import attach_assets
from faultline.sources.scratch import materialize
from faultline.tables import Table

PERCENTILES = {"median_value": 50, "p95_value": 95}
BAND_WIDTHS = {"temperature": 25, "vibration": 100}
MIN_DRIFT_READINGS = 10

SENSOR_DAILY_ROLLUP_TABLE = Table(
    "gold.sensor_daily_rollup",
    {
        "sensor_code": "bigint",
        "log_date": "date",
        "logs": "bigint",
        "failures": "bigint",
        "min_temperature": "decimal(10,3)",
        "max_temperature": "decimal(10,3)",
        "mean_temperature": "double",
        "last_temperature": "decimal(10,3)",
        "vibration_rms": "double",
    },
)


def compute_asset_statistics(
    logs: DataFrame,
    relation: DataFrame,
    max_small_group_rows: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute summary statistics and exact percentiles per asset and measure, for failure and non-failure logs."""
    group_keys = ["asset_id", "is_failure", "measure_name"]
    aggregations = [
        F.count("*").alias("readings"),
        from_thousandths(F.min("value")).alias("min_value"),
        from_thousandths(F.max("value")).alias("max_value"),
        (F.avg("value") / 1000).alias("mean_value"),
        (F.stddev("value") / 1000).alias("stddev_value"),
    ]

    def unpivot_measures(facts: DataFrame) -> DataFrame:
        return facts.unpivot(
            group_keys[:2], list(MEASURES), "measure_name", "value"
        ).filter(F.isnotnull("value"))

    readings = logs.select(
        "sensor_code",
        is_failure().alias("is_failure"),
        *(to_thousandths(name).alias(name) for name in MEASURES),
    )
    sensor_assets = relation.dropna().select(
        F.col("sensor_id").alias("sensor_code"), F.col("equipment_id").alias("asset_id")
    )
    sensor_counts = attach_assets(logs.groupBy("sensor_code").count(), relation)
    asset_counts = sensor_counts.groupBy("asset_id").agg(
        F.sum(F.col("count") * F.col("listings")).alias("count")
    )
    regular_asset_sensors, hot_asset_sensors = split_by_group_size(
        sensor_assets, asset_counts, max_small_group_rows
    )

    percentiles = F.percentile(
        "value", [percent / 100 for percent in PERCENTILES.values()]
    )
    statistics = (
        unpivot_measures(
            skew_aware_join(readings, regular_asset_sensors, "sensor_code")
        )
        .repartition(*group_keys)
        .groupBy(group_keys)
        .agg(
            *aggregations,
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
    if hot_asset_sensors is not None:
        hot_key_values = unpivot_measures(
            materialize(
                skew_aware_join(readings, hot_asset_sensors, "sensor_code").drop(
                    "sensor_code"
                )
            )
        )
        hot_key_percentiles = percentiles_by_blocks(
            hot_key_values.groupBy(*group_keys, "value").count(),
            group_keys,
            PERCENTILES,
        ).drop("n")
        statistics = statistics.unionByName(
            hot_key_values.groupBy(group_keys)
            .agg(*aggregations)
            .join(hot_key_percentiles, group_keys)
        )
    return statistics.withColumns({name: F.col(name) / 1000 for name in PERCENTILES})


def compute_failure_rate_by_band(logs: DataFrame) -> DataFrame:
    """Compute the failure rate by temperature and vibration band. Nulls form a separate band."""
    bands = [
        _band_start(rounded_measure(name), width).alias(f"{name}_from")
        for name, width in BAND_WIDTHS.items()
    ]
    return (
        logs.groupBy(*bands)
        .agg(F.count("*").alias("logs"), F.count_if(is_failure()).alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("logs"))
    )


def build_sensor_daily_rollup(logs: DataFrame) -> DataFrame:
    """Build the rows of :data:`SENSOR_DAILY_ROLLUP_TABLE`, so dashboards do not need to scan the logs."""
    temperature = F.col("temperature")
    vibration = F.col("vibration")
    last_temperature = F.max(
        F.when(temperature.isNotNull(), F.struct("log_datetime", temperature))
    )["temperature"]
    return (
        logs.filter(has_sensor_and_time())
        .withColumns(
            {
                "temperature": to_thousandths("temperature"),
                "vibration": rounded_measure("vibration"),
            }
        )
        .groupBy("sensor_code", log_date().alias("log_date"))
        .agg(
            F.count("*").alias("logs"),
            F.count_if(is_failure()).alias("failures"),
            from_thousandths(F.min(temperature)).alias("min_temperature"),
            from_thousandths(F.max(temperature)).alias("max_temperature"),
            (F.avg(temperature) / 1000).alias("mean_temperature"),
            from_thousandths(last_temperature).alias("last_temperature"),
            F.sqrt(F.avg(vibration * vibration)).alias("vibration_rms"),
        )
    )


def compute_temperature_drift(logs: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each sensor's non-failure temperatures. Drift suggests wear or lost calibration.

    Requires at least ten readings on two or more dates. A constant temperature has slope 0 and null correlation.
    """
    temperature = F.col("temperature")
    day = F.col("day")
    has_variance = F.min(temperature) < F.max(temperature)
    covariance = F.covar_pop(temperature, day)
    stddev_product = F.sqrt(F.var_pop(day) * F.var_pop(temperature))
    return (
        logs.filter(has_sensor_and_time() & ~is_failure())
        .withColumns(
            {"temperature": rounded_measure("temperature"), "day": log_micros() / DAY}
        )
        .filter(temperature.isNotNull())
        .groupBy("sensor_code")
        .agg(
            F.count("*").alias("readings"),
            F.avg(temperature).alias("mean_temperature"),
            F.when(has_variance, F.try_divide(covariance, F.var_pop(day)))
            .otherwise(0.0)
            .alias("slope_per_day"),
            F.when(has_variance, F.try_divide(covariance, stddev_product)).alias(
                "correlation"
            ),
            (
                F.min("log_datetime").cast("date") < F.max("log_datetime").cast("date")
            ).alias("several_dates"),
        )
        .filter(F.col("several_dates") & (F.col("readings") >= MIN_DRIFT_READINGS))
        .drop("several_dates")
    )


def _band_start(value: Column, width: int) -> Column:
    return F.floor(value / width) * width
