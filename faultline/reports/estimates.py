"""Approximate aggregations using mergeable sketches, whose size is independent of the number of logs or sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import week_start
from faultline.functions.readings import (
    MEASURES,
    is_failure,
    has_sensor_and_time,
    log_date,
    rounded_measure,
)
from faultline.operators.joins import skew_aware_join
from faultline.sources.scratch import materialize
from faultline.tables import Table

FAILING_SENSOR_SKETCHES = Table(
    "gold.daily_failing_sensor_sketches",
    {"log_date": "date", "failures": "bigint", "sensors": "binary"},
)

# 2^14 registers: at most 16 KB per daily sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = (1, 50, 95, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# The frequent-items sketch is accurate to within 0.04% of total failures. A 0.15% threshold therefore
# reports every sensor with at least 0.2% of failures and none with less than 0.1%.
HEAVY_HITTER_SHARE = 0.0015
MAX_TRACKED_SENSORS = 10_000


def sketch_failing_sensors(logs: DataFrame) -> DataFrame:
    """Build :data:`FAILING_SENSOR_SKETCHES` rows: daily failure counts and HyperLogLog sketches of failing sensors."""
    return (
        logs.filter(is_failure() & has_sensor_and_time())
        .groupBy(log_date().alias("log_date"))
        .agg(
            F.count("*").alias("failures"),
            F.hll_sketch_agg("sensor_code", SKETCH_BITS).alias("sensors"),
        )
    )


def estimate_failing_sensors_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into failure counts and estimated distinct failing sensors for 'day', 'week' and 'all'."""
    day = F.col("log_date")
    periods = F.create_map(
        F.lit("day"), day, F.lit("week"), week_start(day), F.lit("all"), F.lit(None)
    )
    return (
        sketches.select("*", F.explode(periods).alias("period_kind", "period"))
        .groupBy("period_kind", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.sum("failures").alias("failures"),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("failing_sensors"),
        )
        .drop("period")
    )


def estimate_measurement_quantiles(
    logs: DataFrame, relation: DataFrame, assets: DataFrame
) -> DataFrame:
    """Estimate temperature and vibration percentiles per equipment group, as a basis for alarm thresholds.

    A log counts once per joined fact and dimension row. The two small tables are joined first, so the logs
    are joined only once.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    sensor_assets = relation.join(assets, F.col("equipment_id") == F.col("asset_id"))
    sensor_groups = materialize(
        sensor_assets.select(F.col("sensor_id").alias("sensor_code"), "group_name")
    )
    return (
        skew_aware_join(logs, sensor_groups, "sensor_code")
        .withColumns({name: rounded_measure(name) for name in MEASURES})
        .unpivot("group_name", list(MEASURES), "measure_name", "value")
        .filter(F.isnotnull("value"))
        .groupBy("group_name", "measure_name")
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")).alias(
                "percent_point", "estimate"
            ),
        )
        .select("group_name", "measure_name", "percent_point", "readings", "estimate")
    )


def find_frequent_failing_sensors(logs: DataFrame) -> DataFrame:
    """Find heavy-hitter sensors by failure count in a single pass, using a fixed number of counters."""
    max_heavy_hitters = int(1 / HEAVY_HITTER_SHARE) + 1
    top_k = F.call_function(
        "approx_top_k",
        F.col("sensor_code"),
        F.lit(2 * max_heavy_hitters),
        F.lit(MAX_TRACKED_SENSORS),
    )
    return (
        logs.filter(is_failure() & F.isnotnull("sensor_code"))
        .agg(top_k.alias("leaders"), F.count("*").alias("all_failures"))
        .select(
            F.inline("leaders").alias("sensor_code", "estimated_failures"),
            "all_failures",
        )
        .filter(
            F.col("estimated_failures") >= HEAVY_HITTER_SHARE * F.col("all_failures")
        )
    )
