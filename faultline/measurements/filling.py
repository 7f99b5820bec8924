"""Impute missing measurements from the same sensor's neighbouring readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import from_micros, log_micros
from faultline.functions.readings import MEASURES, has_sensor_and_time, rounded_measure
from faultline.operators.timeline import with_nearest_non_null


def fill_missing_values(logs: DataFrame) -> DataFrame:
    """Return a ``filled_value`` and ``fill_kind`` for each sensor, timestamp and measure that has no value.

    The value is 'interpolated' linearly in time between the nearest non-null values, or else forward-filled
    ('previous') or backfilled ('next'); with 'none' it stays null. Rows sharing a timestamp are averaged first.
    """
    timestamp_means = (
        logs.filter(has_sensor_and_time())
        .groupBy("sensor_code", log_micros().alias("at"))
        .agg(*(F.avg(rounded_measure(name)).alias(name) for name in MEASURES))
    )
    return (
        with_nearest_non_null(
            timestamp_means,
            "sensor_code",
            earlier=_neighbour_value_columns("previous"),
            later=_neighbour_value_columns("next"),
        )
        .filter(F.isnull("temperature") | F.isnull("vibration"))
        .select(
            "sensor_code",
            from_micros(F.col("at")).alias("log_datetime"),
            F.inline(F.array(*map(_impute_measure, MEASURES))),
        )
        .filter("missing")
        .drop("missing")
    )


def _neighbour_value_columns(prefix: str) -> dict[str, Column]:
    value_columns = {f"{prefix}_{name}": F.col(name) for name in MEASURES}
    time_columns = {
        f"{prefix}_{name}_at": F.when(F.isnotnull(name), F.col("at"))
        for name in MEASURES
    }
    return value_columns | time_columns


def _impute_measure(name: str) -> Column:
    previous_value = F.col(f"previous_{name}")
    previous_at = F.col(f"previous_{name}_at")
    next_value = F.col(f"next_{name}")
    next_at = F.col(f"next_{name}_at")
    interpolated = previous_value + (next_value - previous_value) * (
        (F.col("at") - previous_at) / (next_at - previous_at)
    )
    fill_kind = (
        F.when(interpolated.isNotNull(), "interpolated")
        .when(previous_value.isNotNull(), "previous")
        .when(next_value.isNotNull(), "next")
        .otherwise("none")
    )
    return F.struct(
        F.isnull(name).alias("missing"),
        F.lit(name).alias("measure_name"),
        F.coalesce(interpolated, previous_value, next_value).alias("filled_value"),
        fill_kind.alias("fill_kind"),
    )
