"""Window operations over per-key time series. Timestamps are in microseconds and never null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultline.functions.clock import WEEK, period_index


def with_nearest_non_null(
    events: DataFrame,
    key: str,
    earlier: Mapping[str, Column] | None = None,
    later: Mapping[str, Column] | None = None,
    stretch: int = WEEK,
) -> DataFrame:
    """Add a column per name with the nearest non-null value strictly before or after the row, at any distance.

    ``events`` has one row per key and timestamp ``at``. Each timeline is split into buckets of length ``stretch`` that
    are searched in parallel; values not found within a bucket come from a summary with one row per bucket. Logs have
    one-second resolution, so even the busiest sensor has at most 604,800 events per week.
    """
    earlier, later = earlier or {}, later or {}
    value_exprs = {**earlier, **later}
    # A non-nullable bucket column avoids a null check on one side of the join, so both sides reuse one shuffle.
    bucketed_df = events.withColumn(
        "stretch", F.zeroifnull(period_index(F.col("at"), stretch))
    )

    def build_nearest_exprs(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        previous_values = {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in earlier
        }
        return previous_values | {
            name: F.expr(f"lead({name}) IGNORE NULLS").over(window) for name in later
        }

    boundary_aggs = dict.fromkeys(earlier, F.max_by) | dict.fromkeys(later, F.min_by)
    boundary_values = (
        bucketed_df.withColumns(value_exprs)
        .groupBy(key, "stretch")
        .agg(
            *(
                agg_fn(name, F.when(F.isnotnull(name), F.col("at"))).alias(name)
                for name, agg_fn in boundary_aggs.items()
            )
        )
    )
    cross_bucket_exprs = build_nearest_exprs(Window.partitionBy(key).orderBy("stretch"))
    fallback_df = boundary_values.select(
        key,
        "stretch",
        *(value.alias(f"{name}_outside") for name, value in cross_bucket_exprs.items()),
    )
    return (
        bucketed_df.repartition(key, "stretch")
        .withColumns(value_exprs)
        .withColumns(
            build_nearest_exprs(Window.partitionBy(key, "stretch").orderBy("at"))
        )
        .join(fallback_df, [key, "stretch"])
        .select(
            *events.columns,
            *(
                F.coalesce(name, f"{name}_outside").alias(name)
                for name in cross_bucket_exprs
            ),
        )
    )


def with_trailing_sums(
    events: DataFrame,
    key: str,
    lookback: int,
    sum_cols: Mapping[str, str],
    stretch: int = WEEK,
) -> DataFrame:
    """Add rolling sums over ``[at - lookback, at)``. ``sum_cols`` maps output names to input columns.

    ``events`` has one row per key and timestamp ``at``. Each time bucket of length ``stretch`` gets a copy of the
    events in its lookback period. A sliding frame would be re-aggregated for every row, so each sum is computed
    as the difference of two running totals.
    """
    event_time = F.col("at")
    event_bucket = period_index(event_time, stretch)
    window = Window.partitionBy(key, "stretch").orderBy(event_time)

    def running_total(column: str, offset: int) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            F.lit(0),
        )

    trailing_sums = {
        name: running_total(column, -1) - running_total(column, -lookback - 1)
        for name, column in sum_cols.items()
    }
    return (
        events.withColumn(
            "stretch",
            F.explode(
                F.sequence(event_bucket, period_index(event_time + lookback, stretch))
            ),
        )
        .withColumns(trailing_sums)
        .filter(F.col("stretch") == event_bucket)
        .drop("stretch")
    )


def with_run_start(spans: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Sessionize each key's spans (``first_at``, ``last_at``) that overlap or are at most ``max_gap`` apart.

    Adds ``run_start``, the start time of the span's session. All spans of a key go to one task, so pre-aggregate
    events to one span per ``max_gap`` time bucket; the time range then bounds the number of spans.
    """
    window = Window.partitionBy(key).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = F.when(
        F.col("first_at") - max_previous_end <= max_gap, None
    ).otherwise(F.col("first_at"))
    return spans.withColumn("run_start", new_run_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )
