"""Gap filling for daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.log_span import LogSpan


def fill_calendar(
    counts: DataFrame,
    start_dates: DataFrame,
    key: str,
    span: LogSpan,
    trailing_days: int = 1,
) -> DataFrame:
    """Return zero-filled counts per ``log_date`` for each key in ``start_dates``, from its ``first_day`` on.

    The date spine covers the fleet's active logging periods and always includes the span's last ``trailing_days``.
    It is combined with the counts by union and aggregation instead of a join, so null keys are matched too.
    """
    date_ranges = (*span.stretches, (span.start_of_last(trailing_days), span.last))
    days = F.array_distinct(
        F.concat(
            *(
                F.sequence(*(F.unix_date(F.lit(day)) for day in bounds))
                for bounds in date_ranges
            )
        )
    )
    date_spine = (
        start_dates.withColumn("day", F.explode(days))
        .filter(F.col("day") >= F.unix_date("first_day"))
        .select(
            key,
            F.date_from_unix_date("day").alias("log_date"),
            F.lit(True).alias("wanted"),
        )
    )
    count_cols = [name for name in counts.columns if name not in (key, "log_date")]
    return (
        date_spine.unionByName(counts, allowMissingColumns=True)
        .groupBy(key, "log_date")
        .agg(
            F.bool_or("wanted").alias("wanted"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
        )
        .filter("wanted")
        .drop("wanted")
    )
