"""Ranking and row numbering without sorting a whole group in one task. Keys must not be null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultline.sources.scratch import materialize


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def compute_rank_offsets(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """For each group and value of ``count_col``, count the rows ``tied`` on that value and those ranked ``ahead``.

    A row's rank is ``ahead + 1``. Counts that sum to N have fewer than sqrt(2N) distinct values, so
    the window processes under 1.5 million rows even for a group with a trillion failures.
    """
    tie_counts = df.groupBy(*keys, count_col).agg(F.count("*").alias("tied"))
    return tie_counts.withColumn(
        "ahead",
        exclusive_running_sum(
            "tied", Window.partitionBy(*keys).orderBy(F.desc(count_col))
        ),
    )


def with_position(
    df: DataFrame, keys: Sequence[str], block: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    ``block`` splits the sort order into contiguous ranges, so it must be non-decreasing along ``order_cols``. Rows
    are numbered within each block, and only the block sizes are shuffled to a single task.
    """
    block_keys = [*keys, "block"]
    blocks_df = df.withColumn("block", block)
    group_window = Window.partitionBy(*keys)
    offsets = (
        blocks_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            exclusive_running_sum("count", group_window.orderBy("block")).alias(
                "offset"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    # Repartition explicitly: input partitioned by the group keys alone would keep that partitioning for the window.
    return (
        blocks_df.repartition(*block_keys)
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*block_keys).orderBy(*order_cols)),
        )
        .join(offsets, block_keys)
        .withColumn("position", F.col("offset") + F.col("position") - 1)
        .drop("block", "offset")
    )


def with_global_position(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add each row's global ``position``, and the row count as ``group_size``. ``order_cols`` must be a unique key.

    The blocks are Spark's range partitions, which are balanced regardless of the value distribution. Their bounds
    are sampled, so the partitioned rows are materialized before being read twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    return with_position(partitioned_df, [], F.col("range_no"), order_cols).drop(
        "range_no"
    )
