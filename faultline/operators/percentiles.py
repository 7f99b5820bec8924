"""Exact percentiles per group, including groups too large for one task's memory.

Spark's built-in ``percentile`` collects all values of a group in one buffer, so jobs count their groups first and
separate the large ones with :func:`split_by_group_size`. Small groups use the built-in with a single shuffle;
large groups use :func:`percentiles_by_blocks`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.joins import look_up
from faultline.operators.ordering import exclusive_running_sum
from faultline.sources.scratch import materialize

# Maximum number of values in one aggregation buffer.
MAX_SMALL_GROUP_ROWS = 100_000
# Large groups are split into value ranges of this width.
BLOCK_WIDTH = 16_384


def split_by_group_size(
    df: DataFrame,
    group_sizes: DataFrame,
    max_small_group_rows: int = MAX_SMALL_GROUP_ROWS,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into small-group and large-group rows (None if empty). ``group_sizes`` has each key's ``count``."""
    large_keys = materialize(
        group_sizes.filter(F.col("count") > max_small_group_rows).drop("count")
    )
    if large_keys.isEmpty():
        return df, None
    return look_up(df, large_keys, large_keys.columns, "left_anti"), look_up(
        df, large_keys, large_keys.columns, "left_semi"
    )


def percentiles_by_blocks(
    value_counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with its size ``n`` and a double column for each named percentile.

    ``value_counts`` has one row per group and integer ``value``, with its ``count``; keys must not be null.
    Percentile p is interpolated linearly at position ``p / 100 * (n - 1)`` of the sorted values. Cumulative block
    sizes identify the blocks that contain those positions, and only those blocks are sorted.
    """
    first_pos = F.col("first")
    last_pos = F.col("first") + F.col("count") - 1

    def interpolation_weight(percent: int) -> Column:
        """Return the percentile weight, in hundredths, of the values at positions ``first_pos`` to ``last_pos``."""
        lower_pos = F.expr(f"(n - 1) * {percent} DIV 100")
        upper_weight = F.expr(f"(n - 1) * {percent} % 100")
        lower_weight = F.when(
            lower_pos.between(first_pos, last_pos), 100 - upper_weight
        ).otherwise(0)
        return lower_weight + F.when(
            (lower_pos + 1).between(first_pos, last_pos), upper_weight
        ).otherwise(0)

    weights = {
        name: interpolation_weight(percent) for name, percent in percentiles.items()
    }
    block_keys = [*keys, "block"]
    group_window = Window.partitionBy(*keys)
    blocks_df = value_counts.withColumn("block", F.floor(F.col("value") / BLOCK_WIDTH))
    target_blocks = (
        blocks_df.groupBy(block_keys)
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "first": exclusive_running_sum("count", group_window.orderBy("block")),
                "n": F.sum("count").over(group_window),
            }
        )
        .filter(sum(weights.values()) > 0)
        .drop("count")
    )
    return (
        blocks_df.join(target_blocks, block_keys)
        .withColumn(
            "first",
            first_pos
            + exclusive_running_sum(
                "count", Window.partitionBy(block_keys).orderBy("value")
            ),
        )
        .groupBy(*keys, "n")
        .agg(
            *(
                (F.sum(F.col("value") * weight) / 100).alias(name)
                for name, weight in weights.items()
            )
        )
    )
