"""Partition sizing for stages whose tasks hold their rows in memory.

The session's shuffle partition count does not scale with the data, and AQE coalesces partitions by compressed size,
while sorts and hash tables need many times that much memory. AQE preserves a count passed to ``repartition``.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the number of partitions ``df`` needs, at least one per core. Triggers a count."""
    return max(
        math.ceil(df.count() / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
