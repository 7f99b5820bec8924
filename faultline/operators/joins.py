"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

MAX_LISTED_KEYS = 10_000
MAX_BROADCAST_ROWS = 200_000
# A key is hot if its row count exceeds both this threshold and that of the average shuffle partition.
MIN_HEAVY_ROWS = 100_000

JOIN_TASK = "join_task"
# A task that joins and groups holds its rows three times: sorted, and in the hash tables of both aggregation steps.
_GROUPING_TASKS_PER_PARTITION = 3


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join to ``lookup_df`` in a way that lets adaptive query execution (AQE) split hot keys in ``df``.

    Lookup tables grow with the fleet, so there is no broadcast hint: Spark broadcasts one only if it is below the
    size threshold. Otherwise it shuffles and splits skewed partitions, unless an adjacent aggregate or window
    reuses the join's partitioning. To prevent that reuse, the join keys are wrapped in an identity expression
    that is opaque to the optimizer.
    """
    keys = list(keys)
    opaque_keys = {key: F.greatest(key, key) for key in keys}
    joined_df = df.join(lookup_df.withColumns(opaque_keys), keys, how).withColumns(
        opaque_keys
    )
    return joined_df.select(
        *df.columns, *(name for name in lookup_df.columns if name not in keys)
    )


def skew_aware_join(
    df: DataFrame,
    other: DataFrame,
    key: str,
    history: DataFrame | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Inner-join to ``other``, distributing the hot keys of ``df`` across all tasks however well their rows compress.

    AQE detects skew by byte size, so it misses large numbers of identical rows. This join counts rows per key
    first, unless Spark will broadcast ``other`` anyway. A stream cannot be counted in advance, so its hot keys are
    taken from ``history``.

    A Parquet-backed table uses a single-scan salted join. Other inputs need a second scan that repartitions hot-key
    rows evenly and broadcasts the matching rows of ``other``. If those are too many, a plain join is used instead.

    With ``grouped``, the result includes :data:`JOIN_TASK`. After a salted join, adding it to the grouping keys avoids
    a shuffle and yields partial groups per task for hot keys. With the other strategies the column is constant.
    """
    if grouped:
        df = df.withColumn(JOIN_TASK, F.lit(0))
    reference_df = history if df.isStreaming else df
    if reference_df is None or _fits_broadcast(other):
        return df.join(other, key)

    num_partitions = _get_shuffle_partitions(df) * (
        _GROUPING_TASKS_PER_PARTITION if grouped else 1
    )
    hot_keys = find_hot_keys(reference_df, key, num_partitions)
    is_hot_key = F.col(key).isin(hot_keys)
    if (
        hot_keys
        and _is_parquet_backed(df)
        and df.schema[key].dataType == other.schema[key].dataType
    ):
        joined_df = _single_scan_salted_join(df, other, key, is_hot_key, num_partitions)
        return joined_df if grouped else joined_df.drop(JOIN_TASK)
    if not hot_keys or other.filter(is_hot_key).count() > MAX_BROADCAST_ROWS:
        return df.join(other, key)
    hot_joined_df = (
        df.filter(is_hot_key)
        .repartition(num_partitions)
        .join(F.broadcast(other.filter(is_hot_key)), key)
    )
    return df.filter(~is_hot_key).join(other, key).union(hot_joined_df)


def requires_shuffle_join(other: DataFrame) -> bool:
    """Return whether ``other`` is too large to broadcast, so that :func:`skew_aware_join` has to shuffle."""
    return not _fits_broadcast(other)


def find_hot_keys(df: DataFrame, key: str, num_partitions: int | None = None) -> list:
    """Return the non-null keys with too many rows for one task. Per-key and total counts share a single pass."""
    num_partitions = num_partitions or _get_shuffle_partitions(df)
    observation = Observation()
    key_counts = (
        df.groupBy(key).count().observe(observation, F.sum("count").alias("rows"))
    )
    candidates = key_counts.filter(F.isnotnull(key) & (F.col("count") > MIN_HEAVY_ROWS))
    top_keys = candidates.orderBy(F.desc("count")).take(
        min(num_partitions, MAX_LISTED_KEYS)
    )
    avg_partition_rows = observation.get["rows"] / num_partitions if top_keys else 0
    return [value for value, count in top_keys if count > avg_partition_rows]


def prefilter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to a materialized batch's keys before any shuffle. No-op if the batch is too large to broadcast."""
    if batch_df.count() > MAX_BROADCAST_ROWS:
        return df
    return df.join(F.broadcast(batch_df.select(*keys)), list(keys), "left_semi")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_LISTED_KEYS
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``.

    Up to ``max_keys`` keys become an ``IN`` filter, so predicate pushdown can skip row groups. More use a semi join.
    """
    keys = [value for (value,) in keys_df.select(key).take(max_keys + 1)]
    if len(keys) <= max_keys:
        return df.filter(F.col(key).isin(keys))
    return look_up(df, keys_df.select(key), [key], "left_semi")


def distinct_anti_join(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``; null equals null, and NaN equals NaN.

    ``EXCEPT`` runs an anti join that sends all duplicates of a row to one task, followed by a second shuffle. This
    uses a single aggregation, which combines duplicates map-side before its only shuffle.
    """
    union_df = df.withColumn("seen", F.lit(False)).unionByName(
        existing_df.withColumn("seen", F.lit(True))
    )
    return (
        union_df.groupBy(df.columns)
        .agg(F.bool_or("seen").alias("seen"))
        .filter(~F.col("seen"))
        .drop("seen")
    )


def _single_scan_salted_join(
    df: DataFrame, other: DataFrame, key: str, is_hot_key: Column, num_partitions: int
) -> DataFrame:
    """Join with regular keys hashed to one set of partitions and hot keys salted across a second set.

    The hash depends on the key's data type, so the types must match. The salt comes from each row's file name and
    row index. Unlike a random salt, it is deterministic across task retries and does not block predicate pushdown.
    The hot-key rows of ``other`` are replicated to every partition of the second set.
    """
    hash_partition = F.pmod(F.hash(key), num_partitions)
    salted_partition = num_partitions + F.pmod(
        F.hash("_metadata.file_name", "_metadata.row_index"), num_partitions
    )
    hot_partitions = F.sequence(F.lit(num_partitions), F.lit(2 * num_partitions - 1))
    salted_df = df.withColumn(
        JOIN_TASK, F.when(is_hot_key, salted_partition).otherwise(hash_partition)
    )
    replicated_df = other.withColumn(
        JOIN_TASK,
        F.explode(
            F.when(is_hot_key, hot_partitions).otherwise(F.array(hash_partition))
        ),
    )
    salted_df, replicated_df = (
        side.repartitionById(2 * num_partitions, JOIN_TASK)
        for side in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [key, JOIN_TASK])


def _is_parquet_backed(df: DataFrame) -> bool:
    """Return whether ``df`` is a batch read of a single Parquet table, and so exposes ``_metadata.row_index``."""
    try:
        metadata_schema = df.select(df.metadataColumn("_metadata")).schema[0].dataType
    except AnalysisException:
        return False
    return not df.isStreaming and "row_index" in metadata_schema.names


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(df: DataFrame) -> bool:
    """Check the estimated size against the session's auto-broadcast threshold, as Spark's planner does."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
