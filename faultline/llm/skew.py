"""Joins on skewed data, where one passage, shingle or duplicate group may account for a third of all rows.

Adaptive query execution detects skew by shuffle size in bytes, but duplicate rows compress to almost nothing. This
module therefore detects hot keys by row count and salts them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.workspace import store

ROWS_PER_SALT = 5_000
MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, splitting each hot key's rows into salt buckets by a hash of ``salt_cols``.

    ``lookup`` has few rows per key and is replicated for each bucket. ``key_counts`` has two columns, the key and its
    row count; if omitted, it is computed from ``df``. Only the bucket counts of the :data:`MAX_HOT_KEYS` largest keys
    are broadcast; no other key can exceed ``1 / MAX_HOT_KEYS`` of the rows. Null keys never match and are salted too.
    """
    key_counts = (df.groupBy(key).count() if key_counts is None else key_counts).toDF(
        key, "n_rows"
    )
    salt_counts = key_counts.select(
        key, F.ceil(F.col("n_rows") / ROWS_PER_SALT).alias("salts")
    ).filter("salts > 1")
    hot_keys = F.broadcast(
        store(salt_counts.orderBy(F.desc("salts")).limit(MAX_HOT_KEYS))
    )

    n_salts = F.coalesce("salts", F.lit(1))
    row_hash = F.xxhash64(*salt_cols)
    salt = F.when(F.isnull(key), row_hash).otherwise(F.pmod(row_hash, n_salts))
    salted = df.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # The lookup table grows with the corpus, so hint a sort-merge join to prevent a broadcast.
    joined = salted.join(replicated.drop("salts").hint("merge"), [key, "salt"], how)
    return joined.select(*df.columns, *(name for name in lookup.columns if name != key))
