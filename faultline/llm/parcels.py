"""Utilities for efficiently shuffling one small record per word of the corpus.

As individual Spark rows, these records take several times the size of the text and cost a microsecond each. Instead,
a batch's records for each shard are combined into one *packed row*, with a typed array column per field. Spark
compresses, shuffles and groups packed rows like any others.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from faultline.llm.batches import find_run_offsets, to_lists
from faultline.llm.words import mix64

RECORDS_PER_SHARD = 1_000_000
# Parquet is read in batches of a few thousand rows, so stored rows must be small.
RECORDS_PER_STORED_ROW = 256


@dataclass(frozen=True)
class Shards:
    """A partitioning of keys into ``count`` shards, each small enough to fit in a task's memory."""

    count: int

    @classmethod
    def for_records(cls, spark: SparkSession, records: float) -> "Shards":
        """Choose a shard count for the given number of records, with at least one shard per core."""
        return cls(
            max(
                math.ceil(records / RECORDS_PER_SHARD),
                spark.sparkContext.defaultParallelism,
            )
        )

    def scatter(self, keys: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Hash-partition records by key into one packed row per shard. Runs on executors."""
        return self.send(
            (mix64(keys).view(np.uint64) % self.count).view(np.int64), **fields
        )

    def send(self, shard_ids: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per shard id, preserving their order within each shard. Runs on executors."""
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        offsets = find_run_offsets(shard_ids[order])
        return _build_packed_batch(
            shard_ids[order[offsets[:-1]]],
            offsets,
            {name: field[order] for name, field in fields.items()},
        )

    def group(self, df: DataFrame) -> GroupedData:
        """Group rows by ``shard``, distributing shards evenly across partitions."""
        n_partitions = min(
            self.count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.repartitionById(n_partitions, "shard").groupBy("shard")


def flatten_array_columns(
    packed_rows: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    """Flatten each named array column into a NumPy array, in row order. Runs on executors."""
    return [
        pc.list_flatten(packed_rows[name]).to_numpy(zero_copy_only=False)
        for name in names
    ]


def pack_shard_records(shard: int, **fields: np.ndarray) -> pa.Table:
    """Pack one shard's records into rows of at most ``RECORDS_PER_STORED_ROW`` records. Runs on executors."""
    n_records = len(next(iter(fields.values())))
    starts = np.arange(0, n_records, RECORDS_PER_STORED_ROW)
    return pa.table(
        _build_packed_batch(
            np.full(len(starts), shard), np.append(starts, n_records), fields
        )
    )


def _build_packed_batch(
    shard_ids: np.ndarray, offsets: np.ndarray, fields: dict[str, np.ndarray]
) -> pa.RecordBatch:
    array_columns = {name: to_lists(field, offsets) for name, field in fields.items()}
    return pa.record_batch({"shard": shard_ids.astype(np.int32)} | array_columns)
