"""Utilities for running NumPy code on text inside Spark tasks, in chunks of a few megabytes.

A *ragged* array is a pair of flat ``values`` and ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

CHUNK_BYTES = 2 << 20


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    size_col: str = "text",
) -> DataFrame:
    """Run ``mapInArrow`` on chunks holding about ``chunk_bytes`` of ``size_col``. Values are never split."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunk_slices(batch[size_col], chunk_bytes):
                yield from func(batch[chunk])

    return df.mapInArrow(process_batches, schema)


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that chunks its input arrays by the byte size of the first argument."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            args = batch.flatten()
            for chunk in _iter_chunk_slices(args[0], CHUNK_BYTES):
                yield func(*(arg[chunk] for arg in args))

    # Marked nondeterministic only to stop the optimizer from inlining the call into each expression that uses it.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args``, which must be bounded in size, and return a getter caching ``factory(*args)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def filter_ragged(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter the values of a ragged array by a boolean mask."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def sort_and_deduplicate_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row of a ragged array."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    return filter_ragged(values, offsets, is_first_occurrence[:-1])


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a ragged byte array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array without copying the bytes."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a ragged array, treating nulls as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(find_run_offsets(starts // chunk_bytes).tolist())
    )
