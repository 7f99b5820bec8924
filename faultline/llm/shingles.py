"""Document shingle sets, reduced to what a similarity join needs.

A shingle is an ASCII-lowercased word n-gram, stored as a 64-bit hash. A text shorter than the shingle size has a
single shingle made of all its words, and a text without words has none.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from faultline.llm.batches import (
    CHUNK_BYTES,
    filter_ragged,
    map_chunks,
    offsets_to_row_indices,
    find_run_offsets,
    sort_and_deduplicate_rows,
    to_lists,
)
from faultline.llm.documents import DOCUMENT_KEY, KEY_SCHEMA
from faultline.llm.parcels import Shards, flatten_array_columns
from faultline.llm.words import WordSpans


def summarise_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``n_shingles`` and a ``digest`` of its shingle set, which is null for an empty set."""

    def summarise_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = _shingle_sets(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) if a < b else None
            for a, b in pairwise(offsets.tolist())
        ]
        doc_keys = {name: batch[name] for name in DOCUMENT_KEY}
        yield pa.record_batch(
            doc_keys
            | {"n_shingles": np.diff(offsets), "digest": pa.array(digests, pa.binary())}
        )

    return map_chunks(
        texts, summarise_batch, f"{KEY_SCHEMA}, n_shingles bigint, digest binary"
    ).distinct()


def find_shared_shingles(
    texts: DataFrame, key: list[str], shingle_words: int, total_shingles: int
) -> DataFrame:
    """Return the ``shingles``, if any, that each document (identified by its ``key`` columns) shares with another row.

    A shingle that occurs twice in one batch is already known to be shared. Only its first occurrence is routed to the
    shingle's shard, to match other batches there; the rest are routed by document key. This avoids hot shingles.
    """
    shards = Shards.for_records(texts.sparkSession, total_shingles)

    def shard_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.filter(~batch.select(key).to_pandas().duplicated().to_numpy())
        shingles, offsets = _shingle_sets(batch["text"], shingle_words)
        doc_keys = {
            name: batch[name].to_numpy()[offsets_to_row_indices(offsets)]
            for name in key
        }
        codes, _ = pd.factorize(shingles)
        shared_in_batch = np.bincount(codes)[codes] > 1
        is_first_occurrence = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        shard_keys = np.where(is_first_occurrence, shingles, sum(doc_keys.values()))
        yield shards.scatter(
            shard_keys, shingle=shingles, **doc_keys, vouched=shared_in_batch
        )

    def filter_shared(shard: pa.Table) -> pa.Table:
        shingles, shared_in_batch, *doc_keys = flatten_array_columns(
            shard, "shingle", "vouched", *key
        )
        is_shared = shared_in_batch | pd.Index(shingles).duplicated(keep=False)
        doc_keys = {
            name: column[is_shared] for name, column in zip(key, doc_keys, strict=True)
        }
        return pa.table(
            shards.scatter(
                sum(doc_keys.values()), shingle=shingles[is_shared], **doc_keys
            )
        )

    def collect_by_document(shard: pa.Table) -> pa.Table:
        records = np.stack(flatten_array_columns(shard, "shingle", *key))
        shingles, *doc_keys = records.take(np.lexsort(records[1:]), axis=1)
        runs = find_run_offsets(*doc_keys)
        shingle_lists = to_lists(*sort_and_deduplicate_rows(shingles, runs))
        return pa.table(
            [*(column[runs[:-1]] for column in doc_keys), shingle_lists],
            [*key, "shingles"],
        )

    shard_schema = ", ".join(
        ["shard int", *(f"{name} array<bigint>" for name in ["shingle", *key])]
    )
    # A record's shard depends on its batch, so sort to make batches deterministic across task retries.
    sharded = map_chunks(
        texts.sortWithinPartitions(key),
        shard_batch,
        f"{shard_schema}, vouched array<boolean>",
        2 * CHUNK_BYTES,
    )
    by_document = shards.group(
        shards.group(sharded).applyInArrow(filter_shared, shard_schema)
    )
    output_schema = ", ".join(
        [*(f"{name} bigint" for name in key), "shingles array<bigint>"]
    )
    return by_document.applyInArrow(collect_by_document, output_schema)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans(texts, lower_case=True)
    starts_shingle = np.append(words.remaining() >= shingle_words, False)
    starts_shingle[words.bounds] = True
    return sort_and_deduplicate_rows(
        *filter_ragged(
            words.ngram_hashes(shingle_words), words.bounds, starts_shingle[:-1]
        )
    )
