"""Passage deduplication with a sparse suffix array.

1. Only suffixes that start at a minimiser are kept, about one in eighteen, and of those only the ones whose leading
   words occur more than once. Each is truncated to the length needed by the windows that selected it.
2. Spark range-partitions the suffixes by byte prefix and then by location, and sorts each partition. Even a passage
   that occurs in a third of all documents is therefore distributed evenly.
3. Each suffix is compared with its neighbour in the array, and the match is extended to the right and to the left.
   Where a run of adjacent suffixes shares a window, all but the earliest occurrence are repeats.
4. A run may continue in another batch, or be interrupted by a suffix with a different left context. The earliest
   windows of such runs are compared by digest, so the result is exact regardless of partition and batch boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import sizes_to_offsets, to_binary, to_lists
from faultline.llm.documents import DOCUMENT_KEY
from faultline.llm.repeats import (
    MATCHES_SCHEMA,
    remove_spans,
    merge_repeated_spans,
    find_shared_seeds,
)
from faultline.llm.words import WordSpans
from faultline.llm.workspace import stored_result

MIN_WORDS = 50
MINIMISER_WORDS = 16
OPENING_BYTES = 32


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, minimiser_words: int = MINIMISER_WORDS
) -> DataFrame:
    """Remove the :func:`find_repeats` spans from ``text``, and add ``n_words``, ``n_removed`` and ``removed_spans``.

    Every row is returned, and empty input gives empty output. Null, empty and short texts and rows without an id are
    unchanged; long texts are searched in full. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. Other columns pass through, including nulls,
    unless an added column has the same name.
    """
    return remove_spans(docs, find_repeats(docs, min_words, minimiser_words))


@stored_result
def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, minimiser_words: int = MINIMISER_WORDS
) -> DataFrame:
    """Return the maximal word spans covered by windows of ``min_words`` words that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Spans are zero-based, from
    ``start_word`` (inclusive) to ``end_word`` (exclusive). ``minimiser_words`` affects performance, not the result.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _match_adjacent_suffixes(batch, min_words)
            for batch in batches
            if batch.num_rows
        )

    suffixes = find_shared_seeds(docs, min_words, minimiser_words).drop(
        "seed", "earliest"
    )
    partitioned = suffixes.repartitionByRange(
        F.col("after").cast("binary").substr(1, OPENING_BYTES),
        *DOCUMENT_KEY,
        "position",
    )
    suffix_array = partitioned.sortWithinPartitions(
        "after", "before", *DOCUMENT_KEY, "position"
    )
    return merge_repeated_spans(
        suffix_array.mapInArrow(match_batches, MATCHES_SCHEMA), min_words
    )


def _match_adjacent_suffixes(
    suffixes: pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    """Find the matches within one batch of the suffix array."""
    doc_id, variant, position, n_before, n_after = (
        suffixes[name].to_numpy()
        for name in (*DOCUMENT_KEY, "position", "n_before", "n_after")
    )
    before, after = (suffixes[side].cast(pa.binary()) for side in ("before", "after"))
    words = WordSpans(pc.binary_join_element_wise(before, after, b""))
    content, byte_offsets = words.spaced()
    word_ids = to_binary(content, byte_offsets).dictionary_encode().indices.to_numpy()
    suffix_starts = words.bounds[:-1] + n_before
    right = _adjacent_match_lengths(word_ids, suffix_starts, n_after, direction=1)
    left = _adjacent_match_lengths(word_ids, suffix_starts - 1, n_before, direction=-1)
    corpus_rank = np.argsort(np.lexsort((position, variant, doc_id)))
    prefixes = pc.binary_slice(after, 0, OPENING_BYTES)
    at_batch_boundary = pc.is_in(
        prefixes, prefixes.take([0, len(prefixes) - 1])
    ).to_numpy(zero_copy_only=False)

    # One column per shift: the number of words by which a window starts before its suffix.
    shifts = np.arange(n_before.max() + 1)
    repeated, unresolved = np.zeros((2, len(position), len(shifts)), bool)
    for shift in shifts:
        has_window = (n_before >= shift) & (n_after >= min_words - shift)
        right_matches = right >= min_words - shift
        repeated[:, shift] = corpus_rank > _reduce_runs(
            np.minimum, corpus_rank, right_matches & (left >= shift)
        )
        is_earliest = has_window & ~repeated[:, shift]
        candidate_counts = is_earliest.astype(np.int64) + at_batch_boundary
        unresolved[:, shift] = is_earliest & (
            _reduce_runs(np.add, candidate_counts, right_matches) > 1
        )

    rows, open_shifts = np.nonzero(unresolved)
    window_starts = suffix_starts[rows] - open_shifts
    windows = zip(
        byte_offsets[window_starts].tolist(),
        byte_offsets[window_starts + min_words].tolist(),
        strict=True,
    )
    digests = pa.array(
        [xxhash.xxh3_128_digest(content[start:end]) for start, end in windows],
        pa.binary(),
    )
    open_windows = pa.StructArray.from_arrays(
        [position[rows] - open_shifts, digests], ["start", "digest"]
    )
    return pa.record_batch(
        {
            "doc_id": doc_id,
            "variant": variant,
            "start_word": pa.array(
                position - (repeated * shifts).max(axis=1), mask=~repeated.any(axis=1)
            ),
            "end_word": position - repeated.argmax(axis=1) + min_words,
            "open": to_lists(open_windows, sizes_to_offsets(unresolved.sum(axis=1))),
        }
    )


def _adjacent_match_lengths(
    word_ids: np.ndarray, starts: np.ndarray, limits: np.ndarray, direction: int
) -> np.ndarray:
    """Count the words each suffix shares with the previous one, scanning from ``starts`` in the given direction."""
    lengths = np.zeros(len(starts), np.int64)
    rows = np.arange(1, len(starts))
    step = 0
    while len(rows := rows[np.minimum(limits[rows], limits[rows - 1]) > step]):
        rows = rows[
            word_ids[starts[rows] + direction * step]
            == word_ids[starts[rows - 1] + direction * step]
        ]
        lengths[rows] = step = step + 1
    return lengths


def _reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, continues_run: np.ndarray
) -> np.ndarray:
    """Return the aggregate of each row's run. ``continues_run`` flags rows in the same run as the previous row."""
    starts = np.flatnonzero(~continues_run)
    return np.repeat(
        ufunc.reduceat(values, starts), np.diff(starts, append=len(values))
    )
