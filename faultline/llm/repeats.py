"""Shared steps of substring deduplication: minimiser sampling, match merging and span removal.

A *window* is ``min_words`` consecutive words of a document. Its *seed* is the n-gram of ``seed_words`` words in it
with the lowest hash, the leftmost on a tie. The seed depends only on the window's words, so all duplicates of a
window have the same seed at the same offset, and extending seed matches finds every repeat.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.batches import (
    chunked_udf,
    from_lists,
    map_chunks,
    offsets_to_row_indices,
    find_run_offsets,
)
from faultline.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    join_on_document_key,
    select_keyed_texts,
    with_struct_fields,
)
from faultline.llm.skew import salted_join
from faultline.llm.words import WordSpans
from faultline.llm.workspace import store

MATCHES_SCHEMA = f"{KEY_SCHEMA}, start_word bigint, end_word bigint, open array<struct<start: bigint, digest: binary>>"
_SEEDS_SCHEMA = f"{KEY_SCHEMA}, position bigint, seed bigint"
_CONTEXTS_SCHEMA = f"{_SEEDS_SCHEMA}, earliest boolean, n_before bigint, n_after bigint, before string, after string"
_CONTEXTS_PER_BATCH = 20_000


class _Seeds(NamedTuple):
    """Parallel arrays of each seed's row index, hash, starting word index, and the word range its windows cover."""

    row: np.ndarray
    hash: np.ndarray
    word: np.ndarray
    first_word: np.ndarray
    end_word: np.ndarray

    def pick(self, selection: np.ndarray | slice) -> "_Seeds":
        return _Seeds(*(field[selection] for field in self))


def find_shared_seeds(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Return every occurrence of each repeated ``seed``, with the words of the windows that selected it.

    ``before`` holds the ``n_before`` words left of the seed's ``position``, and ``after`` the ``n_after`` words from
    that position on, each followed by one space. ``earliest`` flags the first occurrence of each seed. Most seeds
    occur only once and are filtered out by hash before any text is shuffled.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")

    def extract_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = WordSpans(batch["text"])
        yield pa.record_batch(
            _build_seed_columns(batch, words, _winnow(words, min_words, seed_words))
        )

    def extract_contexts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = WordSpans(batch["text"])
        yield from _iter_seed_contexts(
            batch, words, _winnow(words, min_words, seed_words)
        )

    texts = select_keyed_texts(docs)
    occurrence = F.struct(*DOCUMENT_KEY, "position")
    seeds = map_chunks(texts, extract_seeds, _SEEDS_SCHEMA)
    seed_positions = _with_first_occurrence(seeds, "seed", "position").groupBy(
        DOCUMENT_KEY
    )
    seed_positions = seed_positions.agg(
        F.collect_set("position").alias("shared"),
        F.collect_set(F.when(occurrence == F.col("first"), F.col("position"))).alias(
            "earliest"
        ),
    )
    candidate_docs = texts.dropDuplicates(DOCUMENT_KEY).join(
        store(seed_positions).hint("shuffle_hash"), DOCUMENT_KEY
    )
    return store(map_chunks(candidate_docs, extract_contexts, _CONTEXTS_SCHEMA))


def merge_repeated_spans(matches: DataFrame, min_words: int) -> DataFrame:
    """Resolve the ``open`` windows, then merge matches into maximal spans (``start_word``, ``end_word``).

    A window may be left open only if its earliest occurrence is open too. Among open windows with the same digest,
    all but the earliest are then repeats.
    """
    matches = store(
        matches.filter(F.col("start_word").isNotNull() | (F.size("open") > 0))
    )
    windows = matches.select(*DOCUMENT_KEY, F.inline("open"))
    occurrence = F.struct(*DOCUMENT_KEY, "start")
    duplicate_windows = _with_first_occurrence(windows, "digest", "start").filter(
        occurrence != F.col("first")
    )
    spans = matches.select(*DOCUMENT_KEY, "start_word", "end_word").dropna()
    spans = spans.union(
        duplicate_windows.select(*DOCUMENT_KEY, "start", F.col("start") + min_words)
    )

    window_spec = Window.partitionBy(DOCUMENT_KEY).orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start_word") > prev_max_end)
        .withColumn(
            "span",
            F.count_if("after_gap").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(
            F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word")
        )
        .drop("span")
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove disjoint word spans from ``text``; add ``n_words`` (before removal), ``n_removed`` and ``removed_spans``.

    Whitespace after a span is removed with it. All other bytes are preserved, so a text without spans is unchanged.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start_word", "end_word")))
    joined = join_on_document_key(
        docs,
        store(spans.groupBy(DOCUMENT_KEY).agg(sorted_spans.alias("removed_spans"))),
    )
    joined = joined.withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
    remove_udf = chunked_udf(
        _remove_spans_batch, "text string, n_words bigint, n_removed bigint"
    )
    return with_struct_fields(
        joined,
        remove_udf(F.col("text").cast("string").cast("binary"), F.col("removed_spans")),
    )


def _with_first_occurrence(df: DataFrame, key: str, offset_col: str) -> DataFrame:
    """Keep rows with a duplicate key, and add the document and offset of the key's ``first`` occurrence."""
    location_cols = [*DOCUMENT_KEY, offset_col]
    key_stats = df.groupBy(key).agg(
        F.min(F.struct(*location_cols)).alias("first"), F.count("*").alias("count")
    )
    key_stats = store(key_stats.filter("count > 1"))
    return salted_join(
        df, key_stats.drop("count"), key, location_cols, key_stats.drop("first")
    )


def _winnow(words: WordSpans, min_words: int, seed_words: int) -> _Seeds:
    hashes = words.ngram_hashes(seed_words)
    # Pack the word index into the low 32 bits, so the sliding minimum carries its position and breaks ties leftmost.
    minima = hashes >> 32 << 32 | np.arange(len(words))
    covered = 1
    ngrams_per_window = min_words - seed_words + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    window_starts = np.flatnonzero(words.remaining() >= min_words)
    window_seeds = minima[window_starts] & 0xFFFFFFFF
    runs = find_run_offsets(window_seeds)
    word_idx = window_seeds[runs[:-1]]
    row_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
    return _Seeds(
        row_idx,
        hashes[word_idx],
        word_idx,
        window_starts[runs[:-1]],
        window_starts[runs[1:] - 1] + min_words,
    )


def _build_seed_columns(batch: pa.RecordBatch, words: WordSpans, seeds: _Seeds) -> dict:
    key_columns = {name: batch[name].take(seeds.row) for name in DOCUMENT_KEY}
    return key_columns | {
        "position": seeds.word - words.bounds[seeds.row],
        "seed": seeds.hash,
    }


def _iter_seed_contexts(
    batch: pa.RecordBatch, words: WordSpans, seeds: _Seeds
) -> Iterator[pa.RecordBatch]:
    def build_mask(column: str) -> np.ndarray:
        positions, offsets = from_lists(batch[column])
        mask = np.zeros(len(words), bool)
        mask[positions + words.bounds[offsets_to_row_indices(offsets)]] = True
        return mask

    def slice_words(start_words: np.ndarray, end_words: np.ndarray) -> pa.Array:
        byte_ranges = zip(
            byte_offsets[start_words].tolist(),
            byte_offsets[end_words].tolist(),
            strict=True,
        )
        return pa.array(
            [content[start:end] for start, end in byte_ranges], pa.binary()
        ).view(pa.string())

    data, byte_offsets = words.spaced()
    content = data.tobytes()
    is_earliest = build_mask("earliest")
    shared = seeds.pick(build_mask("shared")[seeds.word])
    for chunk_start in range(0, len(shared.word), _CONTEXTS_PER_BATCH):
        chunk = shared.pick(slice(chunk_start, chunk_start + _CONTEXTS_PER_BATCH))
        context = {
            "earliest": is_earliest[chunk.word],
            "n_before": chunk.word - chunk.first_word,
            "n_after": chunk.end_word - chunk.word,
            "before": slice_words(chunk.first_word, chunk.word),
            "after": slice_words(chunk.word, chunk.end_word),
        }
        yield pa.record_batch(_build_seed_columns(batch, words, chunk) | context)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordSpans(texts)
    results = texts.to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row, row_spans in enumerate(spans.to_pylist()):
        if not row_spans:
            continue
        text, segments, cursor = results[row], [], 0
        starts = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.text_starts[row],
            len(text),
        )
        for span in row_spans:
            segments.append(text[cursor : starts[span["start_word"]]])
            cursor = starts[span["end_word"]]
            n_removed[row] += span["end_word"] - span["start_word"]
        results[row] = b"".join([*segments, text[cursor:]])
    fields = [
        pa.array(results, pa.binary()).view(pa.string()),
        np.diff(words.bounds),
        n_removed,
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])
