"""Vectorised word splitting and 64-bit word hashing for batches of texts."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import (
    sizes_to_offsets,
    from_binary,
    map_chunks,
    find_run_offsets,
    sort_and_deduplicate_rows,
)
from faultline.llm.documents import text_or_empty

WHITESPACE_BYTES = b" \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_LONG_WORD_BYTES = 32
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.view(np.uint64) ^ (values.view(np.uint64) >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


class WordSpans:
    """Word offsets for a batch of texts, stored as flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``.
    ``data`` holds the texts, each followed by a space; text ``t`` begins at ``text_starts[t]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        lower_case: bool = False,
        separators: bytes = WHITESPACE_BYTES,
    ):
        data, byte_offsets = from_binary(texts)
        content = np.insert(data, byte_offsets[1:], ord(" ")).tobytes()
        self.data = content.lower() if lower_case else content
        self.text_starts = byte_offsets + np.arange(len(byte_offsets))
        self._in_word = np.frombuffer(
            content.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self._in_word, prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Hash each word. Hashing is vectorised over eight-byte blocks, with a fallback for the rare long words."""
        int64_view = np.ndarray(
            len(self.data), "<i8", self.data + bytes(8), strides=(1,)
        )
        sizes = self.ends - self.starts
        hashes = mix64(
            sizes * _HASH_MULTIPLIER
            ^ int64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            block = (
                int64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        byte_ranges = zip(
            self.starts[pending].tolist(), self.ends[pending].tolist(), strict=True
        )
        hashes.view(np.uint64)[pending] = [
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in byte_ranges
        ]
        return hashes

    def ngram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        hashes = self.hashes()
        remaining = self.remaining()
        ngrams = hashes.copy()
        for offset in range(1, n):
            ngrams *= _HASH_MULTIPLIER
            ngrams[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
        return mix64(ngrams)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the words as a ragged byte array, each word followed by one space."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        data = np.frombuffer(self.data, np.uint8)[keep_mask]
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = ord(" ")
        return data, offsets


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's terms: its ASCII-lowercased words, split on whitespace and ASCII punctuation."""
    words = WordSpans(
        texts,
        lower_case=True,
        separators=WHITESPACE_BYTES + string.punctuation.encode(),
    )
    return words.hashes(), words.bounds


def count_terms(docs: DataFrame, once_per_text: bool = False) -> DataFrame:
    """Return each hashed ``term`` in the corpus with its ``count``."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms, offsets = hash_terms(batch["text"])
        terms = np.sort(
            sort_and_deduplicate_rows(terms, offsets)[0] if once_per_text else terms
        )
        runs = find_run_offsets(terms)
        yield pa.record_batch({"term": terms[runs[:-1]], "count": np.diff(runs)})

    partial_counts = map_chunks(
        docs.select(text_or_empty().alias("text")),
        count_batch,
        "term bigint, count bigint",
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))
