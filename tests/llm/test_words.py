"""Tests that the array helpers match plain Python implementations on arbitrary text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.llm.batches import sort_and_deduplicate_rows, to_binary, to_lists
from faultline.llm.parcels import Shards
from faultline.llm.words import WordSpans
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x00é ", max_size=30) | st.text("ab", max_size=70),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    spans = WordSpans(pa.array(["not part of the slice", *texts], pa.string())[1:])
    actual = to_lists(to_binary(*spans.spaced()), spans.bounds).to_pylist()
    assert actual == [
        [f"{word} ".encode() for word in split_words(text)] for text in texts
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    ngrams = [
        tuple(words[start : start + n])
        for words in map(split_words, texts)
        for start in range(len(words))
    ]
    hashes = WordSpans(pa.array(texts, pa.string())).ngram_hashes(n).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_word_hash_depends_on_every_byte():
    words = [
        f"{'a' * prefix_len}b{'a' * suffix_len}"
        for prefix_len in range(45)
        for suffix_len in range(45)
    ]
    assert len(set(WordSpans(pa.array(words)).hashes())) == len(words)


def test_sorts_and_deduplicates_within_each_row():
    values, offsets = sort_and_deduplicate_rows(
        np.array([3, 1, 3, 3, 3]), np.array([0, 0, 3, 5, 5])
    )
    assert to_lists(values, offsets).to_pylist() == [[], [1, 3], [3], []]


@pytest.mark.parametrize("count", [3, 20])
def test_shards_colocate_equal_keys_in_spark_readable_arrays(spark, count):
    shards = Shards(count)
    keys = np.tile(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500), 4)
    batch_indices = np.array_split(np.arange(len(keys)), 5)
    batches = [
        shards.scatter(keys[indices], key=keys[indices], number=indices)
        for indices in batch_indices
    ]
    assert max(batch.num_rows for batch in batches) <= count

    grouped = shards.group(spark.createDataFrame(pa.Table.from_batches(batches)))
    shard_records = dict(
        grouped.agg(F.flatten(F.collect_list(F.arrays_zip("number", "key")))).collect()
    ).values()
    assert (
        len(shard_records) == count
        and sum(len({key for _, key in records}) for records in shard_records) == 500
    )
    assert sorted(
        tuple(record) for records in shard_records for record in records
    ) == list(enumerate(keys))
