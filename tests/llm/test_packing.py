"""Tests that histogram-based planning matches per-chunk best-fit decreasing and that packing is lossless."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faultline.llm import packing, tokenizing
from faultline.llm.queries import PACKING_TOKENIZER
from faultline.llm.tokenizing import LibraryEncoder, pack_ids, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_quality_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

CHUNKS_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_decreasing(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def get_contiguous_sequence_lengths(slots):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=150))
def test_plan_matches_best_fit_decreasing(lengths):
    slots = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in packing.plan_best_fit(Counter(lengths), 20)
        for i in range(run.count)
    ]
    assert get_contiguous_sequence_lengths(slots) == best_fit_decreasing(lengths, 20)


def test_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2049)}
    runs = packing.plan_best_fit(histogram, 2048)
    assert (
        sum(run.count for run in runs) == sum(histogram.values()) and len(runs) < 20_000
    )


def test_per_word_encoding_matches_reference_tokenizer_with_small_cache(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2000)
    rng = random.Random(3)
    path = tokenizer_path(PACKING_TOKENIZER)
    encode = LibraryEncoder(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)
    fragments = [*"  \n\t.,'!1aAsÉßя\u0301", "the", "'ll", "ha" * 20, "<|endoftext|>"]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(size)]
        for size in range(80)
    ]
    batches.append([f"{char} a{char}z" for char in map(chr, range(0x500))])
    for texts in batches:
        expected = [
            pack_ids(encoding.ids) for encoding in tokenizer.encode_batch(texts)
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_packing_preserves_every_token_of_every_row(spark):
    rng = random.Random(2)
    path = tokenizer_path(PACKING_TOKENIZER)
    size = 64
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * (size - 1),
        "a " * size,
        generate_quality_text(rng, 5000),
        *(generate_quality_text(rng, i % 25) for i in range(150)),
    ]
    rows = [*enumerate(texts), *[(4, texts[4])] * 3, (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "ids piece length offset")
    packed_df = packing.pack_documents(docs, path, end_id=0, max_tokens=size)

    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        chunks = [ids[start : start + size] for start in range(0, len(ids), size)]
        expected += [
            (doc_id, i, i * size, len(chunk), pack_ids(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    slots = packed_df.select("sequence_id", "offset", "length").collect()
    assert get_contiguous_sequence_lengths(slots) == best_fit_decreasing(
        [row[3] for row in expected], size
    )

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            np.frombuffer(sequence.token_ids, "<u4")[chunk.offset :][
                : chunk.length
            ].tobytes()
            == chunk.token_ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_assign_slots_orders_equal_length_chunks_by_id_and_preserves_columns(spark):
    chunks_df = with_conflicting_columns(
        make_df(spark, CHUNKS_SCHEMA, [(i, 0, 3) for i in range(999, -1, -1)]),
        "row slot offset",
    )
    packed_df = packing.assign_slots(chunks_df, max_tokens=10).select(
        "doc_id", "sequence_id", "offset", "row", "slot"
    )
    assert_rows(packed_df, [(i, i // 3, i % 3 * 3, "row", "slot") for i in range(1000)])


def test_empty_input_returns_no_rows_and_invalid_chunk_lengths_raise(spark):
    assert (
        packing.pack_documents(
            documents(spark, []), tokenizer_path(PACKING_TOKENIZER), end_id=0
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.assign_slots(
            make_df(
                spark, CHUNKS_SCHEMA, [(1, 0, 11), (2, 0, None), (3, 0, 0), (4, 0, 10)]
            ),
            max_tokens=10,
        )
