"""Test forced-boundary BPE for parity with the tokenizers library and lossless round trips."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faultline.llm import bpe
from faultline.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER
from faultline.llm.tokenizing import pack_ids, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_quality_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan

TEXT_FRAGMENTS = [
    *" \n\t 　'1.!é漢",
    "  ",
    "'s",
    "'ll",
    "'re",
    "l",
    "e",
    "the",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.ByteCodec(Path(path).read_bytes())


@settings(deadline=None, database=None, max_examples=500)
@given(texts=TEXTS)
def test_encode_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        pack_ids(library.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_forced_cuts_split_text_without_spaces_at_token_boundaries(codec, library):
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzQXZ", k=20_000))
    split_offsets = np.flatnonzero(
        codec.forced_cuts(np.frombuffer(text.encode(), np.uint8))
    )
    assert len(split_offsets) > 2000
    assert set(split_offsets) <= {start for start, _ in library.encode(text).offsets}


def test_round_trips_edge_case_rows_with_conflicting_columns_without_shuffle(
    spark, path, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_quality_text(random.Random(2), 100_000),
        "ab" * 50_000,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, rows), "token_ids n_tokens decoded"
    )
    result = bpe.decode_ids(bpe.encode_texts(docs, path), path).select(
        "doc_id", "token_ids", "n_tokens", "decoded"
    )
    encoded = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_rows(
        result,
        [(doc_id, pack_ids(ids), len(ids), text) for doc_id, ids, text in encoded],
    )
    assert "Exchange" not in get_physical_plan(result)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, path, library):
    rng = random.Random(3)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(52_000)]) for _ in range(length)]
        for length in range(100)
    ]
    df = make_df(
        spark,
        "no int, token_ids binary",
        [*enumerate(map(pack_ids, sequences)), (-1, None)],
    )
    expected = [
        (i, library.decode(ids, skip_special_tokens=False))
        for i, ids in enumerate(sequences)
    ]
    assert_rows(bpe.decode_ids(df, path).select("no", "decoded"), [*expected, (-1, "")])


def test_encode_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, path):
    assert bpe.encode_texts(documents(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(documents(spark, []), tokenizer_path(PACKING_TOKENIZER))
