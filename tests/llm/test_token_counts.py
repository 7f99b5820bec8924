"""Tests for token counts against the reference tokenizer libraries, and for the token count cache."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faultline.llm.queries import BYTE_TOKENIZER, COUNTING_TOKENIZER, PACKING_TOKENIZER
from faultline.llm.token_counts import count_tokens
from faultline.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_quality_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def load_reference_token_counter(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, BYTE_TOKENIZER]
)
def test_token_counts_match_reference_library(spark, tmp_path, name):
    rng, path = random.Random(1), tokenizer_path(name)
    fragments = [*" ▁\n\t.,'é1", "  ", "the", "'s", "<s>", "́"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_quality_text(rng, 50_000),
        *("".join(rng.choices(fragments, k=i % 14)) for i in range(2000)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "content n_tokens cached"
    )
    reference_counter = load_reference_token_counter(path)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""), False)
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(docs_df, path, str(tmp_path)), expected)


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, tmp_path):
    def get_cache_hits_and_size(texts, name=COUNTING_TOKENIZER, **options):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)),
            tokenizer_path(name),
            str(tmp_path),
            **options,
        )
        return [row.cached for row in sorted(counts_df.collect())], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert get_cache_hits_and_size(["a b", "a b", "a▁b", None, ""]) == ([False] * 5, 2)
    assert get_cache_hits_and_size(["a b", "a  b", "a  b"], max_broadcast_misses=0) == (
        [True, False, False],
        3,
    )
    assert get_cache_hits_and_size(["a  b", ""]) == ([True, True], 3)
    assert get_cache_hits_and_size(["a b"], PACKING_TOKENIZER) == ([False], 4)


def test_cached_counts_are_reused_and_duplicate_entries_do_not_duplicate_rows(
    spark, tmp_path
):
    docs_df = documents(spark, [(1, "some text")])
    path = tokenizer_path(COUNTING_TOKENIZER)
    count_tokens(docs_df, path, str(tmp_path / "true"))
    # Cache a deliberately wrong count to prove that the text is not re-encoded.
    cache_df = spark.read.parquet(str(tmp_path / "true")).selectExpr(
        "content", "999L n_tokens", "tokenizer"
    )
    cache_df.union(cache_df).write.partitionBy("tokenizer").parquet(
        str(tmp_path / "forged")
    )
    assert_rows(
        count_tokens(docs_df, path, str(tmp_path / "forged")), [(1, 9, 999, True)]
    )


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert (
        count_tokens(
            documents(spark, []), tokenizer_path(COUNTING_TOKENIZER), str(tmp_path)
        ).collect()
        == []
    )
