"""Tests for the corpus queries on sample documents, using DuckDB or the tokenizer libraries as references."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faultline.llm import expected_sql, queries
from faultline.llm.tokenizing import pack_ids, tokenizer_path
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(sample_data):
    rows = collect_sorted_rows(
        pq.read_table(f"{sample_data}/documents.parquet", columns=["doc_id", "text"])
    )
    return {doc_id: text or "" for doc_id, text in rows}


def get_reference_token_ids(name, texts):
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings, strict=True)
    }


@pytest.mark.parametrize(
    "query",
    [queries.substring_dedup, queries.suffix_array_dedup, queries.near_copy_groups],
)
def test_query_matches_sql(spark, sample_data, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'"
    )
    expected = connection.sql(
        getattr(expected_sql, query.__name__.upper())
    ).to_arrow_table()
    result = query(spark, sample_data)
    assert expected.num_rows and result.columns == expected.column_names
    assert_rows(result, expected)


def test_token_counts_match_sentencepiece(spark, sample_data, texts):
    model = SentencePieceProcessor(
        model_file=tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    counts = {doc_id: len(model.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert_rows(queries.document_token_counts(spark, sample_data), expected)


def test_bpe_round_trip_matches_tokenizers_library(spark, sample_data, texts):
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_ids(ids), texts[doc_id].encode())
            ),
        )
        for doc_id, ids in get_reference_token_ids(
            queries.BYTE_TOKENIZER, texts
        ).items()
    ]
    assert_rows(queries.bpe_round_trip(spark, sample_data), expected)


def test_packing_layout_includes_every_chunk_with_near_minimal_sequence_count(
    spark, sample_data, texts
):
    expected = []
    for doc_id, ids in get_reference_token_ids(
        queries.PACKING_TOKENIZER, texts
    ).items():
        chunks = [
            [*ids, 0][start : start + 2048] for start in range(0, len(ids) + 1, 2048)
        ]
        expected += [
            (doc_id, i, 2048 * i, len(chunk), zlib.crc32(pack_ids(chunk)))
            for i, chunk in enumerate(chunks)
        ]
    layout = queries.packing_layout(spark, sample_data)
    assert_rows(layout.drop("sequence_id", "offset"), expected)
    assert (
        layout.select("sequence_id").distinct().count()
        <= 1.01 * sum(row[3] for row in expected) / 2048
    )


def test_every_document_gets_a_finite_score(spark, sample_data, texts):
    scores = queries.cross_entropy_scores(spark, sample_data).filter(
        "abs(score) < 100 and target_bits > 0"
    )
    assert_rows(scores.select("doc_id"), [(doc_id,) for doc_id in texts])
