"""Tests that each corpus pipeline stage processes the full output of the previous stage."""

import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from faultline.llm.documents import DOCUMENTS_SCHEMA
from faultline.llm.queries import PACKING_TOKENIZER
from faultline.llm.tokenizing import pack_ids, tokenizer_path
from tests.llm.corpus import generate_quality_text, with_conflicting_columns
from tests.support import make_arrow_table, assert_rows, make_df

_rng = random.Random(1)
ORIGINAL, OTHER, OWN, LONG = (
    generate_quality_text(_rng, num_words) for num_words in (200, 200, 30, 20_000)
)
PASSAGE, OTHER_PASSAGE = (" ".join(text.split()[50:109]) for text in (ORIGINAL, OTHER))

EDGE_CASE_ROWS = [
    (1, ORIGINAL, None, None, None),
    (1, ORIGINAL, None, None, None),
    (2, f"{OWN}\n{PASSAGE}", "en", "web", None),
    (3, None, None, None, None),
    (4, "", "en", "web", 0),
    (5, LONG, "en", "web", len(LONG)),
    (None, ORIGINAL, "en", "web", 7),
]
DEDUPLICATED_ROW = (2, f"{OWN}\n", "en", "web", len(OWN) + 1)


def test_removes_low_quality_documents_near_duplicates_and_repeated_passages_before_packing(
    spark, tmp_path
):
    texts = {
        0: ORIGINAL + "#" * 100,
        1: ORIGINAL,
        2: f"{ORIGINAL} with an addition",
        3: OTHER,
        4: f"{PASSAGE}\n{OWN}",
        5: f"{PASSAGE} {OTHER_PASSAGE}",
        6: "too short",
        7: LONG,
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "packed")])
    tokens_by_doc = {}
    for chunk in (
        spark.read.parquet(str(tmp_path / "packed"))
        .orderBy("doc_id", "piece")
        .collect()
    ):
        tokens_by_doc[chunk.doc_id] = (
            tokens_by_doc.get(chunk.doc_id, b"") + chunk.token_ids
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected_texts = {1: ORIGINAL, 3: OTHER, 4: OWN, 7: LONG}
    assert tokens_by_doc == {
        doc_id: pack_ids([*tokenizer.encode(text).ids, 0])
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (
            corpus_pipeline.keep_quality_documents,
            [row for row in EDGE_CASE_ROWS if row[1]],
        ),
        (corpus_pipeline.drop_near_copies, EDGE_CASE_ROWS[1:]),
        (
            corpus_pipeline.cut_repeated_passages,
            [*EDGE_CASE_ROWS[:2], DEDUPLICATED_ROW, *EDGE_CASE_ROWS[3:]],
        ),
    ],
)
def test_filtering_stages_handle_edge_cases_and_preserve_schema(spark, stage, expected):
    extra_columns = "row kept n_words n_removed variant is_copy"
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS), extra_columns
    )
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert_rows(
        result, [(*row[:2], None, *row[3:], *extra_columns.split()) for row in expected]
    )


def test_packing_stage_handles_edge_cases(spark):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS), "piece length sequence_id"
    )
    first_chunks_df = corpus_pipeline.pack_sequences(spark, docs, "").filter(
        "piece = 0"
    )
    assert_rows(
        first_chunks_df.selectExpr("doc_id", "length = 1"),
        [(row[0], not row[1]) for row in EDGE_CASE_ROWS],
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
