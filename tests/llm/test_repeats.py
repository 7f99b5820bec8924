"""Tests for seed-and-extend and suffix array substring deduplication against a brute-force sliding window search."""

import random

import pytest

from faultline.llm import seed_extend, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_random_words,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_rows

parametrize_methods = pytest.mark.parametrize(
    "method", [seed_extend, suffix_array], ids=["seed_extend", "suffix_array"]
)


def brute_force_remove_repeats(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


def collect_results(df):
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in df.collect()
    ]


@parametrize_methods
def test_matches_brute_force_with_small_vocabulary_and_small_batches(
    spark, monkeypatch, method
):
    rng = random.Random(1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(suffix_array, "OPENING_BYTES", 9)
    rows = [
        (i - 50, " ".join(rng.choices(["a", "a\x01", "b"], k=rng.randint(0, 60))))
        for i in range(120)
    ]
    expected = list(brute_force_remove_repeats(rows, 8))
    assert 0.3 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.7
    assert_rows(
        collect_results(method.remove_repeats(documents(session, rows), 8, 3)), expected
    )


@parametrize_methods
def test_handles_duplicates_edits_shared_passages_and_edge_cases_with_default_window(
    spark, method
):
    rng, length = random.Random(2), method.MIN_WORDS
    original = generate_random_words(rng, 400)
    shared_passage = generate_random_words(rng, length + 5)
    long_doc = generate_random_words(rng, 150_000)
    near_duplicate = replace_random_words(rng, original, 12)
    word_lists = [
        *(
            original,
            original,
            near_duplicate,
            near_duplicate[100:300],
            *(replace_random_words(rng, original, 4) for _ in range(5)),
        ),
        *(
            generate_random_words(rng, i % 9)
            + shared_passage
            + generate_random_words(rng, i % 4)
            for i in range(300)
        ),
        *(
            generate_random_words(rng, 3)
            + original[7 : 7 + size]
            + generate_random_words(rng, 3)
            for size in (length - 1, length)
        ),
        *(
            ["again"] * 3000,
            ["tick", "tock"] * 500,
            long_doc + long_doc[:length],
            long_doc[-length:],
        ),
    ]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    rows = [(2**40 + i, text) for i, text in enumerate(texts + EDGE_CASE_TEXTS)]
    assert_rows(
        collect_results(method.remove_repeats(documents(spark, rows))),
        brute_force_remove_repeats(rows, length),
    )


@parametrize_methods
def test_handles_duplicate_rows_shared_and_null_ids_and_conflicting_columns(
    spark, method
):
    passage = "p q r s"
    rows = (
        [(1, f" {passage}\n")] * 2
        + [(2, f"a\n{passage}  b\tc")] * 2
        + [(None, passage), (3, None), (4, "")]
    )
    rows += [(5, "w x y z one"), (5, "w x y z two")]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "variant facts Fields seed position n_words removed_spans",
    )
    result_rows = method.remove_repeats(docs, 4, 2).collect()

    actual = [
        (row.doc_id, row.text, row.n_words, row.removed_spans)
        for row in result_rows
        if row.doc_id != 5
    ]
    unchanged_rows = [(1, f" {passage}\n", 4, [])] * 2 + [
        (None, passage, 4, []),
        (3, None, 0, []),
        (4, "", 0, []),
    ]
    assert_rows(actual, unchanged_rows + [(2, "a\nb\tc", 7, [(1, 5)])] * 2)
    assert sorted(row.n_removed for row in result_rows if row.doc_id == 5) == [0, 4]
    assert {(row.variant, row.facts, row.Fields, row.lang) for row in result_rows} == {
        ("variant", "facts", "Fields", None)
    }


@parametrize_methods
def test_empty_input_returns_no_rows(spark, method):
    assert method.remove_repeats(documents(spark, [])).collect() == []


@parametrize_methods
def test_rejects_seed_longer_than_window(spark, method):
    with pytest.raises(ValueError, match="seed_words"):
        method.find_repeats(documents(spark, []), 4, 5)
