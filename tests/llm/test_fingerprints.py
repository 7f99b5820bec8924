"""Tests for which input changes affect I-Match fingerprints and which do not."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline.llm.fingerprints import (
    NUM_SIGNATURES,
    add_fingerprints,
    build_lexicon,
    estimate_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

TERMS = [f"term{i}" for i in range(3000)]
IDF_RANGE = {"min_idf": math.log(4), "max_idf": math.log(150)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [" ".join(["the", f"rare{i}", *rng.sample(TERMS, 100)]) for i in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return build_lexicon(documents(spark, enumerate(texts)), **IDF_RANGE)


def collect_fingerprints(spark, lexicon, texts, **options):
    rows = add_fingerprints(
        documents(spark, enumerate(texts)), lexicon, **options
    ).collect()
    return [row.fingerprint for row in sorted(rows)]


def test_lexicon_size_matches_term_count_in_idf_range(texts, lexicon):
    doc_frequencies = Counter(term for text in texts for term in set(split_words(text)))
    assert lexicon.size == sum(
        4 <= len(texts) / count <= 150 for count in doc_frequencies.values()
    )


def test_fingerprint_ignores_order_repetition_case_punctuation_and_non_lexicon_terms(
    spark, texts, lexicon
):
    terms = split_words(texts[0])[2:]
    variants = [
        texts[0],
        ", ".join(reversed(terms * 2)).upper(),
        "unheard " * 200_000 + " ".join(terms),
    ]
    *matching, different = collect_fingerprints(
        spark, lexicon, [*variants, " ".join(terms[1:])]
    )
    assert len(set(matching)) == 1 and matching[0].count("-") == NUM_SIGNATURES - 1
    assert different.split("-")[0] != matching[0].split("-")[0]


def test_estimated_similarity_approximates_jaccard_similarity(spark, texts, lexicon):
    def mix_with_next_text(i, num_replaced):
        return " ".join(
            split_words(texts[i])[num_replaced:]
            + split_words(texts[i + 1])[:num_replaced]
        )

    rows = [
        (n, texts[i], mix_with_next_text(i, n))
        for i in range(100)
        for n in (0, 4, 34, 102)
    ]
    pairs_df = make_df(spark, "replaced int, text string, twin string", rows)
    fingerprints_df = add_fingerprints(
        pairs_df, lexicon, {"own": "text", "other": "twin"}
    )
    means = dict(
        fingerprints_df.groupBy("replaced")
        .agg(F.avg(estimate_similarity(F.col("own"), F.col("other"))))
        .collect()
    )
    assert means[0] == 1 and means == pytest.approx(
        {0: 1, 4: 98 / 102, 34: 68 / 132, 102: 0}, abs=0.06
    )


def test_heavily_duplicated_text_stays_similar_to_its_near_duplicate(spark, texts):
    near_duplicate = " ".join(split_words(texts[0])[:-1])
    docs = documents(spark, enumerate([*texts, near_duplicate, *[texts[0]] * 99]))
    pair_df = make_df(spark, "text string, twin string", [(texts[0], near_duplicate)])
    fingerprints_df = add_fingerprints(
        pair_df, build_lexicon(docs), {"own": "text", "other": "twin"}
    )
    assert (
        0.9
        < fingerprints_df.select(
            estimate_similarity(F.col("own"), F.col("other"))
        ).first()[0]
        < 1
    )


@pytest.mark.parametrize("max_broadcast_hashes", [0, 100])
def test_duplicates_do_not_change_lexicon(spark, texts, lexicon, max_broadcast_hashes):
    docs = documents(spark, enumerate([*texts, *texts[:30], *[texts[0]] * 100]))
    rebuilt_lexicon = build_lexicon(
        docs, **IDF_RANGE, max_broadcast_hashes=max_broadcast_hashes
    )
    assert sorted(rebuilt_lexicon.terms.collect()) == sorted(lexicon.terms.collect())


def test_fingerprints_match_with_and_without_broadcast(spark, texts, lexicon):
    sample = [*texts[:20], texts[0], *EDGE_CASE_TEXTS]
    assert collect_fingerprints(
        spark, lexicon, sample, max_broadcast_terms=0
    ) == collect_fingerprints(spark, lexicon, sample)


def test_fingerprint_falls_back_to_non_lexicon_terms(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    null, empty, blank, one, one_variant, two = collect_fingerprints(
        spark, empty_lexicon, [None, "", " \n", "one", "One!", "two"]
    )
    assert null == empty == blank and one == one_variant and len({null, one, two}) == 3


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(
    spark, texts, lexicon
):
    docs = with_conflicting_columns(
        documents(spark, [(1, texts[0])] * 2 + [(None, texts[0])]), "fingerprint term"
    )
    [expected] = collect_fingerprints(spark, lexicon, texts[:1])
    assert_rows(
        add_fingerprints(docs, lexicon).select("term", "fingerprint"),
        [("term", expected)] * 3,
    )
    assert add_fingerprints(documents(spark, []), lexicon).collect() == []
