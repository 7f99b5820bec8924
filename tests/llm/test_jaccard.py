"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest

from faultline.llm import jaccard
from faultline.llm.components import label_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def get_shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, percent):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if (overlap := len(left & right)) and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        ):
            yield right_id, left_id, overlap / (len(left) + len(right) - overlap)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(rows, percent=80, size=5):
    shingle_sets = {doc_id: get_shingles(text, size) for doc_id, text in rows}
    labels = find_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, percent)
    )
    sizes = Counter(labels.values())
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            labels[doc_id],
            sizes[labels[doc_id]],
            labels[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def dense_rows():
    """Return documents from a small vocabulary, so most pairs overlap heavily and stress the candidate filters."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(24)]
    return [
        (
            doc_id,
            " ".join(rng.choices(vocabulary, range(24, 0, -1), k=rng.randint(1, 22))),
        )
        for doc_id in range(250)
    ]


def test_groups_match_brute_force_for_near_duplicates_chains_and_edge_cases(spark):
    rng, word_lists = random.Random(2), []
    for size in (30, 80, 200, 400):
        original = generate_random_words(rng, size)
        word_lists += [
            replace_random_words(rng, original, rng.randint(0, 1 + size // 40))
            for _ in range(25)
        ]
    chain_words = generate_random_words(rng, 500)
    long_doc = generate_random_words(rng, 60_000)
    word_lists += [chain_words[start : start + 104] for start in range(0, 400, 10)]
    word_lists += [
        long_doc,
        replace_random_words(rng, long_doc, 50),
        long_doc[:40_000] + generate_random_words(rng, 20_000),
    ]
    rng.shuffle(word_lists)
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two Words",
        "two\nwords",
        "É",
        "é",
    ]
    rows = list(enumerate(texts))
    assert_rows(
        jaccard.similarity_groups(documents(spark, rows)).drop("variant"),
        brute_force_groups(rows),
    )


def test_groups_match_brute_force_for_dense_sets(spark, dense_rows):
    groups = jaccard.similarity_groups(
        documents(spark, dense_rows), threshold=0.7, shingle_words=1
    )
    assert_rows(
        groups.drop("variant"), brute_force_groups(dense_rows, percent=70, size=1)
    )


def test_pairs_include_all_similar_distinct_sets_and_each_duplicate_once(
    spark, dense_rows
):
    canonical_ids, duplicates = {}, []
    for doc_id, text in dense_rows:
        if (
            canonical_id := canonical_ids.setdefault(get_shingles(text, 1), doc_id)
        ) != doc_id:
            duplicates.append((doc_id, canonical_id, 1.0))
    edges = list(
        brute_force_similar_pairs(
            {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, percent=60
        )
    )
    assert duplicates and len(edges) > 100
    assert_rows(
        jaccard.similar_pairs(
            documents(spark, dense_rows), threshold=0.6, shingle_words=1
        ),
        edges + duplicates,
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    rng = random.Random(3)
    original = generate_random_words(rng, 120)
    docs = documents(
        spark,
        [
            (doc_id, " ".join(replace_random_words(rng, original, doc_id % 3 > 0)))
            for doc_id in range(3000)
        ],
    )
    original_verify = jaccard._verified
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    with mock.patch.object(jaccard, "_verified", count_and_verify):
        groups = jaccard.similarity_groups(docs)
    assert_rows(
        groups.groupBy("component_id", "component_size").count(), [(0, 3000, 3000)]
    )
    assert sum(candidate_counts) < 50 * 3000


def test_dedup_uses_inclusive_threshold_and_keeps_one_full_row_per_group(spark):
    words = [f"w{i}" for i in range(104)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    rows = [
        (2, full_text),
        (2, full_text),
        (3, at_threshold),
        (4, below_threshold),
        (4, "another text"),
        (None, full_text),
    ]
    rows += [(5, None), (6, None), (7, "")]
    deduplicated_df = jaccard.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "variant is_copy facts")
    )
    expected = [row for row in rows[1:] if row[0] != 3]
    assert_rows(
        deduplicated_df,
        [(*row, "variant", "is_copy", "facts", None) for row in expected],
    )


def test_empty_input_returns_no_groups_and_zero_threshold_raises(spark):
    assert jaccard.similarity_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard.similarity_groups(documents(spark, []), threshold=0)


def test_components_match_reference_when_edges_span_multiple_blocks(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(200)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    labels = dict(
        label_components(
            make_df(spark, "a bigint, b bigint", edges), links_per_block=60
        ).collect()
    )
    assert find_connected_components(
        labels, labels.items()
    ) == find_connected_components({*sum(edges, ())}, edges)
    assert len(set(labels.values())) == len(
        set(find_connected_components(labels, edges).values())
    )
