"""Tests for cross-entropy difference scoring against a Python reference and on held-out labelled documents."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from faultline.llm import lm_scoring, parcels
from faultline.llm.documents import filter_by_doc_ids, read_documents
from faultline.llm.lm_scoring import (
    HEAD_INVERSE_FREQUENCY,
    PRIOR_WEIGHT,
    fit_models,
    score_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows

SHARD_SIZE = parcels.RECORDS_PER_SHARD


def terms(text):
    return re.findall(
        rb"[^\s" + re.escape(string.punctuation.encode()) + b"]+",
        (text or "").encode().lower(),
    )


def brute_force_scores(rows, target, background):
    vocabulary = {
        term
        for term, count in Counter(
            term for text in target for term in terms(text)
        ).items()
        if count > 1
    }

    def get_bigrams(text):
        return list(
            pairwise(
                [
                    "boundary",
                    *(term if term in vocabulary else "?" for term in terms(text)),
                    "boundary",
                ]
            )
        )

    def fit_bigram_model(texts):
        bigram_counts = Counter(
            bigram for text in texts for bigram in get_bigrams(text)
        )
        unigram_counts = Counter(word for _, word in bigram_counts.elements())
        total = unigram_counts.total() + len(vocabulary) + 2

        def log_loss(prev_word, word):
            prior = PRIOR_WEIGHT * (unigram_counts[word] + 1) / total
            return -math.log2(
                (bigram_counts[prev_word, word] + prior)
                / (unigram_counts[prev_word] + PRIOR_WEIGHT)
            )

        return lambda text: math.fsum(
            log_loss(*bigram) for bigram in get_bigrams(text)
        ) / len(get_bigrams(text))

    target_loss = fit_bigram_model(target)
    background_loss = fit_bigram_model(background)
    for doc_id, text in rows:
        yield doc_id, len(get_bigrams(text)), target_loss(text), background_loss(
            text
        ), target_loss(text) - background_loss(text)


@pytest.mark.parametrize(
    ("head_rarity", "shard_size"),
    [(1, 1000), (300, SHARD_SIZE), (HEAD_INVERSE_FREQUENCY, SHARD_SIZE)],
)
def test_scores_match_brute_force_across_broadcast_thresholds_and_shard_sizes(
    spark, monkeypatch, head_rarity, shard_size
):
    monkeypatch.setattr(parcels, "RECORDS_PER_SHARD", shard_size)
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(60)]
    target = [
        " ".join(rng.choices(vocabulary[:40], k=rng.randint(0, 30))) for _ in range(20)
    ]
    background = [
        *target,
        *EDGE_CASE_TEXTS,
        *(", ".join(rng.choices(vocabulary, k=size)) for size in [*range(99), 50_000]),
    ]
    rows = list(enumerate([*background, "W1 w1 w1 never seen"]))
    corpora = (documents(spark, enumerate(texts)) for texts in (target, background))
    models = fit_models(*corpora, head_rarity=head_rarity)
    scores = score_documents(documents(spark, rows), models).drop("variant")
    assert_rows(scores, brute_force_scores(rows, target, background), tolerance=1e-6)


@pytest.mark.parametrize(("rarity", "shard_size"), [(1, 50), (100, SHARD_SIZE)])
def test_words_too_rare_to_broadcast_stay_in_the_vocabulary(
    spark, monkeypatch, rarity, shard_size
):
    monkeypatch.setattr(parcels, "RECORDS_PER_SHARD", shard_size)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(600)]
    weights = [1 / (i + 1) for i in range(600)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 80))) for _ in range(120)
    ]
    target = [*texts[:40], "once twice twice"]
    background = [*texts[20:100], *EDGE_CASE_TEXTS]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "twice once never twice"]))
    corpora = (documents(spark, enumerate(corpus)) for corpus in (target, background))
    models = fit_models(*corpora, vocabulary_rarity=rarity, head_rarity=rarity)
    scores = score_documents(documents(spark, rows), models).drop("variant")
    assert_rows(scores, brute_force_scores(rows, target, background), tolerance=1e-6)
    assert len(models.vocabulary.frequent) <= rarity < models.vocabulary.size
    assert models.head.shape[1] < models.vocabulary.size


def test_fitting_and_scoring_do_not_materialize_per_token_data(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    bytes_written = []

    def write_and_measure(writer, path):
        original_write(writer, path)
        bytes_written.append(
            sum(part.stat().st_size for part in Path(path).glob("*.parquet"))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(string.ascii_lowercase, k=5000)) for _ in range(400)]
    target = documents(spark, enumerate(texts[:2]))
    docs = documents(spark, enumerate(texts))
    assert score_documents(docs, fit_models(target, docs)).count() == len(texts)
    assert 0 < sum(bytes_written) < sum(map(len, texts)) / 10


def test_ngram_keys_do_not_collide_when_ids_exceed_32_bits():
    ids = random.Random(3).choices(
        [1, 3, 2**31 - 1, 2**31, 2**32 + 1, 2**32 + 3, 2**40], k=1000
    )
    ngrams = [*ids, *pairwise([ids[-1], *ids])]
    keys = lm_scoring._unigram_and_bigram_keys(np.array(ids)).tolist()
    assert (
        len(set(zip(ngrams, keys, strict=True))) == len(set(ngrams)) == len(set(keys))
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_target(spark):
    rows = [(1, "a b")] * 3 + [(1, "c"), (2, "a b"), (None, "d")]
    docs = with_conflicting_columns(documents(spark, rows), "variant shard score")
    scores = score_documents(docs, fit_models(documents(spark, []), docs)).drop(
        "variant"
    )
    assert_rows(
        scores,
        brute_force_scores(rows[2:5], [], [text for _, text in rows]),
        tolerance=1e-6,
    )
    assert scores.where("n_tokens = 3").select("score").distinct().count() == 1


@pytest.mark.parametrize("max_broadcast_ids", [0, 10])
def test_filters_by_doc_ids_with_and_without_broadcast(spark, max_broadcast_ids):
    docs = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    ids_df = documents(spark, [(2, ""), (2, ""), (None, "")])
    assert_rows(filter_by_doc_ids(docs, ids_df, max_broadcast_ids), [(2, "b")])


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    assert score_documents(empty_df, fit_models(empty_df, empty_df)).collect() == []


def test_held_out_good_documents_score_lower_than_bad_ones(spark, sample_data):
    docs = read_documents(spark, sample_data)
    labels = spark.read.parquet(f"{sample_data}/labels.parquet")
    labels = labels.selectExpr(
        "doc_id", "quality = 1 and toxic = 0 as good", "doc_id % 3 = 0 as held_out"
    )
    models = fit_models(
        filter_by_doc_ids(docs, labels.where("good and not held_out")), docs
    )
    scores = (
        score_documents(docs, models)
        .join(labels.where("held_out"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    good_scores = scores.score[scores.good].to_numpy()
    bad_scores = scores.score[~scores.good].to_numpy()
    assert (good_scores[:, None] < bad_scores).mean() > 0.6
