"""Tests for quality metrics against a Python reference and for quality rules at their thresholds."""

import random
from collections import Counter

from faultline.llm import queries
from faultline.llm.quality import QualityRule, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    generate_quality_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " ", "#<", "é😀 ", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)),
    ]
    texts += [
        "a " * 5,
        "a " * 6,
        "x y z\n" * 30_000,
        " ".join(generate_random_words(rng, 30_000) * 2),
    ]
    quality_df = apply_quality_rules(documents(spark, enumerate(texts)))
    actual = quality_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(
        actual,
        [
            (doc_id, *brute_force_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_rule_flags_violations_and_thresholds_are_inclusive(spark):
    rng = random.Random(2)
    phrase = "one two three four five"
    cases = [
        (generate_quality_text(rng, 10), []),
        (generate_quality_text(rng, 9), ["too_short"]),
        (None, ["too_short"]),
        (f"{phrase} {generate_quality_text(rng, 40)} {phrase}", []),
        (f"{phrase} {generate_quality_text(rng, 39)} {phrase}", ["repeated_phrases"]),
        (generate_quality_text(rng, 20) + "##", []),
        (generate_quality_text(rng, 20) + "###", ["symbols"]),
        (generate_quality_text(rng, 20) + "x" * 300, ["word_length"]),
        (generate_quality_text(rng, 20).upper(), ["shouting"]),
        (
            "".join(f"{word} " * 3 for word in generate_random_words(rng, 5)),
            ["stuttering"],
        ),
        (
            generate_quality_text(rng, 20)
            + "".join(f" {number}" for number in range(100, 115)),
            ["few_letters"],
        ),
        (
            " ".join(f"{word}q" for word in generate_random_words(rng, 60)),
            ["few_stop_words"],
        ),
        (generate_quality_text(rng, 40) + "\nhome" * 4, ["repeated_lines"]),
        (
            "".join(f"- {generate_quality_text(rng, 10)}\n" for _ in range(6)),
            ["bullet_lines"],
        ),
        (
            "\n".join(
                generate_quality_text(rng, 10) + suffix
                for suffix in ["...", "… ", ".", ".", "..", "."]
            ),
            ["unfinished_lines"],
        ),
    ]
    quality_df = apply_quality_rules(
        documents(spark, enumerate(text for text, _ in cases))
    )
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases)
    ]
    assert_rows(quality_df.select("doc_id", "failed_rules", "kept"), expected)


def test_handles_custom_rules_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "ja nee")] * 2 + [(None, "nee")]), "fields kept n_words"
    )
    quality_df = apply_quality_rules(
        docs,
        [QualityRule("agreeable", "n_stop_words", per="n_words", low=50)],
        stop_words={"ja"},
    )
    expected = [(1, "fields", 2, True)] * 2 + [(None, "fields", 1, False)]
    assert_rows(quality_df.select("doc_id", "fields", "n_words", "kept"), expected)
    assert apply_quality_rules(docs, rules=[]).filter("kept").count() == 3
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_filter_plan_has_no_shuffle_or_python_udf_and_splits_text_once(
    spark, sample_data
):
    plan = get_physical_plan(
        queries.quality_verdicts(spark, sample_data).filter("kept")
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert plan.count(r"[^\x20\x09-\x0D]+, 0") == 1


def test_quality_results_agree_with_sample_labels(spark, sample_data):
    labels = spark.read.parquet(f"{sample_data}/labels.parquet")
    quality_df = (
        queries.quality_verdicts(spark, sample_data)
        .filter("not base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        quality_df.selectExpr("quality", "int(kept) kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05
