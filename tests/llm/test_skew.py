"""Tests that salting distributes a hot key across partitions without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from faultline.llm import jaccard, seed_extend, skew
from tests.support import assert_rows, make_df, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_unsalted_join(
    spark, how
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(600_000).selectExpr(
        "id", "case id % 3 when 0 then -1 when 1 then id % 999 end as key"
    )
    right_df = session.range(-1, 500).selectExpr(
        "id as key", "explode(array(id, 7)) as value"
    )
    joined_df = skew.salted_join(left_df, right_df, "key", ["id"], how=how)

    agg_exprs = [F.count("*"), F.sum("id")]
    assert_rows(
        *(
            df.groupBy("key", "value").agg(*agg_exprs)
            for df in (joined_df, left_df.join(right_df, "key", how))
        )
    )
    partition_counts = (
        joined_df.filter("key is null or (key = -1 and value = 7)")
        .groupBy("key", F.spark_partition_id())
        .count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 200_000 / 3


def test_keys_beyond_max_hot_keys_are_joined_unsalted(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    left_df = spark.range(50).selectExpr("id % 5 as key", "id")
    right_df = spark.range(5).selectExpr("id as key", "-id")
    assert_rows(
        skew.salted_join(left_df, right_df, "key", ["id"]),
        left_df.join(right_df, "key"),
    )


@pytest.mark.parametrize(
    "operator", [jaccard.similarity_groups, seed_extend.find_repeats]
)
def test_operator_results_are_unchanged_when_every_shared_key_is_hot(
    spark, monkeypatch, operator
):
    rng = random.Random(1)
    passages = [" ".join(f"w{rng.randrange(999)}" for _ in range(60)) for _ in range(3)]
    texts = [
        None,
        "",
        *(f"{rng.choice(passages)} ending{rng.randrange(12)}" for _ in range(60)),
    ]
    docs = make_df(spark, "doc_id bigint, text string", enumerate(texts))
    unsalted_rows = collect_sorted_rows(operator(docs))
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1)
    assert len(unsalted_rows) > 50
    assert_rows(operator(docs), unsalted_rows)
