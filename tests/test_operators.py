"""Tests for operators against plain Python results, using small blocks and time buckets to exercise boundaries."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.functions.clock import HOUR
from faultline.measurements import anomalies, expected_sql, outliers, summaries
from faultline.operators import joins, timeline
from faultline.operators.components import connected_components
from faultline.operators.joins import look_up, filter_by_keys, skew_aware_join
from faultline.operators.ordering import with_global_position, with_position
from faultline.operators.percentiles import BLOCK_WIDTH, percentiles_by_blocks
from faultline.sources.dataset import Dataset
from faultline.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    with_read_counter,
    get_physical_plan,
)


@pytest.fixture
def moments():
    """Return (key, at, value) rows with long time gaps, pre-epoch timestamps and many null values."""
    rng = random.Random(2)
    timestamps = [*range(-40, 40), *range(300, 330)]
    return [
        (key, ts, rng.choice([None, None, ts * 3]))
        for key in (1, 2)
        for ts in sorted(rng.sample(timestamps, 50))
    ]


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(-500, 500), 400)
    chain = nodes[:300]
    star = nodes[300:397]
    cycle = nodes[397:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle),
        (900, 900),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges * 2)), expected
    )


def test_percentiles_by_blocks(spark):
    rng = random.Random(4)
    groups = {
        "single": [-7],
        "far apart": [-1, 10**10],
        "ties at a boundary": [BLOCK_WIDTH - 1] * 20 + [BLOCK_WIDTH] * 20,
        "spread": [rng.randint(-5 * BLOCK_WIDTH, 5 * BLOCK_WIDTH) for _ in range(500)],
    }
    percentiles = {f"p{percentile}": percentile for percentile in (0, 50, 95, 100)}
    rows = [
        (name, *value_and_count)
        for name, values in groups.items()
        for value_and_count in Counter(values).items()
    ]
    result_df = percentiles_by_blocks(
        make_df(spark, "name string, value bigint, count bigint", rows),
        ["name"],
        percentiles,
    )
    expected = [
        (name, len(values), *np.percentile(values, [*percentiles.values()]))
        for name, values in groups.items()
    ]
    assert_rows(result_df, expected)


def test_with_position_numbers_rows_per_key(spark, moments):
    df = make_df(spark, "key int, at bigint, value bigint", moments)
    expected = [(*row, i % 50, 50) for i, row in enumerate(moments)]
    assert_rows(with_position(df, ["key"], F.floor(F.col("at") / 7), ["at"]), expected)


def test_with_global_position_handles_many_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(0 if i % 3 == 0 else i * 7919 % 1000, i) for i in range(3000)]
    result_df = with_global_position(
        make_df(session, "value int, no int", rows), ["value", "no"]
    )
    assert_rows(
        result_df, [(*row, position, 3000) for position, row in enumerate(sorted(rows))]
    )


def test_with_position_distributes_single_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Allow only the block offsets to be broadcast, so each row stays in the partition where it was numbered.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10k")
    df = make_df(
        session, "key int, at int", [(1, ts) for ts in range(10_000)]
    ).repartition("key")
    numbered_df = with_position(df, ["key"], F.floor(F.col("at") / 500), ["at"])
    assert (
        len(
            {
                partition_id
                for _, partition_id in numbered_df.select(
                    "position", F.spark_partition_id()
                ).collect()
            }
        )
        > 4
    )


def test_finds_nearest_non_null_values_across_time_buckets(spark, moments):
    def find_nearest_values(key, ts):
        non_null_rows = [
            (row_ts, value)
            for row_key, row_ts, value in moments
            if row_key == key and value is not None
        ]
        before = [v for row_ts, v in non_null_rows if row_ts < ts]
        after = [v for row_ts, v in non_null_rows if row_ts > ts]
        return (before or [None])[-1], (after or [None])[0]

    df = make_df(spark, "key int, at bigint, value bigint", moments)
    value_col = F.col("value")
    result_df = timeline.with_nearest_non_null(
        df, "key", {"before": value_col}, {"after": value_col}, stretch=4
    )
    assert_rows(result_df, [(*row, *find_nearest_values(*row[:2])) for row in moments])


@pytest.mark.parametrize("stretch", [4, 25])
def test_trailing_sums_span_time_buckets(spark, moments, stretch):
    def compute_trailing_sum(key, ts):
        return sum(
            value or 0
            for row_key, row_ts, value in moments
            if row_key == key and ts - 10 <= row_ts < ts
        )

    df = make_df(spark, "key int, at bigint, value bigint", moments)
    result_df = timeline.with_trailing_sums(df, "key", 10, {"total": "value"}, stretch)
    assert_rows(result_df, [(*row, compute_trailing_sum(*row[:2])) for row in moments])


@pytest.mark.parametrize("small_group", [0, 300])
def test_large_group_percentiles_match_sql(spark, awkward_data, small_group):
    dataset = Dataset(spark, awkward_data)
    outliers_df = outliers.detect_vibration_outliers(dataset.logs, small_group)
    assert_matches_sql(
        outliers_df, awkward_data, expected_sql.SENSOR_VIBRATION_OUTLIERS
    )
    statistics_df = summaries.compute_asset_statistics(
        dataset.logs, dataset.relation, small_group
    )
    assert_matches_sql(
        statistics_df, awkward_data, expected_sql.ASSET_MEASUREMENT_STATS
    )


def test_stuck_runs_are_merged_across_time_buckets(spark, awkward_data):
    runs_df = anomalies.detect_stuck_runs(
        Dataset(spark, awkward_data).logs, stretch=HOUR
    )
    assert_matches_sql(runs_df, awkward_data, expected_sql.STUCK_SENSORS)


@pytest.mark.parametrize("max_keys", [3, 4])
def test_filter_by_keys_returns_same_rows_with_filter_or_join(spark, max_keys):
    df = make_df(spark, "key string", [("a",), ("a",), ("b",), ("c",), (None,)])
    keys_df = make_df(spark, "key string", [("a",), ("a",), (None,), ("c",)])
    assert_rows(filter_by_keys(df, keys_df, "key", max_keys), [("a",), ("a",), ("c",)])


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    df = session.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )

    aggregated_df = (
        look_up(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    assert len(aggregated_df.collect()) == 60_001
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_skew_aware_join_distributes_identical_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(1_001_000, numPartitions=1).selectExpr(
        "if(id < 1000, nullif(id, 5), -7) AS key"
    )
    tags_df = make_df(
        session,
        "key bigint, tag string",
        [(-7, "a"), (-7, "a"), (-7, None), (3, "b"), (None, "c")],
    )
    partition_counts = (
        skew_aware_join(skewed_df, tags_df, "key")
        .groupBy("key", "tag", F.spark_partition_id())
        .count()
        .collect()
    )
    totals = sum(
        (Counter({(key, tag): count}) for key, tag, _, count in partition_counts),
        Counter(),
    )
    assert totals == {(-7, "a"): 2_000_000, (-7, None): 1_000_000, (3, "b"): 1}
    assert max(count for *_, count in partition_counts) <= 250_000


@pytest.fixture
def flooded(spark, monkeypatch):
    """Materialize 8,000 identical rows, 2,000 null-key rows and 1,000 others, with automatic broadcasts disabled."""
    monkeypatch.setattr(joins, "MIN_HEAVY_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(-7, 0)] * 8000 + [(None, 0)] * 2000 + [(n % 5, n) for n in range(1000)]
    return materialize(make_df(session, "key bigint, value bigint", rows).coalesce(1))


def make_tags_df(df, key_type="bigint"):
    tags = [
        (-7, "a"),
        (-7, "a"),
        (-7, None),
        (3, "b"),
        (3, "b"),
        (4, None),
        (None, "c"),
        (9, "d"),
    ]
    return make_df(df.sparkSession, f"key {key_type}, tag string", tags)


def test_hot_keys_are_detected_in_single_pass(spark, flooded):
    read_counter = spark.sparkContext.accumulator(0)
    skew_aware_join(
        with_read_counter(flooded, read_counter), make_tags_df(flooded), "key"
    )
    assert read_counter.value == flooded.count()
    assert joins.find_hot_keys(flooded, "key") == [-7]
    assert joins.find_hot_keys(flooded.filter("key IS DISTINCT FROM -7"), "key") == []


def test_skew_aware_join_scans_materialized_input_once_and_balances_partitions(flooded):
    joined_df = skew_aware_join(flooded, make_tags_df(flooded), "key")
    plan = get_physical_plan(joined_df.filter("value = 3"))
    assert plan.count("ReadSchema") == 1 and "EqualTo(value,3)" in plan
    partition_counts = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_counts) < sum(partition_counts) / 6


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_skew_aware_join_matches_plain_join_on_materialized_input(flooded, key_type):
    tags_df = make_tags_df(flooded, key_type)
    for left_df, right_df in [
        (flooded, tags_df),
        (flooded.filter("value < 0"), tags_df),
        (flooded, tags_df.limit(0)),
    ]:
        joined_df = skew_aware_join(left_df, right_df, "key")
        expected_df = left_df.join(right_df, "key")
        assert joined_df.dtypes == expected_df.dtypes
        assert_rows(joined_df, expected_df)
