"""Tests for the four standard reports, using fleets small enough to verify by hand."""

import datetime

from faultline.plans.gold import build_fact
from faultline.reports import answers, queries, star
from faultline.tables import GOLD_FACT
from tests.support import (
    assert_rows,
    make_assets_df,
    at,
    make_failure_row,
    make_df,
    get_physical_plan,
    make_relation_df,
    make_silver_logs_df,
)

COUNTS_SCHEMA = "asset_id bigint, sensor_id bigint, failures bigint"


def test_pre_aggregated_counts_match_fact_table_counts(spark):
    non_failure_rows = [
        (1, log_type, 1.0, 1.0, None)
        for log_type in ("error", "ERROR ", "WARNING", None)
    ]
    logs_df = make_silver_logs_df(
        spark,
        [
            make_failure_row(1),
            make_failure_row(1, None),
            make_failure_row(2),
            make_failure_row(9),
            make_failure_row(None),
            *non_failure_rows,
        ],
    )
    relation_df = make_relation_df(
        spark, [(10, 1), (10, 1), (20, 1), (None, 2), (10, None)]
    )
    for counts_df in (
        answers.count_failures_in_silver(logs_df, relation_df),
        answers.count_failures_in_fact(build_fact(logs_df, relation_df)),
    ):
        assert_rows(counts_df, [(10, 1, 4), (20, 1, 2)])


def test_asset_is_counted_per_register_row_and_ties_break_by_smallest_id(spark):
    counts_df = make_df(spark, COUNTS_SCHEMA, [(3, 1, 6), (2, 2, 3), (99, 3, 50)])
    assets_df = make_assets_df(spark, [(3, "c", "g"), (2, "b", "g"), (2, "b", "g")])
    assert_rows(answers.total_failures(counts_df, assets_df), [(12,)])
    assert_rows(
        answers.find_asset_with_most_failures(counts_df, assets_df), [(6, 2, "b", "g")]
    )


def test_groups_are_ordered_by_their_total_not_their_average(spark):
    counts_df = make_df(
        spark, COUNTS_SCHEMA, [(1, 1, 9), (2, 2, 5), (3, 3, 6), (4, 4, 9)]
    )
    assets_df = make_assets_df(
        spark,
        [
            (1, "a", "one"),
            (2, "b", "two"),
            (3, "c", "two"),
            (5, "idle", "two"),
            (4, "d", None),
        ],
    )
    group_averages_df = answers.compute_group_average_failures(counts_df, assets_df)
    assert group_averages_df.collect() == [
        (9.0, None, 1),
        (9.0, "one", 1),
        (5.5, "two", 3),
    ]


def test_top_sensors_sheet_includes_all_ties_with_equal_rank(spark):
    failure_counts = [40, 39, 30, 30, 28, 27, 26, 25, 25, 20, 20, 19]
    counts_df = make_df(
        spark,
        COUNTS_SCHEMA,
        [(1, sensor, count) for sensor, count in enumerate(failure_counts)],
    )
    top_sensors_df = answers.build_top_sensors_sheet(
        counts_df, make_assets_df(spark, [(1, "a", "g")])
    )
    assert top_sensors_df.columns == [
        "rnk",
        "failures",
        "asset_id",
        "name",
        "group_name",
    ]
    assert [row.rnk for row in top_sensors_df.collect()] == [
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        10,
    ]


def test_ranking_is_sorted_and_uses_column_pruning_and_predicate_pushdown(
    spark, sample_data
):
    ranking_df = queries.sensor_failure_ranking(spark, sample_data)
    assert (
        "ReadSchema: struct<sensor_code:bigint,log_type:string>"
        in get_physical_plan(ranking_df)
    )
    assert "(log_type,ERROR)" in get_physical_plan(ranking_df)
    sort_keys = [(row.asset_id, row.rnk) for row in ranking_df.collect()]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_date_range_filter_prunes_partitions(spark, warehouse, tmp_path):
    logs_df = make_silver_logs_df(
        spark, [make_failure_row(1, at(days=day)) for day in range(4)]
    )
    fact_df = warehouse.store(
        GOLD_FACT, build_fact(logs_df, make_relation_df(spark, [(10, 1)]))
    )
    [out_of_range_file] = tmp_path.rglob("log_date=2024-03-04/*.parquet")
    # Corrupt this file so that the query fails if it is opened.
    out_of_range_file.write_bytes(b"x" * out_of_range_file.stat().st_size)

    date_range = datetime.date(2024, 3, 5), datetime.date(2024, 3, 6)
    details_df = star.get_failure_details(
        fact_df, make_assets_df(spark, [(10, "a", "g")]), *date_range
    )
    assert_rows(details_df.select("log_datetime"), [(at(days=1),), (at(days=2),)])
