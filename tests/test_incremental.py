"""Tests that incremental jobs process only affected data and can be safely rerun after an interruption."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from faultline.plans import compaction, daily_summary, gold, incremental
from faultline.sources.dataset import INPUT_SCHEMAS
from faultline.sources.storage import Storage
from faultline.sources.warehouse import Warehouse
from faultline.tables import (
    GOLD_ASSETS,
    GOLD_FACT,
    SILVER_EQUIPMENTS,
    SILVER_LOGS,
    SILVER_RELATION,
)
from tests.support import (
    make_archive_rows,
    assert_rows,
    make_assets_df,
    at,
    list_data_files,
    make_failure_row,
    make_df,
    make_log_line,
    make_relation_df,
    collect_sorted_rows,
    make_silver_logs_df,
    stopped_at,
)

OLD_LOGS = [
    make_failure_row(1, at(days=0)),
    make_failure_row(1, at(days=0)),
    make_failure_row(1, at(days=1)),
    make_failure_row(1, None),
]
NEW_LOGS = [
    make_failure_row(1, at(days=1)),
    make_failure_row(1, at(days=1, hours=1)),
    make_failure_row(1, at(days=2)),
    make_failure_row(2, None),
]


@pytest.fixture
def relation(spark):
    return make_relation_df(spark, [(10, 1), (20, 1), (None, 2)])


@pytest.fixture
def loaded(spark, warehouse, relation):
    warehouse.replace_all(
        {SILVER_LOGS: make_silver_logs_df(spark, OLD_LOGS), SILVER_RELATION: relation}
    )
    gold.load_fact(warehouse)
    return warehouse


def get_unchanged_partitions(original_files, warehouse):
    return {
        Path(name).parent.name
        for name in original_files & list_data_files(warehouse.path(GOLD_FACT))
    }


def test_merge_deduplicates_rows_with_nulls_nans_and_signed_zeros(spark, warehouse):
    existing_rows = [(1, None, math.nan, 0.0, None)] * 2
    incoming_df = make_silver_logs_df(
        spark,
        [(1, None, math.nan, -0.0, None), make_failure_row(1), make_failure_row(1)],
    )
    warehouse.replace(SILVER_LOGS, make_silver_logs_df(spark, existing_rows))
    assert_rows(
        incremental.merge_logs(warehouse, incoming_df),
        [(*row, False) for row in existing_rows] + [(*make_failure_row(1), True)],
    )
    assert_rows(
        incremental.merge_logs(warehouse, incoming_df),
        [(*row, False) for row in [*existing_rows, make_failure_row(1)]],
    )


def test_repeated_reload_matches_full_rebuild_and_preserves_other_partitions(
    spark, loaded, relation
):
    original_files = list_data_files(loaded.path(GOLD_FACT))
    for _ in range(2):
        incremental.reload_days(loaded, make_silver_logs_df(spark, NEW_LOGS))
    assert_rows(
        loaded.read(GOLD_FACT),
        gold.build_fact(make_silver_logs_df(spark, OLD_LOGS + NEW_LOGS), relation),
    )
    assert get_unchanged_partitions(original_files, loaded) == {"log_date=2024-03-04"}


def test_catch_up_recovers_from_interruption_between_silver_and_gold(
    spark, loaded, relation
):
    original_files = list_data_files(loaded.path(GOLD_FACT))
    with stopped_at(Warehouse, "replace_partitions"):
        incremental.catch_up(loaded, make_silver_logs_df(spark, NEW_LOGS))
    incremental.catch_up(loaded, make_silver_logs_df(spark, NEW_LOGS))

    merged_df = make_silver_logs_df(spark, OLD_LOGS + NEW_LOGS[1:])
    assert_rows(loaded.read(SILVER_LOGS), merged_df)
    assert_rows(loaded.read(GOLD_FACT), gold.build_fact(merged_df, relation))
    assert get_unchanged_partitions(original_files, loaded) == {"log_date=2024-03-04"}


@pytest.mark.parametrize(
    "job", [incremental.merge_logs, incremental.reload_days, incremental.catch_up]
)
def test_incremental_job_prunes_unaffected_partitions(spark, loaded, job):
    unaffected_files = list(Path(loaded.root).rglob("log_date=2024-03-04/*.parquet"))
    assert len(unaffected_files) == 2
    for path in unaffected_files:
        # Corrupt the file so that the job fails if it reads this partition.
        path.write_bytes(b"x" * path.stat().st_size)
    job(loaded, make_silver_logs_df(spark, NEW_LOGS))


def test_upsert_keeps_latest_entry_and_is_idempotent(spark, warehouse):
    warehouse.replace(
        GOLD_ASSETS,
        make_assets_df(
            spark, [(1, "a", "g"), (1, "b", "g"), (2, "c", None), (None, "d", "g")]
        ),
    )
    updates_df = make_df(
        spark,
        f"file_name string, line_no bigint, entry_no int, {SILVER_EQUIPMENTS.ddl}",
        [
            ("b", 1, 1, 1, "a", None),
            ("b", 1, 0, 1, "x", "g"),
            ("a", 9, 0, 1, "y", "g"),
            ("a", 1, 0, 3, "e", "g"),
        ],
    )
    expected = [(None, "d", "g"), (1, "a", None), (2, "c", None), (3, "e", "g")]
    for expected_actions in (
        ["kept", "updated", "kept", "inserted"],
        ["kept", "unchanged", "kept", "unchanged"],
    ):
        assert [
            row[-1]
            for row in collect_sorted_rows(
                incremental.upsert_assets(warehouse, updates_df)
            )
        ] == expected_actions
        assert_rows(warehouse.read(GOLD_ASSETS), expected)


@pytest.mark.parametrize("note", ["pending.json", "refresh-2.json"])
def test_interrupted_summary_refresh_does_not_double_count_files(
    spark, warehouse, relation, note
):
    rows = [
        row
        for day in range(3)
        for row in make_archive_rows(
            f"{day}.log", [make_log_line(temperature=day)], at(days=day)
        )
    ]
    archive_snapshots = [
        make_df(spark, INPUT_SCHEMAS["log_lines"], rows[:count]) for count in (1, 2, 3)
    ]
    daily_summary.refresh_summary(warehouse, archive_snapshots[0], relation)
    with stopped_at(Storage, "rename", lambda _, target: target.endswith(note)):
        daily_summary.refresh_summary(warehouse, archive_snapshots[1], relation)
    for _ in range(2):
        daily_summary.refresh_summary(warehouse, archive_snapshots[2], relation)

    summary_df = warehouse.read(daily_summary.ASSET_DAILY_SUMMARY).select(
        "asset_id", "logs", "max_temperature", "last_landed_at"
    )
    assert_rows(summary_df, [(10, 3, 2, at(days=2)), (20, 3, 2, at(days=2))])


def test_interrupted_compaction_preserves_rows_and_splits_large_partition(
    spark, warehouse
):
    date_col = F.when(F.col("id") % 100 > 1, F.lit("2024-03-04")).when(
        F.col("id") % 100 == 1, F.lit("2024-03-05")
    )
    null_columns = dict.fromkeys(GOLD_FACT.columns, F.lit(None))
    fact_df = spark.range(60_000, numPartitions=11).withColumns(
        null_columns | {"sensor_id": F.xxhash64("id"), "log_date": date_col}
    )
    warehouse.replace(GOLD_FACT, fact_df, arranged=True)

    with stopped_at(Storage, "rename", lambda _, target: "/applied/" in target):
        compaction.compact_fact(warehouse, target_bytes=200_000)
    compaction.compact_fact(warehouse, target_bytes=200_000)

    assert_rows(warehouse.read(GOLD_FACT), GOLD_FACT.conform(fact_df))
    file_counts = Counter(
        Path(name).parent.name for name in list_data_files(warehouse.path(GOLD_FACT))
    )
    assert file_counts.pop("log_date=2024-03-04") == 3 and list(
        file_counts.values()
    ) == [1, 1]


@pytest.mark.parametrize("files_before", [1, 5])
def test_compaction_resizes_files_and_skips_compacted_partition(
    spark, warehouse, files_before
):
    null_columns = dict.fromkeys(GOLD_FACT.columns, F.lit(None))
    populated_columns = {"sensor_id": F.xxhash64("id"), "log_date": F.lit("2024-03-04")}
    warehouse.replace(
        GOLD_FACT,
        spark.range(60_000, numPartitions=files_before).withColumns(
            null_columns | populated_columns
        ),
        True,
    )
    compaction.compact_fact(warehouse, target_bytes=200_000)
    files = list_data_files(warehouse.path(GOLD_FACT))
    compaction.compact_fact(warehouse, target_bytes=200_000)
    assert len(files) == 3 and list_data_files(warehouse.path(GOLD_FACT)) == files
