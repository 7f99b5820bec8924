"""Tests that fact archiving and restatement never lose or duplicate rows, despite crashes or interleaved loads."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from faultline import cli, commands
from faultline.plans import gold, incremental, restatement, retention
from faultline.plans.retention import ARCHIVED_FACT, ARCHIVED_FAILURES
from faultline.sources.storage import Storage
from faultline.sources.warehouse import IncompleteTableError
from faultline.tables import GOLD_ASSETS, GOLD_FACT, SILVER_LOGS, SILVER_RELATION
from tests.support import (
    assert_rows,
    make_assets_df,
    at,
    list_data_files,
    make_failure_row,
    with_read_counter,
    make_relation_df,
    collect_sorted_rows,
    make_silver_logs_df,
    stopped_at,
    write_files,
)

LOGS = [
    make_failure_row(1),
    make_failure_row(1),
    (2, "INFO", 1.0, 1.0, at(days=1)),
    make_failure_row(3, at(days=1)),
    make_failure_row(1, at(days=2)),
    make_failure_row(4, at(days=3)),
    make_failure_row(1, None),
]
RELATION = [(10, 1), (20, 2), (None, 3)]
TUESDAY = at(days=1).date()
WEDNESDAY = at(days=2).date()


@pytest.fixture
def loaded(spark, warehouse):
    logs_df = make_silver_logs_df(spark, LOGS)
    relation_df = make_relation_df(spark, RELATION)
    fact_df = gold.build_fact(logs_df, relation_df)
    assets_df = make_assets_df(spark, [(10, "fan", "A")])
    warehouse.replace_all(
        {
            SILVER_LOGS: logs_df,
            SILVER_RELATION: relation_df,
            GOLD_ASSETS: assets_df,
            GOLD_FACT: fact_df,
        }
    )
    return warehouse


def export(folder, *lines):
    return write_files(folder, {"relation.csv": ["equipment_id,sensor_id", *lines]})


def build_fact_from_silver(warehouse):
    return gold.build_fact(warehouse.read(SILVER_LOGS), warehouse.read(SILVER_RELATION))


def assert_history_complete(warehouse, expected_archived_failures):
    assert_rows(
        warehouse.read(GOLD_FACT).union(warehouse.read(ARCHIVED_FACT)),
        build_fact_from_silver(warehouse),
    )
    assert_rows(warehouse.read(ARCHIVED_FAILURES), expected_archived_failures)


def test_incremental_archiving_preserves_retained_files_and_reports_skip_archived_facts(
    loaded,
):
    expected_answers = collect_sorted_rows(commands.answer(loaded))
    retained_files = {
        name
        for name in list_data_files(loaded.path(GOLD_FACT))
        if name >= f"log_date={WEDNESDAY}"
    }
    for day in (TUESDAY, WEDNESDAY, WEDNESDAY, TUESDAY):
        cli.main(["archive-fact", f"--warehouse={loaded.root}", f"--keep-from={day}"])
    assert_rows(
        retention.build_retention_report(loaded),
        [(10, 1, 2, 2, 2, 2), (20, 2, 0, 0, 1, 0), (None, 3, 0, 0, 1, 1)],
    )
    assert len(retained_files) == 2 and retained_files < list_data_files(
        loaded.path(GOLD_FACT)
    )

    # Corrupt the archived files so that any attempt to read them fails.
    for name in list_data_files(loaded.path(ARCHIVED_FACT)):
        Path(loaded.path(ARCHIVED_FACT), name).write_text("not Parquet")
    assert_rows(commands.answer(loaded), expected_answers)


@pytest.mark.parametrize(
    "step", [ARCHIVED_FACT, ARCHIVED_FAILURES, GOLD_FACT], ids=lambda table: table.name
)
def test_interrupted_archiving_blocks_reports_until_rerun(loaded, step):
    with stopped_at(
        Storage, "rename", lambda _, target: f"{step.name}/applied/" in target
    ):
        retention.archive_days(loaded, WEDNESDAY)
    with pytest.raises(IncompleteTableError):
        retention.get_failure_counts(loaded)
    retention.archive_days(loaded, WEDNESDAY)
    assert_history_complete(loaded, [(10, 1, 2), (None, 3, 1)])


def test_rebuilding_archived_partitions_does_not_duplicate_rows(spark, loaded):
    retention.archive_days(loaded, WEDNESDAY)
    incremental.catch_up(
        loaded, make_silver_logs_df(spark, [make_failure_row(1, at(hours=5))])
    )
    assert_history_complete(loaded, [(None, 3, 1)])
    retention.archive_days(loaded, WEDNESDAY)
    assert_history_complete(loaded, [(10, 1, 3), (None, 3, 1)])
    gold.load_fact(loaded)
    assert_history_complete(loaded, [])


def test_restatement_updates_history_for_added_removed_and_reassigned_sensors(
    spark, loaded, tmp_path
):
    relation_path = export(tmp_path / "new", "20,1", "30,4", "30,4")
    report_path = str(tmp_path / "report")
    cli.main(
        [
            "restate-fact",
            f"--warehouse={loaded.root}",
            f"--relation={relation_path}",
            f"--output={report_path}",
        ]
    )
    expected_changes = [
        (10, 4, 0, 4, 0, 4, 0),
        (20, 1, 4, 1, 4, 0, 4),
        (30, 0, 2, 0, 2, 0, 2),
        (None, 1, 0, 1, 0, 1, 0),
    ]
    assert_rows(spark.read.parquet(report_path), expected_changes)
    assert_rows(loaded.read(GOLD_FACT), build_fact_from_silver(loaded))


def test_reordered_relation_does_not_rewrite_files(loaded, tmp_path):
    original_files = list_data_files(loaded.path(GOLD_FACT))
    restatement.apply_relation(loaded, export(tmp_path / "same", ",3", "20,2", "10,1"))
    assert list_data_files(loaded.path(GOLD_FACT)) == original_files


@pytest.mark.parametrize("note", ["pending.json", "applied/"])
def test_interrupted_restatement_recovers_with_newer_export(loaded, tmp_path, note):
    with stopped_at(
        Storage, "rename", lambda _, target: f"{GOLD_FACT.name}/{note}" in target
    ):
        restatement.apply_relation(loaded, export(tmp_path / "first", "20,1", "20,2"))
    restatement.apply_relation(loaded, export(tmp_path / "second", "20,1", "30,2"))
    assert_rows(loaded.read(SILVER_RELATION), [(20, 1), (30, 2)])
    assert_rows(loaded.read(GOLD_FACT), build_fact_from_silver(loaded))


def test_restatement_restores_only_affected_archived_partitions(loaded, tmp_path):
    retention.archive_days(loaded, WEDNESDAY)
    report_df = restatement.apply_relation(
        loaded, export(tmp_path / "new", "20,1", "20,2", ",3")
    )
    assert_rows(
        report_df,
        [(10, 4, 0, 4, 0, 4, 0), (20, 1, 4, 0, 5, 0, 4), (None, 1, 0, 0, 1, 1, 1)],
    )
    assert_history_complete(loaded, [(None, 3, 1)])


def test_restatement_scans_logs_once_for_changed_sensors_and_once_for_join(
    spark, loaded, tmp_path
):
    read_counter = spark.sparkContext.accumulator(0)
    original_read = loaded.read

    def read_with_counter(table, days=None):
        return (
            with_read_counter(original_read(table, days), read_counter)
            if table is SILVER_LOGS
            else original_read(table, days)
        )

    loaded.read = read_with_counter
    restatement.apply_relation(
        loaded, export(tmp_path / "new", "20,1", "30,4")
    ).collect()
    assert read_counter.value == 2 * len(LOGS)


@pytest.mark.parametrize(
    "lines",
    [[], ["30,2", ",3"], ["10,1", "10,1", "20,", ",2", "30,3"]],
    ids=["empty", "undated facts only go", "repeats and nulls"],
)
def test_restatement_rewrites_partitions_with_only_deletes(loaded, tmp_path, lines):
    restatement.apply_relation(loaded, export(tmp_path / "new", *lines))
    assert_rows(loaded.read(GOLD_FACT), build_fact_from_silver(loaded))


def test_restatement_deletes_changed_sensor_facts_for_dates_missing_from_silver(
    spark, loaded, tmp_path
):
    loaded.replace(
        SILVER_LOGS, make_silver_logs_df(spark, [*LOGS[:4], make_failure_row(None)])
    )
    restatement.apply_relation(loaded, export(tmp_path / "new", "20,1", "20,2", ",3"))
    assert_rows(loaded.read(GOLD_FACT), build_fact_from_silver(loaded))


def test_restatement_does_not_stage_second_copy_of_rewritten_partitions(
    loaded, tmp_path
):
    with stopped_at(
        Storage, "rename", lambda _, target: f"{GOLD_FACT.name}/applied/" in target
    ):
        restatement.apply_relation(
            loaded, export(tmp_path / "new", "20,1", "20,1", "20,2", ",3", "30,")
        )
    assert not list(Path(loaded.root, "_changes", GOLD_FACT.name).rglob("log_date=*"))


def test_write_failure_during_rewrite_leaves_existing_facts_readable(loaded):
    failing_df = loaded.read(GOLD_FACT, [TUESDAY]).withColumn(
        "asset_id", F.raise_error("planned failure")
    )
    with pytest.raises(Exception, match="planned failure"):
        loaded.rewrite_partitions(GOLD_FACT, failing_df, [TUESDAY])
    assert not loaded.is_half_swapped(GOLD_FACT)
    assert_rows(loaded.read(GOLD_FACT), build_fact_from_silver(loaded))


@pytest.mark.parametrize(
    "recalled", [False, True], ids=["archive stays", "recall begun meanwhile"]
)
def test_restatement_recovers_partition_lost_during_swap(loaded, tmp_path, recalled):
    retention.archive_days(loaded, TUESDAY)
    relation_path = export(tmp_path / "new", "10,1", "30,2", ",3")
    with stopped_at(
        Storage, "rename", lambda _, target: f"{GOLD_FACT.name}/pending.json" in target
    ):
        restatement.apply_relation(loaded, relation_path)
    # Simulate a partial swap: the partition's old files are deleted, but its new files are not yet in place.
    loaded._empty_partitions(GOLD_FACT, [f"log_date={TUESDAY}"])
    with pytest.raises(IncompleteTableError):
        loaded.read(GOLD_FACT)
    if recalled:
        with pytest.raises(IncompleteTableError):
            retention.restore_archived_days(loaded, loaded.read(SILVER_LOGS))
    restatement.apply_relation(loaded, relation_path)
    assert_history_complete(loaded, [] if recalled else [(10, 1, 2)])
