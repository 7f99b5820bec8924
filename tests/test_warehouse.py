"""Test that warehouse tables stay consistent when a job is interrupted at any point."""

import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from faultline.quality.schema_audit import SchemaMismatchError, audit_tables
from faultline.sources import scratch
from faultline.sources.storage import Storage
from faultline.sources.warehouse import TableChange, IncompleteTableError, Warehouse
from faultline.tables import Table
from tests.support import assert_rows, list_data_files, make_df, stopped_at

COUNTS_TABLE = Table("gold.counts", {"n": "bigint", "day": "date"}, partition_by="day")
MONDAY = datetime.date(2024, 3, 4)
TUESDAY = datetime.date(2024, 3, 5)
STORED_ROWS = [(1, MONDAY), (2, TUESDAY), (3, None)]


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(COUNTS_TABLE, make_df(spark, COUNTS_TABLE.ddl, STORED_ROWS))
    return warehouse


def add_ten(warehouse, change_id=None, days=(MONDAY, None)):
    def build_change():
        return TableChange(
            warehouse.read(COUNTS_TABLE, days).withColumn("n", F.col("n") + 10), days
        )

    warehouse.change(COUNTS_TABLE, build_change, change_id)


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(spark, filled):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert_rows(
        Warehouse(session, filled.root).store(
            COUNTS_TABLE, make_df(session, COUNTS_TABLE.ddl, [(9, MONDAY)])
        ),
        [(9, MONDAY)],
    )


def make_failing_df(spark):
    return spark.range(4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('disk full'), id) n", "null day"
    )


@pytest.mark.parametrize(
    "table",
    [COUNTS_TABLE, Table("gold.unpartitioned", COUNTS_TABLE.columns)],
    ids=lambda table: table.name,
)
def test_failed_replace_keeps_existing_table_readable_and_writable(
    spark, warehouse, table
):
    warehouse.replace(table, make_df(spark, table.ddl, STORED_ROWS))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(table, make_failing_df(spark), arranged=True)
    assert_rows(warehouse.read(table), STORED_ROWS)
    warehouse.append(table, make_df(spark, table.ddl, STORED_ROWS[:1]))
    assert_rows(warehouse.read(table), STORED_ROWS + STORED_ROWS[:1])
    assert_rows(
        warehouse.store(table, make_df(spark, table.ddl, STORED_ROWS[1:])),
        STORED_ROWS[1:],
    )


def test_previously_unpartitioned_table_is_fully_replaced(spark, warehouse):
    warehouse.replace(
        Table(COUNTS_TABLE.name, COUNTS_TABLE.columns),
        make_df(spark, COUNTS_TABLE.ddl, STORED_ROWS),
    )
    assert_rows(
        warehouse.store(
            COUNTS_TABLE, make_df(spark, COUNTS_TABLE.ddl, STORED_ROWS[:1])
        ),
        STORED_ROWS[:1],
    )
    assert len(list_data_files(warehouse.path(COUNTS_TABLE))) == 1


def test_read_raises_after_failed_initial_write(spark, warehouse):
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(COUNTS_TABLE, make_failing_df(spark), arranged=True)
    with pytest.raises(IncompleteTableError):
        warehouse.read(COUNTS_TABLE)


def test_updates_to_partially_replaced_table_are_rejected(spark, filled):
    df = make_df(spark, COUNTS_TABLE.ddl, STORED_ROWS[:1])
    with stopped_at(Warehouse, "_empty_partitions"):
        filled.replace(COUNTS_TABLE, df)
    for update in (
        filled.append,
        filled.replace_partitions,
        lambda table, _: filled.ensure(table),
    ):
        with pytest.raises(IncompleteTableError):
            update(COUNTS_TABLE, df)
    assert_rows(filled.store(COUNTS_TABLE, df), STORED_ROWS[:1])


def test_append_interrupted_between_files_completes_exactly_once_on_retry(
    spark, filled
):
    df = make_df(spark, COUNTS_TABLE.ddl, STORED_ROWS)
    with stopped_at(Storage, "rename", lambda _, target: f"day={TUESDAY}" in target):
        filled.append(COUNTS_TABLE, df, change_id="again")
    assert not filled.is_finished(COUNTS_TABLE)
    for _ in range(2):
        filled.append(COUNTS_TABLE, df, change_id="again")
    assert_rows(filled.read(COUNTS_TABLE), STORED_ROWS * 2)


def test_change_rewrites_only_target_partitions_and_is_idempotent(filled):
    tuesday_files = {
        name
        for name in list_data_files(filled.path(COUNTS_TABLE))
        if str(TUESDAY) in name
    }
    for _ in range(2):
        add_ten(filled, "first")
    assert_rows(filled.read(COUNTS_TABLE), [(11, MONDAY), (2, TUESDAY), (13, None)])
    assert tuesday_files < list_data_files(filled.path(COUNTS_TABLE))
    assert not list_data_files(f"{filled.root}/_changes")


def test_change_can_truncate_partitions(filled):
    filled.change(
        COUNTS_TABLE,
        lambda: TableChange(
            filled.read(COUNTS_TABLE, [MONDAY]), [MONDAY, TUESDAY, None]
        ),
    )
    assert_rows(filled.read(COUNTS_TABLE), [(1, MONDAY)])


def test_change_interrupted_before_journaling_keeps_existing_rows(filled):
    with stopped_at(Storage, "write_note"):
        add_ten(filled, "first")
    assert_rows(filled.read(COUNTS_TABLE), STORED_ROWS)


def test_change_interrupted_after_journaling_is_completed_by_next_writer(spark, filled):
    with stopped_at(Storage, "rename", lambda _, target: "/applied/" in target):
        add_ten(filled, "first")
    with pytest.raises(IncompleteTableError):
        filled.read(COUNTS_TABLE)

    restarted = Warehouse(spark, filled.root)
    add_ten(restarted, "first")
    assert_rows(restarted.read(COUNTS_TABLE), [(11, MONDAY), (2, TUESDAY), (13, None)])


def test_schema_audit_reports_all_mismatched_columns(spark, tmp_path):
    table = Table("gold.assets", {"asset_id": "bigint", "name": "string"})
    make_df(spark, "asset_id int, tag string", [(1, "a")]).write.parquet(
        str(tmp_path / "assets")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="extra column tag.*asset_id as int instead.*lacks the column name",
    ):
        audit_tables(spark, {table: str(tmp_path / "assets")})


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_scope_exit(spark):
    unscoped_file = Path(
        scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
    )
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_get_shared_folder_raises_without_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
