"""Tests that SQL table names resolve to the requested warehouse's committed tables, with their declared schemas."""

import pytest
from pyspark.errors import AnalysisException

from faultline import commands
from faultline.sources import metastore
from faultline.sources.warehouse import Warehouse
from faultline.tables import GOLD_ASSETS, SILVER_LOGS, Table
from tests.support import (
    assert_rows,
    make_assets_df,
    at,
    make_failure_row,
    make_silver_logs_df,
)


def test_switching_warehouses_updates_catalog_and_preserves_data_files(
    spark, warehouse, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    other_warehouse.replace_all(
        {
            SILVER_LOGS: make_silver_logs_df(spark, [make_failure_row(1)]),
            GOLD_ASSETS: make_assets_df(spark, [(1, "fan", "A")]),
        }
    )
    warehouse.replace(
        SILVER_LOGS, make_silver_logs_df(spark, [make_failure_row(2, at(days=1))])
    )
    for active_warehouse in (other_warehouse, warehouse):
        assert_rows(
            commands.sql(active_warehouse, f"SELECT * FROM {SILVER_LOGS.name}"),
            active_warehouse.read(SILVER_LOGS),
        )
    for name in ("gold.dm_assets", "dm_assets"):
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            commands.sql(warehouse, f"SELECT * FROM {name}")
    assert_rows(other_warehouse.read(SILVER_LOGS), [make_failure_row(1)])
    assert_rows(other_warehouse.read(GOLD_ASSETS), [(1, "fan", "A")])


def test_registration_does_not_drop_managed_table(spark, warehouse):
    table = Table("default.readings", {"id": "bigint"})
    spark.range(1).write.saveAsTable(table.name)
    warehouse.replace(table, spark.range(5))
    with pytest.raises(metastore.TableNameConflictError):
        metastore.register_tables(warehouse, [table])
    assert_rows(spark.table(table.name), [(0,)])
