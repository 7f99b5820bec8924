"""Register warehouse tables in the session catalog so that SQL can query them by name: ``gold.fact_sensor_log``."""

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from faultline.sources.warehouse import Warehouse
from faultline.tables import WAREHOUSE_TABLES, Table

# All sessions in a process share one catalog, whose table names can point to only one warehouse at a time.
_CATALOG_LOCK = threading.RLock()


class TableNameConflictError(RuntimeError):
    """The catalog already has a table with this name that other consumers may depend on."""


def register_tables(
    warehouse: Warehouse, tables: Iterable[Table] = WAREHOUSE_TABLES
) -> list[str]:
    """Register fully committed tables with their declared schemas, one database per layer, and return their names.

    Call this again after a load so that the catalog picks up new files and partitions. A table partitioned by the
    date of one of its columns is registered as a view over ``NAME_by_day``, which also exposes the partition column.

    In Spark's in-memory catalog, entries from another warehouse are replaced. In a persistent metastore, that is an
    error. Only catalog entries are ever dropped, never data files.
    """
    with _CATALOG_LOCK:
        return [table.name for table in tables if _register_table(warehouse, table)]


@contextmanager
def tables_by_name(warehouse: Warehouse) -> Iterator[SparkSession]:
    """Yield the session with tables registered under qualified and unqualified names, holding the catalog lock."""
    with _CATALOG_LOCK:
        registered = register_tables(warehouse)
        for table in WAREHOUSE_TABLES:
            short_name = table.name.partition(".")[2]
            if table.name in registered:
                warehouse.read(table).createOrReplaceTempView(short_name)
            else:
                warehouse.spark.catalog.dropTempView(short_name)
        yield warehouse.spark


def _register_table(warehouse: Warehouse, table: Table) -> bool:
    spark = warehouse.spark
    folder = warehouse.path(table)
    is_finished = warehouse.is_finished(table)
    name = f"{table.name}_by_day" if table.day_of else table.name
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        location_differs = existing_table.description != folder
        is_persistent = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        if existing_table.tableType != "EXTERNAL" or (
            location_differs and is_persistent
        ):
            raise TableNameConflictError(
                f"{name} is already declared, and not for {folder}"
            )
        if location_differs or not is_finished:
            spark.sql(f"DROP TABLE {name}")
    if is_finished:
        _create_catalog_entry(warehouse, table, name)
    return is_finished


def _create_catalog_entry(warehouse: Warehouse, table: Table, name: str) -> None:
    spark = warehouse.spark
    folder = warehouse.path(table)
    partition_clause = (
        f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
    )
    definition = f"{name} ({table.stored_ddl}) USING parquet {partition_clause}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {table.layer} LOCATION :layer",
        {"layer": folder.rpartition("/")[0]},
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {definition} LOCATION :folder COMMENT :folder",
        {"folder": folder},
    )
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    if name != table.name:
        spark.sql(
            f"CREATE OR REPLACE VIEW {table.name} AS SELECT {', '.join(table.columns)} FROM {name}"
        )
