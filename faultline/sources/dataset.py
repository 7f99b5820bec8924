"""A data folder of silver tables and archived raw files, each stored as ``NAME.parquet``.

A warehouse root is also a valid data folder, in which case the warehouse's silver tables are read.
"""

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.operators.joins import filter_by_keys
from faultline.sources.raw_files import LOG_SUFFIX
from faultline.sources.scratch import materialize
from faultline.sources.storage import Storage
from faultline.sources.warehouse import Warehouse
from faultline.tables import SILVER_EQUIPMENTS, SILVER_LOGS, SILVER_RELATION

SILVER_INPUTS = {
    "sensor_logs": SILVER_LOGS,
    "equipment_sensors": SILVER_RELATION,
    "equipments": SILVER_EQUIPMENTS,
}

_ARCHIVED_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"

INPUT_SCHEMAS = {name: table.ddl for name, table in SILVER_INPUTS.items()} | {
    "relation_snapshots": f"snapshot_date date, {SILVER_RELATION.ddl}",
    "log_lines": f"{_ARCHIVED_LINES_SCHEMA}, landed_at timestamp_ntz",
    "relation_csv_lines": _ARCHIVED_LINES_SCHEMA,
    "equipment_json_lines": _ARCHIVED_LINES_SCHEMA,
    "equipment_json_arrays": "file_name string, raw_json string",
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables of a data folder with their declared schemas, and ingests raw data into its archive."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table in :data:`INPUT_SCHEMAS`."""
        if name in SILVER_INPUTS and self._warehouse:
            return self._warehouse.path(SILVER_INPUTS[name])
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table listed in :data:`INPUT_SCHEMAS`."""
        if name in SILVER_INPUTS and self._warehouse:
            return self._warehouse.read(SILVER_INPUTS[name])
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite an archived export with its latest version."""
        df.select(StructType.fromDDL(INPUT_SCHEMAS[name]).names).write.mode(
            "overwrite"
        ).parquet(self.path(name))

    def add_log_lines(self, lines: DataFrame) -> None:
        """Idempotently append the lines that are not yet archived, keyed by file name and line number."""
        path = self.path("log_lines")
        join_keys = ["file_name", "line_no"]
        if Storage(self.spark, path).exists(path):
            lines = materialize(lines)
            existing_lines = filter_by_keys(
                self.read("log_lines"),
                lines.select("file_name").distinct(),
                "file_name",
            )
            lines = lines.join(existing_lines, join_keys, "left_anti")
        lines.write.mode("append").parquet(path)

    def add_relation_snapshot(self, day: datetime.date) -> None:
        """Save the current relation as the snapshot for ``day``, overwriting any existing snapshot for that day."""
        writer = self.relation.withColumn(
            "snapshot_date", F.lit(day)
        ).write.partitionBy("snapshot_date")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path("relation_snapshots")
        )

    @property
    def logs(self) -> DataFrame:
        """The silver sensor logs table."""
        return self.read("sensor_logs")

    @property
    def relation(self) -> DataFrame:
        """The silver table that maps sensors to equipment."""
        return self.read("equipment_sensors")

    @property
    def equipments(self) -> DataFrame:
        """The silver equipment table."""
        return self.read("equipments")

    @property
    def log_lines(self) -> DataFrame:
        """The archived lines of log files, excluding other files such as incomplete ``.log.tmp`` transfers."""
        return self.read("log_lines").filter(F.col("file_name").endswith(LOG_SUFFIX))

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.folder)
        return (
            warehouse
            if warehouse.storage.exists(f"{warehouse.root}/{SILVER_LOGS.layer}")
            else None
        )
