"""Definitions of the five core warehouse tables. Jobs declare auxiliary tables in their own modules."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: qualified name (``layer.name``), ordered schema and partition column.

    If ``day_of`` is set, the partition column is the date of that timestamp column and is not listed in ``columns``.
    If ``combine`` is set, the files hold appended partial results, and that function merges any collection of
    them into final rows. Its output must be valid input for another merge.
    """

    name: str
    columns: dict[str, str]
    partition_by: str | None = None
    day_of: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def layer(self) -> str:
        """The layer prefix of the table name."""
        return self.name.partition(".")[0]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def stored_ddl(self) -> str:
        """The DDL schema, including any derived partition column."""
        return f"{self.ddl}, {self.partition_by} date" if self.day_of else self.ddl

    @property
    def partition_type(self) -> str:
        """The data type of the partition column."""
        return "date" if self.day_of else self.columns[self.partition_by]

    def partition(self) -> Column:
        """Return the column expression for a row's partition value."""
        return (
            F.col(self.day_of or self.partition_by)
            .cast(self.partition_type)
            .alias(self.partition_by)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.select(
            *(
                F.col(column).cast(data_type)
                for column, data_type in self.columns.items()
            )
        )


SILVER_LOGS = Table(
    "silver.tbl_equipment_failure_sensors",
    {
        "sensor_code": "bigint",
        "log_type": "string",
        "temperature": "double",
        "vibration": "double",
        "log_datetime": "timestamp_ntz",
    },
    partition_by="log_date",
    day_of="log_datetime",
)

SILVER_RELATION = Table(
    "silver.tbl_equipment_sensors_relation",
    {"equipment_id": "bigint", "sensor_id": "bigint"},
)

SILVER_EQUIPMENTS = Table(
    "silver.tbl_equipments",
    {"equipment_id": "bigint", "name": "string", "group_name": "string"},
)

GOLD_ASSETS = Table(
    "gold.dm_assets",
    {"asset_id": "bigint", "name": "string", "group_name": "string"},
)

GOLD_FACT = Table(
    "gold.fact_sensor_log",
    {
        "sensor_id": "bigint",
        "asset_id": "bigint",
        "temperature": "decimal(10,3)",
        "vibration": "decimal(10,3)",
        "log_type": "string",
        "log_datetime": "timestamp_ntz",
        "log_date": "date",
    },
    partition_by="log_date",
)

WAREHOUSE_TABLES = (
    SILVER_LOGS,
    SILVER_RELATION,
    SILVER_EQUIPMENTS,
    GOLD_ASSETS,
    GOLD_FACT,
)
