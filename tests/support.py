"""Shared test helpers for building small tables, querying DuckDB and comparing results."""

import datetime
import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from faultline.sources.dataset import INPUT_SCHEMAS
from faultline.tables import GOLD_ASSETS, SILVER_LOGS, SILVER_RELATION

# A Monday. DST starts the following Sunday in the test time zone, skipping from 2:00 to 3:00.
START = datetime.datetime(2024, 3, 4)
# The timestamp a gateway reports after a clock reset.
CLOCK_RESET = datetime.datetime(2000, 1, 1)


def at(**offset: float) -> datetime.datetime:
    """Return START plus the given ``timedelta`` offset."""
    return START + datetime.timedelta(**offset)


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_silver_logs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (sensor_code, log_type, temperature, vibration, log_datetime) rows."""
    return make_df(spark, SILVER_LOGS.ddl, rows)


def make_failure_row(
    sensor: int | None, timestamp: datetime.datetime | None = START
) -> tuple:
    """Build a silver log row for a failure, with placeholder measurements."""
    return (sensor, "ERROR", 1.0, 1.0, timestamp)


def make_relation_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Rows of (equipment_id, sensor_id)."""
    return make_df(spark, SILVER_RELATION.ddl, rows)


def make_assets_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (asset_id, name, group_name) rows."""
    return make_df(spark, GOLD_ASSETS.ddl, rows)


def make_log_line(
    timestamp="2024-03-04 1:02:03",
    log_type="ERROR",
    sensor=1,
    temperature="20.5",
    vibration="-3",
) -> str:
    return f"[{timestamp}]\t{log_type}\tsensor[{sensor}]:\t(temperature\t{temperature}, vibration\t{vibration})"


def make_archive_rows(
    file_name: str, lines: Iterable[str], *extra_values
) -> list[tuple]:
    """Convert the lines of one file to archive rows."""
    return [
        (file_name, line_no, line, *extra_values)
        for line_no, line in enumerate(lines, start=1)
    ]


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files with the given names and lines, and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def list_data_files(folder: str) -> set[str]:
    """Return the relative paths of all Parquet files under ``folder``."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopped_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to raise :class:`SimulatedCrash` if its arguments satisfy ``when``; expect the block to fail."""
    original_method = getattr(owner, method)

    def inject_crash(self, *args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped by the test")
        return original_method(self, *args, **kwargs)

    with mock.patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def write_dataset(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the input tables as Parquet and return the directory path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def run_duckdb(folder: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as a list of tuples in deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=lambda row: tuple(map(_sort_key, row)))


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates. Only doubles may differ, within ``tolerance``."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} instead of {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> int:
    """Assert that the schema and rows match DuckDB's result for ``sql``, and return the row count."""
    expected = run_duckdb(folder, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString(), (
        result_df.schema,
        expected_schema,
    )
    assert_rows(result_df, expected)
    return expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is read."""

    def count_row() -> bool:
        read_counter.add(1)
        return True

    return df.where(F.udf(count_row, "boolean").asNondeterministic()())


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1,) if value != value else (2, value)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
