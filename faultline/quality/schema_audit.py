"""Validate stored tables against their declared schemas and profile every column."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources.storage import Storage
from faultline.tables import Table


class SchemaMismatchError(ValueError):
    """A stored table has missing, extra or mistyped columns."""


def audit_tables(spark: SparkSession, locations: Mapping[Table, str]) -> DataFrame:
    """Return one profile row per column, or raise :class:`SchemaMismatchError` on any schema mismatch."""
    stored = {
        table: _read_with_inferred_schema(spark, table, location)
        for table, location in locations.items()
    }
    mismatches = [
        mismatch
        for table, df in stored.items()
        for mismatch in find_schema_mismatches(table, df)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return reduce(
        DataFrame.unionByName,
        (profile_columns(table.name, df) for table, df in stored.items()),
    )


def find_schema_mismatches(table: Table, df: DataFrame) -> list[str]:
    """Return an error message for each missing, extra or mistyped column. Column order is ignored."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{table.name} has the extra column {column}"
        for column in actual_types
        if column not in table.columns
    ]
    for column, expected_type in table.columns.items():
        if column not in actual_types:
            errors.append(f"{table.name} lacks the column {column}")
        elif actual_types[column] != expected_type:
            errors.append(
                f"{table.name} stores {column} as {actual_types[column]} instead of {expected_type}"
            )
    return errors


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count and exact distinct count.

    Each column is scanned and aggregated separately. On a columnar table this reads the same bytes as a single
    pass, and avoids the Expand step (one copy of every row per column) that multiple distinct counts would need.
    """
    profiles = (
        df.groupBy(column)
        .count()
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.isnull(column), F.col("count")))).alias(
                "null_count"
            ),
            F.count(column).alias("distinct_count"),
        )
        for column, data_type in df.dtypes
    )
    return reduce(DataFrame.union, profiles)


def _read_with_inferred_schema(
    spark: SparkSession, table: Table, location: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, using declared types where none can be inferred."""
    declared_df = spark.read.schema(table.ddl).parquet(location).select(*table.columns)
    if table.partition_by and _has_no_files(spark, location):
        return declared_df
    inferred_df = spark.read.parquet(location, mergeSchema=True)
    if table.day_of and Storage(spark, location).count_matches(
        f"{location}/{table.partition_by}=*"
    ):
        return inferred_df.drop(table.partition_by)
    if dict(inferred_df.dtypes).get(table.partition_by) == "void":
        return inferred_df.withColumn(
            table.partition_by, F.lit(None).cast(table.partition_type)
        )
    return inferred_df


def _has_no_files(spark: SparkSession, location: str) -> bool:
    return spark.read.load(
        location, format="binaryFile", recursiveFileLookup=True
    ).isEmpty()
