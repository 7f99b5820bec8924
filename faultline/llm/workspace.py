"""Intermediate tables in the shared folder. They outlive executors, and go as soon as nothing needs them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from faultline.sources.scratch import (
    materialize,
    new_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from faultline.sources.storage import Storage

# In force while a table is being written, and restored afterwards.
STEP_SPARK_CONF = {
    # Shuffle files otherwise stay until a garbage collection, and a corpus-sized one per step soon fills the disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks work on a few megabytes at a time, so larger batches would only take up memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(rows: DataFrame) -> DataFrame:
    """Write rows to a table and read them from there. Spark frees the shuffle files that led to them."""
    with _override_spark_conf(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`store`, but the table goes once the block has succeeded. What the block itself stores stays."""
    spark = rows.sparkSession
    parent = f"{get_shared_folder(spark)}/faultline"
    with Storage(spark, parent).staging_folder(parent) as folder:
        with _override_spark_conf(spark):
            rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator run at once, keep its result as a table, and drop the tables that it stored on the way."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = new_scratch_folder(spark, operator.__name__.lstrip("_"))
        with scratch_scope(spark), _override_spark_conf(spark):
            result = operator(rows, *args, **kwargs)
            result.write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in STEP_SPARK_CONF}
    try:
        for name, value in STEP_SPARK_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
