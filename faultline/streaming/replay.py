"""Replay a dataset through a streaming job, for backfills or testing.

Rows are moved into the stream's input directory one batch at a time. After each batch the job restarts from its
checkpoint, processes the new data, and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.sources import archive, raw_files
from faultline.sources.dataset import Dataset
from faultline.sources.scratch import new_scratch_folder, scratch_scope
from faultline.sources.storage import Storage
from faultline.streaming.batches import run_available_now

NUM_BATCHES = 3

Job = Callable[[DataFrame], DataStreamWriter]


def replay_log_files(
    dataset: Dataset, job: Job, num_batches: int = NUM_BATCHES
) -> None:
    """Replay the archived files as text, in arrival order. The job receives log file lines as ``raw_line``."""
    spark = dataset.spark
    with scratch_scope(spark):
        lines = archive.with_landing_batch(dataset.read("log_lines"), num_batches)
        staging_dir = archive.restore_files(
            lines, new_scratch_folder(spark, "waves"), subfolders=("wave",)
        )
        _replay_batches(
            spark,
            staging_dir,
            num_batches,
            lambda path: job(raw_files.watch_log_lines(spark, path)),
        )


def replay_log_lines(
    dataset: Dataset, job: Job, num_batches: int = NUM_BATCHES
) -> None:
    """Replay the archived log lines in arrival order. The job receives ``raw_line`` and ``landed_at``."""
    with scratch_scope(dataset.spark):
        lines = archive.with_landing_batch(dataset.log_lines, num_batches)
        _replay_rows(lines.select("raw_line", "landed_at", "wave"), job, num_batches)


def replay_silver_logs(
    dataset: Dataset, job: Job, num_batches: int = NUM_BATCHES
) -> None:
    """Replay the silver logs, batched by row index within their source files."""
    logs = dataset.logs.select("*", "_metadata.row_index")
    max_rows_per_file = logs.agg(F.max("row_index") + 1).scalar()
    batch_index = F.floor(F.col("row_index") * num_batches / max_rows_per_file)
    with scratch_scope(dataset.spark):
        _replay_rows(
            logs.withColumn("wave", batch_index).drop("row_index"), job, num_batches
        )


def _replay_rows(df: DataFrame, job: Job, num_batches: int) -> None:
    spark = df.sparkSession
    schema = df.drop("wave").schema
    staging_dir = new_scratch_folder(spark, "waves")
    df.write.partitionBy("wave").parquet(staging_dir)
    _replay_batches(
        spark,
        staging_dir,
        num_batches,
        lambda path: job(spark.readStream.schema(schema).parquet(path)),
    )


def _replay_batches(
    spark: SparkSession,
    staging_dir: str,
    num_batches: int,
    build_writer: Callable[[str], DataStreamWriter],
) -> None:
    """Move the staged batches into a new input directory one at a time, running the job to completion after each."""
    input_dir = new_scratch_folder(spark, "inbox")
    storage = Storage(spark, input_dir)
    for partition in (f"wave={batch_index}" for batch_index in range(num_batches)):
        if storage.exists(f"{staging_dir}/{partition}"):
            storage.rename(f"{staging_dir}/{partition}", f"{input_dir}/{partition}")
        run_available_now(build_writer(f"{input_dir}/*"))
