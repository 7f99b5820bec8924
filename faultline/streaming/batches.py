"""Run streaming queries and compact the small files that their micro-batches append."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.sources.scratch import scratch_scope
from faultline.sources.warehouse import TableChange, Warehouse
from faultline.tables import Table

COMPACT_EVERY = 64
# A partition is compacted when it has at least MANY_FILES files smaller than SMALL_FILE_BYTES.
MANY_FILES = 8
SMALL_FILE_BYTES = 8 * 1024 * 1024


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def create_batch_writer(
    df: DataFrame,
    warehouse: Warehouse,
    tables: list[Table],
    update_tables: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Create a writer that calls ``update_tables`` with each micro-batch and its name.

    The first table determines the checkpoint location. Batch names sort in batch order. After an interruption,
    Spark replays the last batch under the same name. Scratch files are deleted after each successful batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            update_tables(batch_df, f"batch-{batch_id:010}")
            if (batch_id + 1) % COMPACT_EVERY == 0:
                for table in tables:
                    if table.combine:
                        compact_partitions(warehouse, table)

    for table in tables:
        warehouse.ensure(table)
    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.stream_checkpoint(tables[0])
    )


def compact_partitions(warehouse: Warehouse, table: Table) -> None:
    """Rewrite the partitions that have accumulated small files, without changing query results."""

    def build_change() -> TableChange:
        counts = (
            warehouse.list_files(table)
            .filter(F.col("bytes") < SMALL_FILE_BYTES)
            .groupBy(table.partition_by)
            .count()
        )
        partitions_to_compact = [
            partition
            for partition, file_count in counts.collect()
            if file_count >= MANY_FILES
        ]
        return TableChange(
            warehouse.read(table, partitions_to_compact), partitions_to_compact
        )

    warehouse.change(table, build_change)
