"""The warehouse: plain Parquet tables under ``root/layer/name``, with one writer per table at a time."""

import datetime
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.session import run_concurrently
from faultline.sources.scratch import new_scratch_folder
from faultline.sources.storage import Storage
from faultline.tables import Table

Partition = datetime.date | int | str | None

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteTableError(RuntimeError):
    """The table was never written, or its last write has not completed."""


class StreamOwnedTableError(RuntimeError):
    """Batch jobs cannot share a streaming sink, because readers see only the files in Spark's metadata log."""


@dataclass(frozen=True)
class TableChange:
    """The new contents of the listed partitions, or of an entire unpartitioned table.

    ``arranged`` means that the rows are already partitioned across tasks to match the desired file layout.
    """

    rows: DataFrame
    partitions: Collection[Partition] = ()
    arranged: bool = False


def get_partition_values(df: DataFrame, table: Table) -> list[Partition]:
    """Return the table's distinct partition values in ``df``: one per day, week or shard."""
    return [value for (value,) in df.select(table.partition()).distinct().collect()]


def isin_null_safe(column: Column, partitions: Collection[Partition]) -> Column:
    """Build an ``isin`` predicate that also matches null if ``partitions`` contains None."""
    is_listed = column.isin([value for value in partitions if value is not None])
    return is_listed | column.isNull() if None in partitions else is_listed


def is_appended_by(change_id: str) -> Column:
    """Return whether a row being read from a table was added by the append with this ``change_id``."""
    return F.col("_metadata.file_name").startswith(f"{change_id}.")


class Warehouse:
    """Reads and writes tables so that an interrupted job never exposes inconsistent data to readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.storage = Storage(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{table.name.replace('.', '/')}"

    def is_finished(self, table: Table) -> bool:
        """Return whether a batch or streaming write has committed the table and no change is partially applied."""
        committed = self.storage.exists(
            f"{self.path(table)}/_SUCCESS"
        ) or self._is_stream_sink(table)
        if not committed or self.storage.exists(self._pending(table)):
            return False
        old_files = self.storage.read_note(self._replacing(table))
        return old_files is None or old_files == self._first_files(table)

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a fully committed table, optionally restricted to the given partitions."""
        parts = self.read_parts(table, partitions)
        return table.conform(table.combine(parts)) if table.combine else parts

    def read_parts(
        self, table: Table, partitions: Collection[Partition] | Column | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return the rows as stored, uncombined. ``partitions`` may also be a predicate."""
        self._require_finished(table)
        df = self.spark.read.schema(table.stored_ddl).parquet(self.path(table))
        if isinstance(partitions, Column):
            df = df.filter(partitions)
        elif partitions is not None:
            df = df.filter(isin_null_safe(F.col(table.partition_by), partitions))
        return df.select(*table.columns)

    def list_files(self, table: Table) -> DataFrame:
        """List a partitioned table's data files with their partition and size in ``bytes``, without opening them."""
        files = self.spark.read.load(
            self.path(table), format="binaryFile", recursiveFileLookup=True
        )
        raw_partition = F.regexp_extract(
            "path", f"/{table.partition_by}=([^/]*)/[^/]*$", 1
        )
        partition = F.nullif(raw_partition, F.lit(_NULL_PARTITION)).cast(
            table.partition_type
        )
        return files.select(
            partition.alias(table.partition_by), "path", F.col("length").alias("bytes")
        )

    def replace(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite a table with data that is not derived from it. If the write fails, the old rows stay readable.

        Spark writes the partitions once to a staging folder and swaps them in when all are complete. A journal entry
        of the old files shows afterwards whether an interruption happened before or during that swap.
        """
        self.recover(table)
        has_unpartitioned_files = table.partition_by and self.storage.count_matches(
            f"{self.path(table)}/*.parquet"
        )
        if (
            not self.is_finished(table)
            or self._is_stream_sink(table)
            or has_unpartitioned_files
        ):
            _build_writer(table, df, arranged).mode("overwrite").parquet(
                self.path(table)
            )
        elif not table.partition_by:
            self.change(table, lambda: TableChange(df))
        else:
            old_files = self._first_files(table)
            self.storage.write_note(self._replacing(table), old_files)
            _overwrite_partitions(_build_writer(table, df, arranged), self.path(table))
            stale_files = old_files.items() & self._first_files(table).items()
            self._empty_partitions(table, [folder for folder, _ in stale_files])
        self._close_replacement(table)

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, table, df) for table, df in dfs_by_table.items()),
        )

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(table, df)
        return self.read(table)

    def append(
        self,
        table: Table,
        df: DataFrame,
        arranged: bool = False,
        change_id: str | None = None,
    ) -> None:
        """Atomically append rows as new files. Passing a ``change_id`` makes the append idempotent.

        The files are staged and then moved into the table; use :func:`is_appended_by` to identify their rows.
        """
        self._open_for_update(table)
        if not self._is_applied(table, change_id):
            self._stage_and_apply(
                table, TableChange(df, arranged=arranged), change_id, appends=True
            )

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from the table.

        Other partitions keep their files. To recover from an interruption, retry the same call.
        """
        self._open_for_update(table)
        _overwrite_partitions(
            _build_writer(table, df, arranged=False), self.path(table)
        )

    def rewrite_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite the listed partitions, writing the data only once. ``df`` may be derived from the table itself.

        If the write fails, the old rows stay readable. Unlike :meth:`change`, this keeps no staged copy to recover an
        interrupted swap from, so use it only for tables that can be rebuilt; see :meth:`is_half_swapped`.
        """
        self._open_for_update(table)
        if not partitions:
            return
        old_files = self._first_files(table)
        self.storage.write_note(self._replacing(table), old_files)
        _overwrite_partitions(
            _build_writer(table, df, arranged=False), self.path(table)
        )
        unchanged_files = dict(old_files.items() & self._first_files(table).items())
        stale_partitions = [
            value
            for value in partitions
            if _partition_folder(table, value) in unchanged_files
        ]
        self._stage_and_apply(
            table,
            TableChange(df.limit(0), stale_partitions),
            change_id=None,
            appends=False,
        )
        self._close_replacement(table)

    def is_half_swapped(self, table: Table) -> bool:
        """Return whether a partition swap was interrupted. If so, the table is unreadable until it is replaced."""
        old_files = self.storage.read_note(self._replacing(table))
        return old_files is not None and old_files != self._first_files(table)

    def append_stream(self, table: Table, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row of a stream to the table exactly once, even across restarts."""
        if self.storage.exists(self.path(table)) and not self._is_stream_sink(table):
            raise StreamOwnedTableError(
                f"{table.name} was loaded by a batch job; a stream would hide its rows"
            )
        writer = _spread(table, _to_storage_schema(table, df)).writeStream.format(
            "parquet"
        )
        if table.partition_by:
            writer = writer.partitionBy(table.partition_by)
        return writer.options(
            path=self.path(table), checkpointLocation=self.stream_checkpoint(table)
        )

    def stream_checkpoint(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.root}/_streams/{table.name}"

    def ensure(self, table: Table) -> None:
        """Prepare a table for an incremental job: complete any pending change, or create it empty if it is missing."""
        self.recover(table)
        if not self.storage.exists(self.path(table)):
            temp_path = f"{self._journal(table)}/new-{uuid.uuid4().hex}"
            self.storage.write_note(f"{temp_path}/_SUCCESS", {})
            self.storage.rename(temp_path, self.path(table))
        self._require_finished(table)

    def change(
        self,
        table: Table,
        build_change: Callable[[], TableChange],
        change_id: str | None = None,
    ) -> None:
        """Rewrite a table, or some of its partitions, with rows that may be derived from the table itself.

        Overwriting is not atomic, so the rows are first staged and journaled as pending. From then on the
        change is durable: if this process crashes, the table's next writer completes it. A change with a
        ``change_id`` is applied only once, however often it is retried.
        """
        self._open_for_update(table)
        if not self._is_applied(table, change_id):
            change = build_change()
            if change.partitions or not table.partition_by:
                self._stage_and_apply(table, change, change_id, appends=False)

    def recover(self, table: Table) -> None:
        """Complete the table's pending change, if any. Safe to interrupt and retry."""
        if journal_entry := self.storage.read_note(self._pending(table)):
            staging_path = (
                f"{self._journal(table)}/staged/{journal_entry['stage_name']}"
            )
            if journal_entry.get("appends"):
                self._move_in(table, staging_path, journal_entry["change_id"])
            else:
                staged_df = self.spark.read.schema(table.stored_ddl).parquet(
                    staging_path
                )
                _overwrite_partitions(
                    _build_writer(table, staged_df, arranged=True), self.path(table)
                )
                self._empty_partitions(table, journal_entry["emptied"])
            self.storage.rename(
                self._pending(table), self._applied(table, journal_entry["change_id"])
            )
        if self.is_finished(table):
            self._close_replacement(table)

    def _stage_and_apply(
        self, table: Table, change: TableChange, change_id: str | None, appends: bool
    ) -> None:
        with self.storage.staging_folder(
            f"{self._journal(table)}/staged"
        ) as staging_path:
            _build_writer(table, change.rows, change.arranged).mode("append").parquet(
                staging_path
            )
            folders = (_partition_folder(table, value) for value in change.partitions)
            stage_name = staging_path.rpartition("/")[2]
            journal_entry = {
                "change_id": change_id or stage_name,
                "stage_name": stage_name,
                "appends": appends,
                "emptied": [
                    folder
                    for folder in folders
                    if not self.storage.exists(f"{staging_path}/{folder}")
                ],
            }
            self.storage.write_note(self._pending(table), journal_entry)
            self.recover(table)

    def _move_in(self, table: Table, staging_path: str, change_id: str) -> None:
        for folder in (
            self._partition_folders(table, staging_path)
            if table.partition_by
            else ["."]
        ):
            for name in self.storage.matching_names(f"{staging_path}/{folder}/part-*"):
                self.storage.rename(
                    f"{staging_path}/{folder}/{name}",
                    f"{self.path(table)}/{folder}/{change_id}.{name}",
                )

    def _empty_partitions(self, table: Table, folders: Collection[str]) -> None:
        def truncate_partition(folder: str) -> None:
            empty_df = (
                self.spark.createDataFrame([], table.ddl)
                .drop(table.partition_by)
                .limit(0)
            )
            empty_df.write.mode("overwrite").parquet(f"{self.path(table)}/{folder}")

        run_concurrently(
            self.spark, *(partial(truncate_partition, folder) for folder in folders)
        )

    def _partition_folders(self, table: Table, parent: str) -> list[str]:
        return list(self.storage.matching_names(f"{parent}/{table.partition_by}=*"))

    def _first_files(self, table: Table) -> dict[str, str | None]:
        """Return the first data file of each partition. Names are unique per write, so they reveal overwrites."""
        path = self.path(table)
        folders = self._partition_folders(table, self.path(table))
        return {
            folder: next(
                self.storage.matching_names(f"{path}/{folder}/*.parquet"), None
            )
            for folder in folders
        }

    def _close_replacement(self, table: Table) -> None:
        if self.storage.exists(self._replacing(table)):
            self.storage.rename(
                self._replacing(table),
                self._applied(table, f"replacement-{uuid.uuid4().hex}"),
            )

    def _is_applied(self, table: Table, change_id: str | None) -> bool:
        return change_id is not None and self.storage.exists(
            self._applied(table, change_id)
        )

    def _open_for_update(self, table: Table) -> None:
        if self._is_stream_sink(table):
            raise StreamOwnedTableError(
                f"{table.name} is fed by a stream; readers would not see a batch update"
            )
        self.recover(table)
        self._require_finished(table)

    def _require_finished(self, table: Table) -> None:
        if not self.is_finished(table):
            raise IncompleteTableError(
                f"{table.name} is missing or half-written in {self.root}"
            )

    def _is_stream_sink(self, table: Table) -> bool:
        return self.storage.exists(f"{self.path(table)}/_spark_metadata")

    def _journal(self, table: Table) -> str:
        return f"{self.root}/_changes/{table.name}"

    def _pending(self, table: Table) -> str:
        return f"{self._journal(table)}/pending.json"

    def _replacing(self, table: Table) -> str:
        return f"{self._journal(table)}/replacing.json"

    def _applied(self, table: Table, change_id: str) -> str:
        return f"{self._journal(table)}/applied/{change_id}.json"


def _to_storage_schema(table: Table, df: DataFrame) -> DataFrame:
    return (
        table.conform(df).select("*", table.partition())
        if table.day_of
        else table.conform(df)
    )


def _spread(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by partition column, so that small partitions produce one file and large ones split across tasks."""
    return df.hint("rebalance", table.partition_by) if table.partition_by else df


def _build_writer(table: Table, df: DataFrame, arranged: bool) -> DataFrameWriter:
    df = _to_storage_schema(table, df)
    writer = (df if arranged else _spread(table, df)).write.option(
        "partitionOverwriteMode", "static"
    )
    return writer.partitionBy(table.partition_by) if table.partition_by else writer


def _overwrite_partitions(writer: DataFrameWriter, path: str) -> None:
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def _partition_folder(table: Table, value: Partition) -> str:
    return f"{table.partition_by}={_NULL_PARTITION if value is None else value}"
