"""Archive raw text files as rows (file_name, line_no, raw_line), and restore those rows to files.

Archived lines carry the provenance that the quality checks need, and restoring them allows a load to be
replayed. Executors write the text, so a restored file is a folder of part files, as usual in Spark. The readers
accept either such a folder or a plain file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.joins import look_up
from faultline.operators.ordering import with_global_position, with_position
from faultline.sources.raw_files import extract_file_name, landing_time, read_lines
from faultline.sources.scratch import materialize

LINES_PER_CHUNK = 1_000_000


def archive_files(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as lines with ``file_name``, ``line_no`` and ``landed_at`` (file modification time in UTC).

    Lines are numbered within each input split, so a large file is never shuffled into a single task.
    """
    lines = read_lines(spark, location).select(
        "raw_line",
        "_metadata.file_path",
        "_metadata.file_block_start",
        landing_time(),
        F.monotonically_increasing_id().alias("reading_order"),
    )
    return with_position(
        lines, ["file_path"], F.col("file_block_start"), ["reading_order"]
    ).select(
        extract_file_name(F.col("file_path")).alias("file_name"),
        (F.col("position") + 1).alias("line_no"),
        "raw_line",
        "landed_at",
    )


def with_landing_batch(lines: DataFrame, num_batches: int) -> DataFrame:
    """Add a zero-based batch number, ``wave``, assigning whole files to batches in landing order."""
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    ordered_files = with_global_position(files, ["landed_at", "file_name"])
    batch_index = F.floor(F.col("position") * num_batches / F.col("group_size"))
    return look_up(
        lines,
        materialize(ordered_files.select("file_name", batch_index.alias("wave"))),
        ["file_name"],
    )


def restore_files(
    lines: DataFrame, folder: str, subfolders: tuple[str, ...] = ()
) -> str:
    """Write archived lines unchanged to a new folder and return its path. ``subfolders`` are partition columns.

    Logs and JSON lines are read line by line and selected only by file extension, so they are not regrouped
    by source file: all lines of ``*.log`` files go to ``ending=.log``, without a shuffle.
    """
    extension = F.url_encode(F.regexp_extract("file_name", r"\.[^.]*\z", 0)).alias(
        "ending"
    )
    lines.select(*subfolders, extension, _format_output_line()).write.partitionBy(
        *subfolders, "ending"
    ).text(folder)
    return folder


def restore_csv_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> str:
    """Write archived CSV files to a new folder, preserving line order, and return its path.

    Large files are split into chunks so that no single task writes a whole file. Each chunk repeats the header.
    """
    chunked_lines = lines.withColumn(
        "piece", F.floor((F.col("line_no") - 1) / lines_per_piece)
    )
    headers = (
        chunked_lines.select("file_name", "piece")
        .distinct()
        .join(lines.filter(F.col("line_no") == 1), "file_name", "left")
        .fillna({"line_no": 1, "raw_line": ""})
    )
    (
        chunked_lines.filter(F.col("line_no") > 1)
        .unionByName(headers)
        .repartition("file_name", "piece")
        .withColumn("file", F.url_encode("file_name"))
        .sortWithinPartitions("file", "piece", "line_no")
        .select("file", "piece", _format_output_line())
        .write.partitionBy("file", "piece")
        .text(folder)
    )
    return folder


def _format_output_line() -> Column:
    """Terminate a line with CRLF if its content ends in CR, so that it round-trips through the readers."""
    line = F.col("raw_line")
    return (
        F.when(line.endswith("\r"), F.concat(line, F.lit("\r")))
        .otherwise(line)
        .alias("raw_line")
    )
