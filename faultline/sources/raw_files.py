"""Readers for the raw files delivered by gateways and plant systems."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from faultline.functions.clock import from_micros
from faultline.sources.storage import Storage

# The extension of a complete log file, and the header line of a relation export.
LOG_SUFFIX = ".log"
RELATION_HEADER = "equipment_id,sensor_id"

# The schema of a relation export. Fields are read as strings so that a malformed value does not affect the others.
RAW_RELATION_SCHEMA = "equipment_id string, sensor_id string"
RELATION_DIALECT = {"escape": '"'}

MAX_BATCH_BYTES = 2**40

_LINE_SCHEMA = "raw_line string"
_MAX_FILE_AGE = "36500d"


class HiddenLogFilesError(RuntimeError):
    """Log files have names that Spark treats as hidden metadata files and skips."""


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each line of a file, folder or glob as ``raw_line``. Lines end at LF or CRLF; a lone CR is content."""
    return (
        spark.read.schema(_LINE_SCHEMA)
        .text(location, lineSep="\n")
        .select(_strip_trailing_cr())
    )


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of a folder's ``*.log`` files. The folder must exist but may contain no log files."""
    _check_no_hidden_logs(spark, folder)
    try:
        return read_lines(spark, f"{folder}/*{LOG_SUFFIX}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or not Storage(
            spark, folder
        ).exists(folder):
            raise
        return spark.range(0).select(F.lit("").alias("raw_line"))


def build_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Build a stream reader that picks up every new file and processes a backlog in size-limited micro-batches.

    By default Spark ignores a new file that is a week older than the newest one, which could drop re-sent files.
    """
    return spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=MAX_BATCH_BYTES
    )


def watch_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each ``raw_line`` of a folder's ``*.log`` files with its ``landed_at``.

    File names are validated as in :func:`read_log_lines` each time the stream is started.
    """
    _check_no_hidden_logs(spark, folder)
    lines = build_file_stream_reader(spark, _LINE_SCHEMA).text(
        f"{folder}/*{LOG_SUFFIX}", lineSep="\n"
    )
    return lines.select(_strip_trailing_cr(), landing_time())


def landing_time() -> Column:
    """Return the source file's modification time in UTC as ``landed_at``."""
    return from_micros(F.unix_micros("_metadata.file_modification_time")).alias(
        "landed_at"
    )


def read_lines_with_position(spark: SparkSession, location: str) -> DataFrame:
    """Read each ``raw_line`` with its ``file_path`` and ``place``, a line-order sort key. Materialize before use."""
    # A single task reads each split sequentially, so IDs increase with the line number within a split.
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return read_lines(spark, location).select(
        "_metadata.file_path", position.alias("place"), "raw_line"
    )


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per file, with its ``file_name`` and its full text as ``raw_json``."""
    files = spark.read.text(location, wholetext=True)
    return files.select(
        extract_file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("raw_json"),
    )


def extract_file_name(file_path: Column) -> Column:
    """Extract the decoded file name from a path, which Spark reports as a URI."""
    return F.url_decode(
        F.replace(F.substring_index(file_path, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _strip_trailing_cr() -> Column:
    line = F.col("raw_line")
    return (
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("raw_line")
    )


def _check_no_hidden_logs(spark: SparkSession, folder: str) -> None:
    if hidden := list(
        Storage(spark, folder).matching_names(f"{folder}/{{[_.]*,}}{LOG_SUFFIX}")
    ):
        raise HiddenLogFilesError(
            f"rename these files in {folder} so that they start with neither _ nor .: {hidden}"
        )
