"""Delivery checks for late-arriving and duplicate files and log lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.readings import is_failure, has_sensor_and_time, log_date
from faultline.operators.joins import look_up, filter_by_keys
from faultline.operators.ordering import with_position
from faultline.plans.silver import parse_log_lines
from faultline.sources.scratch import materialize
from faultline.tables import SILVER_LOGS, Table

DISTINCT_LOGS = Table(
    "silver.distinct_logs", SILVER_LOGS.columns | {"copies": "bigint"}
)

LINES_PER_BLOCK = 50_000


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate the silver logs, recording each row's occurrence count in ``copies``."""
    return logs.groupBy(*SILVER_LOGS.columns).agg(F.count("*").alias("copies"))


def profile_late_arrivals(lines: DataFrame) -> DataFrame:
    """Count lines by landing date and delay in days, with the share a lookback window of that length would cover."""
    landing_date = F.col("landed_at").cast("date")
    delay_days = F.datediff(landing_date, log_date())
    dated_log_count = F.when(F.isnotnull("delay_days"), F.col("logs"))
    window = Window.partitionBy("landing_date")
    cumulative_share = F.sum(dated_log_count).over(
        window.orderBy("delay_days")
    ) / F.sum(dated_log_count).over(window)
    return (
        parse_log_lines(lines, ["landed_at", "log_type", "log_datetime"])
        .groupBy(landing_date.alias("landing_date"), delay_days.alias("delay_days"))
        .agg(F.count("*").alias("logs"), F.count_if(is_failure()).alias("failures"))
        .withColumn("cumulative_share", cumulative_share)
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's line, failure and unparseable row counts, time range, and any earlier file it duplicates."""
    file_stats = materialize(
        lines.groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("line_count"),
            F.bit_xor(F.xxhash64("raw_line")).alias("checksum"),
        )
    )
    parsed_stats = (
        parse_log_lines(lines, ["file_name", "sensor_code", "log_type", "log_datetime"])
        .groupBy("file_name")
        .agg(
            F.count("*").alias("parsed_rows"),
            F.count_if(is_failure()).alias("failures"),
            F.count_if(~has_sensor_and_time()).alias("unreadable_rows"),
            F.min("log_datetime").alias("first_logged"),
            F.max("log_datetime").alias("last_logged"),
        )
    )
    return (
        file_stats.join(parsed_stats, "file_name", "left")
        .fillna(0, ["parsed_rows", "failures", "unreadable_rows"])
        .join(_find_duplicate_files(lines, file_stats), "file_name", "left")
        .select(
            "file_name",
            "landed_at",
            "line_count",
            (F.col("line_count") - F.col("parsed_rows")).alias("blank_lines"),
            "failures",
            "unreadable_rows",
            "first_logged",
            "last_logged",
            "copy_of",
        )
    )


def _find_duplicate_files(lines: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Find files with the same lines in the same order as an earlier file, with the earliest one as ``copy_of``.

    The checksum is order-independent and needs no shuffle. Content digests are computed only for files that share one.
    """
    join_keys = ["line_count", "checksum"]
    candidates = look_up(
        file_stats,
        file_stats.groupBy(*join_keys).count().filter(F.col("count") > 1),
        join_keys,
    )
    digests = materialize(
        _compute_content_digests(filter_by_keys(lines, candidates, "file_name"))
    )
    earliest_file = F.min(F.struct("landed_at", "file_name"))["file_name"]
    originals = digests.groupBy("digest").agg(earliest_file.alias("copy_of"))
    matched = look_up(digests, originals, ["digest"])
    return matched.filter(F.col("copy_of") != F.col("file_name")).select(
        "file_name", "copy_of"
    )


def _compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute a 240-bit digest per file from every line and its position, using XOR to allow partial aggregation."""
    numbered = with_position(
        lines, ["file_name"], F.floor(F.col("line_no") / LINES_PER_BLOCK), ["line_no"]
    )
    hashed = numbered.withColumn(
        "hash", F.sha2(F.concat_ws(":", "position", "raw_line"), 256)
    )
    hash_chunks = [
        F.conv(F.substring("hash", start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31, 46)
    ]
    return hashed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.array(*map(F.bit_xor, hash_chunks)).alias("digest"),
    )
