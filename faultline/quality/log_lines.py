"""Line-level data quality checks. All jobs take archived raw log lines as input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import log_text
from faultline.functions.readings import MEASURES
from faultline.plans.silver import parse_log_lines
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import Warehouse
from faultline.tables import SILVER_LOGS, Table

VALID_LOGS = Table("silver.sound_logs", SILVER_LOGS.columns)

QUARANTINE = Table(
    "quality.quarantined_log_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
        "reason": "string",
    },
)

_MEASURE_TEXT_COLUMNS = [f"{name}_text" for name in MEASURES]


def extract_fields(lines: DataFrame) -> DataFrame:
    """Extract each line's raw string fields, including the two labels silver drops. A reported 'err' becomes null."""
    measure_columns = [
        f"{name}_{suffix}" for name in MEASURES for suffix in ("label", "text")
    ]
    return (
        parse_log_lines(
            lines,
            [
                "file_name",
                "line_no",
                "date_text",
                "log_type",
                "sensor_digits",
                *measure_columns,
            ],
        )
        .withColumns(
            {
                f"{name}_text": F.when(~_is_reported_error(name), F.col(f"{name}_text"))
                for name in MEASURES
            }
        )
        .withColumnsRenamed({f"{name}_text": f"{name}_value" for name in MEASURES})
    )


def profile_date_strings(lines: DataFrame) -> DataFrame:
    """Return each distinct date string with its line count and standardised form (null if unparseable)."""
    date_text = F.col("date_text")
    time_text = log_text.time_text(F.concat(F.lit("["), date_text, F.lit("]")))
    date_counts = (
        parse_log_lines(lines, ["date_text"]).fillna("").groupBy(date_text).count()
    )
    return date_counts.select(
        date_text,
        date_text.rlike(log_text.SLASH_DATE_PATTERN).alias("has_slash_date"),
        log_text.to_log_time(time_text).cast("string").alias("standard_text"),
        F.col("count").alias("line_count"),
    )


def profile_line_patterns(lines: DataFrame) -> DataFrame:
    """Group non-blank lines by pattern (digit sequences masked as 9) and report when each was first and last seen.

    A new pattern with a high line count indicates that a gateway has changed its log format.
    """
    return (
        lines.filter(log_text.has_content(F.col("raw_line")))
        .groupBy(F.regexp_replace("raw_line", r"\d+", "9").alias("pattern"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite :data:`VALID_LOGS` and :data:`QUARANTINE`, routing each non-blank line to exactly one of them."""
    columns = [
        *SILVER_LOGS.columns,
        *_MEASURE_TEXT_COLUMNS,
        "field_count",
        "file_name",
        "line_no",
        "raw_line",
    ]
    parsed = parse_log_lines(lines, columns).withColumn("reason", _quarantine_reason())
    # Materializing is far cheaper than parsing again, as long as raw text is kept only for invalid lines.
    quarantine_columns = (
        F.when(F.isnotnull("reason"), F.col(name)).alias(name)
        for name in QUARANTINE.columns
    )
    classified = materialize(parsed.select(*VALID_LOGS.columns, *quarantine_columns))
    is_valid = F.isnull("reason")
    warehouse.replace_all(
        {
            VALID_LOGS: classified.filter(is_valid),
            QUARANTINE: classified.filter(~is_valid),
        }
    )


def compute_sensor_err_rates(lines: DataFrame) -> DataFrame:
    """Compute each sensor's rate of 'err' readings, which are indistinguishable from malformed lines in silver."""
    temperature_err, vibration_err = (_is_reported_error(name) for name in MEASURES)
    return (
        parse_log_lines(lines, ["sensor_code", *_MEASURE_TEXT_COLUMNS])
        .filter(F.isnotnull("sensor_code"))
        .groupBy("sensor_code")
        .agg(
            F.count("*").alias("logs"),
            F.count_if(temperature_err).alias("temperature_errs"),
            F.count_if(vibration_err).alias("vibration_errs"),
            F.count_if(temperature_err & vibration_err).alias("both_errs"),
            (F.count_if(temperature_err | vibration_err) / F.count("*")).alias(
                "err_share"
            ),
        )
    )


def _quarantine_reason() -> Column:
    reason = (
        F.when(F.col("field_count") < len(log_text.LOG_FIELDS), "short_line")
        .when(F.isnull("log_datetime"), "bad_date")
        .when(F.isnull("sensor_code"), "bad_sensor")
        .when(F.isnull("log_type"), "no_type")
    )
    for name in MEASURES:
        reason = reason.when(F.isnull(name) & ~_is_reported_error(name), f"bad_{name}")
    return reason


def _is_reported_error(measure_name: str) -> Column:
    return log_text.is_sensor_error(F.col(f"{measure_name}_text"))
