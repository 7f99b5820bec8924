"""Silver layer: parse raw files into typed tables. Invalid values become null; no rows are deduplicated or dropped."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import json_text, log_text
from faultline.operators.joins import look_up
from faultline.sources import raw_files
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import Warehouse
from faultline.tables import SILVER_EQUIPMENTS, SILVER_LOGS, SILVER_RELATION, Table

logger = logging.getLogger(__name__)

REJECTED_RELATION_FILES = Table(
    "quality.refused_relation_files", {"file_path": "string", "header": "string"}
)


def parse_log_lines(
    lines: DataFrame, columns: Iterable[str] = tuple(SILVER_LOGS.columns)
) -> DataFrame:
    """Parse each non-blank ``raw_line`` into one row, selecting the silver log columns by default.

    To trace a value back to its source text, callers can also select the input columns, ``field_count``
    and the raw string fields (see :func:`faultline.functions.log_text.extract_raw_fields`).
    """
    fields = F.col("fields")
    parsed = (
        lines.filter(log_text.has_content(F.col("raw_line")))
        .withColumn("fields", log_text.split_line(F.col("raw_line")))
        .withColumns(
            {"field_count": F.size(fields), **log_text.extract_raw_fields(fields)}
        )
        .withColumns(
            {
                "sensor_code": log_text.to_sensor_code(F.col("sensor_digits")),
                "temperature": log_text.to_number(F.col("temperature_text")),
                "vibration": log_text.to_number(F.col("vibration_text")),
                "log_datetime": log_text.to_log_time(F.col("time_text")),
            }
        )
    )
    # The optimizer would inline and re-evaluate the parsing expressions in every downstream filter and join condition.
    # A generator acts as an optimization barrier, so each line is parsed once.
    return parsed.select(F.inline(F.array(F.struct(*columns))))


def parse_register_lines(lines: DataFrame) -> DataFrame:
    """Explode each non-blank ``raw_line`` into equipment entries, with their position in the line as ``entry_no``."""
    non_blank = lines.filter(F.col("raw_line").rlike(r"\S"))
    entries = F.posexplode(json_text.parse_equipment_entries(F.col("raw_line"))).alias(
        "entry_no", "entry"
    )
    return non_blank.select("*", entries).select(*lines.columns, "entry_no", "entry.*")


def parse_relation_lines(lines: DataFrame) -> DataFrame:
    """Parse an archived CSV export into the same rows that :func:`load_relation` loads from its files."""
    is_header = F.col("line_no") == 1
    valid_files = lines.filter(
        is_header & _is_relation_header(F.col("raw_line"))
    ).select("file_name")
    return _parse_relation_records(
        lines.filter(~is_header).join(valid_files, "file_name", "left_semi")
    )


def load_failure_logs(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the silver logs with the parsed lines of a folder's ``*.log`` files."""
    warehouse.replace(
        SILVER_LOGS, parse_log_lines(raw_files.read_log_lines(warehouse.spark, folder))
    )


def load_equipments(warehouse: Warehouse, location: str) -> None:
    """Overwrite the silver equipment register with entries from JSON Lines files."""
    warehouse.replace(
        SILVER_EQUIPMENTS,
        parse_register_lines(raw_files.read_lines(warehouse.spark, location)),
    )


def load_relation(warehouse: Warehouse, location: str) -> None:
    """Overwrite the silver equipment-sensor relation with rows from CSV files.

    Fields are parsed by position, so a file with swapped columns would assign the wrong sensors. Files without
    the exact header are therefore rejected and recorded in :data:`REJECTED_RELATION_FILES`.
    """
    lines = materialize(raw_files.read_lines_with_position(warehouse.spark, location))
    headers = lines.groupBy("file_path").agg(
        F.min("place").alias("top"), F.min_by("raw_line", "place").alias("header")
    )
    is_valid = _is_relation_header(F.col("header"))
    records = look_up(lines, headers.filter(is_valid), ["file_path"]).filter(
        F.col("place") > F.col("top")
    )
    warehouse.replace_all(
        {
            REJECTED_RELATION_FILES: headers.filter(~is_valid),
            SILVER_RELATION: _parse_relation_records(records),
        }
    )
    if example := warehouse.read(REJECTED_RELATION_FILES).first():
        logger.warning(
            "Refused %s for its header; see %s for all",
            example.file_path,
            REJECTED_RELATION_FILES.name,
        )


def _is_relation_header(line: Column) -> Column:
    """Match the expected header, ignoring a leading byte order mark (BOM), which only indicates the encoding."""
    return line.isin(raw_files.RELATION_HEADER, f"\ufeff{raw_files.RELATION_HEADER}")


def _parse_relation_records(lines: DataFrame) -> DataFrame:
    fields = F.from_csv(
        "raw_line", raw_files.RAW_RELATION_SCHEMA, raw_files.RELATION_DIALECT
    )
    records = lines.filter(F.trim("raw_line") != "").select(F.inline(F.array(fields)))
    return records.select(
        *(
            log_text.to_integer(F.col(name)).alias(name)
            for name in SILVER_RELATION.columns
        )
    )
