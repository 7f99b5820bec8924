"""The gateway log line format and expressions that parse its fields into typed values.

A line has six tab-separated fields::

    [2024-03-18 0:13:23]  ERROR  sensor[1046]:  (temperature  228.35, vibration  -501.48)

Malformed input yields null and never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected fields of a log line, in order.
LOG_FIELDS = ("date", "type", "sensor", "label", "merged", "vibration")

# Gateway formats for dates, sensor codes and failed measurements.
BRACKETED_DATE_PATTERN = r"^[^\[]*+\[([^\]]*+)\]"
SENSOR_CODE_PATTERN = r"sensor\[(\d+)\]:"
SLASH_DATE_PATTERN = r"\d{4}/\d{2}/\d{1,2}"
DASH_DATETIME_PATTERN = r"\d{4}-\d{2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}"
SENSOR_ERROR_MARKER = "err"

# Validate before casting: Spark also accepts '1d', 'inf', hexadecimal, padded integers and partial dates.
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_NUMBER_PATTERN = (
    r"^ *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Infinity) *+\z"
)
_LOG_TIME_PATTERN = (
    rf"^[^\[]*+\[(?!0000)({DASH_DATETIME_PATTERN}|{SLASH_DATE_PATTERN})\]"
)


def has_content(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs. Typical lines short-circuit the regex."""
    return line.startswith("[") | line.rlike(r"[^ \t]")


def split_line(line: Column) -> Column:
    """Split a line into the expected fields, plus one extra element if there is trailing content."""
    return F.split(line, "\t", len(LOG_FIELDS) + 1)


def extract_raw_fields(fields: Column) -> dict[str, Column]:
    """Extract raw string values from a split line, keyed by name. Missing or empty fields yield nulls."""
    fields_by_name = {
        name: _null_if_empty(F.get(fields, position))
        for position, name in enumerate(LOG_FIELDS)
    }
    return {
        "date_text": F.regexp_extract(
            fields_by_name["date"], BRACKETED_DATE_PATTERN, 1
        ),
        "time_text": time_text(fields_by_name["date"]),
        "log_type": fields_by_name["type"],
        "sensor_digits": F.regexp_extract(
            fields_by_name["sensor"], SENSOR_CODE_PATTERN, 1
        ),
        "temperature_label": F.replace(fields_by_name["label"], F.lit("(")),
        "temperature_text": F.substring_index(fields_by_name["merged"], ",", 1),
        "vibration_label": F.get(F.split(fields_by_name["merged"], ",", 3), 1),
        "vibration_text": F.replace(fields_by_name["vibration"], F.lit(")")),
    }


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a ``bigint``; return null on 64-bit overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_sensor_code(digits: Column) -> Column:
    """Cast extracted digits to ``bigint``, skipping empty strings because failed casts are slow."""
    return _null_if_empty(digits).try_cast("bigint")


def to_number(text: Column) -> Column:
    """Parse a decimal number, ``NaN`` or optionally signed ``Infinity`` as a ``double``, allowing space padding."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def time_text(date_field: Column) -> Column:
    """Extract the first bracketed value if it fully matches either date format; otherwise return ''."""
    return F.regexp_extract(date_field, _LOG_TIME_PATTERN, 1)


def to_log_time(text: Column) -> Column:
    """Parse :func:`time_text` output as a ``timestamp_ntz``, or null if invalid. Slash dates resolve to midnight."""
    return F.replace(_null_if_empty(text), F.lit("/"), F.lit("-")).try_cast(
        "timestamp_ntz"
    )


def is_sensor_error(text: Column) -> Column:
    """Check for a sensor-reported measurement error, as opposed to a malformed line."""
    return text.eqNullSafe(SENSOR_ERROR_MARKER)


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)
