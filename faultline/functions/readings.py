"""Column expressions for classifying log rows and standardizing measurement precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gateway log types for failures and warnings. Only exact matches count.
FAILURE_LOG_TYPE = "ERROR"
WARNING = "WARNING"

MEASURES = ("temperature", "vibration")
MEASURE_TYPE = "decimal(10,3)"

# Smallest absolute value that overflows MEASURE_TYPE after rounding.
_OVERFLOW_THRESHOLD = 9_999_999.9995


def is_failure() -> Column:
    """Check whether the row is a failure. A null log type yields false rather than null."""
    return F.col("log_type").eqNullSafe(FAILURE_LOG_TYPE)


def is_warning() -> Column:
    """Check whether the row is a warning. A null log type yields false rather than null."""
    return F.col("log_type").eqNullSafe(WARNING)


def has_sensor_and_time() -> Column:
    """Check whether a silver row has the sensor code and timestamp required for a per-sensor time series."""
    return F.col("sensor_code").isNotNull() & F.col("log_datetime").isNotNull()


def log_date() -> Column:
    """Return the calendar date of ``log_datetime``."""
    return F.col("log_datetime").cast("date")


def to_thousandths(col_name: str) -> Column:
    """Convert a silver measurement to integer thousandths, rounding half away from zero.

    NaN, infinite and out-of-range values yield null. A decimal cast gives the same result but first converts every
    value to a string. Comparing against the double nearest the midpoint rounds ties such as 1.0005 the same way.
    """
    abs_expr = f"abs({col_name})"
    floor_expr = f"floor({abs_expr} * 1000)"
    rounded_expr = f"{floor_expr} + int({abs_expr} >= ({floor_expr} + 0.5D) / 1000)"
    return F.expr(
        f"CASE WHEN {abs_expr} < {_OVERFLOW_THRESHOLD}D THEN ({rounded_expr}) * int(signum({col_name})) END"
    )


def from_thousandths(thousandths: Column) -> Column:
    """Convert integer thousandths to the gold measurement type."""
    return (thousandths.cast("decimal(10,0)") * F.expr("0.001")).cast(MEASURE_TYPE)


def measure(col_name: str) -> Column:
    """Convert a silver measurement to the gold type, a decimal with scale 3."""
    return from_thousandths(to_thousandths(col_name))


def rounded_measure(col_name: str) -> Column:
    """Return the same value as :func:`measure`, as a double for statistics."""
    return to_thousandths(col_name) / 1000


def gold_measures() -> dict[str, Column]:
    """Return both measurements at gold precision, for use with ``withColumns``."""
    return {col_name: measure(col_name) for col_name in MEASURES}
