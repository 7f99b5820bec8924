"""Streaming versions of the warehouse loads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.readings import has_sensor_and_time, log_date
from faultline.operators.joins import prefilter_by_batch_keys, distinct_anti_join
from faultline.plans.gold import build_fact
from faultline.plans.silver import parse_log_lines
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import Warehouse, get_partition_values
from faultline.streaming.batches import create_batch_writer
from faultline.tables import GOLD_FACT, SILVER_LOGS, Table

UNIQUE_LOGS = Table(
    "silver.unique_logs",
    SILVER_LOGS.columns | {"log_date": "date"},
    partition_by="log_date",
)


def ingest_logs(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Parse a stream of raw lines and append the records to the silver logs."""
    return warehouse.append_stream(SILVER_LOGS, parse_log_lines(lines))


def feed_fact(
    logs: DataFrame,
    warehouse: Warehouse,
    relation: DataFrame,
    history: DataFrame | None = None,
) -> DataStreamWriter:
    """Build fact rows from a stream of silver logs and append them to the date-partitioned fact table.

    To mitigate skew, hot sensor keys in ``history`` (default: the warehouse's silver logs) are spread over all tasks.
    """
    if history is None and warehouse.is_finished(SILVER_LOGS):
        history = warehouse.read(SILVER_LOGS)
    return warehouse.append_stream(
        GOLD_FACT, build_fact(logs, relation, history=history)
    )


def pass_unique_logs(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Parse and deduplicate a stream of raw lines, appending new records to :data:`UNIQUE_LOGS`.

    The target table serves as the deduplication state, so duplicates are detected however late they arrive
    and batch retries are idempotent. Lines without a sensor code or timestamp cannot be identified and
    are dropped.
    """

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        records = materialize(batch_df)
        affected_partitions = warehouse.read(
            UNIQUE_LOGS, get_partition_values(records, UNIQUE_LOGS)
        )
        existing_records = prefilter_by_batch_keys(
            affected_partitions, records, ["sensor_code", "log_datetime"]
        )
        warehouse.append(UNIQUE_LOGS, distinct_anti_join(records, existing_records))

    valid_logs = (
        parse_log_lines(lines)
        .filter(has_sensor_and_time())
        .withColumn("log_date", log_date())
    )
    return create_batch_writer(
        UNIQUE_LOGS.conform(valid_logs), warehouse, [UNIQUE_LOGS], process_batch
    )
