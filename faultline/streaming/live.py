"""Registry of streaming jobs, bound to the master data of their target warehouse.

A job reads the relation and dimension tables once at startup. Restart it after reloading them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from faultline.sources.raw_files import build_file_stream_reader
from faultline.sources.warehouse import Warehouse
from faultline.streaming import assets, escalations, loads, sensors
from faultline.streaming.batches import run_available_now
from faultline.tables import GOLD_ASSETS, SILVER_LOGS, SILVER_RELATION, Table

LiveJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def _with_master_data(
    job: Callable[..., DataStreamWriter], *master_data: Table
) -> LiveJob:
    return lambda df, warehouse: job(df, warehouse, *map(warehouse.read, master_data))


FILE_JOBS: dict[str, LiveJob] = {
    "ingest": loads.ingest_logs,
    "dedup": loads.pass_unique_logs,
    "hourly-failures": _with_master_data(assets.keep_hourly_failures, SILVER_RELATION),
}

SILVER_JOBS: dict[str, LiveJob] = {
    "fact": _with_master_data(loads.feed_fact, SILVER_RELATION),
    "top-sensors": _with_master_data(
        sensors.keep_top_sensors, SILVER_RELATION, GOLD_ASSETS
    ),
    "sensor-state": sensors.keep_sensor_state,
    "burst-alerts": _with_master_data(assets.keep_burst_alerts, SILVER_RELATION),
    "incidents": _with_master_data(assets.keep_incidents, SILVER_RELATION),
    "escalations": escalations.keep_escalations,
}


def read_silver_logs_stream(warehouse: Warehouse) -> DataFrame:
    """Read the silver logs as a stream. The table must be append-only; a full load would re-emit every row."""
    logs = build_file_stream_reader(warehouse.spark, SILVER_LOGS.stored_ddl).parquet(
        warehouse.path(SILVER_LOGS)
    )
    return logs.select(*SILVER_LOGS.columns)


def run(writer: DataStreamWriter, interval_seconds: int | None = None) -> None:
    """Run the query at the given trigger interval until stopped. Without one, process available data and exit."""
    if interval_seconds is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{interval_seconds} seconds"
        ).start().awaitTermination()
