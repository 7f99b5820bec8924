"""Streaming sensor tables: failure rankings per asset and the latest state per sensor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.readings import (
    MEASURES,
    is_failure,
    has_sensor_and_time,
    measure,
)
from faultline.operators.joins import look_up, filter_by_keys
from faultline.reports.answers import TOP_RANKS, count_failures_in_silver, rank_sensors
from faultline.sources.scratch import materialize
from faultline.sources.warehouse import Warehouse, get_partition_values
from faultline.streaming.batches import create_batch_writer
from faultline.tables import GOLD_ASSETS, Table

# Partial results are merged per shard, so the shard count must not change during a table's lifetime.
NUM_SHARDS = 8


def _sum_failures(parts: DataFrame) -> DataFrame:
    return parts.groupBy("asset_id", "sensor_id", "shard").agg(
        F.sum("failures").alias("failures")
    )


def _get_latest_rankings(parts: DataFrame) -> DataFrame:
    """Return each asset's ranking from the latest batch that ranked it."""
    latest_batches = parts.groupBy("asset_id").agg(
        F.max("ranked_in").alias("ranked_in")
    )
    return look_up(parts, latest_batches, ["asset_id", "ranked_in"], "left_semi")


def _merge_states(states: DataFrame) -> DataFrame:
    def get_latest_value(name: str) -> Column:
        return F.max(F.struct(f"{name}_at", f"last_{name}"))[f"last_{name}"]

    return states.groupBy("sensor_code", "shard").agg(
        F.max("last_seen").alias("last_seen"),
        F.max("last_failure").eqNullSafe(F.max("last_seen")).alias("is_failing"),
        F.max("last_failure").alias("last_failure"),
        F.sum("failures").alias("failures"),
        *(get_latest_value(name).alias(f"last_{name}") for name in MEASURES),
        *(F.max(f"{name}_at").alias(f"{name}_at") for name in MEASURES),
    )


SENSOR_FAILURES = Table(
    "state.sensor_failures",
    {"asset_id": "bigint", "sensor_id": "bigint", "failures": "bigint", "shard": "int"},
    partition_by="shard",
    combine=_sum_failures,
)

TOP_SENSORS = Table(
    "live.top_sensors",
    {
        "rnk": "bigint",
        "failures": "bigint",
        **GOLD_ASSETS.columns,
        "sensor_id": "bigint",
        "ranked_in": "string",
        "shard": "int",
    },
    partition_by="shard",
    combine=_get_latest_rankings,
)

SENSOR_STATE = Table(
    "live.sensor_state",
    {
        "sensor_code": "bigint",
        "last_seen": "timestamp_ntz",
        "is_failing": "boolean",
        "last_failure": "timestamp_ntz",
        "failures": "bigint",
        "last_temperature": "decimal(10,3)",
        "last_vibration": "decimal(10,3)",
        "temperature_at": "timestamp_ntz",
        "vibration_at": "timestamp_ntz",
        "shard": "int",
    },
    partition_by="shard",
    combine=_merge_states,
)


def keep_top_sensors(
    logs: DataFrame,
    warehouse: Warehouse,
    relation: DataFrame,
    assets: DataFrame,
    shards: int = NUM_SHARDS,
) -> DataStreamWriter:
    """Incrementally update :data:`TOP_SENSORS`, re-ranking only the assets with failures in each micro-batch.

    Failure counts are tracked for all sensors, since any of them may later enter the top ten.
    """
    shard = _compute_shard("asset_id", shards)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_counts = materialize(
            count_failures_in_silver(batch_df, relation).withColumn("shard", shard)
        )
        warehouse.append(SENSOR_FAILURES, batch_counts, change_id=batch_name)
        affected_shards = warehouse.read_parts(
            SENSOR_FAILURES, get_partition_values(batch_counts, SENSOR_FAILURES)
        )
        totals = _sum_failures(
            filter_by_keys(
                affected_shards, batch_counts.select("asset_id").distinct(), "asset_id"
            )
        )
        ranking = rank_sensors(totals, assets, TOP_RANKS).withColumns(
            {"ranked_in": F.lit(batch_name), "shard": shard}
        )
        warehouse.append(TOP_SENSORS, ranking, change_id=batch_name)

    return create_batch_writer(
        logs.filter(is_failure()),
        warehouse,
        [TOP_SENSORS, SENSOR_FAILURES],
        process_batch,
    )


def keep_sensor_state(
    logs: DataFrame, warehouse: Warehouse, shards: int = NUM_SHARDS
) -> DataStreamWriter:
    """Incrementally update :data:`SENSOR_STATE`, merging by event time so late rows never overwrite newer values."""
    event_time = F.col("log_datetime")
    state_updates = logs.filter(has_sensor_and_time()).select(
        "sensor_code",
        _compute_shard("sensor_code", shards).alias("shard"),
        event_time.alias("last_seen"),
        F.when(is_failure(), event_time).alias("last_failure"),
        is_failure().cast("bigint").alias("failures"),
        *(measure(name).alias(f"last_{name}") for name in MEASURES),
        *(
            F.when(measure(name).isNotNull(), event_time).alias(f"{name}_at")
            for name in MEASURES
        ),
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        warehouse.append(SENSOR_STATE, _merge_states(batch_df), change_id=batch_name)

    return create_batch_writer(state_updates, warehouse, [SENSOR_STATE], process_batch)


def _compute_shard(key: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards))
