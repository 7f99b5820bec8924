"""SQL and date-range queries over the gold star schema."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.readings import FAILURE_LOG_TYPE, is_failure

FAILURES_PER_ASSET_SQL = f"""
    WITH per_asset AS (
        SELECT asset_id, count(*) AS failures FROM fact_sensor_log WHERE log_type = '{FAILURE_LOG_TYPE}' GROUP BY asset_id
    ),
    register AS (SELECT dm.*, count(*) AS entries FROM dm_assets dm GROUP BY ALL)
    SELECT failures * entries AS qt_failures, asset_id, name, group_name
    FROM per_asset JOIN register USING (asset_id)
"""

# Pre-aggregate both large tables to avoid join skew: a hot sensor or asset key is reduced to a few rows.
LOG_TYPES_BY_LAYER_SQL = """
    WITH logs AS (SELECT log_type, sensor_code, count(*) AS n FROM silver.tbl_equipment_failure_sensors GROUP BY ALL),
    listed AS (SELECT sensor_id, equipment_id, count(*) AS n FROM silver.tbl_equipment_sensors_relation GROUP BY ALL),
    register AS (SELECT equipment_id, count(*) AS entries FROM silver.tbl_equipments GROUP BY ALL),
    sensors AS (
        SELECT sensor_id AS sensor_code, sum(n * entries) AS entries
        FROM listed JOIN register USING (equipment_id) GROUP BY ALL
    ),
    facts AS (SELECT log_type, asset_id, count(*) AS n FROM gold.fact_sensor_log GROUP BY ALL),
    assets AS (SELECT asset_id, count(*) AS entries FROM gold.dm_assets GROUP BY ALL),
    layers (log_type, in_silver, in_fact, joined_in_silver, joined_in_gold) AS (
        SELECT log_type, n, 0, n * coalesce(entries, 0), 0 FROM logs LEFT JOIN sensors USING (sensor_code)
        UNION ALL
        SELECT log_type, 0, n, 0, n * coalesce(entries, 0) FROM facts LEFT JOIN assets USING (asset_id)
    )
    SELECT log_type, sum(in_silver) AS silver_rows, sum(in_fact) AS fact_rows,
           sum(joined_in_silver) AS silver_joined_rows, sum(joined_in_gold) AS gold_joined_rows
    FROM layers GROUP BY log_type
"""


def run_sql(statement: str, fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Run Spark SQL over the temp views ``fact_sensor_log`` and ``dm_assets``, which stay registered in the session."""
    fact.createOrReplaceTempView("fact_sensor_log")
    assets.createOrReplaceTempView("dm_assets")
    return fact.sparkSession.sql(statement)


def get_failure_details(
    fact: DataFrame,
    assets: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Return failures in the inclusive date range, joined to their assets. Only matching date partitions are read."""
    return (
        fact.filter(F.col("log_date").between(start_date, end_date) & is_failure())
        .join(assets, "asset_id")
        .select(
            "sensor_id",
            "asset_id",
            "name",
            "group_name",
            "log_datetime",
            "temperature",
            "vibration",
        )
    )
