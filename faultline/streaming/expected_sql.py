"""Batch DuckDB queries for the expected final state of each streaming table, used as the reference in tests."""

from faultline.measurements.expected_sql import LOGS_WITH_SENSOR_AND_TIME
from faultline.plans.expected_sql import (
    FACT_OF_LINES,
    GOLD_FACT_SENSOR_LOG,
    SILVER_FAILURE_LOGS,
)
from faultline.reliability.expected_sql import (
    DATED_FAILURES,
    FAILURE_INCIDENTS,
    SENSOR_EVENTS,
    seconds_between,
)
from faultline.reports.expected_sql import SENSOR_FAILURE_RANKING

STREAM_LOG_INGEST = SILVER_FAILURE_LOGS

STREAM_FACT_LOAD = GOLD_FACT_SENSOR_LOG

STREAM_LOG_DEDUP = f"""
    SELECT DISTINCT * FROM ({SILVER_FAILURE_LOGS}) WHERE sensor_code IS NOT NULL AND log_datetime IS NOT NULL"""

STREAM_SENSOR_RANKING = f"FROM ({SENSOR_FAILURE_RANKING}) WHERE rnk <= 10"

STREAM_LATEST_SENSOR_STATE = f"""
    SELECT sensor_code, max(log_datetime) AS last_seen, last(failed ORDER BY log_datetime, failed) AS is_failing,
           max(log_datetime) FILTER (failed) AS last_failure, count(*) FILTER (failed) AS failures,
           last(temperature ORDER BY log_datetime, temperature) FILTER (temperature IS NOT NULL)
           AS last_temperature,
           last(vibration ORDER BY log_datetime, vibration) FILTER (vibration IS NOT NULL) AS last_vibration
    FROM (SELECT *, log_type IS NOT DISTINCT FROM 'ERROR' AS failed FROM {LOGS_WITH_SENSOR_AND_TIME}) GROUP BY sensor_code"""

STREAM_HOURLY_FAILURES = f"""
    SELECT asset_id, date_trunc('hour', log_datetime) AS hour_start,
           count(*) FILTER (landed_at <= log_datetime + INTERVAL 48 HOUR) AS failures,
           count(*) FILTER (landed_at > log_datetime + INTERVAL 48 HOUR) AS late_failures
    FROM {FACT_OF_LINES} WHERE log_type = 'ERROR' AND asset_id IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL"""

STREAM_BURST_ALERTS = f"""
    SELECT asset_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS failures
    FROM (SELECT asset_id,
                 time_bucket(INTERVAL 5 MINUTE, log_datetime) - to_minutes(unnest([0, 5])) AS window_start
          FROM {DATED_FAILURES})
    GROUP BY ALL HAVING count(*) >= 10"""

STREAM_FAILURE_INCIDENTS = (
    f"SELECT asset_id, started_at, ended_at, failures FROM ({FAILURE_INCIDENTS})"
)

STREAM_WARNING_ESCALATIONS = f"""
    SELECT sensor_code, w.log_datetime AS warned_at, min(f.log_datetime) AS failed_at,
           {seconds_between("warned_at", "failed_at")} AS lead_seconds
    FROM (FROM {SENSOR_EVENTS} WHERE warnings > 0) w JOIN (FROM {SENSOR_EVENTS} WHERE failures > 0) f USING (sensor_code)
    WHERE f.log_datetime > w.log_datetime AND f.log_datetime <= w.log_datetime + INTERVAL 1800 SECOND
    GROUP BY 1, 2"""
