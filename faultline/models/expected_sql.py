"""What the closed-form models must return, stated in the plainest DuckDB SQL. The tests compare the two."""

from faultline.measurements.expected_sql import (
    LOGS_WITH_SENSOR_AND_TIME,
    SENSOR_TEMPERATURE_DRIFT,
)
from faultline.plans.expected_sql import ASSETS
from faultline.reliability.expected_sql import FAILURE_INCIDENTS, OBSERVED_PERIODS

READINGS = f"""(
    SELECT sensor_code, log_datetime, temperature, vibration,
           bool_or(log_type IS NOT DISTINCT FROM 'ERROR') AS is_failure,
           log_datetime::DATE > (SELECT max(log_datetime)::DATE - 14 FROM sensor_logs) AS is_test
    FROM {LOGS_WITH_SENSOR_AND_TIME} WHERE temperature IS NOT NULL GROUP BY 1, 2, 3, 4)"""

SENSOR_ANOMALY_SCORES = f"""
    WITH readings AS (FROM {READINGS} WHERE vibration IS NOT NULL),
    models AS (
        SELECT sensor_code, count(*) AS training_readings, avg(temperature) AS mt, avg(vibration) AS mv,
               var_samp(temperature) AS tt, var_samp(vibration) AS vv, covar_samp(temperature, vibration) AS tv
        FROM readings WHERE NOT is_test AND NOT is_failure GROUP BY sensor_code
        HAVING count(*) >= 10 AND count(DISTINCT temperature) > 1 AND count(DISTINCT vibration) > 1
           AND abs(corr(temperature, vibration)) < 0.999)
    SELECT sensor_code, log_datetime, temperature, vibration, training_readings,
           sqrt((vv * (temperature - mt) ** 2 - 2 * tv * (temperature - mt) * (vibration - mv)
                 + tt * (vibration - mv) ** 2) / (tt * vv - tv * tv)) AS anomaly_score
    FROM readings JOIN models USING (sensor_code) WHERE is_test"""

ALARM_LIMIT_BACKTEST = f"""
    WITH readings AS {READINGS},
    limits AS (
        SELECT sensor_code, unnest([1, 2, 3, 4, 5, 6]) AS deviations, avg(temperature) AS m, stddev(temperature) AS s
        FROM readings WHERE NOT is_test AND NOT is_failure GROUP BY sensor_code
        HAVING count(*) >= 10 AND count(DISTINCT temperature) > 1)
    SELECT deviations, count(*) AS readings, count(*) FILTER (is_failure) AS failures,
           count(*) FILTER (temperature > m + deviations * s) AS alarms,
           count(*) FILTER (temperature > m + deviations * s AND is_failure) AS true_alarms,
           true_alarms / nullif(alarms, 0) AS "precision", true_alarms / nullif(failures, 0) AS recall
    FROM readings JOIN limits USING (sensor_code) WHERE is_test GROUP BY deviations"""

_DRIFT_IN_OBSERVED_TIME = f"""
    WITH gaps AS (
        SELECT d, lead(d) OVER (ORDER BY d) - d AS gap
        FROM (SELECT DISTINCT log_datetime::DATE AS d FROM main.sensor_logs)),
    sensor_logs AS (
        SELECT * REPLACE (log_datetime + to_days(
            (SELECT coalesce(sum(gap - 1), 0)::INT FROM gaps WHERE gap > 30 AND d >= log_datetime::DATE)
        ) AS log_datetime)
        FROM main.sensor_logs)
    FROM ({SENSOR_TEMPERATURE_DRIFT})"""

REMAINING_USEFUL_LIFE = f"""
    WITH drifts AS (
        SELECT equipment_id AS asset_id,
               avg(if(abs(correlation) * sqrt(readings - 2) >= 4.5 * sqrt(greatest(1 - correlation ** 2, 0)),
                      abs(slope_per_day), 0)) AS drift
        FROM ({_DRIFT_IN_OBSERVED_TIME}) JOIN (SELECT DISTINCT * FROM equipment_sensors) ON sensor_id = sensor_code
        GROUP BY 1),
    records AS (
        SELECT asset_id, group_name, coalesce(observed / 86400, 0) AS observed_days,
               coalesce(unobserved / 86400, 0) AS unobserved_days,
               coalesce(n, 0) AS incidents, coalesce(drift, 0) AS drift_per_day
        FROM (SELECT asset_id, min(group_name) AS group_name FROM {ASSETS} WHERE asset_id IS NOT NULL GROUP BY 1)
        LEFT JOIN (SELECT DISTINCT asset_id, observed, unobserved FROM {OBSERVED_PERIODS}) USING (asset_id)
        LEFT JOIN drifts USING (asset_id)
        LEFT JOIN (SELECT asset_id, count(*) AS n FROM ({FAILURE_INCIDENTS}) GROUP BY 1) USING (asset_id)),
    wear AS (
        SELECT *, sum(incidents) OVER w / nullif(sum(observed_days) OVER w, 0) AS group_rate,
               (incidents + 14 * group_rate) / (observed_days + 14) AS incidents_per_day,
               incidents_per_day / 1000 AS by_incidents, drift_per_day / 40 AS by_drift,
               incidents / 1000 + observed_days * by_drift AS life_used,
               coalesce(1 + 1 / nullif(sqrt(incidents + 14 * group_rate), 0), 1) ** 1.2816 AS factor
        FROM records WINDOW w AS (PARTITION BY group_name))
    SELECT asset_id, group_name, greatest(1 - life_used, 0) / nullif(by_incidents + by_drift, 0) AS remaining_days,
           greatest(1 - life_used, 0) / nullif(by_incidents * factor + by_drift, 0) AS earliest_days,
           greatest(1 - life_used, 0) / nullif(by_incidents / factor + by_drift, 0) AS latest_days,
           CASE WHEN by_drift > by_incidents THEN 'drift' WHEN by_incidents > 0 THEN 'incidents' END AS main_wear,
           life_used, observed_days, unobserved_days, incidents, incidents_per_day, drift_per_day
    FROM wear"""
