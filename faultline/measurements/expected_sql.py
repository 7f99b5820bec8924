"""What the measurement analyses must return, stated in the plainest DuckDB SQL. The tests compare the two."""

from faultline.plans.expected_sql import FACT, gold_measurement_sql

MEASURED_LOGS = f"""(
    SELECT * REPLACE ({gold_measurement_sql("temperature")} AS temperature, {gold_measurement_sql("vibration")} AS vibration)
    FROM sensor_logs)"""

LOGS_WITH_SENSOR_AND_TIME = (
    f"(FROM {MEASURED_LOGS} WHERE sensor_code IS NOT NULL AND log_datetime IS NOT NULL)"
)

_UNPIVOT_MEASURES = "unnest(['temperature', 'vibration']) AS measure_name, unnest([temperature, vibration]) AS v"

_TEMPERATURES = f"""(
    SELECT DISTINCT sensor_code, log_datetime, temperature FROM {LOGS_WITH_SENSOR_AND_TIME} WHERE temperature IS NOT NULL)"""

ASSET_MEASUREMENT_STATS = f"""
    SELECT asset_id, log_type IS NOT DISTINCT FROM 'ERROR' AS is_failure, measure_name, count(*) AS readings,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS stddev_value,
           quantile_cont(v::DOUBLE, 0.5) AS median_value, quantile_cont(v::DOUBLE, 0.95) AS p95_value
    FROM (SELECT asset_id, log_type, {_UNPIVOT_MEASURES} FROM {FACT})
    WHERE asset_id IS NOT NULL AND v IS NOT NULL GROUP BY ALL"""

FAILURE_RATE_BY_BAND = f"""
    SELECT (temperature - (temperature % 25 + 25) % 25)::BIGINT AS temperature_from,
           (vibration - (vibration % 100 + 100) % 100)::BIGINT AS vibration_from,
           count(*) AS logs, count(*) FILTER (log_type = 'ERROR') AS failures, failures / logs AS failure_rate
    FROM {MEASURED_LOGS} GROUP BY 1, 2"""

SENSOR_DAILY_ROLLUP = f"""
    SELECT sensor_code, log_datetime::DATE AS log_date, count(*) AS logs,
           count(*) FILTER (log_type = 'ERROR') AS failures, min(temperature) AS min_temperature,
           max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
           last(temperature ORDER BY log_datetime, temperature) FILTER (temperature IS NOT NULL)
           AS last_temperature,
           sqrt(avg(vibration::DOUBLE ** 2)) AS vibration_rms
    FROM {LOGS_WITH_SENSOR_AND_TIME} GROUP BY ALL"""

SENSOR_TEMPERATURE_DRIFT = f"""
    SELECT sensor_code, count(*) AS readings, avg(temperature) AS mean_temperature,
           if(count(DISTINCT temperature) = 1, 0, regr_slope(temperature, days)) AS slope_per_day,
           if(count(DISTINCT temperature) = 1, NULL, corr(temperature, days)) AS correlation
    FROM (SELECT *, epoch(log_datetime) / 86400 AS days FROM {LOGS_WITH_SENSOR_AND_TIME})
    WHERE temperature IS NOT NULL AND log_type IS DISTINCT FROM 'ERROR'
    GROUP BY sensor_code HAVING count(*) >= 10 AND count(DISTINCT log_datetime::DATE) >= 2"""

ERR_VALUE_FILL = f"""
    WITH moments AS (
        SELECT sensor_code, log_datetime, measure_name, avg(v) AS v
        FROM (SELECT sensor_code, log_datetime, {_UNPIVOT_MEASURES} FROM {LOGS_WITH_SENSOR_AND_TIME}) GROUP BY ALL),
    known AS (FROM moments WHERE v IS NOT NULL)
    SELECT m.sensor_code, m.log_datetime, m.measure_name,
           coalesce(p.v + (n.v - p.v) * epoch(m.log_datetime - p.log_datetime)
                                      / epoch(n.log_datetime - p.log_datetime), p.v, n.v) AS filled_value,
           CASE WHEN p.v + n.v IS NOT NULL THEN 'interpolated' WHEN p.v IS NOT NULL THEN 'previous'
                WHEN n.v IS NOT NULL THEN 'next' ELSE 'none' END AS fill_kind
    FROM (FROM moments WHERE v IS NULL) m
    ASOF LEFT JOIN known p
         ON p.sensor_code = m.sensor_code AND p.measure_name = m.measure_name AND m.log_datetime > p.log_datetime
    ASOF LEFT JOIN known n
         ON n.sensor_code = m.sensor_code AND n.measure_name = m.measure_name AND m.log_datetime < n.log_datetime"""

SENSOR_VIBRATION_OUTLIERS = f"""
    WITH centred AS (
        SELECT *, median(vibration::DECIMAL(18, 6)) OVER (PARTITION BY sensor_code) AS centre
        FROM (SELECT DISTINCT sensor_code, log_datetime, vibration FROM {LOGS_WITH_SENSOR_AND_TIME} WHERE vibration IS NOT NULL)),
    spread AS (
        SELECT *, median(abs(vibration - centre)) OVER w AS deviation, count(*) OVER w AS n
        FROM centred WINDOW w AS (PARTITION BY sensor_code))
    SELECT sensor_code, log_datetime, vibration, centre::DOUBLE AS median_vibration,
           deviation::DOUBLE AS median_deviation
    FROM spread WHERE n >= 10 AND deviation > 0 AND abs(vibration - centre) > 6 * deviation"""

TEMPERATURE_SPIKES = f"""
    SELECT *, count(*) OVER w AS baseline_readings, avg(temperature) OVER w AS baseline_mean
    FROM {_TEMPERATURES}
    WINDOW w AS (PARTITION BY sensor_code ORDER BY log_datetime
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY baseline_readings >= 3 AND (temperature - 40) * baseline_readings > sum(temperature) OVER w"""

STUCK_SENSORS = f"""
    SELECT sensor_code, min(log_datetime) AS started_at, max(log_datetime) AS ended_at, temperature,
           count(*) AS readings
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_code ORDER BY log_datetime, temperature)
                    - row_number() OVER (PARTITION BY sensor_code, temperature ORDER BY log_datetime) AS run
          FROM {_TEMPERATURES})
    GROUP BY sensor_code, temperature, run HAVING count(*) >= 5"""

SENSOR_LEVEL_SHIFTS = f"""
    WITH normal AS (
        SELECT sensor_code, log_datetime::DATE AS d, temperature AS t
        FROM {LOGS_WITH_SENSOR_AND_TIME} WHERE temperature IS NOT NULL AND log_type IS DISTINCT FROM 'ERROR'),
    lines AS (
        SELECT sensor_code, greatest(regr_r2(t, epoch(d)), regr_r2(t, day_no)) AS linear
        FROM (SELECT *, dense_rank() OVER (PARTITION BY sensor_code ORDER BY d) AS day_no FROM normal) GROUP BY 1)
    SELECT sensor_code, shifted_on, count(*) FILTER (d < shifted_on) AS readings_before,
           count(*) FILTER (d >= shifted_on) AS readings_after,
           avg(t) FILTER (d < shifted_on) AS temperature_before, avg(t) FILTER (d >= shifted_on) AS temperature_after,
           1 - (readings_before * var_pop(t) FILTER (d < shifted_on)
                + readings_after * var_pop(t) FILTER (d >= shifted_on)) / nullif(count(*) * var_pop(t), 0) AS explained
    FROM (SELECT DISTINCT sensor_code, d AS shifted_on FROM normal) JOIN normal USING (sensor_code)
    JOIN lines USING (sensor_code)
    GROUP BY 1, 2, linear
    HAVING least(readings_before, readings_after) >= 10 AND explained >= 0.4
       AND 1 - explained < (1 - linear) * exp(-10 / count(*)) - 1e-9
    QUALIFY row_number() OVER (PARTITION BY sensor_code ORDER BY explained DESC, shifted_on) = 1"""
