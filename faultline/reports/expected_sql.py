"""What the exact reports must return, stated in the plainest DuckDB SQL. The tests compare the two."""

from faultline.plans.expected_sql import ASSETS, FACT

STAR = f"(FROM {FACT} JOIN {ASSETS} USING (asset_id))"
STAR_FAILURES = f"(FROM {STAR} WHERE log_type = 'ERROR')"

TOTAL_FAILURES = f"SELECT count(*) AS qt FROM {STAR_FAILURES}"

ASSET_FAILURES_SQL = f"SELECT count(*) AS qt_failures, asset_id, name, group_name FROM {STAR_FAILURES} GROUP BY ALL"

ASSET_WITH_MOST_FAILURES = f"""
    {ASSET_FAILURES_SQL} ORDER BY qt_failures DESC, asset_id, name NULLS FIRST, group_name NULLS FIRST LIMIT 1"""

GROUP_AVERAGE_FAILURES = f"""
    SELECT count(*) / count(DISTINCT asset_id) AS avg_failures_per_asset, group_name,
           rank() OVER (ORDER BY count(*)) AS sort_position
    FROM {STAR_FAILURES} GROUP BY group_name"""

SENSOR_FAILURE_RANKING = f"""
    SELECT rank() OVER (PARTITION BY asset_id ORDER BY failures DESC) AS rnk,
           failures, asset_id, name, group_name, sensor_id
    FROM (SELECT asset_id, sensor_id, count(*) AS failures FROM {FACT} WHERE log_type = 'ERROR' GROUP BY ALL)
    JOIN {ASSETS} USING (asset_id)"""

TOP_SENSORS_CSV_EXPORT = (
    f"SELECT * EXCLUDE (sensor_id) FROM ({SENSOR_FAILURE_RANKING}) WHERE rnk <= 10"
)

RECENT_FAILURE_DETAILS = f"""
    SELECT sensor_id, asset_id, name, group_name, log_datetime, temperature, vibration
    FROM {STAR_FAILURES} WHERE log_date > (SELECT max(log_datetime)::DATE - 7 FROM sensor_logs)"""

FAILURE_ROLLUP = f"""
    SELECT CASE grouping(group_name, asset_id, sensor_id)
                WHEN 0 THEN 'sensor' WHEN 1 THEN 'asset' WHEN 3 THEN 'group' ELSE 'fleet' END AS rollup_level,
           group_name, asset_id, sensor_id, count(*) AS logs, count(*) FILTER (log_type = 'ERROR') AS failures,
           count(DISTINCT sensor_id) FILTER (log_type = 'ERROR') AS failing_sensors,
           failures / nullif(logs, 0) AS failure_rate
    FROM {STAR} GROUP BY ROLLUP (group_name, asset_id, sensor_id)"""

ASSET_SCORECARD = f"""
    WITH fact AS {FACT}, failed AS (FROM fact WHERE log_type = 'ERROR')
    SELECT a.asset_id,
           (SELECT count(DISTINCT sensor_id) FROM equipment_sensors WHERE equipment_id = a.asset_id) AS sensors,
           count(sensor_id) FILTER (log_type = 'ERROR') AS failures,
           count(sensor_id) FILTER (log_type = 'WARNING') AS warnings,
           count(sensor_id) - failures - warnings AS other_logs,
           count(DISTINCT sensor_id) FILTER (log_type = 'ERROR') AS failing_sensors,
           count(DISTINCT log_date) FILTER (log_type = 'ERROR') AS failing_days,
           max(log_datetime) FILTER (log_type = 'ERROR') AS last_failure,
           (SELECT f.sensor_id FROM failed f WHERE f.asset_id = a.asset_id
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS worst_sensor_id
    FROM (SELECT DISTINCT asset_id FROM {ASSETS} WHERE asset_id IS NOT NULL) a
    LEFT JOIN fact ON fact.asset_id = a.asset_id GROUP BY a.asset_id"""

DAILY_FAILURE_TREND = f"""
    WITH days AS (
        SELECT asset_id, log_date, count(*) FILTER (log_type = 'ERROR') AS failed
        FROM {FACT} WHERE asset_id IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT asset_id, unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
        FROM days GROUP BY asset_id)
    SELECT *, failures - lag(failures) OVER w AS change_from_previous,
           avg(failures) OVER (w ROWS 6 PRECEDING) AS average_7d,
           (sum(failures) OVER w)::BIGINT AS running_failures
    FROM (SELECT asset_id, log_date, coalesce(failed, 0) AS failures
          FROM calendar LEFT JOIN days USING (asset_id, log_date))
    WINDOW w AS (PARTITION BY asset_id ORDER BY log_date)"""

WEEKLY_ASSET_RANK_SHIFT = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY week_start ORDER BY failures DESC) AS rnk
        FROM (SELECT date_trunc('week', log_date)::DATE AS week_start, asset_id, count(*) AS failures
              FROM {FACT} WHERE log_type = 'ERROR' AND asset_id IS NOT NULL AND log_date IS NOT NULL
              GROUP BY ALL))
    SELECT r.*, p.rnk AS previous_rnk, p.rnk - r.rnk AS places_climbed
    FROM ranked r LEFT JOIN ranked p ON p.asset_id = r.asset_id AND p.week_start = r.week_start - 7"""

FAILURE_PARETO = """
    SELECT *, rank() OVER w AS rnk, sum(failures) OVER w / sum(failures) OVER () AS cumulative_share,
           cume_dist() OVER w AS sensor_share
    FROM (SELECT sensor_code, count(*) AS failures
          FROM sensor_logs WHERE log_type = 'ERROR' AND sensor_code IS NOT NULL GROUP BY ALL)
    WINDOW w AS (ORDER BY failures DESC)"""

WAREHOUSE_LAYER_SQL = f"""
    SELECT log_type, count(*) FILTER (place = 'logs') AS silver_rows, count(*) FILTER (place = 'fact') AS fact_rows,
           count(*) FILTER (place = 'silver join') AS silver_joined_rows,
           count(*) FILTER (place = 'gold join') AS gold_joined_rows
    FROM (SELECT log_type, 'logs' AS place FROM sensor_logs
          UNION ALL SELECT log_type, 'fact' FROM {FACT}
          UNION ALL SELECT log_type, 'silver join' FROM sensor_logs
                    JOIN equipment_sensors ON sensor_code = sensor_id JOIN equipments USING (equipment_id)
          UNION ALL SELECT log_type, 'gold join' FROM {STAR})
    GROUP BY log_type"""
