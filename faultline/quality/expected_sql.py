"""What the quality checks must return, stated in the plainest DuckDB SQL. The tests compare the two."""

from faultline.plans.expected_sql import (
    ASSETS,
    FACT,
    LOG_FIELDS,
    PARSED_LOGS,
    build_fact_sql,
)
from faultline.tables import WAREHOUSE_TABLES

LOG_FIELD_EXTRACTION = f"""
    SELECT file_name, line_no, date_text, log_type, sensor_digits, temperature_label,
           nullif(temperature_text, 'err') AS temperature_value, vibration_label,
           nullif(vibration_text, 'err') AS vibration_value
    FROM {LOG_FIELDS}"""

LOG_DATE_STANDARDISATION = rf"""
    SELECT coalesce(p.date_text, '') AS date_text,
           regexp_matches(coalesce(p.date_text, ''), '\d\d\d\d/\d\d/\d') AS has_slash_date,
           strftime(log_datetime, '%Y-%m-%d %H:%M:%S') AS standard_text, count(*) AS line_count
    FROM {PARSED_LOGS} p GROUP BY ALL"""

LOG_LINE_QUARANTINE = f"""
    SELECT file_name, line_no, raw_line,
           CASE WHEN field_count < 6 THEN 'short_line'
                WHEN log_datetime IS NULL THEN 'bad_date'
                WHEN sensor_code IS NULL THEN 'bad_sensor'
                WHEN log_type IS NULL THEN 'no_type'
                WHEN temperature IS NULL AND temperature_text IS DISTINCT FROM 'err' THEN 'bad_temperature'
                WHEN vibration IS NULL AND vibration_text IS DISTINCT FROM 'err' THEN 'bad_vibration'
           END AS reason
    FROM {PARSED_LOGS} WHERE reason IS NOT NULL"""

SENSOR_ERR_RATES = f"""
    SELECT sensor_code, count(*) AS logs,
           count(*) FILTER (temperature_text = 'err') AS temperature_errs,
           count(*) FILTER (vibration_text = 'err') AS vibration_errs,
           count(*) FILTER (temperature_text = 'err' AND vibration_text = 'err') AS both_errs,
           (temperature_errs + vibration_errs - both_errs) / logs AS err_share
    FROM {PARSED_LOGS} WHERE sensor_code IS NOT NULL GROUP BY sensor_code"""

LOG_FILE_AUDIT = f"""
    WITH files AS (
        SELECT file_name, min(l.landed_at) AS landed_at, count(*) AS line_count,
               count(*) - count(field_count) AS blank_lines, count(*) FILTER (log_type = 'ERROR') AS failures,
               count(field_count) FILTER (sensor_code IS NULL OR log_datetime IS NULL) AS unreadable_rows,
               min(log_datetime) AS first_logged, max(log_datetime) AS last_logged,
               list(l.raw_line ORDER BY line_no) AS content
        FROM log_lines l LEFT JOIN {PARSED_LOGS} USING (file_name, line_no)
        WHERE file_name LIKE '%.log' GROUP BY file_name)
    SELECT * EXCLUDE (content),
           nullif(first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name), file_name) AS copy_of
    FROM files"""

LATE_ARRIVAL_PROFILE = f"""
    SELECT *, CASE WHEN delay_days IS NOT NULL
                   THEN sum(logs) OVER (w ORDER BY delay_days) / sum(logs) OVER w END AS cumulative_share
    FROM (SELECT landed_at::DATE AS landing_date, (landed_at::DATE - log_datetime::DATE)::INT AS delay_days,
                 count(*) AS logs, count(*) FILTER (log_type = 'ERROR') AS failures
          FROM {PARSED_LOGS} GROUP BY ALL)
    WINDOW w AS (PARTITION BY landing_date, delay_days IS NULL)"""

REPEATED_LOG_REMOVAL = "SELECT *, count(*) AS copies FROM sensor_logs GROUP BY ALL"

MASTER_DATA_VIOLATIONS = """
    SELECT 'repeated_equipment' AS violation, equipment_id AS offending_id, count(*) AS row_count
    FROM equipments WHERE equipment_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
    UNION ALL
    SELECT 'conflicting_equipment', equipment_id, count(*)
    FROM equipments WHERE equipment_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT [name, group_name]) > 1
    UNION ALL
    SELECT 'repeated_sensor', sensor_id, count(*)
    FROM equipment_sensors WHERE sensor_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
    UNION ALL
    SELECT 'shared_sensor', sensor_id, count(*)
    FROM equipment_sensors WHERE sensor_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT equipment_id) > 1
    UNION ALL
    SELECT 'unknown_equipment', equipment_id, count(*)
    FROM equipment_sensors ANTI JOIN equipments USING (equipment_id) WHERE equipment_id IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'null_equipment_key', NULL, count(*) FROM equipments WHERE equipment_id IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 'null_relation_key', NULL, count(*)
    FROM equipment_sensors WHERE equipment_id IS NULL OR sensor_id IS NULL HAVING count(*) > 0"""

ORPHAN_SENSOR_LOGS = """
    SELECT sensor_code,
           CASE WHEN sensor_code IS NULL THEN 'no_sensor_code'
                WHEN sensor_code IN (SELECT sensor_id FROM equipment_sensors) THEN 'unknown_equipment'
                ELSE 'unlisted_sensor' END AS reason,
           count(*) AS logs, count(*) FILTER (log_type = 'ERROR') AS failures,
           min(log_datetime) AS first_logged, max(log_datetime) AS last_logged
    FROM sensor_logs
    ANTI JOIN (FROM equipment_sensors JOIN equipments USING (equipment_id)) ON sensor_id = sensor_code
    GROUP BY sensor_code"""

LAYER_RECONCILIATION = f"""
    WITH silver AS (
        SELECT log_date, count(*) AS silver_failures, count(*) FILTER (n = 0) AS lost_at_relation,
               sum(greatest(n - 1, 0))::BIGINT AS added_at_relation
        FROM (SELECT log_datetime::DATE AS log_date,
                     (SELECT count(*) FROM equipment_sensors WHERE sensor_id = sensor_code) AS n
              FROM sensor_logs WHERE log_type = 'ERROR')
        GROUP BY log_date),
    facts AS (
        SELECT log_date, (SELECT count(*) FROM equipments WHERE equipment_id = asset_id) AS m
        FROM {FACT} WHERE log_type = 'ERROR')
    SELECT silver.*, count(m) AS fact_failures, count(m) FILTER (m = 0) AS lost_at_dimension,
           sum(greatest(m - 1, 0))::BIGINT AS added_at_dimension, coalesce(sum(m), 0)::BIGINT AS answer_failures
    FROM silver LEFT JOIN facts ON silver.log_date IS NOT DISTINCT FROM facts.log_date GROUP BY ALL"""

WAREHOUSE_SCHEMA_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count
    FROM {source}"""
    for table, source in zip(
        WAREHOUSE_TABLES,
        ("sensor_logs", "equipment_sensors", "equipments", ASSETS, FACT),
    )
    for column, data_type in table.columns.items()
)

LOG_FORMAT_PATTERNS = f"""
    SELECT regexp_replace(raw_line, '[0-9]+', '9', 'g') AS pattern, count(*) AS line_count,
           count(DISTINCT file_name) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM {LOG_FIELDS} GROUP BY pattern"""

_DISTINCT_RELATION = (
    "(SELECT DISTINCT * FROM equipment_sensors WHERE equipment_id IS NOT NULL)"
)

LOG_VOLUME_DROPS = f"""
    WITH days AS (
        SELECT asset_id, log_date, count(*) AS n
        FROM {build_fact_sql("sensor_logs", _DISTINCT_RELATION)} WHERE log_date IS NOT NULL GROUP BY ALL),
    logged AS (
        SELECT d, lead(d) OVER (ORDER BY d) - d AS gap
        FROM (SELECT DISTINCT log_datetime::DATE AS d FROM sensor_logs WHERE log_datetime IS NOT NULL)),
    observed AS (SELECT d + unnest(range(if(gap <= 30, gap, 1)))::INT AS log_date FROM logged),
    calendar AS (
        SELECT asset_id, log_date FROM (SELECT asset_id, min(log_date) AS first_day FROM days GROUP BY asset_id)
        JOIN observed ON log_date >= first_day)
    SELECT *, (median(logs) OVER w)::BIGINT AS usual_logs
    FROM (SELECT asset_id, log_date, coalesce(n, 0) AS logs FROM calendar LEFT JOIN days USING (asset_id, log_date))
    WINDOW w AS (PARTITION BY asset_id, isodow(log_date) ORDER BY log_date
                 RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY count(*) OVER w = 3 AND usual_logs >= 10 AND 4 * logs < usual_logs"""

_ASSET_FAILURES = "(SELECT asset_id, count(*) AS n FROM {} WHERE log_type = 'ERROR' GROUP BY asset_id)"

FAILURE_COUNT_INFLATION = f"""
    SELECT asset_id, reported.n AS reported_failures, different.n AS distinct_failures,
           delivered.n - different.n AS from_repeated_logs, facts.n - delivered.n AS from_repeated_relation,
           reported.n - facts.n AS from_repeated_register
    FROM {_ASSET_FAILURES.format(f"{FACT} JOIN equipments ON asset_id = equipment_id")} reported
    JOIN {_ASSET_FAILURES.format(FACT)} facts USING (asset_id)
    JOIN {_ASSET_FAILURES.format(build_fact_sql("sensor_logs", _DISTINCT_RELATION))} delivered USING (asset_id)
    JOIN {_ASSET_FAILURES.format(build_fact_sql("(SELECT DISTINCT * FROM sensor_logs)", _DISTINCT_RELATION))} different
         USING (asset_id)"""
