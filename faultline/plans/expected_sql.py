"""Reference DuckDB queries for the warehouse jobs. Tests compare each job's output against its query.

Parenthesised constants are subqueries that the other packages' queries reuse.
"""


def gold_measurement_sql(column: str) -> str:
    """Return SQL that rounds a silver measurement to three places from its shortest decimal representation."""
    return f"TRY_CAST({column}::VARCHAR AS DECIMAL(10, 3))"


def build_fact_sql(logs: str, relation: str, extra_cols: str = "") -> str:
    """Return a subquery that joins the given logs and relation into fact rows."""
    return f"""(
        SELECT sensor_id, equipment_id AS asset_id, {gold_measurement_sql("temperature")} AS temperature,
               {gold_measurement_sql("vibration")} AS vibration, log_type, log_datetime,
               log_datetime::DATE AS log_date, {extra_cols}
        FROM {logs} l JOIN {relation} r ON l.sensor_code = r.sensor_id)"""


def _parse_double_sql(column: str) -> str:
    pattern = (
        r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity) *"
    )
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS DOUBLE) END"


def _parse_csv_integer_sql(position: int) -> str:
    field = (
        f"""regexp_replace(split_part(raw_line, ',', {position}), '^"(.*)"$', '\\1')"""
    )
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END"


LOG_FIELDS = r"""(
    SELECT file_name, line_no, raw_line, landed_at, len(f) AS field_count,
           regexp_extract(nullif(f[1], ''), '\[([^\]]*)\]', 1) AS date_text,
           nullif(f[2], '') AS log_type,
           regexp_extract(nullif(f[3], ''), 'sensor\[([0-9]+)\]:', 1) AS sensor_digits,
           replace(nullif(f[4], ''), '(', '') AS temperature_label,
           string_split(nullif(f[5], ''), ',')[1] AS temperature_text,
           string_split(nullif(f[5], ''), ',')[2] AS vibration_label,
           replace(nullif(f[6], ''), ')', '') AS vibration_text
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM log_lines)
    WHERE file_name LIKE '%.log' AND trim(raw_line, ' ' || chr(9)) <> '')"""

PARSED_LOGS = rf"""(
    SELECT *, TRY_CAST(sensor_digits AS BIGINT) AS sensor_code,
           {_parse_double_sql("temperature_text")} AS temperature, {_parse_double_sql("vibration_text")} AS vibration,
           CASE WHEN regexp_full_match(date_text, '\d\d\d\d/\d\d/\d\d?')
                THEN try_strptime(date_text, '%Y/%m/%d')
                WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d? \d\d?:\d\d?:\d\d?')
                THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END AS log_datetime
    FROM {LOG_FIELDS})"""

NEW_RELATION = f"""(
    SELECT {_parse_csv_integer_sql(1)} AS equipment_id, {_parse_csv_integer_sql(2)} AS sensor_id
    FROM relation_csv_lines
    WHERE line_no > 1 AND trim(raw_line, ' ') <> '' AND file_name IN (
        SELECT file_name FROM relation_csv_lines WHERE line_no = 1 AND raw_line = 'equipment_id,sensor_id'))"""

_ENTRY_COLUMNS = """
    CASE WHEN json_type(entry, '$.equipment_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(entry ->> '$.equipment_id' AS BIGINT) END AS equipment_id,
    entry ->> '$.name' AS name, entry ->> '$.group_name' AS group_name"""

REGISTER_ENTRIES = rf"""(
    SELECT file_name, line_no, entry_no, {_ENTRY_COLUMNS}
    FROM (
        SELECT file_name, line_no, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM (
            SELECT *, CASE WHEN NOT json_valid(raw_line) THEN [NULL::JSON]
                           WHEN json_type(raw_line) = 'ARRAY' THEN json_extract(raw_line, '$[*]')
                           ELSE [raw_line::JSON] END AS entries
            FROM equipment_json_lines WHERE regexp_matches(raw_line, '\S'))))"""

ASSETS = "(SELECT equipment_id AS asset_id, name, group_name FROM equipments)"
FACT = build_fact_sql("sensor_logs", "equipment_sensors")
FACT_OF_LINES = build_fact_sql(PARSED_LOGS, "equipment_sensors", "landed_at")

SILVER_FAILURE_LOGS = f"SELECT sensor_code, log_type, temperature, vibration, log_datetime FROM {PARSED_LOGS}"

SILVER_SENSOR_RELATION = f"FROM {NEW_RELATION}"

SILVER_EQUIPMENTS = f"SELECT equipment_id, name, group_name FROM {REGISTER_ENTRIES}"

EQUIPMENT_ARRAY_TO_LINES = f"""
    WITH arrays AS (
        SELECT file_name, CASE WHEN json_valid(raw_json) THEN json_extract(raw_json, '$[*]') END AS entries
        FROM equipment_json_arrays),
    elements AS (
        SELECT file_name, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS element_no
        FROM arrays WHERE list_bool_and([json_type(e) = 'OBJECT' FOR e IN entries]))
    SELECT file_name, element_no, {_ENTRY_COLUMNS} FROM elements"""

CONSOLIDATED_REGISTER = f"""
    SELECT equipment_id, name, group_name, count(*) OVER w AS versions, files AS agreeing_files,
           CASE WHEN EXISTS (FROM equipments e WHERE e.equipment_id = v.equipment_id
                             AND e.name IS NOT DISTINCT FROM v.name
                             AND e.group_name IS NOT DISTINCT FROM v.group_name) THEN 'confirmed'
                WHEN equipment_id IN (SELECT equipment_id FROM equipments) THEN 'differs' ELSE 'new' END AS status
    FROM (SELECT equipment_id, name, group_name, count(DISTINCT file_name) AS files
          FROM ({EQUIPMENT_ARRAY_TO_LINES}) WHERE equipment_id IS NOT NULL GROUP BY ALL) v
    WINDOW w AS (PARTITION BY equipment_id)
    QUALIFY row_number() OVER (w ORDER BY files DESC, name NULLS FIRST, group_name NULLS FIRST) = 1"""

GOLD_DM_ASSETS = f"FROM {ASSETS}"

GOLD_FACT_SENSOR_LOG = f"FROM {FACT}"

DAILY_EQUIPMENT_RUN = (
    f"SELECT equipment_id AS asset_id, name, group_name FROM {REGISTER_ENTRIES}"
)

DAILY_SENSOR_FAILURES_RUN = f"FROM {build_fact_sql(PARSED_LOGS, NEW_RELATION)}"

RAW_FILES_TO_ANSWERS = f"""
    WITH assets AS ({DAILY_EQUIPMENT_RUN}),
    failed AS (FROM ({DAILY_SENSOR_FAILURES_RUN}) WHERE log_type = 'ERROR'),
    joined AS (FROM failed JOIN assets USING (asset_id))
    SELECT question, asset_id, name, group_name, sensor_id, rnk, failures, avg_failures_per_asset FROM (
        SELECT 1 AS question, count(*) AS failures FROM joined
        UNION ALL BY NAME (
            SELECT 2 AS question, count(*) AS failures, asset_id, name, group_name FROM joined GROUP BY ALL
            ORDER BY failures DESC, asset_id, name NULLS FIRST, group_name NULLS FIRST LIMIT 1)
        UNION ALL BY NAME
        SELECT 3 AS question, group_name, count(*) AS failures,
               count(*) / count(DISTINCT asset_id) AS avg_failures_per_asset
        FROM joined GROUP BY group_name
        UNION ALL BY NAME
        SELECT 4 AS question, *, rank() OVER (PARTITION BY asset_id ORDER BY failures DESC) AS rnk
        FROM (SELECT asset_id, sensor_id, count(*) AS failures FROM failed GROUP BY ALL)
        JOIN assets USING (asset_id))"""

SILVER_LOG_MERGE = f"""
    SELECT *, false AS is_new FROM sensor_logs
    UNION ALL
    SELECT *, true FROM ({SILVER_FAILURE_LOGS} EXCEPT FROM sensor_logs)"""

FACT_DAY_RELOAD = f"""
    SELECT log_date, count(landed_at) > 0 AS reloaded, count(landed_at) AS new_rows, count(*) AS fact_rows,
           count(*) FILTER (log_type = 'ERROR') AS failures, sum(temperature)::DECIMAL(28, 3) AS temperature_sum
    FROM (FROM {FACT} UNION ALL BY NAME FROM {FACT_OF_LINES})
    GROUP BY log_date"""

WAREHOUSE_CATCH_UP = f"""
    SELECT log_date, count(*) AS fact_rows, count(*) FILTER (log_type = 'ERROR') AS failures,
           count(DISTINCT sensor_id) AS sensors, sum(temperature)::DECIMAL(28, 3) AS temperature_sum
    FROM {build_fact_sql(f"({SILVER_LOG_MERGE})", "equipment_sensors")} GROUP BY log_date"""

DAILY_SUMMARY_REFRESH = f"""
    SELECT asset_id, log_date, count(*) AS logs, count(*) FILTER (log_type = 'ERROR') AS failures,
           max(temperature) AS max_temperature, max(landed_at) AS last_landed_at
    FROM {FACT_OF_LINES} WHERE asset_id IS NOT NULL AND log_date IS NOT NULL GROUP BY ALL"""

DM_ASSETS_UPSERT = f"""
    WITH winners AS (
        FROM {REGISTER_ENTRIES} WHERE equipment_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY equipment_id ORDER BY file_name DESC, line_no DESC, entry_no DESC) = 1)
    SELECT w.equipment_id AS asset_id, w.name, w.group_name,
           CASE WHEN count(e.equipment_id) = 0 THEN 'inserted'
                WHEN bool_and(e.name IS NOT DISTINCT FROM w.name
                              AND e.group_name IS NOT DISTINCT FROM w.group_name) THEN 'unchanged'
                ELSE 'updated' END AS merge_action
    FROM winners w LEFT JOIN equipments e ON e.equipment_id = w.equipment_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT *, 'kept' FROM equipments ANTI JOIN winners USING (equipment_id)"""

_EQUIPMENT_LISTS = """
    SELECT sensor_id, list_sort(list(DISTINCT equipment_id)) AS ids
    FROM {} WHERE sensor_id IS NOT NULL AND equipment_id IS NOT NULL GROUP BY sensor_id"""

RELATION_CHANGES = f"""
    SELECT sensor_id,
           CASE WHEN o.ids IS NULL THEN 'added' WHEN n.ids IS NULL THEN 'removed'
                ELSE 'reassigned' END AS change_kind,
           coalesce(o.ids, []) AS old_equipment_ids, coalesce(n.ids, []) AS new_equipment_ids
    FROM ({_EQUIPMENT_LISTS.format("equipment_sensors")}) o
    FULL JOIN ({_EQUIPMENT_LISTS.format(NEW_RELATION)}) n USING (sensor_id)
    WHERE o.ids IS DISTINCT FROM n.ids"""

SENSOR_ASSIGNMENT_HISTORY = """
    WITH dates AS (
        SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM relation_snapshots)),
    present AS (
        SELECT DISTINCT sensor_id, equipment_id, snapshot_date
        FROM relation_snapshots WHERE sensor_id IS NOT NULL AND equipment_id IS NOT NULL),
    expected AS (SELECT sensor_id, equipment_id, next_date FROM present JOIN dates USING (snapshot_date))
    SELECT sensor_id, equipment_id, snapshot_date AS valid_from,
           min(next_date) FILTER (next_date > snapshot_date) AS valid_to
    FROM (FROM present EXCEPT FROM expected) JOIN (FROM expected EXCEPT FROM present)
         USING (sensor_id, equipment_id)
    GROUP BY ALL"""

FAILURES_BY_PAST_ASSIGNMENT = """
    WITH failures AS (
        SELECT sensor_code AS sensor_id, snapshot_date
        FROM sensor_logs l ASOF LEFT JOIN (SELECT DISTINCT snapshot_date FROM relation_snapshots) d
             ON l.log_datetime::DATE >= d.snapshot_date
        WHERE log_type = 'ERROR' AND sensor_code IS NOT NULL AND log_datetime IS NOT NULL)
    SELECT equipment_id AS asset_id, count(*) FILTER (past) AS failures_then,
           count(*) FILTER (NOT past) AS failures_now
    FROM (
        SELECT equipment_id, true AS past FROM failures
        LEFT JOIN (SELECT DISTINCT * FROM relation_snapshots WHERE equipment_id IS NOT NULL)
             USING (sensor_id, snapshot_date)
        UNION ALL
        SELECT equipment_id, false FROM failures
        LEFT JOIN (SELECT DISTINCT * FROM equipment_sensors WHERE equipment_id IS NOT NULL) USING (sensor_id))
    GROUP BY equipment_id"""

# The file counts assume that each delivery is written by one task and each day fits in one file.
FACT_COMPACTION = f"""
    SELECT log_date, count(*) AS fact_rows, count(DISTINCT sensor_id) AS sensors,
           sum(temperature)::DECIMAL(28, 3) AS temperature_sum,
           count(DISTINCT landed_at::DATE) AS files_before, 1::BIGINT AS files_after
    FROM {FACT_OF_LINES} GROUP BY log_date"""

FACT_RELATION_RESTATEMENT = f"""
    WITH sensors AS (
        SELECT asset_id, sensor_id, count(*) FILTER (NOT is_new) AS old_facts, count(*) FILTER (is_new) AS new_facts,
               count(*) FILTER (NOT is_new AND log_type = 'ERROR') AS old_failures,
               count(*) FILTER (is_new AND log_type = 'ERROR') AS new_failures
        FROM (SELECT *, false AS is_new FROM {FACT}
              UNION ALL SELECT *, true FROM {build_fact_sql("sensor_logs", NEW_RELATION)})
        GROUP BY ALL)
    SELECT asset_id, sum(old_facts)::BIGINT AS facts_before,
           sum(greatest(new_facts - old_facts, 0))::BIGINT AS added_facts,
           sum(greatest(old_facts - new_facts, 0))::BIGINT AS removed_facts, sum(new_facts)::BIGINT AS facts_after,
           sum(old_failures)::BIGINT AS failures_before, sum(new_failures)::BIGINT AS failures_after
    FROM sensors GROUP BY asset_id"""

FACT_RETENTION = f"""
    SELECT asset_id, sensor_id, count(*) FILTER (NOT expired) AS kept_rows,
           count(*) FILTER (NOT expired AND log_type = 'ERROR') AS kept_failures,
           count(*) FILTER (expired) AS archived_rows,
           count(*) FILTER (expired AND log_type = 'ERROR') AS archived_failures
    FROM (SELECT *, coalesce(log_date < (SELECT max(log_datetime)::DATE - 27 FROM sensor_logs), false) AS expired
          FROM {FACT})
    GROUP BY ALL"""
