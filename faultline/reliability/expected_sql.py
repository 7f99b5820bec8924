"""What the reliability analyses must return, stated in the plainest DuckDB SQL. The tests compare the two."""

from faultline.plans.expected_sql import ASSETS, FACT


def seconds_between(start: str, end: str) -> str:
    """The whole seconds from one time to a later one."""
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


DATED_FAILURES = f"(FROM {FACT} WHERE log_type = 'ERROR' AND asset_id IS NOT NULL AND log_date IS NOT NULL)"

SENSOR_EVENTS = """(
    SELECT sensor_code, log_datetime, count(*) FILTER (log_type = 'ERROR') AS failures,
           count(*) FILTER (log_type = 'WARNING') AS warnings
    FROM sensor_logs WHERE sensor_code IS NOT NULL AND log_datetime IS NOT NULL GROUP BY ALL)"""

_NOW = "(SELECT max(log_datetime) FROM sensor_logs)"

FAILURE_INCIDENTS = f"""
    WITH marked AS (
        SELECT *, lag(log_datetime) OVER (PARTITION BY asset_id ORDER BY log_datetime) AS previous
        FROM {DATED_FAILURES}),
    numbered AS (
        SELECT *, count(*) FILTER (log_datetime > previous + INTERVAL 1800 SECOND)
                  OVER (PARTITION BY asset_id ORDER BY log_datetime) AS incident
        FROM marked)
    SELECT asset_id, min(log_datetime) AS started_at, max(log_datetime) AS ended_at, count(*) AS failures,
           count(DISTINCT sensor_id) AS sensors,
           first(sensor_id ORDER BY log_datetime, sensor_id) AS first_sensor_id,
           max(temperature) AS peak_temperature
    FROM numbered GROUP BY asset_id, incident"""

_INCIDENTS_WITH_NEXT = f"""(
    SELECT *, lead(started_at) OVER (PARTITION BY asset_id ORDER BY started_at) AS next_start
    FROM ({FAILURE_INCIDENTS}))"""

ASSET_TIME_BETWEEN_FAILURES = f"""
    SELECT asset_id, count(*) AS incidents, avg(epoch(ended_at - started_at)) AS mean_incident_seconds,
           avg(epoch(next_start - ended_at)) AS mean_gap_seconds,
           median(epoch(next_start - ended_at)) AS median_gap_seconds
    FROM {_INCIDENTS_WITH_NEXT} GROUP BY asset_id"""

PRE_INCIDENT_CONDITIONS = f"""
    SELECT i.asset_id, started_at, count(sensor_id) AS logs, count(*) FILTER (log_type = 'WARNING') AS warnings,
           count(DISTINCT sensor_id) AS sensors, avg(temperature) AS mean_temperature,
           max(abs(vibration)) AS peak_vibration
    FROM ({FAILURE_INCIDENTS}) i LEFT JOIN {FACT} f
         ON f.asset_id = i.asset_id AND log_datetime >= started_at - INTERVAL 1 HOUR AND log_datetime < started_at
    GROUP BY 1, 2"""

UPTIME_INTERVALS = f"""(
    SELECT group_name, next_start IS NOT NULL AS is_completed,
           epoch(coalesce(next_start, {_NOW}) - ended_at) / 3600 AS hours
    FROM {_INCIDENTS_WITH_NEXT} JOIN (SELECT DISTINCT asset_id, group_name FROM {ASSETS}) USING (asset_id))"""

GROUP_SURVIVAL_CURVE = f"""
    WITH spells AS (SELECT group_name, is_completed, ceil(hours)::BIGINT AS spell_hours FROM {UPTIME_INTERVALS})
    SELECT *, product(1 - completed / at_risk) OVER (PARTITION BY group_name ORDER BY spell_hours) AS survival
    FROM (SELECT group_name, spell_hours,
                 (SELECT count(*) FROM spells o
                  WHERE o.group_name IS NOT DISTINCT FROM s.group_name
                    AND o.spell_hours >= s.spell_hours) AS at_risk,
                 count(*) AS completed
          FROM spells s WHERE is_completed GROUP BY 1, 2)"""

SENSOR_OUTAGES = f"""
    SELECT sensor_code, min(log_datetime) AS started_at, max(log_datetime) AS last_failed_at,
           sum(failures)::BIGINT AS failures, last(next_moment ORDER BY log_datetime) AS recovered_at,
           {seconds_between("started_at", "recovered_at")} AS recovery_seconds
    FROM (SELECT *, count(*) FILTER (failures = 0) OVER w AS run, lead(log_datetime) OVER w AS next_moment
          FROM {SENSOR_EVENTS} WINDOW w AS (PARTITION BY sensor_code ORDER BY log_datetime))
    WHERE failures > 0 GROUP BY sensor_code, run"""

WARNING_LEAD_TIMES = f"""
    SELECT f.sensor_code, f.log_datetime AS failed_at, w.log_datetime AS warned_at,
           {seconds_between("w.log_datetime", "f.log_datetime")} AS lead_seconds,
           w.log_datetime IS NOT NULL
           AND f.log_datetime = min(f.log_datetime) OVER (PARTITION BY f.sensor_code, w.log_datetime)
           AS first_since_warning
    FROM (FROM {SENSOR_EVENTS} WHERE failures > 0) f ASOF LEFT JOIN (FROM {SENSOR_EVENTS} WHERE warnings > 0) w
         ON f.sensor_code = w.sensor_code AND f.log_datetime > w.log_datetime"""

SENSOR_REPORTING_GAPS = f"""
    SELECT sensor_code, log_datetime AS gap_start, gap_end,
           {seconds_between("log_datetime", "gap_end")} AS gap_seconds, failures > 0 AS after_failure
    FROM (SELECT *, lead(log_datetime) OVER (PARTITION BY sensor_code ORDER BY log_datetime) AS gap_end
          FROM {SENSOR_EVENTS})
    WHERE gap_end > log_datetime + INTERVAL 168 HOUR"""

SILENT_SENSORS = f"""
    SELECT *, {seconds_between("last_seen", _NOW)} AS silent_seconds
    FROM (SELECT sensor_id, list_sort(list_distinct(list(equipment_id))) AS equipment_ids,
                 (SELECT max(log_datetime) FROM sensor_logs WHERE sensor_code = sensor_id) AS last_seen
          FROM equipment_sensors WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
    WHERE last_seen IS NULL OR last_seen < {_NOW} - INTERVAL 168 HOUR"""

SENSOR_COFAILURE_PAIRS = f"""
    WITH slots AS (
        SELECT *, count(*) OVER (PARTITION BY asset_id, sensor_id) AS n
        FROM (SELECT DISTINCT asset_id, sensor_id, time_bucket(INTERVAL 10 MINUTE, log_datetime) AS slot
              FROM {DATED_FAILURES}))
    SELECT asset_id, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, count(*) AS shared_slots,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM slots a JOIN slots b USING (asset_id, slot) WHERE a.sensor_id < b.sensor_id
    GROUP BY 1, 2, 3, a.n, b.n HAVING count(*) >= 2"""

COFAILURE_CLUSTERS = f"""
    WITH RECURSIVE pairs AS ({SENSOR_COFAILURE_PAIRS}),
    links AS (SELECT sensor_a AS a, sensor_b AS b FROM pairs UNION SELECT sensor_b, sensor_a FROM pairs),
    reached(sensor_id, origin) AS (
        SELECT a, a FROM links GROUP BY a HAVING a < min(b)
        UNION
        SELECT b, origin FROM reached JOIN links ON a = sensor_id WHERE b > origin)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT sensor_id, min(origin) AS cluster_id FROM reached GROUP BY sensor_id)"""

OBSERVED_PERIODS = f"""(
    WITH moments AS (
        SELECT *, t - lag(t) OVER (PARTITION BY asset_id ORDER BY t) > INTERVAL 30 DAY AS after_silence
        FROM (SELECT DISTINCT asset_id, log_datetime AS t FROM {FACT}) WHERE asset_id IS NOT NULL AND t IS NOT NULL),
    periods AS (
        SELECT asset_id, min(t) AS since, if({_NOW} - max(t) > INTERVAL 30 DAY, max(t), {_NOW}) AS until
        FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY asset_id ORDER BY t) AS no FROM moments)
        GROUP BY asset_id, no)
    SELECT *, sum(epoch(until - since)) OVER (w ORDER BY since) - epoch(until - since) AS earlier,
           sum(epoch(until - since)) OVER w AS observed, epoch({_NOW} - min(since) OVER w) - observed AS unobserved
    FROM periods WINDOW w AS (PARTITION BY asset_id))"""

WEEKLY_ASSET_AVAILABILITY = f"""
    WITH weeks AS (
        SELECT *, monday + INTERVAL 7 DAY AS next_monday
        FROM (SELECT *, unnest(generate_series(date_trunc('week', since), until, INTERVAL 7 DAY)) AS monday
              FROM {OBSERVED_PERIODS}))
    SELECT w.asset_id, monday::DATE AS week_start, count(*) FILTER (started_at >= monday) AS incidents,
           any_value(epoch(least(until, next_monday) - greatest(since, monday))) AS observed_seconds,
           604800 - observed_seconds AS unobserved_seconds,
           coalesce(sum(epoch(least(ended_at, next_monday) - greatest(started_at, monday)))
                    FILTER (started_at IS NOT NULL), 0) AS down_seconds,
           1 - down_seconds / nullif(observed_seconds, 0) AS availability
    FROM weeks w LEFT JOIN ({FAILURE_INCIDENTS}) i
         ON i.asset_id = w.asset_id AND started_at < next_monday AND ended_at >= monday
    GROUP BY w.asset_id, monday HAVING observed_seconds > 0 OR incidents > 0"""

ASSET_INCIDENT_TREND = f"""
    SELECT asset_id, observed / 86400 AS observed_days, unobserved / 86400 AS unobserved_days, count(*) AS incidents,
           (avg(age) - observed / 2) / (observed / sqrt(12 * incidents)) AS laplace_score,
           incidents / sum(ln(observed / age)) AS growth_exponent,
           CASE WHEN laplace_score > 1.96 THEN 'worsening' WHEN laplace_score < -1.96 THEN 'improving'
                ELSE 'steady' END AS trend
    FROM (SELECT *, earlier + epoch(started_at - since) AS age
          FROM ({FAILURE_INCIDENTS}) JOIN {OBSERVED_PERIODS} USING (asset_id))
    WHERE started_at > since AND started_at <= until GROUP BY asset_id, observed, unobserved HAVING incidents >= 5"""

_WARNING_COUNTS = f"""
    WITH periods AS {OBSERVED_PERIODS},
    warned AS (SELECT DISTINCT asset_id, log_datetime AS t FROM {FACT} WHERE log_type = 'WARNING' AND t IS NOT NULL),
    onsets AS (
        SELECT asset_id, started_at, epoch(started_at - greatest(
                   started_at - INTERVAL 1 HOUR, since, lag(started_at) OVER (PARTITION BY asset_id ORDER BY started_at)
               )) AS lead_up
        FROM ({FAILURE_INCIDENTS}) JOIN periods USING (asset_id) WHERE started_at BETWEEN since AND until),
    hits AS (FROM warned JOIN onsets USING (asset_id) WHERE started_at > t AND started_at <= t + INTERVAL 1 HOUR)
    SELECT group_name, sum(observed) / 3600 AS observed_hours,
           sum((SELECT count(*) FROM warned WHERE asset_id = a.asset_id))::BIGINT AS warnings,
           sum((SELECT count(*) FROM onsets WHERE asset_id = a.asset_id))::BIGINT AS incidents,
           coalesce(sum((SELECT sum(lead_up) FROM onsets WHERE asset_id = a.asset_id)), 0) / 3600 AS lead_up_hours,
           sum((SELECT count(DISTINCT t) FROM hits WHERE asset_id = a.asset_id))::BIGINT AS true_warnings,
           sum((SELECT count(DISTINCT started_at) FROM hits WHERE asset_id = a.asset_id))::BIGINT AS foretold_incidents
    FROM (SELECT DISTINCT asset_id, group_name, observed FROM {ASSETS} JOIN periods USING (asset_id)) a
    GROUP BY group_name"""

GROUP_WARNING_EFFECTIVENESS = f"""
    SELECT *, true_warnings / nullif(warnings, 0) AS "precision", foretold_incidents / nullif(incidents, 0) AS recall,
           "precision" * observed_hours / nullif(lead_up_hours, 0) AS lift
    FROM ({_WARNING_COUNTS})"""
