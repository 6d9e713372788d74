"""Reference SQL (DuckDB dialect) for the hourly history jobs, used by the tests.

It recomputes the product summary literally for every hourly prefix of the
input (every hour joined with all messages published up to its end) and diffs
consecutive states, so it is independent of the one-pass derivation.
"""

from __future__ import annotations

from stagewise.plans.core_sql import DECODED_MARKERS, DECODED_SENSOR_A, DECODED_SENSOR_B


def states_ctes(batch_seconds: int) -> str:
    """The summary after every batch of so many seconds of publishing time, and what each batch changed."""
    batch = f"to_timestamp(floor(epoch(published_at) / {batch_seconds}) * {batch_seconds})"
    return f"""
WITH markers AS (SELECT *, {batch} AS ph FROM ({DECODED_MARKERS})),
sensor_a AS (SELECT *, {batch} AS ph FROM ({DECODED_SENSOR_A})),
sensor_b AS (SELECT *, {batch} AS ph FROM ({DECODED_SENSOR_B})),
hours AS (SELECT DISTINCT ph AS h FROM markers UNION SELECT DISTINCT ph FROM sensor_a
          UNION SELECT DISTINCT ph FROM sensor_b),
intervals AS (
    SELECT h.h, m.serial_no, m.process, m.equipment_id,
           min(CASE WHEN m.event_type = 'start' THEN m.event_time END) AS process_start,
           max(CASE WHEN m.event_type = 'end' THEN m.event_time END) AS process_end,
           max(CASE WHEN m.reason IS NOT NULL THEN 1 ELSE 0 END) AS has_reason_flag
    FROM hours h JOIN markers m ON m.ph <= h.h
    GROUP BY h.h, m.serial_no, m.process, m.equipment_id),
completed AS (SELECT * FROM intervals
              WHERE process IN ('process_1', 'process_2') AND process_start IS NOT NULL AND process_end IS NOT NULL),
s1 AS (
    SELECT i.h, i.serial_no, i.equipment_id, i.process_start AS process_1_start, i.process_end AS process_1_end,
           date_sub('second', i.process_start, i.process_end) AS process_1_duration_sec,
           avg(r.value_temp) AS avg_temp_a, max(r.value_temp) AS max_temp_a,
           avg(r.value_vibration) AS avg_vibration_a, count(r.event_time) AS cnt_sensor_a,
           coalesce(max(CASE WHEN r.status IS NOT NULL AND r.status <> 'RUNNING' THEN 1 ELSE 0 END), 0) AS st1,
           i.has_reason_flag AS rs1
    FROM completed i LEFT JOIN sensor_a r
      ON r.ph <= i.h AND r.unit = i.equipment_id AND r.event_time BETWEEN i.process_start AND i.process_end
    WHERE i.process = 'process_1'
    GROUP BY ALL),
s2 AS (
    SELECT i.h, i.serial_no, i.equipment_id, i.process_start AS process_2_start, i.process_end AS process_2_end,
           date_sub('second', i.process_start, i.process_end) AS process_2_duration_sec,
           avg(r.pressure) AS avg_pressure_b, max(r.pressure) AS max_pressure_b,
           avg(r."current") AS avg_current_b, count(r.event_time) AS cnt_sensor_b,
           coalesce(max(CASE WHEN r.status IS NOT NULL AND r.status <> 'RUNNING' THEN 1 ELSE 0 END), 0) AS st2,
           i.has_reason_flag AS rs2
    FROM completed i LEFT JOIN sensor_b r
      ON r.ph <= i.h AND r.line = i.equipment_id AND r.event_time BETWEEN i.process_start AND i.process_end
    WHERE i.process = 'process_2'
    GROUP BY ALL),
states AS (
    SELECT s1.h, s1.serial_no, s1.equipment_id, process_1_start, process_1_end, process_1_duration_sec,
           avg_temp_a, max_temp_a, avg_vibration_a, cnt_sensor_a,
           process_2_start, process_2_end, process_2_duration_sec,
           avg_pressure_b, max_pressure_b, avg_current_b, cnt_sensor_b,
           (st1 = 1 OR rs1 = 1 OR coalesce(st2, 0) = 1 OR coalesce(rs2, 0) = 1) AS has_disturbance,
           st1 AS stage_1_status, rs1 AS stage_1_reason, coalesce(st2, 0) AS stage_2_status,
           coalesce(rs2, 0) AS stage_2_reason
    FROM s1 LEFT JOIN s2 ON s1.h = s2.h AND s1.serial_no = s2.serial_no AND s1.equipment_id = s2.equipment_id),
ordered_hours AS (SELECT h, lag(h) OVER (ORDER BY h) AS prev_h FROM hours),
compared AS (
    SELECT c.*, p.serial_no IS NULL AND p.equipment_id IS NULL AND p.h IS NULL AS is_new,
           (c.process_1_start IS NOT DISTINCT FROM p.process_1_start AND c.process_1_end IS NOT DISTINCT FROM p.process_1_end
            AND c.cnt_sensor_a = p.cnt_sensor_a AND c.max_temp_a IS NOT DISTINCT FROM p.max_temp_a
            AND (c.avg_temp_a IS NOT DISTINCT FROM p.avg_temp_a OR abs(c.avg_temp_a - p.avg_temp_a) <= 1e-9 * greatest(abs(c.avg_temp_a), abs(p.avg_temp_a)))
            AND (c.avg_vibration_a IS NOT DISTINCT FROM p.avg_vibration_a OR abs(c.avg_vibration_a - p.avg_vibration_a) <= 1e-9 * greatest(abs(c.avg_vibration_a), abs(p.avg_vibration_a)))
            AND c.process_2_start IS NOT DISTINCT FROM p.process_2_start AND c.process_2_end IS NOT DISTINCT FROM p.process_2_end
            AND c.cnt_sensor_b IS NOT DISTINCT FROM p.cnt_sensor_b AND c.max_pressure_b IS NOT DISTINCT FROM p.max_pressure_b
            AND (c.avg_pressure_b IS NOT DISTINCT FROM p.avg_pressure_b OR abs(c.avg_pressure_b - p.avg_pressure_b) <= 1e-9 * greatest(abs(c.avg_pressure_b), abs(p.avg_pressure_b)))
            AND (c.avg_current_b IS NOT DISTINCT FROM p.avg_current_b OR abs(c.avg_current_b - p.avg_current_b) <= 1e-9 * greatest(abs(c.avg_current_b), abs(p.avg_current_b)))
            AND c.has_disturbance = p.has_disturbance) AS unchanged
    FROM states c JOIN ordered_hours o ON o.h = c.h
    LEFT JOIN states p ON p.h = o.prev_h AND p.serial_no IS NOT DISTINCT FROM c.serial_no
                      AND p.equipment_id IS NOT DISTINCT FROM c.equipment_id),
feed AS (
    SELECT h AS batch_hour, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change_type, *
    FROM compared WHERE is_new OR NOT unchanged)
"""


STATES_CTES = states_ctes(3600)

_FEED_COLUMNS = """batch_hour, change_type, serial_no, equipment_id, process_1_start, process_1_end,
       process_1_duration_sec, avg_temp_a, max_temp_a, avg_vibration_a, cnt_sensor_a,
       process_2_start, process_2_end, process_2_duration_sec,
       avg_pressure_b, max_pressure_b, avg_current_b, cnt_sensor_b, has_disturbance"""

SUMMARY_CHANGE_FEED_SQL = STATES_CTES + f"SELECT {_FEED_COLUMNS} FROM feed"

SUMMARY_TABLE_HISTORY_SQL = STATES_CTES + """,
per_hour AS (SELECT batch_hour, count(*) FILTER (WHERE change_type = 'insert') AS inserted,
                    count(*) FILTER (WHERE change_type = 'update') AS updated
             FROM feed GROUP BY batch_hour)
SELECT row_number() OVER (ORDER BY batch_hour) AS commit_seq, batch_hour, inserted, updated,
       sum(inserted) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_rows
FROM per_hour
"""

SUMMARY_TABLE_TOTALS_SQL = STATES_CTES + """
SELECT count(*) FILTER (WHERE change_type = 'insert') AS records, count(DISTINCT batch_hour) AS commits,
       max(batch_hour) AS last_batch_hour
FROM feed
"""

DISTURBANCE_ALERTS_SQL = STATES_CTES + """
SELECT serial_no, equipment_id, batch_hour AS first_hour,
       concat_ws(',', CASE WHEN stage_1_status = 1 THEN 'stage_1_status' END,
                      CASE WHEN stage_1_reason = 1 THEN 'stage_1_reason' END,
                      CASE WHEN stage_2_status = 1 THEN 'stage_2_status' END,
                      CASE WHEN stage_2_reason = 1 THEN 'stage_2_reason' END) AS cause
FROM feed WHERE has_disturbance
QUALIFY row_number() OVER (PARTITION BY serial_no, equipment_id ORDER BY batch_hour) = 1
"""

LIVE_DASHBOARD_COUNTS_SQL = STATES_CTES + """,
counted AS (SELECT h, equipment_id, count(*) AS products, count(*) FILTER (WHERE has_disturbance) AS disturbed
            FROM states GROUP BY h, equipment_id)
SELECT c.h AS batch_hour, c.equipment_id, c.products, c.disturbed
FROM counted c JOIN ordered_hours o ON o.h = c.h
LEFT JOIN counted p ON p.h = o.prev_h AND p.equipment_id IS NOT DISTINCT FROM c.equipment_id
WHERE p.h IS NULL OR p.products <> c.products OR p.disturbed <> c.disturbed
"""
