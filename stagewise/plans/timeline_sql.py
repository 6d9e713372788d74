"""Reference SQL (DuckDB dialect) for the time-line analyses, used by the tests.

These state each scan in the obvious single-window form per machine.
"""

from __future__ import annotations

from stagewise.plans.core_sql import CORE_CTES

HOURLY_SENSOR_A_STATS_SQL = CORE_CTES + """
SELECT unit, date_trunc('hour', event_time) AS window_start, count(*) AS readings,
       avg(value_temp) AS avg_temp, max(value_temp) AS max_temp, avg(value_vibration) AS avg_vibration
FROM sensor_a WHERE unit IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

EQUIPMENT_ACTIVITY_SESSIONS_SQL = CORE_CTES + """,
r AS (SELECT unit, event_time FROM sensor_a WHERE unit IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT unit, event_time,
             CASE WHEN lag(event_time) OVER (PARTITION BY unit ORDER BY event_time) IS NULL
                    OR date_sub('microsecond', lag(event_time) OVER (PARTITION BY unit ORDER BY event_time), event_time) > 300000000
                  THEN 1 ELSE 0 END AS new_session
      FROM r),
s AS (SELECT unit, event_time, sum(new_session) OVER (PARTITION BY unit ORDER BY event_time
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM f)
SELECT unit, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS readings
FROM s GROUP BY unit, sid
"""

_RANGES = """,
ranges AS (SELECT * FROM completed
           WHERE equipment_id IS NOT NULL AND process_start <= process_end),
ordered AS (SELECT *, max(process_end) OVER (PARTITION BY equipment_id ORDER BY process_start, process_end
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
            FROM ranges),
flagged AS (SELECT *, sum(CASE WHEN reach IS NULL OR process_start > reach THEN 1 ELSE 0 END)
                      OVER (PARTITION BY equipment_id ORDER BY process_start, process_end
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gid
            FROM ordered),
groups AS (SELECT equipment_id, gid, min(process_start) AS group_start, max(process_end) AS group_end,
                  count(*) AS group_size
           FROM flagged GROUP BY equipment_id, gid)
"""

OVERLAPPING_INTERVAL_GROUPS_SQL = CORE_CTES + _RANGES + """
SELECT f.serial_no, f.process, f.equipment_id, g.group_start, g.group_end, g.group_size
FROM flagged f JOIN groups g USING (equipment_id, gid)
"""

EQUIPMENT_BUSY_TIME_SQL = CORE_CTES + _RANGES + """,
days AS (SELECT equipment_id, group_start, group_end,
                unnest(generate_series(CAST(group_start AS DATE), CAST(group_end AS DATE), INTERVAL 1 DAY)) AS d
         FROM groups)
SELECT equipment_id, CAST(d AS DATE) AS day,
       sum(date_sub('microsecond', greatest(group_start, d), least(group_end, d + INTERVAL 1 DAY)) / 1e6) AS busy_sec
FROM days GROUP BY ALL
"""

PRODUCT_CYCLE_TIMES_SQL = CORE_CTES + """,
s AS (SELECT equipment_id, serial_no, process_start,
             lag(serial_no) OVER w AS prev_serial_no, lag(process_start) OVER w AS prev_start
      FROM completed WHERE process = 'process_1' AND equipment_id IS NOT NULL
      WINDOW w AS (PARTITION BY equipment_id ORDER BY process_start, serial_no NULLS LAST))
SELECT equipment_id, serial_no, prev_serial_no, process_start,
       date_sub('second', prev_start, process_start) AS cycle_sec
FROM s WHERE prev_start IS NOT NULL
"""

EQUIPMENT_STATUS_TIMELINE_SQL = CORE_CTES + """,
r AS (SELECT unit, event_time, topic_partition, msg_offset, status
      FROM sensor_a WHERE unit IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR lag(status) OVER w IS DISTINCT FROM status
                     THEN 1 ELSE 0 END AS run_starts
      FROM r WINDOW w AS (PARTITION BY unit ORDER BY event_time, topic_partition, msg_offset)),
g AS (SELECT *, sum(run_starts) OVER (PARTITION BY unit ORDER BY event_time, topic_partition, msg_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM f)
SELECT unit AS equipment_id, any_value(status) AS status, min(event_time) AS run_start,
       max(event_time) AS run_end, date_sub('second', min(event_time), max(event_time)) AS duration_sec,
       count(*) AS readings
FROM g GROUP BY unit, run
"""

STAGE_MEASURE_DRIFT_SQL = CORE_CTES + """,
d AS (SELECT equipment_id, CAST(process_start AS DATE) AS day, value_temp AS temp, NULL::DOUBLE AS pressure
      FROM pairs_a
      UNION ALL
      SELECT equipment_id, CAST(process_start AS DATE), NULL::DOUBLE, pressure FROM pairs_b),
daily AS (SELECT equipment_id, day, avg(temp) AS avg_temp_a, avg(pressure) AS avg_pressure_b
          FROM d GROUP BY equipment_id, day)
SELECT equipment_id, day, avg_temp_a, avg_pressure_b,
       lag(day) OVER w AS prev_day,
       avg_temp_a - lag(avg_temp_a) OVER w AS temp_change,
       avg_pressure_b - lag(avg_pressure_b) OVER w AS pressure_change
FROM daily WINDOW w AS (PARTITION BY equipment_id ORDER BY day)
"""

PAIRED_SENSOR_READINGS_SQL = CORE_CTES + """
SELECT b.topic_partition, b.msg_offset, b.line AS equipment_id, b.event_time AS b_time, b.pressure, b."current" AS current_value,
       b.status AS b_status, a.event_time AS a_time, a.value_temp AS temp, a.value_vibration AS vibration, a.status AS a_status,
       date_sub('millisecond', a.event_time, b.event_time) AS age_ms
FROM sensor_b b LEFT JOIN sensor_a a ON a.unit = b.line AND a.event_time <= b.event_time
WHERE b.line IS NOT NULL AND b.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.topic_partition, b.msg_offset
    ORDER BY a.event_time DESC NULLS LAST, a.published_at DESC, a.topic_partition DESC, a.msg_offset DESC) = 1
"""

PRODUCT_VISITS_SQL = CORE_CTES + """,
m AS (SELECT serial_no, process, equipment_id, event_time, event_type = 'end' AS is_end,
             lag(event_type) OVER (PARTITION BY serial_no, process, equipment_id ORDER BY event_time, event_type = 'end') AS previous
      FROM markers
      WHERE process IN ('process_1', 'process_2') AND event_type IN ('start', 'end') AND event_time IS NOT NULL),
numbered AS (SELECT *, sum(CASE WHEN previous IS NULL OR (previous = 'end' AND NOT is_end) THEN 1 ELSE 0 END) OVER (
                 PARTITION BY serial_no, process, equipment_id ORDER BY event_time, is_end
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS visit FROM m),
visits AS (SELECT serial_no, process, equipment_id, visit, min(event_time) FILTER (NOT is_end) AS visit_start,
                  max(event_time) FILTER (is_end) AS visit_end FROM numbered GROUP BY ALL),
readings AS (SELECT 'process_1' AS process, unit AS equipment_id, event_time, status FROM sensor_a
             UNION ALL SELECT 'process_2', line, event_time, status FROM sensor_b)
SELECT v.*, date_sub('second', visit_start, visit_end) AS duration_sec, count(r.event_time) AS readings,
       coalesce(bool_or(r.status <> 'RUNNING'), false) AS abnormal
FROM visits v LEFT JOIN readings r ON r.process = v.process AND r.equipment_id = v.equipment_id
                                  AND r.event_time BETWEEN v.visit_start AND v.visit_end
GROUP BY ALL
"""
