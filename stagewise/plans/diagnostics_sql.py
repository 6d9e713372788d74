"""Reference SQL (DuckDB dialect) for the diagnostic jobs, used by the tests."""

from __future__ import annotations

from stagewise.plans.core_sql import CORE_CTES

OPEN_INTERVALS_SQL = CORE_CTES + """
SELECT serial_no, process, equipment_id, process_start, process_end,
       CASE WHEN process_start IS NULL AND process_end IS NULL THEN 'both'
            WHEN process_start IS NULL THEN 'start' ELSE 'end' END AS missing
FROM intervals
WHERE process IN ('process_1', 'process_2') AND (process_start IS NULL OR process_end IS NULL)
"""

INVERTED_INTERVALS_SQL = CORE_CTES + """
SELECT serial_no, process, equipment_id, process_start, process_end,
       date_sub('second', process_start, process_end) AS duration_sec
FROM completed WHERE process_end < process_start
"""

ORPHAN_STAGE_2_SQL = CORE_CTES + """
SELECT c2.serial_no, c2.equipment_id, c2.process_start, c2.process_end
FROM completed c2
WHERE c2.process = 'process_2' AND NOT EXISTS (
    SELECT 1 FROM completed c1
    WHERE c1.process = 'process_1' AND c1.serial_no = c2.serial_no AND c1.equipment_id = c2.equipment_id)
"""

REPEATED_MARKERS_SQL = CORE_CTES + """
SELECT serial_no, process, equipment_id,
       count(*) FILTER (WHERE event_type = 'start') AS start_markers,
       count(*) FILTER (WHERE event_type = 'end') AS end_markers,
       count(DISTINCT CASE WHEN event_type = 'start' THEN event_time END) AS distinct_starts,
       min(CASE WHEN event_type = 'start' THEN event_time END) AS process_start,
       max(CASE WHEN event_type = 'end' THEN event_time END) AS process_end
FROM markers WHERE process IN ('process_1', 'process_2')
GROUP BY serial_no, process, equipment_id
HAVING count(*) FILTER (WHERE event_type = 'start') >= 2 OR count(*) FILTER (WHERE event_type = 'end') >= 2
"""

SPLIT_EQUIPMENT_PRODUCTS_SQL = CORE_CTES + """
SELECT DISTINCT c1.serial_no, c1.equipment_id AS stage_1_equipment, c2.equipment_id AS stage_2_equipment
FROM completed c1 JOIN completed c2 ON c1.serial_no = c2.serial_no
WHERE c1.process = 'process_1' AND c2.process = 'process_2'
  AND c1.equipment_id IS NOT NULL AND c2.equipment_id IS NOT NULL AND c1.equipment_id <> c2.equipment_id
"""

STAGE_DURATION_STATS_SQL = CORE_CTES + """
SELECT equipment_id, process, count(*) AS intervals,
       min(date_sub('second', process_start, process_end)) AS min_sec,
       max(date_sub('second', process_start, process_end)) AS max_sec,
       avg(date_sub('second', process_start, process_end)) AS avg_sec
FROM completed GROUP BY equipment_id, process
"""

SENSOR_STATS_BY_STATUS_SQL = CORE_CTES + """
SELECT 'A' AS sensor_type, unit AS equipment_id, status, count(*) AS readings,
       avg(value_temp) AS avg_1, avg(value_vibration) AS avg_2
FROM sensor_a GROUP BY unit, status
UNION ALL
SELECT 'B', line, status, count(*), avg(pressure), avg("current") FROM sensor_b GROUP BY line, status
"""

UNATTRIBUTED_READINGS_SQL = CORE_CTES + """
SELECT 'A' AS sensor_type, unit AS equipment_id, count(*) AS readings,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM pairs_a p WHERE p.topic_partition = r.topic_partition AND p.msg_offset = r.msg_offset))
           AS unattributed
FROM sensor_a r GROUP BY unit
UNION ALL
SELECT 'B', line, count(*),
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM pairs_b p WHERE p.topic_partition = r.topic_partition AND p.msg_offset = r.msg_offset))
FROM sensor_b r GROUP BY line
"""

MULTI_ATTRIBUTED_READINGS_SQL = CORE_CTES + """
SELECT 'A' AS sensor_type, topic_partition, msg_offset, any_value(equipment_id) AS equipment_id,
       any_value(sensor_time) AS sensor_time, count(*) AS intervals
FROM pairs_a GROUP BY topic_partition, msg_offset HAVING count(*) >= 2
UNION ALL
SELECT 'B', topic_partition, msg_offset, any_value(equipment_id), any_value(sensor_time), count(*)
FROM pairs_b GROUP BY topic_partition, msg_offset HAVING count(*) >= 2
"""

PRODUCT_STATUS_MIX_SQL = CORE_CTES + """,
detail AS (
    SELECT serial_no, equipment_id, 'process_1' AS process, sensor_status, sensor_time FROM pairs_a
    UNION ALL
    SELECT serial_no, equipment_id, 'process_2', sensor_status, sensor_time FROM pairs_b)
SELECT serial_no, equipment_id, process, sensor_status, count(*) AS readings,
       min(sensor_time) AS first_time, max(sensor_time) AS last_time
FROM detail GROUP BY ALL
"""

TRANSFER_TIMES_SQL = CORE_CTES + """
SELECT serial_no, equipment_id, process_1_end, process_2_start,
       date_sub('millisecond', process_1_end, process_2_start) AS transfer_ms
FROM summary WHERE process_2_start IS NOT NULL
"""

LATE_READING_REVISIONS_SQL = CORE_CTES + """,
end_pub AS (
    SELECT i.serial_no, i.process, i.equipment_id, min(m.published_at) AS end_published
    FROM completed i JOIN markers m
      ON m.serial_no IS NOT DISTINCT FROM i.serial_no AND m.process IS NOT DISTINCT FROM i.process
     AND m.equipment_id IS NOT DISTINCT FROM i.equipment_id
     AND m.event_type = 'end' AND m.event_time = i.process_end
    GROUP BY ALL),
rows AS (
    SELECT 'A' AS sensor_type, p.equipment_id, r.published_at, e.end_published
    FROM pairs_a p JOIN sensor_a r USING (topic_partition, msg_offset)
    LEFT JOIN end_pub e ON e.process = 'process_1' AND e.serial_no IS NOT DISTINCT FROM p.serial_no
                       AND e.equipment_id IS NOT DISTINCT FROM p.equipment_id
    UNION ALL
    SELECT 'B', p.equipment_id, r.published_at, e.end_published
    FROM pairs_b p JOIN sensor_b r USING (topic_partition, msg_offset)
    LEFT JOIN end_pub e ON e.process = 'process_2' AND e.serial_no IS NOT DISTINCT FROM p.serial_no
                       AND e.equipment_id IS NOT DISTINCT FROM p.equipment_id)
SELECT sensor_type, equipment_id, count(*) AS attributed,
       count(*) FILTER (WHERE published_at > end_published) AS late,
       max(CASE WHEN published_at > end_published
                THEN (epoch_us(published_at) - epoch_us(end_published)) / 1e6 END) AS max_delay_sec
FROM rows GROUP BY sensor_type, equipment_id
"""

READING_GAPS_WITHIN_STAGE_SQL = CORE_CTES + """,
p AS (SELECT 'process_1' AS process, serial_no, equipment_id, sensor_time, topic_partition, msg_offset FROM pairs_a
      UNION ALL
      SELECT 'process_2', serial_no, equipment_id, sensor_time, topic_partition, msg_offset FROM pairs_b),
l AS (SELECT *, lag(sensor_time) OVER (PARTITION BY process, serial_no, equipment_id
                                       ORDER BY sensor_time, topic_partition, msg_offset) AS prev
      FROM p),
g AS (SELECT process, serial_no, equipment_id, count(*) AS n, min(sensor_time) AS first_t,
             max(sensor_time) AS last_t, max(date_diff('millisecond', prev, sensor_time)) AS inner_ms
      FROM l GROUP BY process, serial_no, equipment_id)
SELECT c.serial_no, c.process, c.equipment_id, c.process_start, c.process_end,
       coalesce(g.n, 0) AS readings,
       CASE WHEN g.n IS NULL THEN
                 CASE WHEN c.process_start <= c.process_end
                      THEN date_diff('millisecond', c.process_start, c.process_end) / 1000.0 END
            ELSE greatest(coalesce(g.inner_ms, 0), date_diff('millisecond', c.process_start, g.first_t),
                          date_diff('millisecond', g.last_t, c.process_end)) / 1000.0 END AS max_gap_sec
FROM completed c
LEFT JOIN g ON c.process = g.process AND c.serial_no IS NOT DISTINCT FROM g.serial_no
           AND c.equipment_id IS NOT DISTINCT FROM g.equipment_id
"""

STOP_REASONS_VS_SENSORS_SQL = CORE_CTES + """,
stages AS (SELECT 'process_1' AS process, serial_no, equipment_id, process_1_duration_sec AS duration, cnt_sensor_a AS readings,
                  process_1_has_non_running_status AS abnormal FROM s1
           UNION ALL SELECT 'process_2', serial_no, equipment_id, process_2_duration_sec, cnt_sensor_b,
                  process_2_has_non_running_status FROM s2),
reasons AS (SELECT DISTINCT serial_no, process, equipment_id, reason FROM markers WHERE reason IS NOT NULL)
SELECT i.process, r.reason, count(*) AS intervals, count(*) FILTER (i.abnormal = 1) AS abnormal,
       count(*) FILTER (i.readings = 0) AS no_readings, avg(i.duration) AS avg_duration_sec
FROM stages i LEFT JOIN reasons r ON r.process = i.process AND r.serial_no IS NOT DISTINCT FROM i.serial_no
                                 AND r.equipment_id IS NOT DISTINCT FROM i.equipment_id
GROUP BY i.process, r.reason
"""
