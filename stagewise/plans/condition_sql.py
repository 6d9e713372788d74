"""Reference SQL (DuckDB dialect) for the condition monitoring jobs."""

from __future__ import annotations

from stagewise.plans.core_sql import CORE_CTES

STOP_PRECURSORS_SQL = CORE_CTES + """,
r AS (SELECT unit, topic_partition, msg_offset, event_time, status, value_temp, value_vibration,
             lag(status) OVER (PARTITION BY unit ORDER BY event_time, topic_partition, msg_offset) AS previous
      FROM sensor_a WHERE unit IS NOT NULL AND event_time IS NOT NULL AND status IS NOT NULL),
normal AS (SELECT unit, avg(value_temp) AS normal_temp, avg(value_vibration) AS normal_vibration
           FROM r WHERE status = 'RUNNING' GROUP BY unit)
SELECT o.unit, o.topic_partition, o.msg_offset, o.event_time AS onset_time, count(b.unit) AS readings,
       avg(b.value_temp) AS temp_before, avg(b.value_vibration) AS vibration_before,
       any_value(n.normal_temp) AS normal_temp, any_value(n.normal_vibration) AS normal_vibration
FROM r o
LEFT JOIN r b ON b.unit = o.unit AND b.status = 'RUNNING'
             AND b.event_time >= o.event_time - INTERVAL 10 SECOND AND b.event_time < o.event_time
LEFT JOIN normal n ON n.unit = o.unit
WHERE o.status = 'RUNNING_WITH_DISTURBANCE' AND o.previous <> o.status
GROUP BY o.unit, o.topic_partition, o.msg_offset, o.event_time
"""

STAGE_MEASURE_TREND_SQL = CORE_CTES + """,
daily AS (SELECT equipment_id, CAST(process_start AS DATE) AS day, avg(value_temp) AS mean
          FROM pairs_a WHERE value_temp IS NOT NULL GROUP BY ALL),
ends AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS window_end FROM daily),
slopes AS (SELECT equipment_id, window_end, count(*) AS days,
                  CASE WHEN count(*) > 1 THEN round(regr_slope(mean, date_diff('day', window_end, day)), 6) END AS slope_per_day
           FROM daily JOIN ends ON day BETWEEN window_end - 13 AND window_end
           GROUP BY equipment_id, window_end)
SELECT s.*, CASE WHEN slope_per_day IS NOT NULL THEN 1 + (
           SELECT count(*) FROM slopes o WHERE o.window_end = s.window_end AND o.slope_per_day > s.slope_per_day) END AS wear_rank
FROM slopes s
"""
