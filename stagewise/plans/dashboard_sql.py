"""Reference SQL (DuckDB dialect) for the dashboard queries, used by the tests."""

from __future__ import annotations

from stagewise.plans.core_sql import CORE_CTES, SUMMARY_SELECT

TOTAL_PRODUCTS_SQL = CORE_CTES + "SELECT count(*) AS total_products FROM summary"

DISTURBANCE_BREAKDOWN_SQL = CORE_CTES + (
    "SELECT has_disturbance, count(*) AS products FROM summary GROUP BY has_disturbance")

RECENT_PRODUCTS_SQL = CORE_CTES + """
SELECT serial_no, equipment_id, process_1_start, has_disturbance, process_1_duration_sec,
       process_2_duration_sec, cnt_sensor_a, cnt_sensor_b
FROM summary
ORDER BY process_1_start DESC NULLS LAST, serial_no ASC NULLS LAST, equipment_id ASC NULLS LAST
LIMIT 25
"""

PRODUCTS_BY_EQUIPMENT_SQL = CORE_CTES + (
    "SELECT equipment_id, count(*) AS products FROM summary GROUP BY equipment_id")

FILTER_VALUES_SQL = CORE_CTES + "SELECT DISTINCT equipment_id FROM summary"

FILTERED_PRODUCTS_SQL = CORE_CTES + f"""
SELECT {SUMMARY_SELECT} FROM summary
WHERE equipment_id = 'm00-0001'
  AND process_1_start >= TIMESTAMP '2026-03-02 00:00:00' AND process_1_start < TIMESTAMP '2026-03-09 00:00:00'
"""

EQUIPMENT_DISTURBANCE_RATE_SQL = CORE_CTES + """
SELECT equipment_id, count(*) AS products, count(*) FILTER (WHERE has_disturbance) AS disturbed,
       (count(*) FILTER (WHERE has_disturbance))::DOUBLE / count(*) AS disturbed_share
FROM summary GROUP BY equipment_id
"""

DAILY_PRODUCT_COUNTS_SQL = CORE_CTES + """
SELECT equipment_id, CAST(process_1_start AS DATE) AS day, count(*) AS products,
       count(*) FILTER (WHERE has_disturbance) AS disturbed, avg(process_1_duration_sec) AS avg_duration_1_sec
FROM summary GROUP BY ALL
"""

DISTURBANCE_CAUSES_SQL = CORE_CTES + """
SELECT coalesce(process_1_has_non_running_status, 0) AS stage_1_status,
       coalesce(process_1_has_reason_flag, 0) AS stage_1_reason,
       coalesce(process_2_has_non_running_status, 0) AS stage_2_status,
       coalesce(process_2_has_reason_flag, 0) AS stage_2_reason,
       count(*) AS products
FROM summary GROUP BY ALL
"""
