"""Reference SQL (DuckDB dialect) for the versions that a retention of seven days leaves."""

from __future__ import annotations

from stagewise.plans.history_sql import states_ctes

SUMMARY_RETENTION_SQL = states_ctes(86400) + """,
versions AS (SELECT DISTINCT batch_hour AS h FROM feed)
SELECT CAST(h AS DATE) AS version_day, count(*) AS products, count(*) FILTER (has_disturbance) AS disturbed,
       sum(coalesce(cnt_sensor_a, 0) + coalesce(cnt_sensor_b, 0))::BIGINT AS readings
FROM states JOIN versions USING (h)
WHERE h >= (SELECT max(h) FROM versions) - INTERVAL 7 DAY
GROUP BY h
"""
