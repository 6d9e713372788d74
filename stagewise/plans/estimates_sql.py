"""Reference SQL (DuckDB dialect) for the exact parts of the estimate jobs."""

from __future__ import annotations

from stagewise.plans.core_sql import CORE_CTES

SENSOR_OUTLIERS_SQL = CORE_CTES + """,
base AS (SELECT unit, avg(value_temp) AS unit_mean, stddev_pop(value_temp) AS unit_std
         FROM sensor_a WHERE unit IS NOT NULL AND status = 'RUNNING' AND value_temp IS NOT NULL
         GROUP BY unit)
SELECT r.topic_partition, r.msg_offset, r.unit, r.event_time, r.value_temp, b.unit_mean, b.unit_std
FROM sensor_a r JOIN base b USING (unit)
WHERE r.value_temp IS NOT NULL AND b.unit_std > 0 AND abs(r.value_temp - b.unit_mean) > 4 * b.unit_std
"""
