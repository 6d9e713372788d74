"""Reference SQL (DuckDB dialect) for the replay of quarantined readings."""

from __future__ import annotations

from stagewise.plans.core_sql import CORE_CTES, SENSOR_A_FIELDS, SENSOR_B_FIELDS, classified


def _unquoted(table: str, measures: list[str]) -> str:
    """The table with quoted numbers of these fields written as numbers."""
    quoted = rf'"({"|".join(measures)})"\s*:\s*"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"'
    return rf"""(SELECT * REPLACE (regexp_replace(value, '{quoted}', '"\1": \2', 'g') AS value) FROM {table})"""


MENDED_SENSOR_A = classified(_unquoted("sensor_a_messages", ["value_temp", "value_vibration"]), "sensor-a", SENSOR_A_FIELDS,
                              ["value_temp", "value_vibration"], "event_time_str", "unit")
MENDED_SENSOR_B = classified(_unquoted("sensor_b_messages", ["pressure", "current"]), "sensor-b", SENSOR_B_FIELDS,
                              ["pressure", "current"], "ts_str", "line")

QUARANTINE_REPLAY_SQL = CORE_CTES + f""",
mended AS (
    SELECT topic, topic_partition, msg_offset, 'process_1' AS process, equipment, event_time,
           value_temp AS measure_1, value_vibration AS measure_2 FROM ({MENDED_SENSOR_A}) WHERE is_valid
    UNION ALL
    SELECT topic, topic_partition, msg_offset, 'process_2', equipment, event_time, pressure, "current"
    FROM ({MENDED_SENSOR_B}) WHERE is_valid)
SELECT q.topic, q.topic_partition, q.msg_offset,
       CASE WHEN m.topic IS NULL THEN 'rejected' ELSE 'replayed' END AS outcome, m.measure_1, m.measure_2,
       CASE WHEN m.topic IS NOT NULL THEN (
           SELECT count(*) FROM completed i WHERE i.process = m.process AND i.equipment_id = m.equipment
                                              AND m.event_time BETWEEN i.process_start AND i.process_end) END AS intervals
FROM messages q LEFT JOIN mended m USING (topic, topic_partition, msg_offset)
WHERE NOT q.is_valid
"""
