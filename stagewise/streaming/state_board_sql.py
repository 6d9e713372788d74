"""Reference SQL (DuckDB dialect) for the live machine board."""

from __future__ import annotations

from stagewise.plans.core_sql import CORE_CTES

_LATEST = """(SELECT *, {key} AS machine FROM {topic} WHERE {key} IS NOT NULL AND event_time IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY event_time DESC, published_at DESC, topic_partition DESC, msg_offset DESC) = 1)"""

MACHINE_STATE_BOARD_SQL = CORE_CTES + f"""
SELECT coalesce(a.machine, b.machine, m.machine) AS equipment_id,
       a.event_time AS a_time, a.value_temp AS temp, a.value_vibration AS vibration, a.status AS a_status,
       b.event_time AS b_time, b.pressure, b.current AS current_value, b.status AS b_status,
       m.event_time AS marker_time, m.serial_no, m.process, m.event_type
FROM {_LATEST.format(topic='sensor_a', key='unit')} a
FULL JOIN {_LATEST.format(topic='sensor_b', key='line')} b ON a.machine = b.machine
FULL JOIN {_LATEST.format(topic='markers', key='equipment_id')} m ON m.machine = coalesce(a.machine, b.machine)
"""
