"""Reference SQL (DuckDB dialect) for the core jobs, used by the tests.

Each constant is a complete statement over the message tables registered as
views under their own names.  The SQL states the semantics directly -- a plain
BETWEEN join, no bins -- so it checks the Spark plans independently.
"""

from __future__ import annotations


def classified(table: str, topic: str, fields: list[str], numbers: list[str],
                time_field: str, equipment_field: str) -> str:
    """Distinct messages of one topic with validity, typed fields and event time."""
    strings = [f for f in fields if f not in numbers]
    checks = ["jv IS NOT NULL", "json_type(jv) = 'OBJECT'"]
    for f in strings:
        checks.append(f"coalesce(json_type(jv, '$.{f}'), 'NULL') IN ('NULL', 'VARCHAR')")
    for f in numbers:
        checks.append(
            f"coalesce(json_type(jv, '$.{f}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
        )
    valid = f"coalesce({' AND '.join(checks)}, false)"
    selected = []
    for f in fields:
        if f in numbers:
            selected.append(f"CASE WHEN is_valid THEN TRY_CAST(json_extract_string(jv, '$.{f}') AS DOUBLE) END AS {f}")
        else:
            selected.append(f"CASE WHEN is_valid THEN json_extract_string(jv, '$.{f}') END AS {f}")
    cut = f"substr(replace(json_extract_string(jv, '$.{time_field}'), 'T', ' '), 1, 23)"
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
    return f"""
    SELECT '{topic}' AS topic, topic_partition, msg_offset, published_at, value, is_valid,
           {', '.join(selected)},
           CASE WHEN is_valid AND regexp_full_match({cut}, '{pattern}')
                THEN TRY_CAST({cut} AS TIMESTAMP) END AS event_time,
           CASE WHEN is_valid THEN json_extract_string(jv, '$.{equipment_field}') END AS equipment
    FROM (SELECT *, {valid} AS is_valid
          FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM {table}
                QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset ORDER BY published_at) = 1))"""


MARKER_FIELDS = ["serial_no", "process", "event_type", "event_time_str", "equipment_id", "reason"]
SENSOR_A_FIELDS = ["sensor_id", "event_time_str", "value_temp", "value_vibration", "unit", "status"]
SENSOR_B_FIELDS = ["sensor_code", "ts_str", "pressure", "current", "line", "status"]

CLASSIFIED_MARKERS = classified("process_event_messages", "process-events", MARKER_FIELDS, [],
                                 "event_time_str", "equipment_id")
CLASSIFIED_SENSOR_A = classified("sensor_a_messages", "sensor-a", SENSOR_A_FIELDS,
                                  ["value_temp", "value_vibration"], "event_time_str", "unit")
CLASSIFIED_SENSOR_B = classified("sensor_b_messages", "sensor-b", SENSOR_B_FIELDS,
                                  ["pressure", "current"], "ts_str", "line")


def _decoded(classified: str, fields: list[str]) -> str:
    return (f"SELECT topic_partition, msg_offset, published_at, {', '.join(fields)}, event_time "
            f"FROM ({classified}) WHERE is_valid")


DECODED_MARKERS = _decoded(CLASSIFIED_MARKERS, MARKER_FIELDS)
DECODED_SENSOR_A = _decoded(CLASSIFIED_SENSOR_A, SENSOR_A_FIELDS)
DECODED_SENSOR_B = _decoded(CLASSIFIED_SENSOR_B, SENSOR_B_FIELDS)

# Every distinct message of the three topics, valid or not.
ALL_MESSAGES = f"""
    SELECT topic, topic_partition, msg_offset, published_at, value, is_valid, event_time, equipment
    FROM ({CLASSIFIED_MARKERS})
    UNION ALL
    SELECT topic, topic_partition, msg_offset, published_at, value, is_valid, event_time, equipment
    FROM ({CLASSIFIED_SENSOR_A})
    UNION ALL
    SELECT topic, topic_partition, msg_offset, published_at, value, is_valid, event_time, equipment
    FROM ({CLASSIFIED_SENSOR_B})"""


# Shared WITH clause: decoded topics, intervals, attribution, stage summaries.
CORE_CTES = f"""
WITH messages AS ({ALL_MESSAGES}),
markers AS ({DECODED_MARKERS}),
sensor_a AS ({DECODED_SENSOR_A}),
sensor_b AS ({DECODED_SENSOR_B}),
intervals AS (
    SELECT serial_no, process, equipment_id,
           min(CASE WHEN event_type = 'start' THEN event_time END) AS process_start,
           max(CASE WHEN event_type = 'end' THEN event_time END) AS process_end,
           max(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END)::INTEGER AS has_reason_flag
    FROM markers GROUP BY serial_no, process, equipment_id),
completed AS (
    SELECT * FROM intervals
    WHERE process IN ('process_1', 'process_2') AND process_start IS NOT NULL AND process_end IS NOT NULL),
pairs_a AS (
    SELECT i.serial_no, i.equipment_id, i.process_start, i.process_end, i.has_reason_flag,
           r.topic_partition, r.msg_offset, r.event_time AS sensor_time,
           r.value_temp, r.value_vibration, r.status AS sensor_status
    FROM completed i JOIN sensor_a r
      ON i.process = 'process_1' AND r.unit = i.equipment_id
     AND r.event_time BETWEEN i.process_start AND i.process_end),
pairs_b AS (
    SELECT i.serial_no, i.equipment_id, i.process_start, i.process_end, i.has_reason_flag,
           r.topic_partition, r.msg_offset, r.event_time AS sensor_time,
           r.pressure, r."current" AS current_value, r.status AS sensor_status
    FROM completed i JOIN sensor_b r
      ON i.process = 'process_2' AND r.line = i.equipment_id
     AND r.event_time BETWEEN i.process_start AND i.process_end),
s1 AS (
    SELECT i.serial_no, i.equipment_id, i.process_start AS process_1_start, i.process_end AS process_1_end,
           date_sub('second', i.process_start, i.process_end) AS process_1_duration_sec,
           avg(p.value_temp) AS avg_temp_a, max(p.value_temp) AS max_temp_a,
           avg(p.value_vibration) AS avg_vibration_a, count(p.sensor_time) AS cnt_sensor_a,
           coalesce(max(CASE WHEN p.sensor_status IS NOT NULL AND p.sensor_status <> 'RUNNING' THEN 1 ELSE 0 END), 0)::INTEGER
               AS process_1_has_non_running_status,
           i.has_reason_flag AS process_1_has_reason_flag
    FROM completed i LEFT JOIN pairs_a p
      ON p.serial_no IS NOT DISTINCT FROM i.serial_no AND p.equipment_id IS NOT DISTINCT FROM i.equipment_id
    WHERE i.process = 'process_1'
    GROUP BY i.serial_no, i.equipment_id, i.process_start, i.process_end, i.has_reason_flag),
s2 AS (
    SELECT i.serial_no, i.equipment_id, i.process_start AS process_2_start, i.process_end AS process_2_end,
           date_sub('second', i.process_start, i.process_end) AS process_2_duration_sec,
           avg(p.pressure) AS avg_pressure_b, max(p.pressure) AS max_pressure_b,
           avg(p.current_value) AS avg_current_b, count(p.sensor_time) AS cnt_sensor_b,
           coalesce(max(CASE WHEN p.sensor_status IS NOT NULL AND p.sensor_status <> 'RUNNING' THEN 1 ELSE 0 END), 0)::INTEGER
               AS process_2_has_non_running_status,
           i.has_reason_flag AS process_2_has_reason_flag
    FROM completed i LEFT JOIN pairs_b p
      ON p.serial_no IS NOT DISTINCT FROM i.serial_no AND p.equipment_id IS NOT DISTINCT FROM i.equipment_id
    WHERE i.process = 'process_2'
    GROUP BY i.serial_no, i.equipment_id, i.process_start, i.process_end, i.has_reason_flag),
summary AS (
    SELECT s1.serial_no, s1.equipment_id, process_1_start, process_1_end, process_1_duration_sec,
           avg_temp_a, max_temp_a, avg_vibration_a, cnt_sensor_a,
           process_2_start, process_2_end, process_2_duration_sec,
           avg_pressure_b, max_pressure_b, avg_current_b, cnt_sensor_b,
           (coalesce(process_1_has_non_running_status, 0) = 1 OR coalesce(process_1_has_reason_flag, 0) = 1
            OR coalesce(process_2_has_non_running_status, 0) = 1 OR coalesce(process_2_has_reason_flag, 0) = 1)
               AS has_disturbance,
           process_1_has_non_running_status, process_1_has_reason_flag,
           process_2_has_non_running_status, process_2_has_reason_flag
    FROM s1 LEFT JOIN s2 ON s1.serial_no = s2.serial_no AND s1.equipment_id = s2.equipment_id)
"""

SUMMARY_SELECT = """serial_no, equipment_id, process_1_start, process_1_end, process_1_duration_sec,
       avg_temp_a, max_temp_a, avg_vibration_a, cnt_sensor_a,
       process_2_start, process_2_end, process_2_duration_sec,
       avg_pressure_b, max_pressure_b, avg_current_b, cnt_sensor_b, has_disturbance"""

DECODE_PROCESS_EVENTS_SQL = f"SELECT * FROM ({DECODED_MARKERS})"
DECODE_SENSOR_A_SQL = f"SELECT * FROM ({DECODED_SENSOR_A})"
DECODE_SENSOR_B_SQL = f"SELECT * FROM ({DECODED_SENSOR_B})"
PROCESS_INTERVALS_SQL = CORE_CTES + "SELECT * FROM intervals"
COMPLETED_INTERVALS_SQL = CORE_CTES + "SELECT * FROM completed"
ATTRIBUTE_SENSOR_A_SQL = CORE_CTES + "SELECT * FROM pairs_a"
ATTRIBUTE_SENSOR_B_SQL = CORE_CTES + "SELECT * FROM pairs_b"
PROCESS_1_SUMMARY_SQL = CORE_CTES + "SELECT * FROM s1"
PROCESS_2_SUMMARY_SQL = CORE_CTES + "SELECT * FROM s2"
PRODUCT_SUMMARY_SQL = CORE_CTES + f"SELECT {SUMMARY_SELECT} FROM summary"

_LEFT_PAD = """
SELECT * FROM {pairs}
UNION ALL
SELECT i.serial_no, i.equipment_id, i.process_start, i.process_end, i.has_reason_flag,
       NULL::INTEGER, NULL::BIGINT, NULL::TIMESTAMP, NULL::DOUBLE, NULL::DOUBLE, NULL::VARCHAR
FROM completed i
WHERE i.process = '{process}' AND NOT EXISTS (
    SELECT 1 FROM {pairs} p
    WHERE p.serial_no IS NOT DISTINCT FROM i.serial_no AND p.equipment_id IS NOT DISTINCT FROM i.equipment_id)
"""
ATTRIBUTE_SENSOR_A_LEFT_SQL = CORE_CTES + _LEFT_PAD.format(pairs="pairs_a", process="process_1")
ATTRIBUTE_SENSOR_B_LEFT_SQL = CORE_CTES + _LEFT_PAD.format(pairs="pairs_b", process="process_2")

PRODUCT_SENSOR_EVENTS_SQL = CORE_CTES + """
SELECT serial_no, 'process_1' AS process, 'A' AS sensor_type, equipment_id, process_start, process_end,
       sensor_time, value_temp AS temp, value_vibration AS vibration, NULL::DOUBLE AS pressure,
       NULL::DOUBLE AS current_value, sensor_status
FROM pairs_a
UNION ALL
SELECT serial_no, 'process_2', 'B', equipment_id, process_start, process_end,
       sensor_time, NULL::DOUBLE, NULL::DOUBLE, pressure, current_value, sensor_status
FROM pairs_b
"""

QUARANTINE_MESSAGES_SQL = (f"SELECT topic, topic_partition, msg_offset, published_at, value "
                           f"FROM ({ALL_MESSAGES}) WHERE NOT is_valid")
