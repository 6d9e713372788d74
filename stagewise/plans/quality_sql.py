"""Reference SQL (DuckDB dialect) for the message quality jobs, used by the tests."""

from __future__ import annotations

from stagewise.plans.core_sql import CORE_CTES

_LAG = """(epoch_us(published_at) - (epoch_us(event_time) - 32400000000)) / 1e6"""

_TIMES = """
times AS (
    SELECT 'process-events' AS topic, published_at, event_time FROM markers WHERE event_time IS NOT NULL
    UNION ALL SELECT 'sensor-a', published_at, event_time FROM sensor_a WHERE event_time IS NOT NULL
    UNION ALL SELECT 'sensor-b', published_at, event_time FROM sensor_b WHERE event_time IS NOT NULL)
"""

_LANDED = """
landed AS (
    SELECT 'process-events' AS topic, count(*) AS landed_rows FROM process_event_messages
    UNION ALL SELECT 'sensor-a', count(*) FROM sensor_a_messages
    UNION ALL SELECT 'sensor-b', count(*) FROM sensor_b_messages)
"""

MESSAGE_QUALITY_REPORT_SQL = CORE_CTES + "," + _LANDED + """,
counts AS (
    SELECT topic, count(*) AS messages,
           count(*) FILTER (WHERE NOT is_valid) AS invalid,
           count(*) FILTER (WHERE is_valid AND event_time IS NULL) AS null_time,
           count(*) FILTER (WHERE is_valid AND equipment IS NULL) AS null_equipment,
           count(*) FILTER (WHERE is_valid) - count(DISTINCT value) FILTER (WHERE is_valid) AS resent
    FROM messages GROUP BY topic)
SELECT l.topic, l.landed_rows, c.messages, c.invalid, c.null_time, c.null_equipment, c.resent
FROM landed l JOIN counts c USING (topic)
"""

DUPLICATE_MESSAGES_SQL = CORE_CTES + """
SELECT topic, value, count(*) AS copies, min(published_at) AS first_published,
       max(published_at) AS last_published
FROM messages WHERE value IS NOT NULL
GROUP BY topic, value HAVING count(*) >= 2
"""

ARRIVAL_LAG_REPORT_SQL = CORE_CTES + "," + _TIMES + f"""
SELECT topic, date_trunc('hour', event_time) AS event_hour, count(*) AS messages,
       avg({_LAG}) AS avg_lag_sec, max({_LAG}) AS max_lag_sec,
       count(*) FILTER (WHERE {_LAG} > 60) AS late_messages
FROM times GROUP BY ALL
"""

TOPIC_PEEK_SQL = CORE_CTES + """
SELECT topic, topic_partition, msg_offset, published_at, value FROM messages
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY published_at, topic_partition, msg_offset) <= 5
"""

TOPIC_FIELD_REPORT_SQL = CORE_CTES + """,
objects AS (SELECT topic, topic_partition, msg_offset, published_at, value FROM messages
            WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END),
fields AS (SELECT DISTINCT topic, topic_partition, msg_offset, published_at, key AS field,
                  CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
           FROM objects, json_each(value)),
declared AS (SELECT 'process-events' AS topic,
                    unnest(['serial_no', 'process', 'event_type', 'event_time_str', 'equipment_id', 'reason']) AS field
             UNION ALL SELECT 'sensor-a', unnest(['sensor_id', 'event_time_str', 'value_temp', 'value_vibration', 'unit', 'status'])
             UNION ALL SELECT 'sensor-b', unnest(['sensor_code', 'ts_str', 'pressure', 'current', 'line', 'status']))
SELECT topic, field, json_type, count(*) AS messages, min(published_at) AS first_published, max(published_at) AS last_published,
       (topic, field) IN (SELECT (topic, field) FROM declared) AS declared
FROM fields GROUP BY topic, field, json_type
"""
