"""Reference SQL (DuckDB dialect) for landing: every distinct message of the three
topics with the plant date of its decoded event time."""

from __future__ import annotations

from stagewise.plans.core_sql import CLASSIFIED_MARKERS, CLASSIFIED_SENSOR_A, CLASSIFIED_SENSOR_B

LAND_TOPIC_MESSAGES_SQL = " UNION ALL ".join(
    f"SELECT topic, topic_partition, msg_offset, published_at, value, CAST(event_time AS DATE) AS event_date "
    f"FROM ({classified})"
    for classified in (CLASSIFIED_MARKERS, CLASSIFIED_SENSOR_A, CLASSIFIED_SENSOR_B)
)
