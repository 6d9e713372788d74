"""Build small landed message tables from hand-written rows.

Rows are plain dicts of payload fields; each becomes one JSON message with a
partition, an offset and a broker time, written as the three Parquet tables the
jobs read.  Raw text rows (``{"raw": "..."}``) are landed as they are, for
malformed-input cases.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = {
    "process-events": "process_event_messages",
    "sensor-a": "sensor_a_messages",
    "sensor-b": "sensor_b_messages",
}

BASE_PUBLISHED = dt.datetime(2026, 3, 22, 1, 0, 0)


def message_table(rows: list[dict], partition: int = 0, first_offset: int = 0,
                  published: list[dt.datetime] | None = None) -> pa.Table:
    values = [row["raw"] if "raw" in row else json.dumps(row) for row in rows]
    times = published or [BASE_PUBLISHED + dt.timedelta(seconds=i) for i in range(len(rows))]
    return pa.table({
        "msg_offset": pa.array(range(first_offset, first_offset + len(rows)), pa.int64()),
        "topic_partition": pa.array([partition] * len(rows), pa.int32()),
        "published_at": pa.array(times, pa.timestamp("us", tz="UTC")),
        "value": pa.array(values, pa.string()),
    })


def write_tables(folder: str, tables: dict[str, pa.Table]) -> str:
    """Write one Parquet file per topic into ``folder``; returns the folder."""
    os.makedirs(folder, exist_ok=True)
    for topic, table in tables.items():
        pq.write_table(table, f"{folder}/{TABLES[topic]}.parquet")
    return folder


def empty_table() -> pa.Table:
    return message_table([])


def repeat_rows(table: pa.Table, indices: list[int]) -> pa.Table:
    """The table with the rows at ``indices`` landed a second time (same partition and offset)."""
    return pa.concat_tables([table, table.take(indices)])
