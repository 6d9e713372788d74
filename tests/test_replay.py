"""Quarantined readings with quoted numbers return to the summary, and nothing else does."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from stagewise.plans.core_sql import PRODUCT_SUMMARY_SQL
from stagewise.streaming.replay import quarantine_replay
from stagewise.streaming.replay_sql import QUARANTINE_REPLAY_SQL
from tests.compare import assert_same_rows
from tests.messages import write_tables


def _marker(kind: str, time: str) -> dict:
    return {"serial_no": "SN1", "process": "process_1", "event_type": kind, "event_time_str": f"2026-03-22T10:00:{time}",
            "equipment_id": "m1"}


def _reading(temp: str, time: str = "05", **fields: str) -> dict:
    more = "".join(f', "{k}": {v}' for k, v in fields.items())
    return {"raw": f'{{"event_time_str": "2026-03-22T10:00:{time}", "value_temp": {temp}, "unit": "m1"{more}}}'}


def test_replay_equals_summary_of_mended_tables(spark, sf0001, tmp_path):
    assert_same_rows(quarantine_replay(spark, sf0001), QUARANTINE_REPLAY_SQL, sf0001)
    quoted = re.compile(r'"(value_temp|value_vibration|pressure|current)": ?"(-?[0-9.]+)"')
    tables = {}
    for topic, name in (("process-events", "process_event_messages"), ("sensor-a", "sensor_a_messages"),
                        ("sensor-b", "sensor_b_messages")):
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        texts = [v and quoted.sub(r'"\1": \2', v) for v in table["value"].to_pylist()]
        tables[topic] = table.set_column(table.schema.get_field_index("value"), "value", [texts])
    mended = write_tables(str(tmp_path), tables)
    assert_same_rows(spark.table("plant_telemetry_replayed.product_summary"), PRODUCT_SUMMARY_SQL, mended, rel=1e-6)
