"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest
from stagewise.plans.telemetry import Telemetry
from tests.messages import message_table, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_products_are_chosen_from_none(spark, odd):
    none = Telemetry.from_tables(spark, odd).of_products(lambda stage1: stage1.where("false"))
    assert none.product_summary().collect() == []


def test_products_of_one_machine_decode_only_messages_that_may_name_it(spark, tmp_path):
    """On made-up messages, one of which spells the machine's name with an escape."""
    markers = [{"serial_no": "SN1", "process": process, "event_type": kind, "event_time_str": time, "equipment_id": machine}
               for machine in ("m1", "m2") for process in ("process_1", "process_2")
               for kind, time in (("start", "2026-03-02T00:00:00"), ("end", "2026-03-02T00:01:00"))]
    texts = ['{"event_time_str": "2026-03-02T00:00:10", "unit": "%s"}' % unit for unit in ("m1", "m2", "\\u006d1", "m3")]
    folder = write_tables(str(tmp_path), {
        "process-events": message_table(markers), "sensor-a": message_table([{"raw": text} for text in texts]), "sensor-b": message_table([])})
    chosen = Telemetry.from_tables(spark, folder).of_products(lambda stage1: stage1.where("equipment_id = 'm1'"))
    assert sorted(r.msg_offset for r in chosen.messages["sensor-a"].collect()) == [0, 2]
    assert [(r.equipment_id, r.cnt_sensor_a) for r in chosen.product_summary().collect()] == [("m1", 2)]
