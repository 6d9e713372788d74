"""Condition monitoring, on readings made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from stagewise.plans.condition import stop_precursors_of
from tests.compare import counted


def test_stop_precursors_decode_readings_once(spark):
    readings = spark.range(40).select(
        F.lit("m1").alias("unit"), F.lit(0).alias("topic_partition"), F.col("id").alias("msg_offset"),
        F.expr("timestampadd(SECOND, id, TIMESTAMP_NTZ'2026-03-02 00:00:00')").alias("event_time"),
        F.when(F.col("id") % 20 == 19, "RUNNING_WITH_DISTURBANCE").otherwise("RUNNING").alias("status"),
        F.col("id").cast("double").alias("value_temp"), F.lit(0.5).alias("value_vibration"))
    rows, seen = counted(readings, "value_temp")
    found = stop_precursors_of(rows).orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.readings, r.temp_before) for r in found] == [(19, 10, 13.5), (39, 10, 33.5)]
    assert seen.value == 40
