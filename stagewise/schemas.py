"""Fixed output schemas of the stored relations.

Stored tables are written with exactly these columns and types, so a table read
back, a table maintained by micro-batches and a batch result compare equal.
"""

from __future__ import annotations

from pyspark.sql import types as T

INTERVAL_SCHEMA = T.StructType([
    T.StructField("serial_no", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("process_start", T.TimestampNTZType()),
    T.StructField("process_end", T.TimestampNTZType()),
    T.StructField("has_reason_flag", T.IntegerType()),
])

# An interval with mergeable totals over its readings; "first" and "second" are the stage's two measures.
INTERVAL_TOTALS_SCHEMA = T.StructType([
    *INTERVAL_SCHEMA.fields,
    T.StructField("readings", T.LongType()),
    T.StructField("first_count", T.LongType()),
    T.StructField("first_sum", T.DoubleType()),
    T.StructField("first_max", T.DoubleType()),
    T.StructField("second_count", T.LongType()),
    T.StructField("second_sum", T.DoubleType()),
    T.StructField("abnormal", T.IntegerType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("serial_no", T.StringType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("process_1_start", T.TimestampNTZType()),
    T.StructField("process_1_end", T.TimestampNTZType()),
    T.StructField("process_1_duration_sec", T.LongType()),
    T.StructField("avg_temp_a", T.DoubleType()),
    T.StructField("max_temp_a", T.DoubleType()),
    T.StructField("avg_vibration_a", T.DoubleType()),
    T.StructField("cnt_sensor_a", T.LongType()),
    T.StructField("process_2_start", T.TimestampNTZType()),
    T.StructField("process_2_end", T.TimestampNTZType()),
    T.StructField("process_2_duration_sec", T.LongType()),
    T.StructField("avg_pressure_b", T.DoubleType()),
    T.StructField("max_pressure_b", T.DoubleType()),
    T.StructField("avg_current_b", T.DoubleType()),
    T.StructField("cnt_sensor_b", T.LongType()),
    T.StructField("has_disturbance", T.BooleanType()),
])

DETAIL_SCHEMA = T.StructType([
    T.StructField("serial_no", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("process_start", T.TimestampNTZType()),
    T.StructField("process_end", T.TimestampNTZType()),
    T.StructField("sensor_time", T.TimestampNTZType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("current_value", T.DoubleType()),
    T.StructField("sensor_status", T.StringType()),
])
