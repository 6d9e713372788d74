"""Pairing start and end markers into stage intervals.

An interval is one group of markers with the same (serial_no, process,
equipment_id), text compared exactly and NULL a group value like any other.
Its bounds are the earliest ``start`` and the latest ``end`` time, so repeated
and resent markers merge and nothing checks that the end follows the start.
MIN, MAX and the reason flag are idempotent, so copies of a marker need no
de-duplication here, and the aggregate is computed partially before the
shuffle, which keeps a hot serial or machine from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.flags import reason_present

INTERVAL_KEYS = ("serial_no", "process", "equipment_id")
STAGE_PROCESSES = ("process_1", "process_2")


def build_intervals(markers: DataFrame) -> DataFrame:
    """One row per (serial_no, process, equipment_id) with bounds and a reason flag."""
    event_type = F.col("event_type")
    return markers.groupBy(*INTERVAL_KEYS).agg(
        F.min(F.when(event_type == F.lit("start"), F.col("event_time"))).alias("process_start"),
        F.max(F.when(event_type == F.lit("end"), F.col("event_time"))).alias("process_end"),
        F.max(reason_present(F.col("reason"))).cast("int").alias("has_reason_flag"),
    )


def completed(intervals: DataFrame, processes: tuple[str, ...] = STAGE_PROCESSES) -> DataFrame:
    """Intervals of the given processes that have both bounds (inverted ones included)."""
    return intervals.where(
        F.col("process").isin(*processes)
        & F.col("process_start").isNotNull()
        & F.col("process_end").isNotNull()
    )


def open_intervals(intervals: DataFrame) -> DataFrame:
    """Stage intervals still missing a bound, with which one is missing."""
    start_missing = F.col("process_start").isNull()
    end_missing = F.col("process_end").isNull()
    return intervals.where(
        F.col("process").isin(*STAGE_PROCESSES) & (start_missing | end_missing)
    ).select(
        *INTERVAL_KEYS,
        "process_start",
        "process_end",
        F.when(start_missing & end_missing, F.lit("both"))
        .when(start_missing, F.lit("start"))
        .otherwise(F.lit("end"))
        .alias("missing"),
    )
