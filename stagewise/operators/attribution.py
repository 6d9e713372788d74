"""Attributing sensor readings to the stage intervals that contain them.

A reading belongs to every completed interval of its stage on the same
equipment (exact text) whose closed range contains its event time.  Readings
with no equipment or time, and inverted intervals, match nothing.  Readings
are not de-duplicated by content: a resent reading pairs again; only a row
landed twice (same partition and offset) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.operators.range_join import (
    DEFAULT_BIN_PLAN,
    BinPlan,
    level_profile,
    prepare_intervals,
    prepare_points,
    range_join,
)
from stagewise.operators.stages import Stage

INTERVAL_COLUMNS = ("serial_no", "equipment_id", "process_start", "process_end", "has_reason_flag")
MESSAGE_ID = ("topic_partition", "msg_offset")


def attribution_columns(stage: Stage) -> list[str]:
    return [*INTERVAL_COLUMNS, *MESSAGE_ID, "sensor_time", *stage.measure_columns, "sensor_status"]


def stage_readings(stage: Stage, decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded readings of a stage's sensor in attribution shape."""
    (src1, out1), (src2, out2) = stage.measures
    return decoded.select(
        *MESSAGE_ID,
        F.col(stage.equipment_field).alias("reading_equipment"),
        F.col("event_time").alias("sensor_time"),
        F.col(src1).alias(out1),
        F.col(src2).alias(out2),
        F.col("status").alias("sensor_status"),
        *extra,
    )


def stage_intervals(stage: Stage, completed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return completed.where(F.col("process") == F.lit(stage.process)).select(*INTERVAL_COLUMNS, *extra)


def prepared_stage_intervals(stage: Stage, completed: DataFrame, plan: BinPlan = DEFAULT_BIN_PLAN,
                             extra: tuple[str, ...] = ()) -> DataFrame:
    return prepare_intervals(stage_intervals(stage, completed, extra), "equipment_id",
                             "process_start", "process_end", plan)


def attribute(stage: Stage, completed: DataFrame, decoded_readings: DataFrame, *,
              plan: BinPlan = DEFAULT_BIN_PLAN, profile: dict[int, int] | None = None,
              readings_deduplicated: bool = False, extra: tuple[str, ...] = (),
              interval_extra: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Inner attribution: one row per (completed interval, contained reading).

    ``decoded_readings`` may still contain rows landed twice unless
    ``readings_deduplicated``; copies are then removed inside the join shuffle.
    ``extra`` names reading columns and ``interval_extra`` interval columns to
    carry along.  ``partitions`` is the number of tasks that join them, see :func:`prepare_points`.
    """
    intervals = prepared_stage_intervals(stage, completed, plan, interval_extra)
    points = prepare_points(
        stage_readings(stage, decoded_readings, extra), "reading_equipment", "sensor_time", plan,
        dedupe_on=None if readings_deduplicated else MESSAGE_ID, partitions=partitions,
    )
    if profile is None:
        profile = level_profile(intervals, plan)
    joined = range_join(intervals, points, interval_key="equipment_id",
                        point_key="reading_equipment", plan=plan, profile=profile,
                        salt_on=MESSAGE_ID)
    return joined.select(*attribution_columns(stage), *interval_extra, *extra)


def attribute_left(stage: Stage, completed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Inner pairs plus one NULL-padded row per completed interval without any reading.

    The unmatched intervals are found with a null-safe anti join on the
    interval key over the (small) per-interval match list, never by a left join
    of exploded bins, which would add a padded row for every empty bin.
    """
    intervals = stage_intervals(stage, completed)
    matched = pairs.select("serial_no", "equipment_id").distinct()
    unmatched = intervals.alias("i").join(
        matched.alias("m"),
        F.col("i.serial_no").eqNullSafe(F.col("m.serial_no"))
        & F.col("i.equipment_id").eqNullSafe(F.col("m.equipment_id")),
        "left_anti",
    )
    types = dict(pairs.dtypes)
    padded = unmatched.select(
        *[F.col(c) for c in INTERVAL_COLUMNS],
        *[F.lit(None).cast(types[c]).alias(c)
          for c in attribution_columns(stage) if c not in INTERVAL_COLUMNS],
    )
    return pairs.select(*attribution_columns(stage)).unionByName(padded)
