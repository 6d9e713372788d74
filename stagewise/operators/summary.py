"""Per-stage and per-product summaries.

A stage summary has one row per completed interval: bounds, duration in whole
seconds (truncated toward zero, negative when inverted), mean and max of the
first measure, mean of the second, the number of matched readings and two 0/1
flags.  Intervals without readings are folded in by a UNION before the
aggregate rather than by a join afterwards: their NULL reading makes COUNT 0
and the means NULL, and the aggregate is computed partially on the map side.

The product summary left-joins stage 2 onto stage 1 by (serial_no,
equipment_id) with plain equality, so a NULL key never matches.  Stage 1 has one
row per such key, so NULL keys can't pile up in one shuffle partition, and its
readings are decoded and attributed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.flags import any_flag, non_running_status
from stagewise.functions.timecols import whole_seconds_between
from stagewise.operators.attribution import INTERVAL_COLUMNS, stage_intervals
from stagewise.operators.stages import STAGE_1, STAGE_2, Stage

PRODUCT_KEY = ("serial_no", "equipment_id")


def stage_summary_columns(stage: Stage) -> list[str]:
    return [
        *PRODUCT_KEY,
        stage.col("start"),
        stage.col("end"),
        stage.col("duration_sec"),
        stage.avg_first,
        stage.max_first,
        stage.avg_second,
        stage.count,
        stage.col("has_non_running_status"),
        stage.col("has_reason_flag"),
    ]


def stage_summary(stage: Stage, completed: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per completed interval of the stage, over its attributed readings."""
    first, second = stage.measure_columns
    intervals = stage_intervals(stage, completed)
    empty_reading = intervals.select(
        *INTERVAL_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("sensor_time"),
        F.lit(None).cast("double").alias(first),
        F.lit(None).cast("double").alias(second),
        F.lit(None).cast("string").alias("sensor_status"),
    )
    rows = pairs.select(*INTERVAL_COLUMNS, "sensor_time", first, second, "sensor_status")
    agg = rows.unionByName(empty_reading).groupBy(*PRODUCT_KEY, "process_start", "process_end").agg(
        F.max("has_reason_flag").alias("has_reason_flag"),
        F.avg(first).alias(stage.avg_first),
        F.max(first).alias(stage.max_first),
        F.avg(second).alias(stage.avg_second),
        F.count("sensor_time").alias(stage.count),
        F.max(non_running_status(F.col("sensor_status"))).cast("int").alias(
            stage.col("has_non_running_status")),
    )
    return agg.select(
        *PRODUCT_KEY,
        F.col("process_start").alias(stage.col("start")),
        F.col("process_end").alias(stage.col("end")),
        whole_seconds_between(F.col("process_start"), F.col("process_end")).alias(
            stage.col("duration_sec")),
        stage.avg_first,
        stage.max_first,
        stage.avg_second,
        stage.count,
        stage.col("has_non_running_status"),
        F.col("has_reason_flag").alias(stage.col("has_reason_flag")),
    )


def with_reading_totals(rows: DataFrame, intervals: list[str]) -> DataFrame:
    """Add readings to the totals that intervals already have.

    ``rows`` are pairs of an interval, with its totals so far, and a reading as ``sensor_time, first, second,
    sensor_status``; a NULL reading adds nothing.  ``intervals`` names the interval's own columns.
    """
    totals = ["readings", "first_count", "first_sum", "first_max", "second_count", "second_sum", "abnormal"]
    added = rows.groupBy(*intervals, *totals).agg(
        F.count("sensor_time").alias("__readings"),
        F.count("first").alias("__first_count"),
        F.sum("first").alias("__first_sum"),
        F.max("first").alias("__first_max"),
        F.count("second").alias("__second_count"),
        F.sum("second").alias("__second_sum"),
        F.max(non_running_status(F.col("sensor_status"))).cast("int").alias("__abnormal"),
    )
    return added.select(*intervals, *[
        (F.greatest(c, f"__{c}") if c in ("first_max", "abnormal")
         else F.coalesce(c, F.lit(0)) + F.coalesce(f"__{c}", F.lit(0))).alias(c)
        for c in totals
    ])


def stage_summary_of_totals(stage: Stage, intervals: DataFrame) -> DataFrame:
    """The stage summary of completed intervals whose readings are already totalled."""
    return intervals.where(F.col("process") == F.lit(stage.process)).select(
        *PRODUCT_KEY,
        F.col("process_start").alias(stage.col("start")),
        F.col("process_end").alias(stage.col("end")),
        whole_seconds_between(F.col("process_start"), F.col("process_end")).alias(
            stage.col("duration_sec")),
        F.try_divide("first_sum", "first_count").alias(stage.avg_first),
        F.col("first_max").alias(stage.max_first),
        F.try_divide("second_sum", "second_count").alias(stage.avg_second),
        F.col("readings").alias(stage.count),
        F.col("abnormal").alias(stage.col("has_non_running_status")),
        F.col("has_reason_flag").alias(stage.col("has_reason_flag")),
    )


SUMMARY_COLUMNS = [
    "serial_no", "equipment_id",
    "process_1_start", "process_1_end", "process_1_duration_sec",
    "avg_temp_a", "max_temp_a", "avg_vibration_a", "cnt_sensor_a",
    "process_2_start", "process_2_end", "process_2_duration_sec",
    "avg_pressure_b", "max_pressure_b", "avg_current_b", "cnt_sensor_b",
    "has_disturbance",
]

FLAG_COLUMNS = (
    "process_1_has_non_running_status",
    "process_1_has_reason_flag",
    "process_2_has_non_running_status",
    "process_2_has_reason_flag",
)


def join_stages(stage1: DataFrame, stage2: DataFrame) -> DataFrame:
    """Stage 1 rows with their stage 2 columns (all NULL when there is no match), flags kept."""
    s2_cols = [c for c in stage2.columns if c not in PRODUCT_KEY]
    return stage1.join(stage2, list(PRODUCT_KEY), "left").select(*stage1.columns, *s2_cols)


def with_disturbance(joined: DataFrame) -> DataFrame:
    return joined.withColumn(
        "has_disturbance", any_flag(*[F.col(c) for c in FLAG_COLUMNS])
    )


def product_summary(stage1: DataFrame, stage2: DataFrame) -> DataFrame:
    """One row per stage 1 product with both stages' columns and the disturbance flag."""
    return with_disturbance(join_stages(stage1, stage2)).select(*SUMMARY_COLUMNS)


def _detail_measures(stage: Stage) -> dict[str, str]:
    """The detail columns of a stage's measures, with the names that its pairs have for them."""
    return dict(zip(("temp", "vibration") if stage is STAGE_1 else ("pressure", "current_value"), stage.measure_columns))


def detail_rows_of(stage: Stage, pairs: DataFrame) -> DataFrame:
    """One sensor's attributed readings in the 12-column detail layout."""
    own = _detail_measures(stage)
    measures = [F.col(own[c]).alias(c) if c in own else F.lit(None).cast("double").alias(c)
                for c in ("temp", "vibration", "pressure", "current_value")]
    return pairs.select(
        "serial_no", F.lit(stage.process).alias("process"), F.lit(stage.sensor_type).alias("sensor_type"),
        "equipment_id", "process_start", "process_end", "sensor_time", *measures, "sensor_status")


def detail_rows(pairs_a: DataFrame, pairs_b: DataFrame) -> DataFrame:
    """Both sensors' attributed readings stacked in the detail layout."""
    return detail_rows_of(STAGE_1, pairs_a).unionByName(detail_rows_of(STAGE_2, pairs_b))


def pairs_of_detail(stage: Stage, detail: DataFrame) -> DataFrame:
    """A stage's pairs for :func:`stage_summary`, taken from detail rows; the reason flag comes from the intervals."""
    return detail.where(F.col("process") == F.lit(stage.process)).select(
        *PRODUCT_KEY, "process_start", "process_end", F.lit(None).cast("int").alias("has_reason_flag"), "sensor_time",
        *[F.col(name).alias(own) for name, own in _detail_measures(stage).items()], "sensor_status")


def counts_from_changes(changes: DataFrame, batch: str) -> DataFrame:
    """Products and disturbed products per machine after every ``batch`` that changed them.

    ``changes`` are the summary's inserted and updated rows.  Each takes away what the product's previous row counted and
    adds what the new one does, so no product is counted anew.
    """
    previous = F.lag("has_disturbance").over(Window.partitionBy(*PRODUCT_KEY).orderBy(batch))
    steps = changes.select(
        batch, "equipment_id",
        F.when(F.col("change_type") == "insert", 1).otherwise(0).alias("products"),
        (F.coalesce(F.col("has_disturbance"), F.lit(False)).cast("long")
         - F.coalesce(previous, F.lit(False)).cast("long")).alias("disturbed"),
    ).groupBy(batch, "equipment_id").agg(F.sum("products").alias("products"), F.sum("disturbed").alias("disturbed"))
    so_far = Window.partitionBy("equipment_id").orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return steps.where("products != 0 or disturbed != 0").select(
        batch, "equipment_id", F.sum("products").over(so_far).alias("products"), F.sum("disturbed").over(so_far).alias("disturbed"))
