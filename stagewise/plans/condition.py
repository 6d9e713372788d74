"""Condition monitoring: early signs of stops, and machines that wear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.functions.flags import NORMAL_STATUS
from stagewise.functions.timecols import epoch_micros, from_epoch_micros
from stagewise.operators.ordered import previous_row
from stagewise.operators.range_join import BinPlan, prepare_intervals, prepare_points, range_join
from stagewise.operators.stages import STAGE_1
from stagewise.plans.telemetry import Telemetry
from stagewise.session import checkpoint_root
from stagewise.sources.topics import SENSOR_A

DISTURBED = "RUNNING_WITH_DISTURBANCE"
LEAD_IN_SECONDS = 10
TREND_DAYS = 14
MESSAGE_ID = ["topic_partition", "msg_offset"]


def stop_precursors_of(readings: DataFrame, lead_in_seconds: int = LEAD_IN_SECONDS) -> DataFrame:
    """Each onset of a disturbance with the machine's running level just before it and in general.

    An onset is a disturbed reading whose predecessor had another status.  The lead-in before it
    is joined as a short time range, so that no window spans a machine's readings.
    """
    rows = readings.where("unit is not null and event_time is not null and status is not null").select(
        "unit", *MESSAGE_ID, "event_time", "status", "value_temp", "value_vibration")
    checkpoint_root(readings.sparkSession)
    rows = rows.checkpoint()  # decoded once for the onsets, the lead-ins and the normal levels
    order = [F.col(c) for c in ("event_time", *MESSAGE_ID)]
    onsets = previous_row(rows, ["unit"], "event_time", order, ["status"])
    onsets = onsets.where((F.col("status") == DISTURBED) & (F.col("prev_status") != DISTURBED)).select(
        "unit", *MESSAGE_ID, F.col("event_time").alias("onset_time")).checkpoint()
    running = rows.where(F.col("status") == NORMAL_STATUS)

    onset_us = epoch_micros(F.col("onset_time"))
    lead_ins = onsets.withColumns({
        "lead_start": from_epoch_micros(onset_us - lead_in_seconds * 1_000_000),
        "lead_end": from_epoch_micros(onset_us - 1),
    })
    plan = BinPlan(width_seconds=float(lead_in_seconds))
    points = running.select(F.col("unit").alias("machine"), F.col("event_time").alias("read_at"), "value_temp", "value_vibration")
    before = range_join(prepare_intervals(lead_ins, "unit", "lead_start", "lead_end", plan),
                        prepare_points(points, "machine", "read_at", plan),
                        interval_key="unit", point_key="machine", plan=plan)
    columns = ["unit", *MESSAGE_ID, "onset_time"]
    none = onsets.select(*columns, *[F.lit(None).cast(t).alias(c) for c, t in
                                     (("read_at", "timestamp_ntz"), ("value_temp", "double"), ("value_vibration", "double"))])
    levels = before.select(none.columns).unionByName(none).groupBy(*columns).agg(
        F.count("read_at").alias("readings"),
        F.avg("value_temp").alias("temp_before"),
        F.avg("value_vibration").alias("vibration_before"),
    )
    normal = running.groupBy("unit").agg(
        F.avg("value_temp").alias("normal_temp"), F.avg("value_vibration").alias("normal_vibration"))
    return levels.join(normal, "unit", "left")


def stop_precursors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature and vibration in the 10 seconds before each disturbance, beside the machine's normal level."""
    return stop_precursors_of(Telemetry.from_tables(spark, base_dir).decoded(SENSOR_A))


def trend_of_daily_means(daily: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Slope of ``daily(equipment_id, day, mean)`` over every window of so many calendar days, and its rank among machines.

    Each mean is counted in the windows it lies in, where mergeable sums give the slope.  Missing days are left
    out.  Windows end on every day up to the last that any machine has.
    """
    last = daily.agg(F.max("day").alias("last_day"))
    windows = daily.join(F.broadcast(last)).withColumn("window_end", F.explode(F.expr(
        f"sequence(day, least(date_add(day, {days - 1}), last_day))")))
    age = F.datediff("day", "window_end").cast("double")
    slopes = windows.groupBy("equipment_id", "window_end").agg(
        F.count("*").alias("days"), F.round(F.regr_slope("mean", age), 6).alias("slope_per_day"))
    among_machines = Window.partitionBy("window_end").orderBy(F.desc_nulls_last("slope_per_day"))
    rank = F.when(F.col("slope_per_day").isNotNull(), F.rank().over(among_machines)).cast("long")
    return slopes.withColumn("wear_rank", rank)


def stage_measure_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines ranked by wear: how fast the daily mean of stage 1 temperature rises over two weeks."""
    pairs = Telemetry.from_tables(spark, base_dir).pairs(STAGE_1).where("value_temp is not null")
    daily = pairs.groupBy("equipment_id", F.to_date("process_start").alias("day")).agg(F.avg("value_temp").alias("mean"))
    return trend_of_daily_means(daily.checkpoint())  # a row per machine and day, used twice
