"""Diagnostics of markers, intervals and attribution.

These explain the summary: which products are unfinished or broken, which
readings fell outside every stage, which were counted twice, and which arrived
after their stage had already closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.functions.timecols import instant_micros, plant_time_to_instant_micros, whole_seconds_between
from stagewise.operators import intervals as iv
from stagewise.operators.attribution import MESSAGE_ID, attribute
from stagewise.operators.ordered import time_chunk
from stagewise.operators.stages import STAGE_1, STAGE_2, STAGES
from stagewise.operators.summary import PRODUCT_KEY
from stagewise.plans.telemetry import Telemetry
from stagewise.sources.topics import PROCESS_EVENTS, SENSOR_A, SENSOR_B

GAP_CHUNK_SECONDS = 600


def open_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage intervals still missing a start or an end."""
    return iv.open_intervals(Telemetry.from_tables(spark, base_dir).intervals)


def inverted_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed intervals whose end lies before their start."""
    done = Telemetry.from_tables(spark, base_dir).completed
    return done.where(F.col("process_end") < F.col("process_start")).select(
        *iv.INTERVAL_KEYS, "process_start", "process_end",
        whole_seconds_between(F.col("process_start"), F.col("process_end")).alias("duration_sec"),
    )


def orphan_stage_2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed stage 2 intervals that no stage 1 interval joins (NULL keys never join)."""
    done = Telemetry.from_tables(spark, base_dir).completed
    stage1 = done.where(F.col("process") == STAGE_1.process).select("serial_no", "equipment_id")
    stage2 = done.where(F.col("process") == STAGE_2.process)
    return stage2.join(stage1, ["serial_no", "equipment_id"], "left_anti").select(
        "serial_no", "equipment_id", "process_start", "process_end"
    )


def repeated_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage intervals built from two or more start markers or two or more end markers."""
    markers = Telemetry.from_tables(spark, base_dir).markers
    is_start = F.col("event_type") == F.lit("start")
    is_end = F.col("event_type") == F.lit("end")
    return (
        markers.where(F.col("process").isin(*iv.STAGE_PROCESSES))
        .groupBy(*iv.INTERVAL_KEYS)
        .agg(
            F.count_if(is_start).alias("start_markers"),
            F.count_if(is_end).alias("end_markers"),
            F.count_distinct(F.when(is_start, F.col("event_time"))).alias("distinct_starts"),
            F.min(F.when(is_start, F.col("event_time"))).alias("process_start"),
            F.max(F.when(is_end, F.col("event_time"))).alias("process_end"),
        )
        .where((F.col("start_markers") >= 2) | (F.col("end_markers") >= 2))
    )


def split_equipment_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serials whose completed stage 2 ran on other equipment than their completed stage 1."""
    done = Telemetry.from_tables(spark, base_dir).completed.where(
        F.col("serial_no").isNotNull() & F.col("equipment_id").isNotNull()
    )
    s1 = done.where(F.col("process") == STAGE_1.process).select(
        "serial_no", F.col("equipment_id").alias("stage_1_equipment"))
    s2 = done.where(F.col("process") == STAGE_2.process).select(
        "serial_no", F.col("equipment_id").alias("stage_2_equipment"))
    return (
        s1.join(s2, "serial_no")
        .where(F.col("stage_1_equipment") != F.col("stage_2_equipment"))
        .select("serial_no", "stage_1_equipment", "stage_2_equipment")
    )


def stage_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per equipment and stage: interval count and min, max and mean duration in seconds."""
    done = Telemetry.from_tables(spark, base_dir).completed
    dur = whole_seconds_between(F.col("process_start"), F.col("process_end"))
    return (
        done.select("equipment_id", "process", dur.alias("d"))
        .groupBy("equipment_id", "process")
        .agg(F.count(F.lit(1)).alias("intervals"), F.min("d").alias("min_sec"),
             F.max("d").alias("max_sec"), F.avg("d").alias("avg_sec"))
    )


def _stage_readings(data: Telemetry, stage) -> DataFrame:
    (src1, _), (src2, _) = stage.measures
    return data.decoded(stage.topic).select(
        *MESSAGE_ID,
        F.lit(stage.sensor_type).alias("sensor_type"),
        F.col(stage.equipment_field).alias("equipment_id"),
        F.col("status"),
        F.col(src1).alias("m1"),
        F.col(src2).alias("m2"),
    )


def sensor_stats_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, equipment and reported status: readings and mean measures."""
    data = Telemetry.from_tables(spark, base_dir)
    rows = _stage_readings(data, STAGE_1).unionByName(_stage_readings(data, STAGE_2))
    return rows.groupBy("sensor_type", "equipment_id", "status").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("m1").alias("avg_1"), F.avg("m2").alias("avg_2")
    )


def unattributed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and equipment: decoded readings and how many fall in no stage interval."""
    data = Telemetry.from_tables(spark, base_dir)
    out = []
    for stage in STAGES:
        readings = data.decoded(stage.topic).groupBy(
            F.col(stage.equipment_field).alias("equipment_id")
        ).agg(F.count(F.lit(1)).alias("readings"))
        attributed = (
            data.pairs(stage).select(*MESSAGE_ID, "equipment_id").dropDuplicates(list(MESSAGE_ID))
            .groupBy("equipment_id").agg(F.count(F.lit(1)).alias("attributed"))
        )
        out.append(
            readings.join(attributed, readings["equipment_id"].eqNullSafe(attributed["equipment_id"]), "left")
            .select(
                F.lit(stage.sensor_type).alias("sensor_type"),
                readings["equipment_id"],
                "readings",
                (F.col("readings") - F.coalesce(F.col("attributed"), F.lit(0))).alias("unattributed"),
            )
        )
    return out[0].unionByName(out[1])


def multi_attributed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings attributed to two or more intervals."""
    data = Telemetry.from_tables(spark, base_dir)
    out = []
    for stage in STAGES:
        out.append(
            data.pairs(stage)
            # the machine and time belong to the message; as keys, they keep the totals in a hash table without a sort
            .groupBy(*MESSAGE_ID, "equipment_id", "sensor_time")
            .agg(F.count(F.lit(1)).alias("intervals"))
            .where(F.col("intervals") >= 2)
            .select(F.lit(stage.sensor_type).alias("sensor_type"), *MESSAGE_ID, "equipment_id",
                    "sensor_time", "intervals")
        )
    return out[0].unionByName(out[1])


def product_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, stage and reported status: readings and first and last reading time."""
    detail = Telemetry.from_tables(spark, base_dir).detail()
    return detail.groupBy("serial_no", "equipment_id", "process", "sensor_status").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("sensor_time").alias("first_time"),
        F.max("sensor_time").alias("last_time"),
    )


def transfer_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product with both stages: milliseconds from the end of stage 1 to the start of stage 2.

    Only interval bounds are involved, so this joins the two stages' completed
    intervals directly and never touches the sensor readings.
    """
    done = Telemetry.from_tables(spark, base_dir).completed.where(
        F.col("serial_no").isNotNull() & F.col("equipment_id").isNotNull()
    )
    s1 = done.where(F.col("process") == STAGE_1.process).select(
        "serial_no", "equipment_id", F.col("process_end").alias("process_1_end"))
    s2 = done.where(F.col("process") == STAGE_2.process).select(
        "serial_no", "equipment_id", F.col("process_start").alias("process_2_start"))
    return s1.join(s2, ["serial_no", "equipment_id"]).select(
        "serial_no", "equipment_id", "process_1_end", "process_2_start",
        F.timestamp_diff("MILLISECOND", F.col("process_1_end"), F.col("process_2_start")).alias("transfer_ms"),
    )


def late_reading_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and equipment: attributed readings that reached the broker after their stage's end marker.

    The publication time of the end marker that set each interval's end bound
    is attached to the interval before the range join, so it travels with
    every pair instead of needing a second, skew-prone join on the interval key.
    """
    data = Telemetry.from_tables(spark, base_dir)
    end_published = (
        data.decoded(PROCESS_EVENTS, dedupe=False)
        .where((F.col("event_type") == F.lit("end")) & F.col("event_time").isNotNull())
        .groupBy(*iv.INTERVAL_KEYS, F.col("event_time").alias("process_end"))
        .agg(F.min("published_at").alias("end_published"))
    )
    done = data.stage_intervals.alias("i").join(
        end_published.alias("e"),
        [F.col(f"i.{c}").eqNullSafe(F.col(f"e.{c}")) for c in (*iv.INTERVAL_KEYS, "process_end")],
        "left",
    ).select("i.*", "e.end_published").checkpoint()  # joined with the readings of both stages
    out = []
    for stage in STAGES:
        pairs = attribute(stage, done, data.decoded(stage.topic, dedupe=False), plan=data.plan,
                          profile=data.profiles[stage.process], extra=("published_at",),
                          interval_extra=("end_published",))
        delay = (F.unix_micros(F.col("published_at")) - F.unix_micros(F.col("end_published"))) / F.lit(1e6)
        late = F.col("published_at") > F.col("end_published")
        out.append(
            pairs.groupBy("equipment_id").agg(
                F.count(F.lit(1)).alias("attributed"),
                F.count_if(late).alias("late"),
                F.max(F.when(late, delay)).alias("max_delay_sec"),
            ).select(F.lit(stage.sensor_type).alias("sensor_type"), "equipment_id", "attributed",
                     "late", "max_delay_sec")
        )
    return out[0].unionByName(out[1])



def _millis(a, b):
    return F.timestamp_diff("MILLISECOND", a, b)


def longest_gaps(pairs: DataFrame) -> DataFrame:
    """Per interval: its readings, the first and last time, and the longest gap between two of them in milliseconds.

    Gaps are found within time chunks, and then between chunks that follow each other, so a very long interval on a busy
    machine is spread over many tasks and the pairs are worked out once.
    """
    chunk = [*PRODUCT_KEY, "chunk"]
    times = pairs.select(*PRODUCT_KEY, time_chunk(F.col("sensor_time"), GAP_CHUNK_SECONDS).alias("chunk"), "sensor_time")
    before = F.lag("sensor_time").over(Window.partitionBy(*chunk).orderBy("sensor_time"))
    chunks = times.withColumn("gap_ms", _millis(before, F.col("sensor_time"))).groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("readings"), F.min("sensor_time").alias("first_t"), F.max("sensor_time").alias("last_t"),
        F.max("gap_ms").alias("gap_ms"))
    last_before = F.lag("last_t").over(Window.partitionBy(*PRODUCT_KEY).orderBy("chunk"))
    return chunks.withColumn("between_ms", _millis(last_before, F.col("first_t"))).groupBy(*PRODUCT_KEY).agg(
        F.sum("readings").alias("readings"), F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"),
        F.max(F.greatest("gap_ms", "between_ms")).alias("inner_ms"))


def reading_gaps_within_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per completed stage interval, its attributed readings and the longest silence in it.

    The silence counts from the start bound to the first reading, between
    consecutive readings (by time, then partition and offset) and from the last
    reading to the end bound, in seconds.  An interval without readings is
    silent throughout; an inverted one has no silence (NULL).
    """
    data = Telemetry.from_tables(spark, base_dir)
    out = []
    for stage in STAGES:
        gaps = longest_gaps(data.pairs(stage))
        intervals = data.stage_intervals.where(F.col("process") == F.lit(stage.process))
        on = (F.col("i.serial_no").eqNullSafe(F.col("g.serial_no"))
              & F.col("i.equipment_id").eqNullSafe(F.col("g.equipment_id")))
        joined = intervals.alias("i").join(gaps.alias("g"), on, "left")
        start, end = F.col("i.process_start"), F.col("i.process_end")
        with_readings = F.greatest(F.coalesce(F.col("inner_ms"), F.lit(0)), _millis(start, F.col("first_t")),
                                   _millis(F.col("last_t"), end))
        silent = F.when(start <= end, _millis(start, end))
        out.append(joined.select(
            F.col("i.serial_no").alias("serial_no"), F.col("i.process").alias("process"),
            F.col("i.equipment_id").alias("equipment_id"),
            start.alias("process_start"), end.alias("process_end"),
            F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
            (F.when(F.col("readings").isNull(), silent).otherwise(with_readings) / F.lit(1000.0))
            .alias("max_gap_sec"),
        ))
    return out[0].unionByName(out[1])


def device_clock_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine, how many milliseconds its clock is ahead of the broker's.

    No reading arrives before it is taken, so the reading that seems earliest against
    its arrival is the closest estimate.
    """
    data = Telemetry.from_tables(spark, base_dir)
    lead = plant_time_to_instant_micros(F.col("event_time")) - instant_micros(F.col("published_at"))
    leads = [data.decoded(topic).select(F.col(topic.equipment_field).alias("equipment_id"), lead.alias("lead")) for topic in (SENSOR_A, SENSOR_B)]
    rows = leads[0].union(leads[1]).where("equipment_id IS NOT NULL AND lead IS NOT NULL")
    return rows.groupBy("equipment_id").agg(F.floor(F.max("lead") / 1000).alias("clock_ahead_ms"), F.count("*").alias("readings"))


def stop_reasons_vs_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage and reported reason: how many intervals have it, and what the sensors say about them.

    An interval with several reasons counts under each of them; those without any share the NULL reason.
    """
    data = Telemetry.from_tables(spark, base_dir)
    stages = [data.stage_summary(stage).select(
        F.lit(stage.process).alias("process"), "serial_no", "equipment_id", F.col(stage.col("duration_sec")).alias("duration"),
        F.col(stage.count).alias("readings"), F.col(stage.col("has_non_running_status")).alias("abnormal")) for stage in STAGES]
    given = data.decoded(PROCESS_EVENTS, dedupe=False).where(F.col("reason").isNotNull()).select(*iv.INTERVAL_KEYS, "reason")
    same_interval = [F.col(f"i.{k}").eqNullSafe(F.col(f"r.{k}")) for k in iv.INTERVAL_KEYS]
    found = stages[0].unionByName(stages[1]).alias("i").join(given.distinct().alias("r"), same_interval, "left")
    return found.groupBy("i.process", "reason").agg(
        F.count("*").alias("intervals"),
        F.count_if(F.col("abnormal") == 1).alias("abnormal"),
        F.count_if(F.col("readings") == 0).alias("no_readings"),
        F.avg("duration").alias("avg_duration_sec"),
    )
