"""One dataset of plant messages and the relations derived from it.

:class:`Telemetry` wires the operators together once so that every job shares
the same decoded inputs, intervals and attribution plans.  Everything is lazy;
the eager steps are the frozen intervals, the small level profile of the range join
and the pairs of :meth:`Telemetry.pairs_left`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stagewise.operators import attribution, summary
from stagewise.operators.intervals import build_intervals, completed
from stagewise.operators.range_join import DEFAULT_BIN_PLAN, BinPlan, prepare_intervals
from stagewise.operators.stages import STAGE_1, STAGE_2, Stage
from stagewise.session import checkpoint_root, stored_once
from stagewise.sources.decode import decode
from stagewise.sources.topics import PROCESS_EVENTS, SENSOR_A, SENSOR_B, read_messages

#: Readings that one task of the join takes; it needs up to about 600 bytes of memory for each.
READINGS_PER_TASK = 250_000


class Telemetry:
    """Raw message tables of the three topics plus the relations built on them."""

    def __init__(self, spark: SparkSession, markers: DataFrame, sensor_a: DataFrame,
                 sensor_b: DataFrame, plan: BinPlan = DEFAULT_BIN_PLAN,
                 on_invalid: str = "drop") -> None:
        self.spark = spark
        self.messages = {PROCESS_EVENTS.topic: markers, SENSOR_A.topic: sensor_a,
                         SENSOR_B.topic: sensor_b}
        self.plan = plan
        self.on_invalid = on_invalid
        self._join_tasks: dict[str, int] = {}
        self.spans: dict[str, Row] | None = None  # times and machines that readings are limited to, per stage process

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str, **kwargs) -> "Telemetry":
        return cls(
            spark,
            read_messages(spark, base_dir, PROCESS_EVENTS),
            read_messages(spark, base_dir, SENSOR_A),
            read_messages(spark, base_dir, SENSOR_B),
            **kwargs,
        )

    def where_messages(self, condition) -> "Telemetry":
        """The same dataset restricted to messages satisfying ``condition``."""
        return Telemetry(self.spark, *(m.where(condition) for m in self.messages.values()),
                         plan=self.plan, on_invalid=self.on_invalid)

    def of_products(self, choose: Callable[[DataFrame], DataFrame]) -> "Telemetry":
        """The same dataset with only some products: those whose stage 1 intervals ``choose`` keeps.

        They are chosen before any reading is joined, and only readings from their time range and range of machines
        are shuffled, so a look at a few products doesn't attribute every reading.
        """
        done = self.stage_intervals
        first = choose(done.where(F.col("process") == F.lit(STAGE_1.process))).checkpoint()
        key = list(summary.PRODUCT_KEY)
        second = done.where(F.col("process") == F.lit(STAGE_2.process)).join(first.select(*key), key, "left_semi")
        chosen = Telemetry(self.spark, *self.messages.values(), plan=self.plan, on_invalid=self.on_invalid)
        chosen.stage_intervals = first.unionByName(second).checkpoint()
        spans = chosen.stage_intervals.where("process_start <= process_end and equipment_id is not null").groupBy("process").agg(
            F.min("process_start").alias("start"), F.max("process_end").alias("end"),
            F.min("equipment_id").alias("first_machine"), F.max("equipment_id").alias("last_machine"))
        chosen.spans = {row["process"]: row for row in spans.collect()}
        for stage in (STAGE_1, STAGE_2):
            span = chosen.spans.get(stage.process)
            if span and span["first_machine"] == span["last_machine"] and self.on_invalid == "drop":
                # A text that names the machine holds its name as it is, or with escapes; no other needs decoding.
                named = F.col("value").contains(span["first_machine"]) | F.col("value").contains("\\")
                chosen.messages[stage.topic.topic] = chosen.messages[stage.topic.topic].where(named)
        return chosen

    def _in_span(self, stage: Stage) -> Column:
        """Whether a decoded reading can belong to an interval of the stage, as far as the spans tell."""
        if self.spans is None:
            return F.lit(True)
        span = self.spans.get(stage.process)
        if span is None:
            return F.lit(False)
        start, end = (F.lit(span[x].isoformat()).cast("timestamp_ntz") for x in ("start", "end"))
        return F.col("event_time").between(start, end) & F.col(stage.equipment_field).between(
            span["first_machine"], span["last_machine"])

    # decoded inputs -----------------------------------------------------
    def decoded(self, topic, dedupe: bool = True) -> DataFrame:
        return decode(self.messages[topic.topic], topic, on_invalid=self.on_invalid, dedupe=dedupe)

    @property
    def markers(self) -> DataFrame:
        return self.decoded(PROCESS_EVENTS)

    # intervals ----------------------------------------------------------
    @property
    def intervals(self) -> DataFrame:
        # MIN/MAX/flag are idempotent, so copies need no de-duplication here.
        return build_intervals(self.decoded(PROCESS_EVENTS, dedupe=False))

    @property
    def completed(self) -> DataFrame:
        return completed(self.intervals)

    @cached_property
    def stage_intervals(self) -> DataFrame:
        """The completed intervals, frozen once for the joins and summaries.

        Attribution, padding and both stage summaries all start from these rows
        (six to eight uses per product summary).  A reliable checkpoint in the
        shared checkpoint folder writes them once, cuts the marker decode and
        aggregate out of every later plan, and survives the loss of executors.
        """
        checkpoint_root(self.spark)
        return self.completed.checkpoint(eager=True)

    @cached_property
    def profiles(self) -> dict[str, dict[int, int]]:
        """Range-join level profile per stage process, in one small action."""
        prepared = prepare_intervals(self.stage_intervals, "equipment_id", "process_start",
                                     "process_end", self.plan)
        width = F.lit(self.plan.width_us(0))
        for level in range(1, self.plan.levels):
            width = F.when(F.col("__lvl") == level, F.lit(self.plan.width_us(level))).otherwise(width)
        span = F.floor(F.col("__e") / width) - F.floor(F.col("__s") / width) + 1
        rows = prepared.groupBy("process", "__lvl").agg(F.sum(span).alias("n")).collect()
        out: dict[str, dict[int, int]] = {STAGE_1.process: {}, STAGE_2.process: {}}
        for row in rows:
            out.setdefault(row["process"], {})[int(row["__lvl"])] = int(row["n"])
        return out

    # attribution --------------------------------------------------------
    def join_tasks(self, stage: Stage) -> int:
        """The number of tasks that join a stage's readings, so that the memory of one doesn't grow with the topic."""
        if stage.process not in self._join_tasks:
            tasks = -(-self.messages[stage.topic.topic].count() // READINGS_PER_TASK)
            self._join_tasks[stage.process] = max(tasks, self.spark.sparkContext.defaultParallelism)
        return self._join_tasks[stage.process]

    def pairs(self, stage: Stage, extra: tuple[str, ...] = ()) -> DataFrame:
        return attribution.attribute(
            stage, self.stage_intervals, self.decoded(stage.topic, dedupe=False).where(self._in_span(stage)),
            plan=self.plan, profile=self.profiles[stage.process], extra=extra,
            partitions=self.join_tasks(stage),
        )

    def pairs_left(self, stage: Stage) -> DataFrame:
        # The pairs are returned and also tell which intervals lack readings; the topic is decoded and joined once for both.
        return attribution.attribute_left(stage, self.stage_intervals, stored_once(self.pairs(stage)))

    # summaries ----------------------------------------------------------
    def stage_summary(self, stage: Stage) -> DataFrame:
        return summary.stage_summary(stage, self.stage_intervals, self.pairs(stage))

    def joined_stages(self) -> DataFrame:
        return summary.with_disturbance(
            summary.join_stages(self.stage_summary(STAGE_1), self.stage_summary(STAGE_2))
        )

    def product_summary(self) -> DataFrame:
        return self.joined_stages().select(*summary.SUMMARY_COLUMNS)

    def summary_of_detail(self, detail: DataFrame) -> DataFrame:
        """The product summary from this dataset's :meth:`detail`, for when that is stored anyway."""
        stages = [summary.stage_summary(stage, self.stage_intervals, summary.pairs_of_detail(stage, detail))
                  for stage in (STAGE_1, STAGE_2)]
        return summary.product_summary(*stages)

    def detail(self) -> DataFrame:
        return summary.detail_rows(self.pairs(STAGE_1), self.pairs(STAGE_2))
