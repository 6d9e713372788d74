"""Bringing quarantined sensor messages back into the summary.

Some firmware sends its measures as quoted numbers, which decoding rejects.  Once the quotes are gone, such a message
is like any other: it goes through the same decoder and, as one more batch, into a maintained summary of its own.
Everything else stays rejected, and the quarantine itself is never changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.operators.attribution import MESSAGE_ID, attribute
from stagewise.operators.intervals import completed
from stagewise.operators.stages import STAGES
from stagewise.session import checkpoint_root
from stagewise.sources.decode import classify, decode, unquote_numbers
from stagewise.sources.landing import landed_topic
from stagewise.sources.topics import MESSAGE_COLUMNS, read_all_messages
from stagewise.streaming.summary_job import SummaryTables, summary_tables

REPLAYED_SUMMARY_VIEW = "plant_telemetry_replayed.product_summary"


def mended_messages(quarantined: DataFrame) -> DataFrame:
    """The quarantined sensor messages that are valid once their quoted measures are numbers, with the mended text."""
    parts = [classify(unquote_numbers(landed_topic(quarantined, stage.topic), stage.topic), stage.topic) for stage in STAGES]
    return reduce(DataFrame.unionByName, parts).where("is_valid").select("topic", *MESSAGE_COLUMNS)


def replay_quarantine(tables: SummaryTables) -> DataFrame:
    """Merge the mended messages of the summary's quarantine into it; returns what became of each quarantined message."""
    checkpoint_root(tables.spark)
    quarantined = tables.quarantined().dropDuplicates(["topic", *MESSAGE_ID])
    mended = mended_messages(quarantined).checkpoint()  # the few messages that are merged, decoded and attributed
    if not mended.isEmpty():
        tables.merge_new(mended)

    intervals = completed(tables.intervals.current())
    rows = []
    for stage in STAGES:
        (first, first_out), (second, second_out) = stage.measures
        readings = decode(landed_topic(mended, stage.topic), stage.topic)
        pairs = attribute(stage, intervals, readings, readings_deduplicated=True)
        topic = F.lit(stage.topic.topic).alias("topic")
        rows.append(readings.select(topic, *MESSAGE_ID, F.col(first).alias("measure_1"), F.col(second).alias("measure_2"),
                                    F.lit(0).alias("intervals")))
        rows.append(pairs.select(topic, *MESSAGE_ID, F.col(first_out).alias("measure_1"), F.col(second_out).alias("measure_2"),
                                 F.lit(1).alias("intervals")))
    replayed = reduce(DataFrame.unionByName, rows).groupBy("topic", *MESSAGE_ID, "measure_1", "measure_2").agg(
        F.sum("intervals").alias("intervals"))
    outcome = F.when(F.col("intervals").isNull(), "rejected").otherwise("replayed").alias("outcome")
    return quarantined.select("topic", *MESSAGE_ID).join(replayed, ["topic", *MESSAGE_ID], "left").select(
        "topic", *MESSAGE_ID, outcome, "measure_1", "measure_2", "intervals")


def quarantine_replay(spark: SparkSession, base_dir: str, catalog_name: str | None = REPLAYED_SUMMARY_VIEW) -> DataFrame:
    """Build or catch up a copy of the summary, bring its mendable quarantined readings in, and report on each message.

    The copy is the view ``catalog_name``.  Running the job again adds only what has arrived since.
    """
    tables = summary_tables(spark, "quarantine_replay", base_dir)
    if catalog_name:
        tables.register(catalog_name)
    tables.merge_new(read_all_messages(spark, base_dir))
    return replay_quarantine(tables)
