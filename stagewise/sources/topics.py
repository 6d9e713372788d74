"""The three plant topics and how to read them.

Every topic carries one JSON object per message in ``value``.  A landed message
table has the columns ``topic_partition, msg_offset, published_at, value``; a
live topic is read with the Kafka source, which yields the same columns after
renaming.  The declared fields below are the message layout: strings must
be JSON strings, measures JSON numbers, and every field may be missing or null.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_COLUMNS = ("topic_partition", "msg_offset", "published_at", "value")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TopicSpec:
    """Layout of one topic's JSON payload."""

    topic: str  # topic name on the broker
    table: str  # name of the landed message table
    fields: tuple[str, ...]  # payload fields in declared order
    number_fields: tuple[str, ...]  # fields that must be JSON numbers; the rest are strings
    time_field: str
    equipment_field: str

    @property
    def string_fields(self) -> tuple[str, ...]:
        return tuple(f for f in self.fields if f not in self.number_fields)


PROCESS_EVENTS = TopicSpec(
    topic="process-events",
    table="process_event_messages",
    fields=("serial_no", "process", "event_type", "event_time_str", "equipment_id", "reason"),
    number_fields=(),
    time_field="event_time_str",
    equipment_field="equipment_id",
)

SENSOR_A = TopicSpec(
    topic="sensor-a",
    table="sensor_a_messages",
    fields=("sensor_id", "event_time_str", "value_temp", "value_vibration", "unit", "status"),
    number_fields=("value_temp", "value_vibration"),
    time_field="event_time_str",
    equipment_field="unit",
)

SENSOR_B = TopicSpec(
    topic="sensor-b",
    table="sensor_b_messages",
    fields=("sensor_code", "ts_str", "pressure", "current", "line", "status"),
    number_fields=("pressure", "current"),
    time_field="ts_str",
    equipment_field="line",
)

ALL_TOPICS = (PROCESS_EVENTS, SENSOR_A, SENSOR_B)
TOPICS_BY_NAME = {spec.topic: spec for spec in ALL_TOPICS}


#: A table of fewer scan splits (about 1 GB at the default split size) counts as small.
SMALL_TABLE_SPLITS = 8


def table_path(base_dir: str, spec: TopicSpec) -> str:
    return f"{base_dir.rstrip('/')}/{spec.table}.parquet"


def source_tag(base_dir: str) -> str:
    """A short name for a folder of landed tables, the same on every run."""
    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]


def read_messages(spark: SparkSession, base_dir: str, spec: TopicSpec) -> DataFrame:
    """Batch read of a landed message table (all offsets, as delivered).

    Decoding is CPU-bound, so a small table, stored in a few splits, is spread over the
    cores first.  A larger one is read as it is, with no extra exchange.
    """
    df = spark.read.parquet(table_path(base_dir, spec)).select(*MESSAGE_COLUMNS)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_TABLE_SPLITS):
        df = df.repartition(cores)
    return df


def read_all_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three landed tables stacked, tagged with their topic name."""
    parts = [
        read_messages(spark, base_dir, spec).withColumn("topic", F.lit(spec.topic))
        for spec in ALL_TOPICS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("topic", *MESSAGE_COLUMNS)


def stream_table(spark: SparkSession, base_dir: str, spec: TopicSpec,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed message table, from its earliest file.

    The table may be a folder of Parquet files (new files are picked up as
    they land) or a single Parquet file.  This is the offline stand-in for
    :func:`kafka_stream`, with the same columns.
    """
    from stagewise.streaming.store import is_directory

    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(base_dir, spec)
    if not is_directory(spark, path):
        reader = reader.option("pathGlobFilter", f"{spec.table}.parquet")
        path = base_dir
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def tagged_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three topics as one stream with a ``topic`` column."""
    parts = [stream_table(spark, base_dir, spec, max_files_per_trigger).withColumn("topic", F.lit(spec.topic))
             for spec in ALL_TOPICS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("topic", *MESSAGE_COLUMNS)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, spec: TopicSpec,
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Read a live topic with Spark's Kafka source (needs the Kafka connector jar).

    Yields the message columns: the record value decoded as UTF-8 text, its
    partition and offset, and the broker timestamp.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", spec.topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, val in options.items():
        reader = reader.option(key, val)
    return reader.load().select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_batch(spark: SparkSession, bootstrap_servers: str, spec: TopicSpec,
                starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """Bounded read of a live topic (Kafka connector jar required)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", spec.topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
        .select(
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("published_at"),
            F.col("value").cast("string").alias("value"),
        )
    )
