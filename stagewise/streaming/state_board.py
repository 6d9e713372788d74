"""A live board of the shop floor: every machine's latest readings and latest marker.

This is a native streaming aggregate.  Its state holds one row per machine, the greatest message
of each topic under a total order, so neither the order of arrival nor a message delivered twice changes it.
Each micro-batch hands over the machines whose row changed, and they replace their rows in a keyed store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.sources.decode import decode
from stagewise.sources.topics import PROCESS_EVENTS, SENSOR_A, SENSOR_B, TopicSpec, stream_table
from stagewise.streaming.store import ChangeStore
from stagewise.streaming.summary_job import default_root

ORDER = ("event_time", "published_at", "topic_partition", "msg_offset")
#: Board column of each field shown, by topic; the first is the message's time.
SHOWN = {
    SENSOR_A: {"a_time": "event_time", "temp": "value_temp", "vibration": "value_vibration", "a_status": "status"},
    SENSOR_B: {"b_time": "event_time", "pressure": "pressure", "current_value": "current", "b_status": "status"},
    PROCESS_EVENTS: {"marker_time": "event_time", "serial_no": "serial_no", "process": "process", "event_type": "event_type"},
}


def latest_per_machine(messages: dict[TopicSpec, DataFrame]) -> DataFrame:
    """One row per machine from the raw messages of the three topics, batch or stream."""
    parts = []
    for spec, shown in SHOWN.items():
        rows = decode(messages[spec], spec, dedupe=False).where(F.col("event_time").isNotNull() & F.col(spec.equipment_field).isNotNull())
        message = F.struct(*ORDER, *[F.col(field).alias(name) for name, field in shown.items()])
        parts.append(rows.select(F.col(spec.equipment_field).alias("equipment_id"), message.alias(spec.table)))
    rows = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    latest = rows.groupBy("equipment_id").agg(*[F.max(spec.table).alias(spec.table) for spec in SHOWN])
    return latest.select("equipment_id", *[F.col(f"{spec.table}.{name}").alias(name) for spec, shown in SHOWN.items() for name in shown])


def board_store(spark: SparkSession, root: str, schema: T.StructType) -> ChangeStore:
    return ChangeStore(spark, f"{root}/board", ("equipment_id",), schema)


def machine_state_board(spark: SparkSession, base_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch the board up with the three topics, resuming from its checkpoint, and return it."""
    root = root or default_root(spark, "machine_state_board", base_dir)
    board = latest_per_machine({spec: stream_table(spark, base_dir, spec, max_files_per_trigger) for spec in SHOWN})
    store = board_store(spark, root, board.schema)
    query = (board.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: store.write_batch(rows, batch_id) and None)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return store.current()
