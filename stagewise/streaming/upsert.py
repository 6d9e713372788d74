"""Merging newly arrived messages into an existing stored summary.

The stored summary is the keyed change store of :class:`SummaryTables`.  A
merge is one more batch through the same incremental step the streaming job
runs: the new messages are landed, their markers folded into the intervals,
and only the products they touch are recomputed and upserted by
(serial_no, equipment_id), matched null-safely.  Rows of untouched products
are not rewritten.  Re-running a merge under the same batch id rewrites that
batch's folders with the same content, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.sources.topics import read_all_messages
from stagewise.streaming.summary_job import SummaryTables, summary_tables


def merge_messages(tables: SummaryTables, messages: DataFrame, batch_id: int) -> None:
    """Apply tagged messages (``topic`` + message columns) to the stored summary as one batch."""
    tables.process_batch(messages, batch_id)


def build_then_merge(spark: SparkSession, base_dir: str, split_at: dt.datetime,
                     rebuild: bool = True) -> SummaryTables:
    """Build the stored summary from the messages published before ``split_at`` (batch 0),
    then merge in every later message (batch 1)."""
    tables = summary_tables(spark, "summary_upsert", base_dir, rebuild=rebuild)
    messages = read_all_messages(spark, base_dir)
    cut = F.lit(split_at).cast("timestamp")
    merge_messages(tables, messages.where(F.col("published_at") < cut), 0)
    merge_messages(tables, messages.where(F.col("published_at") >= cut), 1)
    return tables
