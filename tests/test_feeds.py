"""What the jobs hand to other systems: stored once, also after a retry."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stagewise.sources.catalog import append_feed, table_location


def test_feed_takes_only_new_keys_and_keeps_what_was_handed_out(spark):
    rows = spark.createDataFrame([("a", None, 1), (None, None, 2)], "serial STRING, machine STRING, hour INT")
    assert append_feed(rows, "appended", ["serial", "machine"], "plant", "append_test").count() == 2
    location = table_location(spark, "append_test.appended")
    later = rows.withColumn("hour", F.lit(9)).unionByName(spark.createDataFrame([("b", "m", 3)], rows.schema))
    feed = append_feed(later, "appended", ["serial", "machine"], "plant", "append_test")
    assert sorted(feed.collect(), key=lambda r: r.hour) == [("a", None, 1), (None, None, 2), ("b", "m", 3)]
    assert table_location(spark, "append_test.appended") == location
    assert append_feed(rows, "appended", ["serial", "machine"], "other", "append_test").count() == 2
