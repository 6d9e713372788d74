"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stagewise.session import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """A new path under the shared checkpoint folder; what is written there goes when the session's JVM ends."""
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written once as Parquet under the shared checkpoint folder and read back.

    Later readers take the files, so that no expensive step runs twice and a lost
    executor costs only the rows it was working on.
    """
    spark = frame.sparkSession
    path = shared_folder(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
