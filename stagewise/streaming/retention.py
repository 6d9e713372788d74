"""Keeping a limited number of past versions of the stored product summary.

Every batch that changes the summary leaves a version: the latest row of each product as of that batch.  Versions share
files, because a batch stores only what it changed.  Removal first writes the oldest version to keep as a snapshot of
its own, then takes the older versions off the list, and at last deletes the folders that neither a version on the list nor a
reader needs.  A reader holds a version by a small file next to the table, which names the folders it reads from.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.timecols import utc_day
from stagewise.operators.summary import SUMMARY_COLUMNS
from stagewise.plans.history import PRODUCT_KEY, product_states, revisions
from stagewise.plans.telemetry import Telemetry
from stagewise.schemas import SUMMARY_SCHEMA
from stagewise.session import checkpoint_root
from stagewise.streaming.store import ChangeStore, list_dirs

RETENTION_DAYS = 7


class VersionedSummary:
    """A summary with one version for each UTC day that changed it, in a new folder of its own.

    A version is named by its day's number since 1970-01-01.  Only folders that this object wrote are ever deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/stagewise/summary_versions/{uuid.uuid4().hex}"
        self.store = ChangeStore(spark, self.root, tuple(PRODUCT_KEY), SUMMARY_SCHEMA)

    def load(self, data: Telemetry) -> None:
        """Write the changes of every day, as daily batches would have left them, in one pass over the messages."""
        changes = revisions(product_states(data, utc_day)).withColumn(
            "batch_id", F.floor(F.unix_seconds("batch_hour") / 86400))
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA.fields]
        changes.select(*typed, "change_type", "batch_id").write.partitionBy("batch_id").parquet(self.store.changes_path)
        written = self.spark.read.parquet(self.store.changes_path) if self._days("changes") else None
        if written is not None:
            written.groupBy("batch_id").agg(
                F.current_timestamp().alias("committed_at"), F.lit("upsert").alias("operation"),
                F.count_if(F.col("change_type") == "insert").alias("inserted"),
                F.count_if(F.col("change_type") == "update").alias("updated"),
                F.count_distinct("_metadata.file_path").alias("files_added"),
            ).write.partitionBy("batch_id").parquet(self.store.commits_path)

    def _days(self, folder: str) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_dirs(self.spark, f"{self.root}/{folder}") if n.startswith("batch_id="))

    def versions(self) -> list[int]:
        """The versions that can be read, oldest first."""
        return self.store.committed_batches()

    def version(self, day: int) -> DataFrame:
        """The summary as it stood after ``day``; hold it with :meth:`reading` while versions may be removed."""
        listed, rows = self.versions(), None
        while rows is None:
            if day not in listed:
                raise ValueError(f"there is no version {day}")
            rows = self.store.current(before=day + 1).select(*SUMMARY_COLUMNS)
            before, listed = listed, self.versions()
            if listed != before:  # versions were removed while the folders to read were looked up
                rows = None
        return rows

    @contextmanager
    def reading(self, day: int) -> Iterator[DataFrame]:
        """The summary as of ``day``, whose files stay until the block ends, also if the version is removed meanwhile."""
        base = max((b for b in self._days("base_commits") if b <= day), default=-1)
        held = self._path(f"readers/{base}_{day}_{uuid.uuid4().hex}")
        self._files().mkdirs(held)
        try:
            # listed only now, so that a removal either sees the reader or is seen by it
            yield self.version(day)
        finally:
            self._files().delete(held, True)

    def remove_older(self, days: int = RETENTION_DAYS) -> None:
        """Remove every version more than ``days`` days older than the latest; call it again once readers have finished."""
        versions = self.versions()
        if not versions:
            return
        kept = [v for v in versions if v >= versions[-1] - days]
        if kept != versions:
            self.store.compact(at=kept[0])
            # latest first: a version is only as good as all earlier entries on the list
            for day in reversed(versions[: len(versions) - len(kept)]):
                self._files().delete(self._path(f"commits/batch_id={day}"), True)
        bases = self._days("base_commits")
        needed = [(max((b for b in bases if b <= v), default=-1), v) for v in kept]
        for reader in list_dirs(self.spark, f"{self.root}/readers"):
            base, day, _ = reader.split("_")
            needed.append((int(base), int(day)))

        for day in bases:
            if not any(base <= day <= last for base, last in needed):
                self._files().delete(self._path(f"base_commits/batch_id={day}"), True)
                self._files().delete(self._path(f"base_batch={day}"), True)
        for day in self._days("changes"):
            if not any(base < day <= last for base, last in needed):
                self._files().delete(self._path(f"changes/batch_id={day}"), True)

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())


def version_totals(summary: VersionedSummary) -> DataFrame:
    """Products, disturbed products and readings of every version that can be read."""
    readings = F.coalesce("cnt_sensor_a", F.lit(0)) + F.coalesce("cnt_sensor_b", F.lit(0))
    totals = [summary.version(day).agg(
        F.date_from_unix_date(F.lit(day)).alias("version_day"),
        F.count("*").alias("products"),
        F.count_if("has_disturbance").alias("disturbed"),
        F.coalesce(F.sum(readings), F.lit(0)).alias("readings")) for day in summary.versions()]
    none = summary.spark.createDataFrame([], "version_day date, products long, disturbed long, readings long")
    return reduce(DataFrame.unionByName, totals, none)


def summary_retention(spark: SparkSession, base_dir: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Store the summary with a version for each day, remove those older than ``days`` days, and total what is left."""
    summary = VersionedSummary(spark)
    summary.load(Telemetry.from_tables(spark, base_dir))
    summary.remove_older(days)
    return version_totals(summary)
