"""Session settings the jobs are tuned for, and the shared checkpoint folder.

Jobs never change settings of a session they are handed; :func:`build_session`
is for command-line runs and tests.  Adaptive execution matters: it coalesces
small shuffle partitions, splits skewed join partitions (a busy machine), and
turns a join into a broadcast when a side is measured small at runtime.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stagewise", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, val in settings.items():
        builder = builder.config(key, val)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured (tests, a laptop), a fresh
    private folder is created and registered; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        # named as a session setting only: register it so DataFrame.checkpoint() uses it too
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream jobs")
    root = tempfile.mkdtemp(prefix="stagewise-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def stored_once(rows: DataFrame) -> DataFrame:
    """The rows from a new Parquet folder under the checkpoint folder, for plans that use them more than once.

    It takes a fraction of a checkpoint's space, and each use reads only its own columns.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/stagewise/stored/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
