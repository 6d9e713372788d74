"""Stored tables in the session catalog: write, guarded read, listings and user SQL.

Tables live in one database (``plant_telemetry`` by default) of whatever
catalog the session is configured with: the built-in catalog with Parquet
files, or an Iceberg/Delta catalog when its connector is on the class path
(``spark.sql.catalog.<name>.*`` settings, see :func:`iceberg_catalog_conf`).
Writes always cast to the fixed schema first, so a table read back compares
equal to the batch result.
"""

from __future__ import annotations

import logging
import uuid
import warnings
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DATABASE = "plant_telemetry"
SUMMARY_TABLE = "product_summary"
DETAIL_TABLE = "product_sensor_events"
#: What other systems pick up: quarantined messages, alerts and changes.
FEEDS_DATABASE = "plant_telemetry_feeds"

SOURCE_PROPERTY = "stored_from"

log = logging.getLogger(__name__)


def qualified(database: str, table: str) -> str:
    return f"{database}.{table}"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, times), which changes whenever any of them does."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "[!._]*")
             .load(paths).select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    total = files.agg(F.count("file").alias("files"), F.sum("file").alias("digest")).first()
    return f"{total.files}_{total.digest}"


def version_of(spark: SparkSession, name: str, source: str) -> str | None:
    """The folder of a table's current version, if that was stored from ``source``."""
    if not spark.catalog.tableExists(name):
        return None
    noted = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == SOURCE_PROPERTY).first()
    # The property names its version, so one left by an earlier version says nothing about this one.
    location, _, stored_from = noted["value"].rpartition(" ") if noted else ("", "", "")
    current = table_location(spark, name).rstrip("/").rpartition("/")[2]
    return location if stored_from == source and location.rpartition("/")[2] == current else None


def store_table(df: DataFrame, schema: T.StructType, table: str,
                database: str = DEFAULT_DATABASE, fmt: str = "parquet", source: str | None = None) -> str:
    """Create or replace ``database.table`` with exactly ``schema`` and the rows of ``df``.

    The database is created when missing.  Each call writes a folder of its own and then
    points the table at it.  So writers don't touch each other's files, a reader keeps the
    version it began with, and a failed write changes nothing.  Folders of earlier versions
    stay for readers; a retention job may remove them.  ``source`` (without spaces) notes what the
    rows were made from, for :func:`version_of`.  Returns the qualified name.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name = qualified(database, table)
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    location = f"{root}/{table}-versions/{uuid.uuid4().hex}"
    df.to(schema).write.format(fmt).save(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes != df.to(schema).dtypes:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    if source:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{location} {source}')")
    spark.catalog.refreshTable(name)
    return name


def store_feed(rows: DataFrame, table: str, database: str = FEEDS_DATABASE) -> DataFrame:
    """Store ``rows`` as the whole content of a feed's table and read them back; a retry repeats nothing."""
    return rows.sparkSession.table(store_table(rows, rows.schema, table, database))


def append_feed(rows: DataFrame, table: str, keys: list[str], source: str, database: str = FEEDS_DATABASE) -> DataFrame:
    """Add the rows whose keys the feed doesn't hold yet, and read the feed back.

    A row once handed out is never written again.  Rows of another ``source`` start a feed of their own.
    """
    spark, name = rows.sparkSession, qualified(database, table)
    folder = version_of(spark, name, source)
    if folder is None:
        return spark.table(store_table(rows, rows.schema, table, database, source=source))
    known = spark.table(name).select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    rows.join(known, same, "left_anti").write.mode("append").parquet(folder)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_table_guarded(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Rows of a stored table; a warning and zero rows of ``schema`` when it does not exist yet."""
    if not spark.catalog.tableExists(name):
        message = f"table {name} does not exist yet; run the job that stores it first"
        log.warning(message)
        warnings.warn(message, stacklevel=2)
        return spark.createDataFrame([], schema)
    return spark.table(name).to(schema)


def list_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Stored tables of the database, sorted by namespace and name; temporary views left out."""
    schema = "namespace STRING, table_name STRING"
    if not spark.catalog.databaseExists(database):
        return spark.createDataFrame([], schema)
    return (
        spark.sql(f"SHOW TABLES IN {database}")
        .where(~F.col("isTemporary"))
        .select(F.col("namespace"), F.col("tableName").alias("table_name"))
        .orderBy("namespace", "table_name")
    )


def list_namespaces(spark: SparkSession) -> DataFrame:
    """Catalogs and the namespaces of the current catalog, sorted."""
    current = spark.catalog.currentCatalog()
    return spark.sql("SHOW NAMESPACES").select(
        F.lit(current).alias("catalog"), F.col("namespace")).orderBy("namespace")


def drop_views(spark: SparkSession, names: list[str]) -> None:
    """Drop temporary views if they exist."""
    for name in names:
        spark.catalog.dropTempView(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"table {name} has no location")
    return rows[0]["data_type"]


def table_files(spark: SparkSession, names: list[str]) -> DataFrame:
    """Data files behind the given tables: table, path, size in bytes and modification time.

    File metadata comes from the binary-file source with its ``content`` column
    pruned, so no file body is read.  Hidden and marker files are left out.
    """
    parts = []
    for name in names:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "[!._]*")
            .load(table_location(spark, name))
            .select(
                F.lit(name).alias("table_name"),
                F.col("path").alias("file_path"),
                F.col("length").alias("size_bytes"),
                F.col("modificationTime").alias("modified_at"),
            )
        )
        parts.append(files)
    if not parts:
        return spark.createDataFrame(
            [], "table_name STRING, file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def warehouse_files(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Data files behind every stored table of the database."""
    if not spark.catalog.databaseExists(database):
        return table_files(spark, [])
    names = sorted(qualified(database, t.name) for t in spark.catalog.listTables(database)
                   if not t.isTemporary and t.tableType != "VIEW")
    return table_files(spark, names).orderBy("table_name", "file_path")


def run_sql(spark: SparkSession, text: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Run a user's SQL text (Spark dialect) with the stored tables' database as the default.

    It runs in a session of its own: temporary views of the caller can't hide a stored
    table of the same name, and the caller's current database stays as it is.
    """
    own = spark.newSession()
    if own.catalog.databaseExists(database):
        own.catalog.setCurrentDatabase(database)
    return own.sql(text)


def iceberg_catalog_conf(name: str, uri: str, warehouse: str, **options: str) -> dict[str, str]:
    """Session settings that attach an Iceberg REST catalog (connector jar required).

    Storage credentials and endpoints are passed in ``options`` by the caller,
    for example ``{"s3.endpoint": ...}``; nothing is read from the environment.
    """
    conf = {
        f"spark.sql.catalog.{name}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{name}.type": "rest",
        f"spark.sql.catalog.{name}.uri": uri,
        f"spark.sql.catalog.{name}.warehouse": warehouse,
    }
    for key, value in options.items():
        conf[f"spark.sql.catalog.{name}.{key}"] = value
    return conf
