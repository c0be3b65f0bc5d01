"""Where cleaned relations and marts are published.

Silver relations and gold tables are Parquet written in full and registered in
the catalog; silver ones also get a session view; quarantine
tables keep rows a job refused.  The ``target`` decides the namespace: a CI
trial build writes to ``<schema>_<layer>`` so production stays untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenbird.session import state_dir

PRODUCTION_TARGETS = ("dev", "prod")
ISOLATED_TARGET = "ci"


def namespace_for(layer: str | None, target: str = "prod", schema: str = "analytics") -> str:
    """Namespace of a relation: ``<schema>_<layer>`` for the ``ci`` target,
    ``<layer>`` for any other target, and ``<schema>`` without a layer."""
    if not layer:
        return schema
    if target == ISOLATED_TARGET:
        return f"{schema}_{layer}"
    return layer


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a relation to SQL readers without storing its rows."""
    df.createOrReplaceTempView(name)


def table_root(spark: SparkSession) -> str:
    """The catalog's warehouse folder (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, namespace: str, name: str) -> str:
    return f"{table_root(spark)}/{namespace}.db/{name}"


def publish_table(df: DataFrame, namespace: str, name: str) -> tuple[DataFrame, int]:
    """Replace a table in full and register it as ``namespace.name``.

    The rows go to a new folder, and the catalog entry moves there when all
    are written: an interrupted write leaves the old table as it was, and
    running readers keep the files they began with.  Earlier folders are left
    for the warehouse's own retention.  The rows are counted by the write
    itself.  Returns the stored table and its row count.
    """
    spark = df.sparkSession
    path = f"{table_location(spark, namespace, name)}/{uuid.uuid4().hex}"
    written = Observation(f"rows_{namespace}_{name}")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    table = f"`{namespace}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table), int(written.get["rows"])


def read_model(spark: SparkSession, name: str, layer: str, target: str = "prod",
               schema: str = "analytics") -> DataFrame:
    """A model built earlier for this target; never another target's."""
    return spark.table(f"`{namespace_for(layer, target, schema)}`.`{name}`")


def write_quarantine(df: DataFrame, name: str, source: str) -> DataFrame:
    """Write refused rows to a quarantine table in the shared folder and
    return it as stored.  One folder per job and input location."""
    spark = df.sparkSession
    path = state_dir(spark, "quarantine", name, source)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table at ``path``, or an empty one with ``schema``."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder (on any Hadoop file system)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def insert_if_absent(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Merge ``rows`` into the Parquet table at ``path``: keys already present
    are never touched, new keys are appended.  Re-merging the same rows
    changes nothing.  Returns the whole table after the merge."""
    spark = rows.sparkSession
    schema = rows.schema
    existing = read_if_exists(spark, path, schema)
    new = rows.join(existing.select(key), key, "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
