"""Stored tables of which only the parts that change are rewritten.

Rows of new parts go to a folder of their own, and then a short list of every
part's current folder is written.  Readers follow the last complete list, so a
write that stops half-way changes nothing, running readers keep their files,
and parts that were not touched keep theirs.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LISTED = "part string, folder string"


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def _last_list(spark: SparkSession, root: str) -> int:
    """Number of the last list that was written to its end, or 0."""
    for name in sorted(_children(spark, f"{root}/lists"), reverse=True):
        if "_SUCCESS" in _children(spark, f"{root}/lists/{name}"):
            return int(name)
    return 0


def part_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The current folder of every part."""
    last = _last_list(spark, root)
    if not last:
        return {}
    return {r["part"]: r["folder"] for r in spark.read.schema(LISTED).parquet(f"{root}/lists/{last:012d}").collect()}


def read_parts(spark: SparkSession, root: str, schema: StructType, parts: Collection[str] | None = None) -> DataFrame:
    """The table as it is now, or only some of its parts."""
    folders = [f for part, f in part_folders(spark, root).items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, root: str, part: Column, touched: Collection[str]) -> None:
    """Put ``rows`` in place of the parts ``touched``; ``part`` names each
    row's part with letters, digits and dashes.  A touched part without rows goes.

    Of two writers at a time one fails, as both want the same list.
    """
    spark = rows.sparkSession
    last, folders = _last_list(spark, root), part_folders(spark, root)
    data = f"{root}/data/{uuid.uuid4().hex}"
    rows.withColumn("_part", part).repartition("_part").write.partitionBy("_part").parquet(data)
    written = {name.removeprefix("_part="): f"{data}/{name}" for name in _children(spark, data) if name.startswith("_part=")}
    current = {p: f for p, f in folders.items() if p not in touched} | written
    names = spark.createDataFrame(sorted(current.items()), LISTED)
    names.coalesce(1).write.parquet(f"{root}/lists/{last + 1:012d}")
