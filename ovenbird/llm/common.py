"""Steps the corpus operators share: table readers, stored intermediates and
white-space splitting."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ovenbird.session import shared_root
from ovenbird.sources.bronze import table_path


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table of the corpus: ``<location>/<name>.parquet``."""
    return spark.read.parquet(table_path(location, name))


def work_path(spark: SparkSession, label: str) -> str:
    """A new folder under the cluster's shared folder, deleted by Hadoop when
    the application ends."""
    path = f"{shared_root(spark)}/llm/{label}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts lineage, so a lost executor repeats only what comes after it,
    and it forgets the partitioning, so a later join can split a hot key.
    """
    path = work_path(df.sparkSession, label) + "/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(columns: Iterable[str], name: str) -> str:
    """``name``, made longer until no column is called that."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def arrow_uri(uri: str) -> str:
    """A path named as Hadoop names it, as Arrow names it: local files have no
    scheme, and every Hadoop client of S3 is the same store."""
    return re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "/", uri))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named as Hadoop names it."""
    return fs.FileSystem.from_uri(arrow_uri(uri))


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8_000_000
                ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose texts stay under ``max_bytes`` (or
    hold one row), so memory follows the cut and not the batch."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0))
    first, total = 0, 0
    for row, size in enumerate(sizes):
        if row > first and total + size > max_bytes:
            yield batch.slice(first, row - first)
            first, total = row, 0
        total += int(size)
    if batch.num_rows > first:
        yield batch.slice(first)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``[start, start + length)``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Words between ASCII white space, coded, text after text, with the number
    of words of each text; a null text has none."""
    texts = pc.replace_substring_regex(pc.fill_null(texts, ""), r"[\t-\r]", " ")
    words = pc.split_pattern(texts, " ")
    text = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(words), np.int64))
    words = words.flatten()
    real = np.asarray(pc.binary_length(words)) > 0
    return np.bincount(text[real], minlength=len(texts)), words.filter(pa.array(real)).dictionary_encode()


def positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items dealt to groups of ``counts``: each item's group, and the
    number of items from it to its group's end, itself included."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.cumsum(counts)[group] - np.arange(len(group))
