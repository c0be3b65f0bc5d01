"""Schemas of a table's part files.

Spark takes a table's schema from one part, and a column that another part
lacks would read as NULL there.  So every part's footer is looked at once, when
the part is new; a ledger in the shared folder remembers the ones that passed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ovenbird.session import state_dir
from ovenbird.sources.sinks import read_if_exists

# Footers read at the same time.
READERS = 32
LEDGER = "file string"

# Parts that passed in this process, by ledger.
_passed: dict[str, set[str]] = {}


def part_types(spark: SparkSession, files: Iterable[str]) -> dict[str, dict[str, str]]:
    """Column types that each file stores."""
    def types(file: str) -> dict[str, str]:
        return {f.name: f.dataType.simpleString() for f in spark.read.parquet(file).schema}

    files = list(files)
    with ThreadPoolExecutor(READERS) as pool:
        return dict(zip(files, pool.map(types, files)))


def check_new_parts(spark: SparkSession, location: str, name: str, declared: str, files: Iterable[str],
                    problems: Callable[[dict[str, str]], list[str]]) -> list[str]:
    """What ``problems`` finds in the parts that have not passed before.  Parts
    are remembered for the schema they were checked against."""
    version = hashlib.sha1(declared.encode()).hexdigest()[:8]
    ledger = state_dir(spark, "ledgers", f"parts-{name}-{version}", location)
    schema = StructType.fromDDL(LEDGER)
    new = set(files) - _passed.get(ledger, set())
    if new:
        known = {row["file"] for row in read_if_exists(spark, ledger, schema).collect()}
        found = {file: problems(types) for file, types in part_types(spark, sorted(new - known)).items()}
        good = [(file,) for file, faults in found.items() if not faults]
        if good:
            spark.createDataFrame(good, schema).coalesce(1).write.mode("append").parquet(ledger)
        _passed.setdefault(ledger, set()).update(known, (file for file, in good))
        return [f"{fault} in {file}" for file, faults in found.items() for fault in faults]
    return []
