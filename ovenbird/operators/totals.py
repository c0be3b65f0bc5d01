"""Group totals with exact distinct counts of several ID columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt by ``columns`` to all shuffle partitions of the session.

    Adaptive execution merges partitions by their compressed size.  IDs take a
    few bytes there and many times that in a task's hash table, so a step that
    holds nearly every ID needs the partitions as they were configured.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def group_totals(rows: DataFrame, keys: Sequence[str], totals: Sequence[Column], distinct: Mapping[str, str]) -> DataFrame:
    """One row per group with ``totals`` (named aggregates) and, for each name
    in ``distinct``, how many different IDs its column has in the group."""
    ids = F.array(*(F.struct(F.lit(i).alias("_kind"), F.col(c).alias("_id")) for i, c in enumerate(distinct.values())))
    different = dealt(rows.select(*keys, F.inline(ids)).where(F.col("_id").isNotNull()), *keys, "_kind", "_id").distinct()
    counts = different.groupBy(*keys).agg(*(F.count_if(F.col("_kind") == i).alias(name) for i, name in enumerate(distinct)))
    sums = rows.groupBy(*keys).agg(*totals)
    # A group has one row on either side at most, so each maximum is its value.
    return sums.unionByName(counts, allowMissingColumns=True).groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in sums.columns if c not in keys),
        *(F.coalesce(F.max(name), F.lit(0).cast("long")).alias(name) for name in distinct))
