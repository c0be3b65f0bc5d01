"""Deduplication, top-n, ranks and shares.

Top-n per group (``n`` small) is written as ``row_number() <= n`` so Catalyst
plans a partial ``WindowGroupLimit`` *before* the shuffle: every map task
keeps at most ``n`` rows per key, so a key holding a third of all rows costs
no more than any other.  Ranks across a whole table avoid the single-task
unpartitioned window by ranking distinct values in range buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.arithmetic import round_ratio


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                    n: int = 1, position_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order_by`` order.

    ``order_by`` must be total for a repeatable result (end it with a unique
    column or all remaining columns).  With ``position_col`` the 1-based
    position is kept as an ``int`` column.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    pos = position_col or "_position"
    out = df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)
    return out if position_col else out.drop(pos)


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first in ``order_by`` order."""
    return top_n_per_group(df, keys, order_by, n=1)


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Sort expressions for ``columns`` ascending with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def rank_within(df: DataFrame, keys: Sequence[str], metric: str, rank_col: str) -> DataFrame:
    """``rank()`` of ``metric`` descending within each group; ties share a
    rank and leave a gap, NULL ranks last."""
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w))


# Ranges that a whole-table rank is computed in.
RANK_BUCKETS = 1000


def global_rank(df: DataFrame, metric: str, rank_col: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """``rank()`` of ``metric`` descending over the whole table, NULL last.

    Equivalent to an unpartitioned rank window, but no task sees every row:

    1. count rows per distinct metric value (partial aggregation, so a
       value repeated a billion times is one row);
    2. cut the value range into ``buckets`` by approximate quantiles (only
       the bucket boundaries reach the driver);
    3. rank values inside each bucket with a partitioned window, and offset
       each bucket by the row count of the buckets above it;
    4. join the rank back on the metric value.
    """
    m = F.col(metric)
    values = df.groupBy(m.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    bounds = sorted(set(values.where(F.col("_v").isNotNull())
                        .approxQuantile("_v", [i / buckets for i in range(1, buckets)], 0.001)))
    # Bucket 0 holds the largest values; NULL gets a bucket after every other.
    above = F.size(F.filter(F.lit(bounds) if bounds else F.array(), lambda b: b >= F.col("_v")))
    bucket = F.when(F.col("_v").isNull(), F.lit(len(bounds) + 1)).otherwise(above)
    values = values.withColumn("_b", bucket)

    sizes = values.groupBy("_b").agg(F.sum("_n").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_b", "_offset")

    w = Window.partitionBy("_b").orderBy(F.col("_v").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (values
              .withColumn("_before", F.sum("_n").over(w) - F.col("_n"))
              .join(F.broadcast(offsets), "_b")
              .select("_v", (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(rank_col)))
    return df.join(ranked, m.eqNullSafe(ranked["_v"]), "left").drop("_v")


def share_of_total(df: DataFrame, metric: str, share_col: str, places: int = 2) -> DataFrame:
    """Percentage of the grand total of ``metric``, rounded half-up; NULL when
    the total is 0 or NULL.  The total is one aggregated number."""
    total = df.agg(F.sum(metric).alias("t")).first()["t"]
    if total is None:
        return df.withColumn(share_col, F.lit(None).cast("double"))
    return df.withColumn(share_col, round_ratio(F.col(metric) * F.lit(100), F.lit(total), places))
