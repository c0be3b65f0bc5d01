"""Columns whose values move from one month to the next.

Every watched column has a small summary per month: how many values and NULLs,
and a quantile sketch (KLL) of the values.  Summaries are stored, so a new month
is compared with the ones before it without reading their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.dates import month_start, utc_date
from ovenbird.sources.parted import read_parts, replace_parts

# Size of a sketch: ranks are off by less than half a percent.
SKETCH_K = 800
# Equal shares of a month's values that are told apart.
STEPS = 400
# A distance or a change of the NULL share beyond this counts as a move.
MOVED = 0.1

SUMMARY = "table_name string, column_name string, month date, rows bigint, checksum bigint, value_count bigint, sketch binary"


def _months(rows: DataFrame, at: str) -> DataFrame:
    return rows.withColumn("_month", month_start(utc_date(F.col(at)))).where(F.col("_month").isNotNull())


def part_name(table: Column, month: Column) -> Column:
    """The stored part of one table's month."""
    return F.concat_ws("-", F.translate(table, "_", "-"), F.date_format(month, "yyyy-MM"))


def summarise(rows: DataFrame, table: str, at: str, columns: Sequence[str], root: str) -> None:
    """Bring the stored summaries of one table up to date.  Months whose rows
    have not changed since keep theirs."""
    spark = rows.sparkSession
    dated = _months(rows, at)
    checksum = F.sum(F.xxhash64(*columns).cast("decimal(38,0)")) % F.lit(1 << 62)
    marks = dated.groupBy("_month").agg(F.count(F.lit(1)).alias("rows"), checksum.cast("long").alias("checksum"))
    empty = spark.createDataFrame([], SUMMARY)
    known = read_parts(spark, root, empty.schema).where(F.col("table_name") == table).select("month", "rows", "checksum").distinct()
    changed = marks.join(known, (F.col("_month") == F.col("month")) & (marks["rows"] == known["rows"])
                         & (marks["checksum"] == known["checksum"]), "left_anti").collect()  # one row a month
    if not changed:
        return
    values = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("value_count"),
                       F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_K).alias("sketch")) for c in columns]
    fresh = dated.where(F.col("_month").isin([r["_month"] for r in changed])).groupBy("_month").agg(F.array(*values).alias("_s")) \
        .join(F.broadcast(spark.createDataFrame(changed, "_month date, rows long, checksum long")), "_month") \
        .select(F.lit(table).alias("table_name"), F.col("_month").alias("month"), "rows", "checksum", F.inline("_s"))
    touched = [f"{table.replace('_', '-')}-{r['_month']:%Y-%m}" for r in changed]
    replace_parts(fresh.select(*empty.columns), root, part_name(F.col("table_name"), F.col("month")), touched)


def distances(pairs: DataFrame) -> DataFrame:
    """``distance`` of ``sketch`` and ``_sketch`` for every column and month.

    Each sketch gives the values in the middle of ``STEPS`` equal shares.
    Sorted together, the shares passed so far differ most at the distance.
    """
    keys = ["table_name", "column_name", "month"]
    middles = F.lit([(k + 0.5) / STEPS for k in range(STEPS)])
    values = pairs.select(*keys, F.explode(F.array(
        F.struct(F.kll_sketch_get_quantile_double("sketch", middles).alias("at"), F.lit(1).alias("share")),
        F.struct(F.kll_sketch_get_quantile_double("_sketch", middles).alias("at"), F.lit(-1).alias("share")))).alias("s")) \
        .select(*keys, F.explode("s.at").alias("at"), "s.share").groupBy(*keys, "at").agg(F.sum("share").alias("share"))
    passed = F.sum("share").over(Window.partitionBy(*keys).orderBy("at"))
    return values.withColumn("passed", passed).groupBy(*keys).agg((F.max(F.abs("passed")) / F.lit(STEPS)).alias("distance"))


def drift_report(summaries: DataFrame) -> DataFrame:
    """Each column's month beside the calendar month before:
    ``table_name, column_name, month, value_count, null_share, distance,
    moved``.

    ``distance`` is the largest difference between the two months' shares of
    values up to any number (Kolmogorov-Smirnov), NULL if either has no value.
    """
    own = summaries.withColumn("null_share", (F.col("rows") - F.col("value_count")) / F.col("rows"))
    before = own.select("table_name", "column_name", F.add_months("month", 1).alias("month"), F.col("sketch").alias("_sketch"),
                        F.col("value_count").alias("_count"), F.col("null_share").alias("_null_share"))
    both = own.join(before, ["table_name", "column_name", "month"], "left")
    compared = both.join(distances(both.where((F.col("value_count") > 0) & (F.col("_count") > 0))),
                         ["table_name", "column_name", "month"], "left")
    moved = F.coalesce(F.col("distance") > MOVED, F.lit(False)) \
        | F.coalesce(F.abs(F.col("null_share") - F.col("_null_share")) > MOVED, F.lit(False))
    return compared.select("table_name", "column_name", "month", "value_count", "null_share", "distance", moved.alias("moved"))


def column_drift(tables: Sequence[tuple[str, DataFrame, str, Sequence[str]]], root: str) -> DataFrame:
    """Summarise ``(name, rows, time column, watched columns)`` of each table
    and report how the columns moved."""
    for name, rows, at, columns in tables:
        summarise(rows, name, at, columns, root)
    spark = tables[0][1].sparkSession
    names = [name for name, *_ in tables]
    return drift_report(read_parts(spark, root, spark.createDataFrame([], SUMMARY).schema).where(F.col("table_name").isin(names)))
