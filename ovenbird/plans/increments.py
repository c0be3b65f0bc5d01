"""Stored sales marts brought up to date by rewriting only what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.plans.gold import gold_franchise_performance, with_sales_month
from ovenbird.session import checkpointed
from ovenbird.sources.parted import part_folders, read_parts, replace_parts

# The part that holds sales without a date.
NO_MONTH = "undated"


def month_part(month: Column) -> Column:
    """The name of the part that a sales month is stored in."""
    return F.coalesce(F.date_format(month, "yyyy-MM"), F.lit(NO_MONTH))


def new_lines(sales: DataFrame, receipts: DataFrame, last_refresh: dt.datetime) -> DataFrame:
    """Sales lines with a receipt later than the last refresh: new, late,
    re-sent and corrected ones."""
    arrived = receipts.where(F.col("arrived_at") > F.lit(last_refresh)).select(F.col("transactionID").alias("_id"))
    return sales.join(arrived, F.col("transaction_id") == F.col("_id"), "left_semi")


def refresh_scorecard(sales: DataFrame, receipts: DataFrame, last_refresh: dt.datetime, root: str) -> DataFrame:
    """Bring the monthly franchise scorecard at ``root`` up to date.

    Revenue ranks span a month, so each month with a new line is computed
    again, from its own lines alone; the other months' files stay as they are.
    Where nothing is stored yet, the scorecard as of the last refresh is stored
    first.  Returns the whole scorecard with two flags: ``franchise_changed``
    (a new line of this franchise and month) and ``month_rewritten``.
    """
    spark = sales.sparkSession
    lines = with_sales_month(sales).withColumn("_part", month_part(F.col("sales_month")))
    fresh = new_lines(lines, receipts, last_refresh)
    changed = checkpointed(fresh.select("franchise_id", F.col("_part").alias("part")).distinct())
    months = [r["part"] for r in changed.select("part").distinct().collect()]
    if not part_folders(spark, root):
        arrived = receipts.where(F.col("arrived_at") > F.lit(last_refresh)).select(F.col("transactionID").alias("_id"))
        known = sales.join(arrived, F.col("transaction_id") == F.col("_id"), "left_anti")
        replace_parts(gold_franchise_performance(known), root, month_part(F.col("sales_month")), [])
    again = gold_franchise_performance(lines.where(F.col("_part").isin(months)))
    if months:
        replace_parts(again, root, month_part(F.col("sales_month")), months)
    stored = read_parts(spark, root, again.schema).withColumn("_part", month_part(F.col("sales_month")))
    # One row per franchise and month at most on either side.
    flagged = stored.join(changed.withColumnRenamed("franchise_id", "_fid"),
                          (F.col("_part") == F.col("part")) & (F.col("franchise_id") == F.col("_fid")), "left")
    return flagged.select(*again.columns, F.col("_fid").isNotNull().alias("franchise_changed"),
                          F.col("_part").isin(months).alias("month_rewritten"))
