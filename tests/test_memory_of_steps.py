"""Steps that see nearly every ID: right results, and plans whose tasks and
shuffles stay small however many rows there are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ovenbird.operators.checks import UNIQUE, Check, unique_violations
from ovenbird.plans import gold, marts, settlement
from ovenbird.plans.silver import SILVER_TRANSACTION_COLUMNS

DAY = dt.date(2024, 3, 1)
SALES = ("transaction_id long, customer_id long, franchise_id long, transaction_date date, product string, quantity long, "
         "total_price long, franchise_name string, franchise_city string, franchise_country string")
ROWS = [(1, 7, 1, DAY, "Bun", 1, 10), (1, 7, 1, DAY, "Bun", 2, 20), (2, 7, 1, DAY, "Roll", 1, None), (3, 8, 1, None, "Bun", 4, 5),
        (4, 9, 2, DAY, "Bun", 1, None)]


def plan(found):
    return found._jdf.queryExecution().executedPlan().toString()


def sales(spark):
    return spark.createDataFrame([r + (None, "Town", "Land") for r in ROWS], SALES)


def test_unique_keys_are_dealt_once_to_all_partitions(spark):
    models = {"numbers": spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long"),
              "names": spark.createDataFrame([("1",), ("b",), ("b",), ("b",)], "name string")}
    found = unique_violations(models, [Check("numbers", "id", UNIQUE), Check("names", "name", UNIQUE)])
    assert plan(found).count("Exchange") == plan(found).count("REPARTITION_BY_NUM") == 1
    assert sorted(map(tuple, found.collect())) == [("names", "name", "b", 3), ("numbers", "id", "1", 2)]


def test_daily_sales_make_no_copy_of_a_row_for_each_count(spark):
    found = marts.franchise_daily_sales(sales(spark))
    assert "Expand" not in plan(found)
    assert {tuple(r) for r in found.collect()} == {(1, DAY, 30, 2, 4, 1), (1, None, 5, 1, 4, 1), (2, DAY, None, 1, 1, 1)}


def test_scorecard_makes_no_copy_of_a_row_for_each_count(spark):
    found = gold.gold_franchise_performance(sales(spark))
    assert "Expand" not in plan(found)
    got = {(r["franchise_id"], r["sales_month"] is None): (r["total_revenue"], r["total_orders"], r["unique_customers"])
           for r in found.collect()}
    assert got == {(1, False): (30, 2, 1), (1, True): (5, 1, 1), (2, False): (None, 1, 1)}


def test_ledger_merge_sends_each_line_once(spark):
    lines = spark.range(3).select(*(F.lit(None).cast("string").alias(c) if c == "product" else F.col("id").alias(c)
                                    for c in SILVER_TRANSACTION_COLUMNS))
    better = lines.withColumn("product", F.lit("Bun")).withColumn("transaction_id", F.lit(1).cast("long"))
    receipts = spark.createDataFrame([(5, dt.datetime(2024, 3, 1), 1, 40)],
                                     "transactionID long, arrived_at timestamp, receipt_id long, totalPrice long")
    found = settlement.merged(settlement.entries(lines.unionByName(better), receipts))
    assert "min_by" not in plan(found)
    got = {r["transaction_id"]: r["line"] and (r["line"]["customer_id"], r["line"]["product"]) for r in found.collect()}
    assert got == {0: (0, None), 1: (0, "Bun"), 2: (2, None), 5: None}
