"""Hand-built cases for the column functions and the silver models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ovenbird.functions.arithmetic import round_ratio
from ovenbird.functions.cleaning import clean_gender, clean_title, mask_card, parse_flag
from ovenbird.functions.labels import recency_status, reputation_tier, value_segment
from ovenbird.functions.ratings import extract_rating
from ovenbird.plans import silver


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case(spark):
    got = one_column(spark, ["o'BRIEN mary-JANE", "USA", "  usa ", "\tjohn", None],
                     "string", clean_title)
    assert got == ["O'brien Mary-jane", "Usa", "Usa", "\tjohn", None]


def test_gender(spark):
    got = one_column(spark, [" F ", "female", "M", "MALE", " m", "x", "", None],
                     "string", clean_gender)
    assert got == ["Female", "Female", "Male", "Male", "Male", "Unknown", "Unknown", "Unknown"]


def test_approval(spark):
    got = one_column(spark, [" y ", "Y", "N", "yes", "", None], "string", parse_flag)
    assert got == [True, True, False, False, False, False]


def test_card_mask(spark):
    got = one_column(spark, [4000000000000042, 12, None], "bigint", mask_card)
    assert got == ["**** **** **** 0042", "**** **** **** 12", None]


def test_rating_extraction(spark):
    cases = {
        "4/5": 4.0, "4.5 / 5": 4.5, "3.8/5": 3.8, "1/5 then 5/5": 1.0,
        "4 out of 5": None, "6/5": None, "": None, None: None,
        "4.25/5": 5.0, "7.5/5": 5.0, "4,5/5": 5.0, "10/5": 0.0, "3/50": 3.0,
        "5.9/5": 5.9, "on 12/5/2024": 2.0,
    }
    got = one_column(spark, list(cases), "string", extract_rating)
    assert got == list(cases.values())


def test_thresholds(spark):
    assert one_column(spark, [-1, 30, 31, 90, 91, None], "int", recency_status) == [
        "Active", "Active", "At Risk", "At Risk", "Churned", "Churned"]
    assert one_column(spark, [200, 199, 75, 74, None], "bigint", value_segment) == [
        "High Value", "Medium Value", "Medium Value", "Low Value", "Low Value"]
    assert one_column(spark, [4.0, 3.99, 2.5, 2.49, None], "double", reputation_tier) == [
        "Strong Reputation", "Mixed Reputation", "Mixed Reputation", "Poor Reputation",
        "No Reviews"]


def test_round_ratio_is_exact_half_up(spark):
    rows = [(201, 200), (1, 8), (-201, 200), (5, 0), (None, 3), (2, 3), (7999, 2000)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, 0.13, -1.01, None, None, 0.67, 4.0]


def test_transaction_rules(spark):
    ts = dt.datetime(2024, 1, 1, 23, 59, 59)
    rows = [
        (1, 1, 1, ts, "Bun", 2, 3, 6, " VISA ", 4000000000000042),
        (2, 1, 1, ts, "Bun", 2, 3, 7, "visa", None),
        (3, 1, 1, ts, "Bun", 2, 3, None, "cash", None),
        (4, 1, 1, ts, "Bun", 0, 3, 0, "cash", None),
        (5, 1, 1, ts, "Bun", -1, 3, -3, "cash", None),
        (6, 1, 1, ts, "Bun", None, 3, 3, "cash", None),
        (7, 1, 1, ts, "Bun", 1, -1, -1, "cash", None),
        (8, 1, 1, ts, "Free", 1, 0, 0, "cash", None),
        (None, 1, 1, ts, "Bun", 1, 1, 1, "cash", None),
        (9, None, 1, ts, "Bun", 1, 1, 1, "cash", None),
        (10, 1, None, ts, "Bun", 1, 1, 1, "cash", None),
    ]
    raw = spark.createDataFrame(rows, silver_schema())
    out = {r["transaction_id"]: r for r in silver.silver_transactions(raw).collect()}
    assert sorted(out) == [1, 2, 3, 8]
    assert [out[i]["has_price_mismatch"] for i in (1, 2, 3, 8)] == [False, True, False, False]
    assert out[1]["payment_method"] == "visa"
    assert out[1]["transaction_date"] == dt.date(2024, 1, 1)
    rejects = silver.transaction_rejects(raw).collect()
    reasons = sorted((r["transactionID"] or 0, r["reject_reason"]) for r in rejects)
    assert reasons == [(0, "null_transaction_id"), (4, "bad_quantity"), (5, "bad_quantity"),
                       (6, "bad_quantity"), (7, "bad_unit_price"), (9, "null_customer_id"),
                       (10, "null_franchise_id")]


def silver_schema():
    from ovenbird.sources.schemas import SALES_TRANSACTIONS

    return SALES_TRANSACTIONS


def test_customer_dedupe_is_partition_independent(spark):
    from ovenbird.sources.schemas import SALES_CUSTOMERS

    base = ["Ann", "Lee", "b@x", "1", "a", "c", "s", "USA", "na", 1, "f", 1.0]
    rows = [(7, *base), (7, *base[:2], "a@x", *base[3:]), (7, *base[:2], None, *base[3:]),
            (None, *base), (8, "Bo", None, *base[2:])]
    raw = spark.createDataFrame(rows, SALES_CUSTOMERS)
    for parts in (1, 3):
        got = {r["customer_id"]: r for r in silver.silver_customers(raw.repartition(parts)).collect()}
        assert sorted(got) == [7, 8]
        assert got[7]["email_address"] == "a@x"
        assert got[8]["full_name"] is None
