"""The ledger of settled till lines, and table samples."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from ovenbird import jobs
from ovenbird.plans import settlement
from ovenbird.plans.settlement import merge_into_ledger
from ovenbird.plans.silver import silver_transactions
from ovenbird.sources import parted
from ovenbird.sources.parted import part_folders
from ovenbird.sources.schemas import SALES_TRANSACTIONS, TILL_RECEIPTS

SOLD = dt.datetime(2024, 5, 1, 9)


def line(number, total, product="Loaf"):
    return (number, 1, 1, SOLD, product, 2, 5, total, "cash", None)


def receipt(number, line_number, day, total):
    return (number, line_number, dt.datetime(2024, 5, day, 10), total)


def test_ledger_ignores_order_and_repeats(spark):
    lines = [line(1, 10), line(1, 12), line(2, 10), line(3, 7)]
    receipts = [receipt(1, 1, 1, 10), receipt(2, 1, 3, 12), receipt(3, 2, 2, None), receipt(4, 9, 2, 5),
                receipt(5, None, 2, 5), receipt(6, 2, 2, 10), receipt(7, 2, 2, None)]
    want = {1: (12, True), 2: (None, False), 3: (7, True)}

    def merge(ledger, some_lines, some_receipts):
        stored = merge_into_ledger(spark, ledger,
                                   silver_transactions(spark.createDataFrame(some_lines, SALES_TRANSACTIONS)),
                                   spark.createDataFrame(some_receipts, TILL_RECEIPTS))
        rows = stored.collect()
        assert len(rows) == len({r["transaction_id"] for r in rows})
        return {r["transaction_id"]: (r["total_price"], r["has_price_mismatch"]) for r in rows}

    once, steps = (f"test_{uuid.uuid4().hex}" for _ in range(2))
    assert merge(once, lines, receipts) == want
    assert merge(once, lines, receipts) == want
    # The newest receipts come first, some before their line.
    assert merge(steps, lines[2:], receipts[1:2] + receipts[4:]) == {2: (None, False), 3: (7, True)}
    assert merge(steps, lines[:2], receipts[:1] + receipts[2:4]) == want
    assert merge(steps, [], []) == want


def test_small_merge_leaves_other_ranges_and_a_broken_one_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(settlement, "ID_RANGE", 10)
    name = f"test_{uuid.uuid4().hex}"
    root = settlement.ledger_root(spark, name)

    def merge(lines):
        return merge_into_ledger(spark, name, silver_transactions(spark.createDataFrame(lines, SALES_TRANSACTIONS)),
                                 spark.createDataFrame([], TILL_RECEIPTS))

    merge([line(k, 10) for k in range(1, 60)])
    before = part_folders(spark, root)
    assert merge([line(25, 10)]).count() == 59 and part_folders(spark, root) == before
    assert merge([line(25, 8), line(71, 10)]).count() == 60
    after = part_folders(spark, root)
    assert {p for p in after if after[p] != before.get(p)} == {"2", "7"}

    rows = spark.range(3).select(F.col("id").alias("transaction_id"))
    with monkeypatch.context() as stopped:
        stopped.setattr(parted, "LISTED", "no schema at all")
        with pytest.raises(Exception):
            parted.replace_parts(rows, root, F.lit("2"), ["2"])
    assert part_folders(spark, root) == after and merge([]).count() == 60


def test_samples_equal_rows_of_their_table(spark, odd):
    rows = jobs.table_samples(spark, odd).collect()
    assert len({r["table_name"] for r in rows}) == 10
    for name in ("sales_customers", "till_receipts", "media_customer_reviews"):
        shown = [r for r in rows if r["table_name"] == name]
        assert [r["sample_no"] for r in shown] == [1, 2, 3, 4, 5]
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        stored = []
        for row in table.collect():
            stored.append({c: v.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if isinstance(v, dt.datetime) else v
                           for c, v in row.asDict().items()})
        for r in shown:
            found = json.loads(r["row_json"])
            assert list(found) == table.columns
            stored.remove(found)
