"""Stored histories and marts that grow, delivery streams and baskets: merges
in steps, restarts, and brute-force results on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from ovenbird import jobs
from ovenbird.plans import baskets, drift, gold, history, increments, neighbours
from ovenbird.sources.parted import part_folders
from ovenbird.sources.schemas import EVENT_DELIVERIES, TILL_RECEIPTS

AS_OF = dt.date(2025, 1, 1)
SALES = ("transaction_id long, customer_id long, franchise_id long, franchise_name string, franchise_city string, "
         "franchise_country string, transaction_ts timestamp, transaction_date date, product string, quantity long, "
         "unit_price long, total_price long")


def rows(found):
    return sorted(map(tuple, found.collect()), key=str)


def sale(number, day, customer=1, franchise=1, total=30):
    at = None if day is None else dt.datetime.combine(day, dt.time(12), dt.timezone.utc)
    return (number, customer, franchise, f"Shop {franchise}", "Town", "Land", at, day, "Loaf", 1, total, total)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_versions_of_one_customer(spark, tmp_path):
    sales = spark.createDataFrame([sale(1, day(0)), sale(2, day(40), total=50), sale(3, day(200), total=None),
                                   sale(4, None), sale(5, dt.date(2025, 3, 1))], SALES)
    got = history.merge_history(sales, AS_OF, str(tmp_path / "h")).orderBy("valid_from").collect()
    assert [(r["valid_from"], r["valid_to"], r["customer_status"], r["value_segment"]) for r in got] == [
        (day(0), day(30), "Active", "Low Value"), (day(31), day(39), "At Risk", "Low Value"),
        (day(40), day(70), "Active", "Medium Value"), (day(71), day(130), "At Risk", "Medium Value"),
        (day(131), day(199), "Churned", "Medium Value"), (day(200), day(230), "Active", "Medium Value"),
        (day(231), day(290), "At Risk", "Medium Value"), (day(291), None, "Churned", "Medium Value")]


def test_history_grows_with_late_sales(spark, tmp_path):
    draw = random.Random(5)
    every = [sale(k, day(draw.randrange(360)), customer=draw.randrange(40), total=draw.randrange(60)) for k in range(300)]
    whole, steps = str(tmp_path / "whole"), str(tmp_path / "steps")
    first = spark.createDataFrame(every[:290], SALES)
    df = spark.createDataFrame(every, SALES)
    history.merge_history(first, AS_OF, steps)
    before = part_folders(spark, steps)
    assert rows(history.merge_history(df, AS_OF, steps)) == rows(history.merge_history(df, AS_OF, whole))
    after = part_folders(spark, steps)
    assert 0 < sum(after[p] != before.get(p) for p in after) <= 10
    history.merge_history(df, AS_OF, steps)
    assert part_folders(spark, steps) == after


def test_only_months_with_new_lines_are_rewritten(spark, tmp_path):
    known = [sale(k, day(31 * (k % 5)), franchise=k % 3, customer=k) for k in range(60)] + [sale(90, None)]
    late = [sale(100, day(33), franchise=2), sale(101, day(33), franchise=7)]
    refreshed = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
    receipts = spark.createDataFrame([(k, s[0], refreshed + dt.timedelta(days=1), 1) for k, s in enumerate(late)], TILL_RECEIPTS)
    root = str(tmp_path / "marts")
    increments.refresh_scorecard(spark.createDataFrame(known, SALES), receipts, refreshed, root)
    before = part_folders(spark, root)
    sales = spark.createDataFrame(known + late, SALES)
    found = increments.refresh_scorecard(sales, receipts, refreshed, root)
    after = part_folders(spark, root)
    assert {p for p in after if after[p] != before[p]} == {"2024-02"} and "undated" in after
    assert rows(found.drop("franchise_changed", "month_rewritten")) == rows(gold.gold_franchise_performance(sales))
    flags = {(r["franchise_id"], str(r["sales_month"])[:7]): (r["franchise_changed"], r["month_rewritten"]) for r in found.collect()}
    assert flags[2, "2024-02"] == flags[7, "2024-02"] == (True, True) and flags[1, "2024-02"] == (False, True)
    assert flags[1, "None"] == flags[1, "2024-01"] == (False, False)


def test_baskets_match_brute_force(spark):
    draw = random.Random(3)
    bought = [(k, customer, day(draw.randrange(9)), draw.choice(["Loaf", "LOAF", "bun", "Éclair", "pie", "tea", None]))
              for k, customer in enumerate(draw.choices([1, 2, 3, 4, 5, 6, 99999999], k=300))]
    df = spark.createDataFrame([*bought, (999, 1, None, "tea")], "transaction_id long, customer_id long, transaction_date date, product string")
    held = {}
    for _, customer, when, product in bought:
        if product and customer != 99999999:
            held.setdefault((customer, when), set()).add(product.lower())
    count = lambda items: sum(set(items) <= basket for basket in held.values())
    expected = set()
    for size in range(2, 6):
        for items in combinations(sorted({p for basket in held.values() for p in basket}), size):
            if count(items) * 10 >= len(held):
                expected |= {(tuple(i for i in items if i != last), last, count(items)) for last in items}
    got = baskets.products_bought_together(df, one_in=10).collect()
    assert {(tuple(r["antecedent"]), r["consequent"], r["baskets"]) for r in got} == expected and len(got) == len(expected) > 10
    for r in got:
        confidence = r["baskets"] / count(r["antecedent"])
        assert r["support"] == pytest.approx(r["baskets"] / len(held)) and r["confidence"] == pytest.approx(confidence)
        assert r["lift"] == pytest.approx(confidence * len(held) / count([r["consequent"]]))


# --------------------------------------------------------------------- streams

@pytest.fixture
def landing(spark, sf001, tmp_path):
    """A folder where deliveries land in two files, the later ones second."""
    folder = str(tmp_path / "landing")
    spark.read.parquet(f"{sf001}/pipeline_events.parquet").write.parquet(f"{folder}/pipeline_events.parquet")
    every = spark.read.schema(EVENT_DELIVERIES).parquet(f"{sf001}/event_deliveries.parquet")
    middle = dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)
    halves = [every.where(F.col("arrived_at") < F.lit(middle)), every.where(F.col("arrived_at") >= F.lit(middle))]
    return folder, [lambda part=part: part.coalesce(1).write.mode("append").parquet(f"{folder}/event_deliveries.parquet") for part in halves]


def test_claims_survive_a_restart(spark, landing):
    folder, (land_first, land_second) = landing
    land_first()
    first = rows(jobs.dispatch_claims_stream(spark, folder))
    assert rows(jobs.dispatch_claims_stream(spark, folder)) == first
    land_second()
    claims = jobs.dispatch_claims_stream(spark, folder).collect()
    started = jobs.dispatch_replay(spark, folder).where("started").collect()
    assert sorted((c["attempt_key"], c["delivery_id"]) for c in claims) == sorted((s["attempt_key"], s["delivery_id"]) for s in started)
    assert all(c["expires_at"] - c["claimed_at"] == dt.timedelta(hours=48) for c in claims) and len(claims) > len(first) > 0


def test_failures_meet_their_deliveries(spark, landing):
    folder, (land_first, land_second) = landing
    land_first()
    land_second()
    got = jobs.failure_delivery_stream(spark, folder).collect()
    jobs.failure_events(spark, folder).write.parquet(f"{folder}/failures.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    failures, arrived = (f"read_parquet('{os.path.join(folder, name)}.parquet/*.parquet')" for name in ("failures", "event_deliveries"))
    expected = con.sql(f"""SELECT f.event_id, d.delivery_id, CAST(floor((epoch_us(d.arrived_at) - epoch_us(f.ts)) / 1000000) AS BIGINT),
               f.ts < (SELECT least((SELECT max(ts) FROM {failures}), (SELECT max(arrived_at) FROM {arrived})) - INTERVAL 15 DAY)
        FROM {failures} f LEFT JOIN {arrived} d ON d.event_id = f.event_id
             AND d.arrived_at BETWEEN f.ts - INTERVAL 1 HOUR AND f.ts + INTERVAL 7 DAY""").fetchall()
    found = {(r["event_id"], r["delivery_id"], r["delay_seconds"]) for r in got}
    assert len(found) == len(got) and all(r["delivered"] == (r["delivery_id"] is not None) for r in got)
    assert {e[:3] for e in expected if e[1] is not None or e[3]} <= found <= {e[:3] for e in expected}
    assert rows(jobs.failure_delivery_stream(spark, folder)) == sorted(map(tuple, got), key=str)


# ---------------------------------------------------------------- sketches

def exact_distance(one, other):
    points = sorted(set(one) | set(other))
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(one, x) - share(other, x)) for x in points)


def test_drift_is_told_from_stored_summaries(spark, tmp_path):
    draw = random.Random(2)
    months = {1: [draw.gauss(10, 3) for _ in range(3000)], 2: [draw.gauss(10.4, 3) for _ in range(2500)],
              3: [draw.gauss(14, 3) for _ in range(2000)], 5: [1.0] * 40, 6: [None] * 30, 7: [2.0] * 10}
    every = [(dt.datetime(2024, m, 1 + k % 28, tzinfo=dt.timezone.utc), v, k % 3 if m != 2 else None)
             for m, values in months.items() for k, v in enumerate(values)]
    schema, root = "at timestamp, price double, number int", str(tmp_path / "drift")
    watched = lambda rows: [("made_up", spark.createDataFrame(rows + [(None, 5.0, 1)], schema), "at", ("price", "number"))]
    drift.column_drift(watched([r for r in every if r[0].month < 5]), root)
    before = part_folders(spark, root)
    got = {(r["column_name"], r["month"].month): r for r in drift.column_drift(watched(every), root).collect()}
    after = part_folders(spark, root)
    assert {p for p in after if after[p] != before.get(p)} == {f"made-up-2024-0{m}" for m in (5, 6, 7)} and len(got) == 12
    for m in (2, 3):
        distance = exact_distance(months[m - 1], months[m])
        assert abs(got["price", m]["distance"] - distance) < 0.02 and got["price", m]["moved"] == (distance > 0.1)
    assert [got["price", m]["distance"] for m in (1, 5, 6, 7)] == [None] * 4
    assert [got["price", m]["moved"] for m in (1, 5, 6, 7)] == [False, False, True, True]
    assert got["number", 2]["null_share"] == 1 and got["number", 2]["moved"] and got["number", 3]["moved"]


def test_overlap_of_many_customers_is_near(spark):
    lines = spark.range(60_000).select(F.col("id").alias("customer_id"), F.lit(1).alias("franchise_id")).unionByName(
        spark.range(40_000, 90_000).select(F.col("id").alias("customer_id"), F.lit(2).alias("franchise_id")))
    places = spark.createDataFrame([(1, "Town", "Mill"), (2, "Town", "Mill"), (2, "Town", "Mill"), (3, "Town", "Mill"), (4, None, "Mill")],
                                   "franchise_id int, city string, district string")
    found = {(r[2], r[3]): r[4:] for r in neighbours.neighbour_customer_overlap(lines, places).collect()}
    assert set(found) == {(1, 2), (1, 3), (2, 3)}
    assert abs(found[1, 2][0] - 20_000) < 4_500 and abs(found[1, 2][1] - 90_000) < 4_500
    assert found[1, 3][0] == found[2, 3][0] == 0 and abs(found[1, 3][1] - 60_000) < 3_000


def test_overlap_does_not_send_sketches_with_each_pair(spark):
    lines = spark.range(4000).select((F.col("id") % 40).alias("franchise_id"), (F.col("id") * 7 % 501).alias("customer_id"))
    places = spark.range(42).select(F.col("id").alias("franchise_id"), F.lit("Town").alias("city"), F.lit("Mill").alias("district"))
    bought = {}
    for r in lines.collect():
        bought.setdefault(r["franchise_id"], set()).add(r["customer_id"])
    pairs = neighbours.neighbour_customer_overlap(lines, places, block=5)
    sets = [bought.get(k, set()) for k in range(42)]
    assert sorted(tuple(r)[2:] for r in pairs.collect()) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a in range(42) for b in range(a + 1, 42)]
    joined = neighbours.neighbour_customer_overlap(lines, places)._jdf.queryExecution().optimizedPlan().toString()
    assert "franchise_a" not in joined[joined.index("Join"):]
