"""Operators checked against brute-force Python versions on built rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ovenbird.operators.checks import (ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, UNIQUE, Check,
                                       quality_report)
from ovenbird.operators.components import connected_components, star_edges
from ovenbird.operators.ranking import global_rank
from ovenbird.operators.tails import tail_lines
from ovenbird.session import spread


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 400))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    # a long chain, which label propagation would need hundreds of rounds for
    edges += [(i, i + 1) for i in range(1000, 1300)]
    nodes += list(range(1000, 1301))
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = union_find(nodes, edges)
    linked = {n for e in edges for n in e if e[0] != e[1]}
    assert got == {n: want[n] for n in linked}


def test_star_edges_never_emit_pairs(spark):
    rows = [(i, "shared@x") for i in range(50)] + [(99, ""), (98, None)]
    df = spark.createDataFrame(rows, "customer_id long, email_address string")
    edges = star_edges(df, "customer_id", "email_address").collect()
    assert len(edges) == 49 and {e["b"] for e in edges} == {0}


def test_global_rank_equals_window_rank(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *range(20)])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r["id"]: r["r"] for r in global_rank(df, "v", "r", buckets=4).collect()}
    want = {r["id"]: r["r"] for r in df.withColumn(
        "r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert got == want


def test_tail_keeps_last_distinct_lines(spark):
    rows = [("d", "r", "t", 1, n, f"line {n}") for n in range(1, 302)]
    rows += [("d", "r", "t", 1, 301, "line 301")]  # a repeated delivery
    rows += [("d", "r", "t", 2, n, "") for n in (2, 1)]
    df = spark.createDataFrame(rows, "dag_id string, run_id string, task_id string, "
                                     "try_number int, line_no long, message string")
    got = {r["try_number"]: r["tail"] for r in tail_lines(df, 300).collect()}
    assert [x["line_no"] for x in got[1]] == list(range(2, 302))
    assert [x["line_no"] for x in got[2]] == [1, 2]


def test_checks_null_and_empty_semantics(spark):
    child = spark.createDataFrame([(None,), (None,), (1,), (2,), (2,), (3,)], "k long")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    labels = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    empty = spark.createDataFrame([], "k long")
    checks = [Check("child", "k", UNIQUE), Check("child", "k", NOT_NULL),
              Check("child", "k", RELATIONSHIPS, parent="parent", parent_column="k"),
              Check("labels", "v", ACCEPTED_VALUES, values=("a",)),
              Check("empty", "k", UNIQUE), Check("empty", "k", NOT_NULL),
              Check("empty", "k", RELATIONSHIPS, parent="parent", parent_column="k")]
    report = quality_report({"child": child, "parent": parent, "labels": labels,
                             "empty": empty}, checks)
    got = {(r["model"], r["check_name"]): (r["failures"], r["status"]) for r in report.collect()}
    assert got[("child", "unique")] == (1, "fail")
    assert got[("child", "not_null")] == (2, "fail")
    assert got[("child", "relationships")] == (1, "fail")
    assert got[("labels", "accepted_values")] == (1, "fail")
    assert all(got[("empty", k)] == (0, "pass") for k in ("unique", "not_null", "relationships"))


def test_identity_clusters_match_union_find(spark):
    from conftest import data
    from ovenbird import jobs

    for folder in ("sf0.01", "odd"):
        location = data(folder)
        customers = jobs.silver_customers(spark, location).select(
            "customer_id", "email_address", "phone_number").collect()
        nodes = [r["customer_id"] for r in customers]
        edges = []
        for key in ("email_address", "phone_number"):
            first = {}
            for r in customers:
                v = r[key]
                if v:
                    edges.append((r["customer_id"], first.setdefault(v, r["customer_id"])))
        want = union_find(nodes, edges)
        sizes = {}
        for n in nodes:
            sizes[want[n]] = sizes.get(want[n], 0) + 1
        got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
               for r in jobs.customer_identity_clusters(spark, location).collect()}
        assert got == {n: (want[n], sizes[want[n]]) for n in nodes}


def test_rank_over_many_distinct_values(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4000")
    try:
        ranked = global_rank(spark.range(200_000).withColumn("m", F.col("id") * 3), "m", "r")
        assert ranked.where(F.col("r") != 200_000 - F.col("id")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_checks_of_one_relation_share_a_scan(spark, tmp_path):
    spark.range(10).withColumn("b", F.lit("x")).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    checks = [Check("t", "id", NOT_NULL), Check("t", "b", NOT_NULL), Check("t", "b", ACCEPTED_VALUES, values=("y",))]
    report = quality_report({"t": df}, checks)
    assert sorted(r["failures"] for r in report.collect()) == [0, 0, 1]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_hot_customer_is_split(spark):
    """Most lines on one customer: the fact's join deals them to several tasks."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.autoBroadcastJoinThreshold",
                                          "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                                          "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")}
    for k, v in zip(old, ("-1", "20k", "20k")):
        spark.conf.set(k, v)
    try:
        lines = spark.range(0, 200_000, 1, 8).select(
            F.when(F.col("id") % 10 < 4, 0).otherwise(F.col("id")).alias("customer_id"), F.sha1(F.col("id").cast("string")).alias("x"))
        customers = spread(spark.range(200_000).withColumnRenamed("id", "customer_id").dropDuplicates(["customer_id"]))
        joined = lines.join(customers, "customer_id", "left")
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
