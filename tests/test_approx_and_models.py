"""Sketch accuracy against exact counts, and the learned models' held-out
quality."""

from __future__ import annotations

from pyspark.sql import functions as F

from ovenbird import jobs
from ovenbird.plans import learning
from ovenbird.plans.layers import Models


def check_estimates(pairs):
    rel = []
    for exact, est in pairs:
        if exact <= 100:
            assert est == exact
        else:
            rel.append(abs(est - exact) / exact)
    assert all(r <= 0.10 for r in rel)
    if rel:
        assert sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)


def test_approx_counts_meet_error_bounds(spark, sf001):
    fact = Models(spark, sf001)["gold_fact_sales"]
    exact = fact.groupBy("product").agg(F.count_distinct("customer_id").alias("c"),
                                        F.count_distinct("franchise_id").alias("f"))
    est = jobs.approx_product_reach(spark, sf001)
    rows = exact.join(est, exact["product"].eqNullSafe(est["product"])).collect()
    check_estimates([(r["c"], r["approx_customers"]) for r in rows])
    check_estimates([(r["f"], r["approx_franchises"]) for r in rows])


def test_approx_ignores_repeated_rows(spark):
    from ovenbird.operators.approx import approx_distinct

    df = spark.range(5000).select((F.col("id") % 1500).alias("v"))
    doubled = df.unionByName(df)
    a = df.agg(approx_distinct(F.col("v"))).first()[0]
    b = doubled.agg(approx_distinct(F.col("v"))).first()[0]
    assert a == b and abs(a - 1500) / 1500 <= 0.05


def test_sentiment_model_held_out_accuracy(spark, sf001):
    reviews = jobs.silver_customer_reviews(spark, sf001)
    rows = learning.sentiment_training_rows(reviews)
    train = rows.where(F.col("review_id") % 5 != 0)
    test = rows.where(F.col("review_id") % 5 == 0)
    model = learning.fit_sentiment_model(train)
    scored = model.transform(test).select("sentiment_bucket", "prediction", "_label").collect()
    accuracy = sum(r["prediction"] == r["_label"] for r in scored) / len(scored)
    assert accuracy >= 0.75, accuracy


def test_sentiment_features_have_no_digits(spark):
    df = spark.createDataFrame([("Great bread 4.5 / 5, 10 out of 10",)], "t string")
    text = df.select(learning.review_features_text(F.col("t"))).first()[0]
    assert not any(ch.isdigit() for ch in text) and "/" not in text


def test_failure_model_held_out_quality(spark, sf001):
    lines = jobs._lines(spark, sf001)
    changes = spark.read.parquet(f"{sf001}/change_files.parquet")
    rows = learning.failure_training_rows(learning.attempt_texts(lines), changes)
    train = rows.where(F.col("first_change_id") % 2 == 1)
    test = rows.where(F.col("first_change_id") % 2 == 0)
    model = learning.fit_failure_model(train)
    labels = model.stages[-2].labels
    scored = model.transform(test).select("error_type", "prediction").collect()
    predicted = [labels[int(r["prediction"])] for r in scored]
    truth = [r["error_type"] for r in scored]
    accuracy = sum(p == t for p, t in zip(predicted, truth)) / len(truth)
    dq = [p for p, t in zip(predicted, truth) if t == "data_quality"]
    assert accuracy >= 0.85, accuracy
    assert not dq or sum(p == "data_quality" for p in dq) / len(dq) >= 0.9
