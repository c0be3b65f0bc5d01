"""Queries without an SQL statement of their result: shapes, invariants and
planted faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from ovenbird import jobs
from ovenbird.plans import quality
from ovenbird.plans.complaints import complaint_words
from ovenbird.sources.sinks import insert_if_absent


def test_review_predictions_cover_unrated_reviews(spark, sf001):
    reviews = jobs.silver_customer_reviews(spark, sf001)
    want = {r["review_id"] for r in reviews.where(
        (F.col("sentiment_bucket") == "Unrated") & (F.col("review_text") != "")).collect()}
    got = jobs.review_sentiment_model(spark, sf001).collect()
    assert {r["review_id"] for r in got} == want
    assert {r["predicted_bucket"] for r in got} <= {"Positive", "Neutral", "Negative"}
    assert all(0.0 <= r["confidence"] <= 1.0 for r in got)


def test_failure_predictions_cover_unlabelled_attempts(spark, sf001):
    tails = jobs.log_tail(spark, sf001).select("dag_id", "run_id", "task_id", "try_number")
    changes = spark.read.parquet(f"{sf001}/change_files.parquet").select(
        "dag_id", "task_id", "run_id").distinct()
    want = {tuple(r) for r in tails.join(changes, ["dag_id", "task_id", "run_id"], "left_anti")
            .select("dag_id", "run_id", "task_id", "try_number").collect()}
    got = jobs.failure_type_model(spark, sf001).collect()
    assert {(r["dag_id"], r["run_id"], r["task_id"], r["try_number"]) for r in got} == want
    assert len(got) == len(want)
    assert {r["predicted_error_type"] for r in got} <= {
        "missing_column", "compile_error", "data_quality", "unknown"}
    assert all(0.0 <= r["confidence"] <= 1.0 for r in got)


def test_missing_column_context_checks_upstream_columns(spark, sf001):
    rows = jobs.missing_column_context(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["column_exists"] == (r["missing_column"] in (r["upstream_columns"] or []))
    models = {r["affected_model"] for r in rows if r["upstream_relation"] is not None}
    assert models and all(m.startswith(("silver_", "gold_")) for m in models)


def test_card_audit_finds_a_planted_number(spark):
    # Made up for the test: a card number pasted into a free-text column.
    leaked = spark.createDataFrame(
        [("great bread, card 4000123412341234 thanks", "**** **** **** 1234"), ("fine", None)],
        "review_text string, card_number_masked string")
    got = quality.card_exposure_audit({"reviews": leaked}).collect()
    assert [(r["relation"], r["column_name"], r["hits"]) for r in got] == [
        ("reviews", "review_text", 1)]


def test_ledger_merge_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "ledger")
    schema = "attempt_key string, event_id bigint"
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    insert_if_absent(first, path, "attempt_key")
    later = spark.createDataFrame([("a", 9), ("c", 3)], schema)
    merged = {r["attempt_key"]: r["event_id"] for r in insert_if_absent(later, path, "attempt_key").collect()}
    assert merged == {"a": 1, "b": 2, "c": 3}
    again = insert_if_absent(later, path, "attempt_key").count()
    assert again == 3


def test_approx_franchise_month_counts(spark, sf001):
    from ovenbird.plans.layers import Models
    from ovenbird.plans.gold import with_sales_month

    exact = with_sales_month(Models(spark, sf001)["gold_fact_sales"]).groupBy("franchise_id", "sales_month").agg(
        F.count_distinct("customer_id").alias("c"), F.sum("total_price").alias("r"))
    est = jobs.approx_franchise_month_customers(spark, sf001)
    rows = exact.join(est, [exact["franchise_id"].eqNullSafe(est["franchise_id"]),
                            exact["sales_month"].eqNullSafe(est["sales_month"])]).collect()
    assert len(rows) == est.count() == exact.count()
    for r in rows:
        assert r["r"] == r["total_revenue"]
        if r["c"] <= 100:
            assert r["approx_customers"] == r["c"]
        else:
            assert abs(r["approx_customers"] - r["c"]) <= 0.1 * r["c"]


def test_complaint_words_of_small_franchises(spark):
    # Made-up reviews; the last row of franchise 1 is a copy.
    told = [(1, 1, "Cold bread, cold tea", "Negative"), (2, 1, "COLD and late", "Negative"), (3, 1, "late, Bread", "Negative"),
            (3, 1, "late, Bread", "Negative"), (4, 2, "nice bread", "Positive"), (5, 2, "nice tea", "Positive"),
            (6, 2, "cold", "Negative"), (7, None, "late late", "Negative"), (8, 1, None, "Negative"), (9, 1, "late", "Neutral")]
    reviews = spark.createDataFrame(told, "review_id long, franchise_id long, review_text string, sentiment_bucket string")
    found = [tuple(r) for r in complaint_words(reviews).orderBy("word_rank").collect()]
    assert found == [(1, 1, "cold", 2, 2 / 3, 0.0), (1, 2, "late", 2, 2 / 3, 0.0)]  # bread: 2/3 is less than twice 1/2
    assert complaint_words(reviews.where("sentiment_bucket = 'Negative'")).count() == 3
    assert complaint_words(reviews.limit(0)).count() == 0
