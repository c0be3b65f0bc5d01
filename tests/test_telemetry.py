"""Hand-built cases for the failure path: envelopes, the daily breaker,
log classification and change risk."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ovenbird import jobs
from ovenbird.plans import telemetry
from ovenbird.plans.templates import template
from ovenbird.sources.schemas import CHANGE_FILES, PIPELINE_EVENTS, TASK_LOG_LINES

T0 = dt.datetime(2024, 3, 1, 1, 0, 0)


def events(spark, rows):
    return spark.createDataFrame(rows, PIPELINE_EVENTS)


def test_envelopes_and_rejections(spark):
    ok = '{"dag_id": "d", "task_id": "t", "run_id": "r", "try_number": 2, "log_url": "u"}'
    rows = [
        (1, T0, "airflow.dbt", "DbtTaskFailed", ok),
        (1, T0, "airflow.dbt", "DbtTaskFailed", ok),  # delivered twice
        (2, T0, "airflow.dbt", "DbtTaskFailed", '{"task_id":"t","dag_id":"d","extra":1}'),
        (3, T0, "airflow.scheduler", "DbtTaskFailed", ok),
        (4, T0, "airflow.dbt", "dbtTaskFailed", ok),
        # Made up for the test: a payload cut short, as a broken delivery would be.
        (5, T0, "airflow.dbt", "DbtTaskFailed", '{"dag_id": "d", "task_'),
        (6, T0, "airflow.dbt", "DbtTaskFailed", '{"dag_id": 7, "task_id": "t"}'),
        (7, T0, "airflow.dbt", "DbtTaskFailed", '{"dag_id": "d", "task_id": ""}'),
        (8, T0, "airflow.dbt", "DbtTaskFailed", '[1, 2]'),
        (9, T0, "airflow.dbt", "DbtTaskFailed", '{"dag_id":"d","task_id":"t","try_number":"3"}'),
    ]
    df = events(spark, rows)
    got = {r["event_id"]: r for r in telemetry.failure_events(df).collect()}
    assert sorted(got) == [1, 2, 9]
    assert (got[1]["try_number"], got[1]["log_url"], got[1]["run_id"]) == (2, "u", "r")
    assert (got[2]["try_number"], got[2]["log_url"], got[2]["run_id"]) == (1, "", None)
    assert got[9]["try_number"] == 1
    reasons = {r["event_id"]: r["reason"] for r in telemetry.rejected_events(df).collect()}
    assert reasons == {3: "other_source", 4: "other_detail_type", 5: "malformed_detail",
                       6: "missing_ids", 7: "missing_ids", 8: "malformed_detail"}


def test_daily_breaker_boundaries(spark):
    def failure(event_id, ts, task="t"):
        return (event_id, ts, "d", task, "r", 1, "")

    rows = [
        failure(1, dt.datetime(2024, 3, 1, 10, 0)),
        failure(2, dt.datetime(2024, 3, 1, 1, 0)),
        failure(3, dt.datetime(2024, 3, 1, 23, 59)),
        failure(4, dt.datetime(2024, 3, 2, 0, 1)),
        failure(5, dt.datetime(2024, 3, 1, 1, 0)),   # same time as 2, larger ID
        failure(6, dt.datetime(2024, 3, 1, 1, 0), task="T"),  # case matters
    ]
    df = spark.createDataFrame(rows, "event_id bigint, ts timestamp, dag_id string, task_id string, "
                                     "run_id string, try_number int, log_url string")
    got = {r["event_id"]: (r["attempt_key"], r["admitted"])
           for r in telemetry.first_per_day(df).collect()}
    assert got[2] == ("d#t#2024-03-01", True)
    assert [got[i][1] for i in (1, 3, 5)] == [False, False, False]
    assert got[4] == ("d#t#2024-03-02", True)
    assert got[6] == ("d#T#2024-03-01", True)


def log(spark, messages, attempt=("d", "r", "t", 1)):
    rows = [(*attempt, i + 1, m) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, TASK_LOG_LINES)


def classify(spark, messages):
    return telemetry.classify_failures(log(spark, messages)).first()


def test_classification_rules(spark):
    mc = classify(spark, ["start", "Runtime Error in model gold_fact_sales (models/gold/x.sql)",
                          "  [UNRESOLVED_COLUMN] name `email_address` cannot be resolved."])
    assert (mc["error_type"], mc["affected_model"], mc["affected_column"], mc["fixable"]) == (
        "missing_column", "gold_fact_sales", "email_address", True)
    dq = classify(spark, ["Compilation Error in model silver_customers",
                          "Failure in test not_null_gold_dim_customers_email_address (x.yml)"])
    assert (dq["error_type"], dq["affected_model"], dq["affected_column"], dq["fixable"]) == (
        "data_quality", "gold_dim_customers", "email_address", False)
    ce = classify(spark, ["Compilation Error in model gold_customer_ltv (models/gold/y.sql)"])
    assert (ce["error_type"], ce["affected_model"], ce["affected_column"]) == (
        "compile_error", "gold_customer_ltv", None)
    # The longest name wins when two start at the same place.
    assert telemetry.classify_failures(log(spark, [
        "Compilation Error in model silver_customers_extra"])).first()["affected_model"] == "silver_customers"
    un = classify(spark, ["all good", "UNRESOLVED_COLUMN somewhere"])
    assert (un["error_type"], un["affected_model"], un["affected_column"]) == (
        "missing_column", None, None)
    nothing = classify(spark, ["ok"])
    assert (nothing["error_type"], nothing["fixable"]) == ("unknown", False)


def test_change_risk_thresholds(spark):
    rows = [
        (1, "d", "t", "r", "missing_column", "models/a.sql", 40, 0),
        (1, "d", "t", "r", "missing_column", "models/b.sql", 30, 10),
        (2, "d", "t", "r", "compile_error", "models/a.sql", 81, 0),
        (2, "d", "t", "r", "compile_error", "models/b.sql", None, None),
        (2, "d", "t", "r", "compile_error", "models/c.sql", 0, 0),
        (3, "d", "t", "r", "data_quality", "macros/x.sql", 1, 1),
        (4, "d", "t", "r", "compile_error", "models/a.png", None, None),
    ]
    got = {r["change_id"]: (r["files_changed"], r["lines_changed"], r["risk_level"], r["reasons"])
           for r in telemetry.change_risk(spark.createDataFrame(rows, CHANGE_FILES)).collect()}
    assert got[1] == (2, 80, "low_risk", [])
    assert got[2] == (3, 81, "needs_review", ["too_many_files", "too_many_lines"])
    assert got[3] == (1, 2, "needs_review", ["error_type_not_allowed", "disallowed_paths"])
    assert got[4] == (1, 0, "low_risk", [])


def test_replayed_deliveries_claim_by_day_of_arrival(spark):
    day = dt.datetime(2024, 3, 1, 23, 59)
    failures = spark.createDataFrame(
        [(1, day, "a#b", "c"), (2, day, "a", "b#c"), (3, day, "x", "y")],
        "event_id long, ts timestamp, dag_id string, task_id string")
    # Two jobs share a key, two deliveries tie, and one event comes again the next day, one before it failed.
    deliveries = spark.createDataFrame(
        [(12, 1, day), (11, 2, day), (13, 3, day - dt.timedelta(microseconds=1)),
         (14, 3, day + dt.timedelta(minutes=2)), (15, 9, day)],
        "delivery_id long, event_id long, arrived_at timestamp")
    got = {r["delivery_id"]: (r["started"], r["reason"], r["delay_seconds"])
           for r in telemetry.dispatch_replay(failures, deliveries).collect()}
    assert got == {11: (True, None, 0), 12: (False, "circuit_breaker_already_claimed", 0),
                   13: (True, None, -1), 14: (True, None, 120)}


def test_message_templates(spark, sf001):
    """Every message has one template, which fits it and says something."""
    made_up = {"read  12 rows of silver.sales in 3s": "read <*> rows of <*> in <*>", "a/b c_d x": "a/b c_d x",
               "column `a_b` is gone.": "column <*> is gone.", "  ": "", "Done.": "Done."}
    df = spark.createDataFrame([(m,) for m in made_up], "m string")
    assert {r["m"]: r["t"] for r in df.withColumn("t", template(F.col("m"))).collect()} == made_up

    found = jobs.log_message_templates(spark, sf001).collect()
    lines = jobs._lines(spark, sf001).distinct().where(F.trim("message") != "")
    said = [r["message"] for r in lines.select("message").distinct().collect()]
    assert sum(r["line_count"] for r in found) == lines.count()
    assert len({r["template"] for r in found}) <= max(100, len(said) // 20)
    for r in found:
        words, example = r["template"].split(" "), [w for w in r["example_message"].split(" ") if w]
        assert len(words) == len(example) and all(t in ("<*>", w) for t, w in zip(words, example))
        plain = [t for t, w in zip(words, example) if not re.search("[0-9]", w)]
        assert 2 * sum(t != "<*>" for t in plain) >= len(plain) and r["attempts"] <= r["line_count"]
    types = {r["error_type"]: r["n"] for r in jobs.classify_failures(spark, sf001).groupBy("error_type").agg(F.count("*").alias("n")).collect()}
    assert all(r["attempts"] <= types[r["error_type"]] for r in found)
