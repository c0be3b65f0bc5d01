"""The gated refresh: checks before writes, isolation of trial builds,
idempotent gold tables, schema validation and profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ovenbird import jobs
from ovenbird.plans import refresh
from ovenbird.plans.layers import GOLD_MODELS
from ovenbird.sources.bronze import SchemaMismatch, validate_sources
from ovenbird.sources.schemas import DECLARED, declared_schema
from ovenbird.sources.sinks import publish_table, read_model


def clean_copy(spark, source, target):
    """Raw tables with repeated IDs removed, so every error check passes."""
    keys = {"sales_transactions": "transactionID", "sales_customers": "customerID",
            "sales_franchises": "franchiseID", "sales_suppliers": "supplierID",
            "media_customer_reviews": "new_id"}
    for name in DECLARED:
        df = spark.read.schema(declared_schema(name)).parquet(f"{source}/{name}.parquet")
        if name in keys:
            df = df.where(F.col(keys[name]).isNotNull()).dropDuplicates([keys[name]])
        if name == "sales_transactions":
            known_c = spark.read.parquet(f"{source}/sales_customers.parquet").select(
                F.col("customerID").alias("customerID")).distinct()
            known_f = spark.read.parquet(f"{source}/sales_franchises.parquet").select(
                F.col("franchiseID").alias("franchiseID")).distinct()
            df = df.join(known_c, "customerID", "left_semi").join(known_f, "franchiseID", "left_semi")
        df.write.parquet(f"{target}/{name}.parquet")


def test_gate_closes_on_repeated_ids(spark, sf001):
    rows = jobs.gated_refresh(spark, sf001).collect()
    assert len(rows) == 16 and {r["layer"] for r in rows} == {"silver"}
    failing = {(r["model"], r["check_name"]) for r in rows if r["status"] == "fail"}
    assert ("silver_transactions", "unique") in failing
    assert rows == jobs.gated_refresh(spark, sf001).collect()


def test_open_gate_writes_gold_then_checks(spark, sf001, tmp_path):
    target = str(tmp_path / "clean")
    clean_copy(spark, sf001, target)
    rows = refresh.gated_refresh(spark, target, schema="t_open")
    got = rows.collect()
    assert len(got) == 36
    assert all(r["status"] != "fail" for r in got if r["layer"] == "silver")
    for name in GOLD_MODELS:
        assert spark.table(f"gold.{name}").count() == getattr(jobs, name)(spark, target).count()


def test_ci_build_stays_in_its_namespaces(spark, sf001, tmp_path):
    target = str(tmp_path / "clean")
    clean_copy(spark, sf001, target)
    before = {d.name for d in spark.catalog.listDatabases()}
    report = refresh.ci_trial_build(spark, target, schema="trial")
    assert report.count() == 36
    after = {d.name for d in spark.catalog.listDatabases()}
    assert after - before <= {"trial_silver", "trial_gold"}
    assert spark.catalog.tableExists("trial_gold.gold_fact_sales")
    other = spark.newSession()
    assert other.table("trial_silver.silver_customers").count() == jobs.silver_customers(spark, target).count()


def test_trial_build_of_one_model_and_its_readers(spark, sf001, tmp_path):
    target = str(tmp_path / "clean")
    clean_copy(spark, sf001, target)
    report = refresh.ci_trial_build(spark, target, schema="part", model="silver_customers")
    assert report.count() == 16
    built = {t.name for ns in ("part_silver", "part_gold") for t in spark.catalog.listTables(ns) if not t.isTemporary}
    assert built == {"silver_customers", "gold_dim_customers", "gold_fact_sales", "gold_franchise_performance",
                     "gold_customer_ltv", "gold_product_performance"}
    with pytest.raises(ValueError):
        refresh.ci_trial_build(spark, target, model="no_model")


def test_replaced_table_shows_new_columns_and_survives_a_failed_write(spark):
    publish_table(spark.range(3), "swap", "t")
    publish_table(spark.range(4).withColumn("more", F.lit(1)), "swap", "t")
    assert spark.table("swap.t").columns == ["id", "more"] and spark.table("swap.t").count() == 4
    with pytest.raises(Exception):
        publish_table(spark.range(5).select(F.raise_error(F.lit("stop")).cast("int").alias("id")), "swap", "t")
    assert spark.table("swap.t").count() == 4


def test_gold_refresh_counts_and_rerun(spark, sf001):
    first = dict(jobs.gold_refresh(spark, sf001).collect())
    second = dict(jobs.gold_refresh(spark, sf001).collect())
    assert first == second
    for name in GOLD_MODELS:
        assert first[name] == getattr(jobs, name)(spark, sf001).count()


def test_schema_validation(spark, sf001, tmp_path):
    report = jobs.bronze_schema_validation(spark, sf001).collect()
    assert all(r["present"] and r["matches"] for r in report)
    assert len(report) == sum(len(declared_schema(t)) for t in DECLARED)
    broken = str(tmp_path / "broken")
    spark.read.parquet(f"{sf001}/sales_franchises.parquet").drop("supplierID") \
        .write.parquet(f"{broken}/sales_franchises.parquet")
    with pytest.raises(SchemaMismatch):
        validate_sources(spark, broken, ["sales_franchises"])
    with pytest.raises(SchemaMismatch):
        jobs.silver_franchises(spark, broken)
    # One part that lacks a column is found, wherever it lies.
    spark.read.parquet(f"{sf001}/sales_franchises.parquet").write.mode("append") \
        .parquet(f"{broken}/sales_franchises.parquet")
    with pytest.raises(SchemaMismatch):
        validate_sources(spark, broken, ["sales_franchises"])


def test_every_part_file_is_checked(spark, sf001, tmp_path):
    folder = str(tmp_path / "parts")
    for name in DECLARED:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    customers = spark.read.parquet(f"{sf001}/sales_customers.parquet")
    customers.write.mode("append").parquet(f"{folder}/sales_customers.parquet")
    assert jobs.silver_customers(spark, folder).where("email_address is not null").count() > 0
    # A part that lands later and lacks a column stops every reader, also one that read the table before.
    customers.drop("email_address").write.mode("append").parquet(f"{folder}/sales_customers.parquet")
    for job in (jobs.silver_customers, jobs.gold_refresh, jobs.bronze_schema_validation):
        with pytest.raises(SchemaMismatch, match="email_address"):
            job(spark, folder)
    report = jobs.missing_column_context(spark, folder).collect()
    assert report and all(r["upstream_columns"] for r in report if r["upstream_relation"])


def test_context_shows_the_stored_shape_of_the_failing_model(spark, sf001):
    jobs.gold_dim_franchises(spark, sf001)
    shapes = {r["affected_model"]: r["model_columns"] for r in jobs.missing_column_context(spark, sf001).collect()}
    stored = {m: spark.table(f"{m.split('_')[0]}.{m}").columns for m, shape in shapes.items() if shape}
    assert stored and all(shapes[m] == columns for m, columns in stored.items())


def test_key_checks_skip_the_customer_join(spark, sf001):
    plan = jobs.referential_orphans(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_name" not in plan


def test_table_profile_counts(spark, sf001):
    import duckdb

    prof = {(r["table_name"], r["column_name"]): r for r in jobs.table_profile(spark, sf001).collect()}
    con = duckdb.connect()
    for name in DECLARED:
        path = f"{sf001}/{name}.parquet"
        total = con.sql(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
        for i, field in enumerate(declared_schema(name)):
            nulls = con.sql(f'SELECT count(*) FROM \'{path}\' WHERE "{field.name}" IS NULL').fetchall()[0][0]
            r = prof[(name, field.name)]
            assert (r["position"], r["row_count"], r["null_count"]) == (i + 1, total, nulls)


def test_no_card_number_leaks(spark, sf001):
    assert jobs.card_exposure_audit(spark, sf001).count() == 0


def test_closed_gate_writes_no_gold(spark, sf001):
    before = {d.name for d in spark.catalog.listDatabases()}
    rows = refresh.gated_refresh(spark, sf001, target="ci", schema="closed").collect()
    assert {r["layer"] for r in rows} == {"silver"}
    after = {d.name for d in spark.catalog.listDatabases()}
    assert "closed_gold" not in after and after - before <= {"closed_silver"}


def test_silver_refresh_publishes_views(spark, sf001):
    rows = jobs.silver_refresh(spark, sf001).collect()
    assert len(rows) == 16
    for name in ("silver_customers", "silver_franchises", "silver_suppliers",
                 "silver_transactions", "silver_customer_reviews"):
        assert spark.table(name).count() == getattr(jobs, name)(spark, sf001).count()


def test_namespaces_and_model_reader(spark, sf001):
    from ovenbird.sources.sinks import namespace_for

    assert namespace_for("gold", "ci", "s") == "s_gold"
    assert namespace_for("silver", "ci", "s") == "s_silver"
    assert namespace_for("gold", "dev", "s") == "gold"
    assert namespace_for("gold", "prod", "s") == "gold"
    assert namespace_for(None, "ci", "s") == "s"
    refresh.gold_refresh(spark, sf001, target="ci", schema="reader")
    stored = read_model(spark, "gold_product_performance", "gold", "ci", "reader")
    assert stored.count() == jobs.gold_product_performance(spark, sf001).count()
    jobs.silver_refresh(spark, sf001)
    with pytest.raises(Exception):
        read_model(spark, "silver_suppliers", "silver", "ci", "reader")
    view = read_model(spark, "silver_suppliers", "silver", "prod")
    assert view.count() == jobs.silver_suppliers(spark, sf001).count()
