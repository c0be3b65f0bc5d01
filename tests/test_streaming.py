"""Streams resume after a stop without losing or repeating rows, and end
equal to the batch jobs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ovenbird import jobs
from ovenbird.sources.schemas import declared_schema
from ovenbird.streaming import incremental


def land_in_parts(spark, source, target, name, parts):
    """Copy a raw table into ``parts`` files; returns the file paths."""
    import glob
    import os
    import shutil

    staging = f"{target}/_staging_{name}"
    # Contiguous slices in row (arrival) order, one file per slice.
    (spark.read.schema(declared_schema(name)).parquet(f"{source}/{name}.parquet")
     .withColumn("_pos", F.monotonically_increasing_id())
     .repartitionByRange(parts, "_pos").sortWithinPartitions("_pos").drop("_pos")
     .write.parquet(staging))
    files = sorted(glob.glob(f"{staging}/part-*.parquet"))
    os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
    return files, lambda chunk: [shutil.copy(f, f"{target}/{name}.parquet/") for f in chunk]


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_transactions_stream_resumes_exactly_once(spark, sf001, tmp_path):
    target = str(tmp_path / "landing")
    files, land = land_in_parts(spark, sf001, target, "sales_transactions", 4)
    land(files[:2])
    first = incremental.silver_transactions_stream(spark, target)
    partial = first.count()
    land(files[2:])
    second = incremental.silver_transactions_stream(spark, target)
    again = incremental.silver_transactions_stream(spark, target)
    batch = jobs.silver_transactions(spark, sf001)
    assert 0 < partial < batch.count()
    assert rows_of(second) == rows_of(batch)
    assert rows_of(again) == rows_of(batch)


def test_review_and_event_streams_equal_batch(spark, sf001, tmp_path):
    target = str(tmp_path / "landing")
    for name in ("media_customer_reviews", "pipeline_events"):
        files, land = land_in_parts(spark, sf001, target, name, 3)
        land(files)
    reviews = incremental.silver_customer_reviews_stream(spark, target)
    assert rows_of(reviews) == rows_of(jobs.silver_customer_reviews(spark, sf001))
    events = incremental.failure_events_stream(spark, target)
    from ovenbird.plans.telemetry import unpack_failures
    raw = spark.read.parquet(f"{sf001}/pipeline_events.parquet")
    assert rows_of(events) == rows_of(unpack_failures(raw))


def test_admission_stream_admits_each_key_once(spark, sf001, tmp_path):
    target = str(tmp_path / "landing")
    files, land = land_in_parts(spark, sf001, target, "pipeline_events", 3)
    land(files[:1])
    incremental.failure_admission_stream(spark, target)
    land(files[1:])
    out = incremental.failure_admission_stream(spark, target)
    again = incremental.failure_admission_stream(spark, target)
    keys = [r["attempt_key"] for r in out.collect()]
    assert len(keys) == len(set(keys))
    assert rows_of(again) == rows_of(out)
    ledger = {r["attempt_key"] for r in jobs.first_per_day(spark, sf001)
              .where(F.col("admitted")).collect()}
    assert set(keys) <= ledger
    # A key may be missing only if every one of its events in the second
    # batch was more than 48 hours behind the first batch's latest event.
    from ovenbird.plans.telemetry import unpack_failures, with_attempt_key
    first = with_attempt_key(unpack_failures(spark.read.parquet(files[0])))
    latest = first.agg(F.max("ts")).first()[0]
    rest = with_attempt_key(unpack_failures(spark.read.parquet(*files[1:])))
    on_time = {r["attempt_key"] for r in first.collect()} | {
        r["attempt_key"] for r in rest.where(
            F.col("ts") > F.lit(latest) - F.expr("INTERVAL 48 HOURS")).collect()}
    assert on_time <= set(keys)
