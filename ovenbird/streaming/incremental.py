"""Structured Streaming versions of the incremental jobs.

Every stream reads a raw table with its declared schema, applies the same
stateless model as the batch job, and appends to a Parquet sink.  The file
sink's commit log plus the query checkpoint make the output exactly-once: a
stop and restart at any point resumes from the last committed batch without
losing or repeating rows.  ``availableNow`` processes everything that has
landed and stops, which suits a scheduled refresh; a long-running deployment
uses a processing-time trigger with the same code.

The admission stream is the only stateful one: it keeps one entry per
attempt key, expired by a 48-hour event-time watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenbird.plans.silver import silver_customer_reviews, silver_transactions
from ovenbird.plans.telemetry import CLAIM_TTL_HOURS, unpack_failures, with_attempt_key
from ovenbird.session import state_dir
from ovenbird.sources.bronze import table_path
from ovenbird.sources.schemas import declared_schema
from ovenbird.sources.sinks import is_directory


def stream_source(spark: SparkSession, location: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream.  A table stored as one file is read through
    its folder with a file-name filter; a folder of part files is read
    directly, and new files landing there are picked up."""
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(location, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def run_to_sink(df: DataFrame, name: str, source: str) -> DataFrame:
    """Append a stream to its Parquet sink until the landed input is used up,
    then return the sink as a table.

    Sink and checkpoint live under the shared state folder, named after the
    job and its input.  Reading the sink honours its commit log, so only
    committed batches are visible.
    """
    spark = df.sparkSession
    base = state_dir(spark, "streams", name, source)
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True)
             .start(f"{base}/sink"))
    query.awaitTermination()
    return spark.read.schema(df.schema).parquet(f"{base}/sink")


def silver_transactions_stream(spark: SparkSession, location: str) -> DataFrame:
    """Raw till lines streamed into the silver transactions table."""
    stream = silver_transactions(stream_source(spark, location, "sales_transactions"))
    return run_to_sink(stream, "silver_transactions", location)


def silver_customer_reviews_stream(spark: SparkSession, location: str) -> DataFrame:
    """Raw reviews streamed into the silver reviews table."""
    stream = silver_customer_reviews(stream_source(spark, location, "media_customer_reviews"))
    return run_to_sink(stream, "silver_customer_reviews", location)


def failure_events_stream(spark: SparkSession, location: str) -> DataFrame:
    """Task-failure envelopes from the event bus, unpacked, one row per
    delivered row."""
    stream = unpack_failures(stream_source(spark, location, "pipeline_events"))
    return run_to_sink(stream, "failure_events", location)


def admitted_failures(events: DataFrame) -> DataFrame:
    """The streaming circuit breaker: the first failure to arrive per job,
    task and UTC day.

    State holds one entry per attempt key and is dropped once the event-time
    watermark (48 hours behind the latest event) passes it; an event that
    far behind is late and dropped too, so a key is never admitted twice.
    """
    failures = with_attempt_key(unpack_failures(events))
    return (failures.withWatermark("ts", f"{CLAIM_TTL_HOURS} hours")
            .dropDuplicatesWithinWatermark(["attempt_key"])
            .select("attempt_key", "dag_id", "task_id", "claim_day", "event_id", "ts"))


def failure_admission_stream(spark: SparkSession, location: str) -> DataFrame:
    """Admitted failures streamed to a sink, at most one per attempt key
    across restarts."""
    stream = admitted_failures(stream_source(spark, location, "pipeline_events"))
    return run_to_sink(stream, "failure_admission", location)

