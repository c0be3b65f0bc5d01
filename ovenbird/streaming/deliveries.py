"""Streams over the deliveries of failure events.

The claim stream keeps one entry per claimed job, task and day of processing,
with a timer that removes it when the claim expires.  The delivery stream joins
failures with their deliveries as both arrive; watermarks on both sides say
when a failure can have no delivery any more, and what may be forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ovenbird.functions.dates import whole_units
from ovenbird.plans.telemetry import CLAIM_TTL_HOURS, failure_events, unpack_failures, with_attempt_key
from ovenbird.sources.bronze import read_source
from ovenbird.streaming.incremental import run_to_sink, stream_source

CLAIM_MILLIS = CLAIM_TTL_HOURS * 3_600_000
CLAIMS = "attempt_key string, dag_id string, task_id string, event_id long, delivery_id long, claimed_micros long"
# How far a delivery may lie from its failure, and how late rows may land.
EARLIEST, LATEST = "1 hour", "7 days"
LATE_ROWS = "7 days"


def _claim(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first delivery to arrive makes the claim; while it is remembered, no
    other can.  Called without rows when the claim expires."""
    if state.hasTimedOut:
        state.remove()
        return
    if state.exists:
        return
    order = ["claimed_micros", "delivery_id"]
    first = pd.concat([frame.nsmallest(1, order) for frame in frames]).nsmallest(1, order)
    state.update((int(first["delivery_id"].iloc[0]),))
    state.setTimeoutTimestamp(int(first["claimed_micros"].iloc[0]) // 1000 + CLAIM_MILLIS)
    yield first[["attempt_key", "dag_id", "task_id", "event_id", "delivery_id", "claimed_micros"]]


def repair_claims(deliveries: DataFrame, failures: DataFrame) -> DataFrame:
    """One claim per job, task and UTC day on which a delivery is processed:
    ``attempt_key, dag_id, task_id, event_id, delivery_id, claimed_at,
    expires_at``.  Deliveries of anything but ``failures`` claim nothing."""
    known = failures.select("event_id", "dag_id", "task_id")
    arrived = deliveries.withWatermark("arrived_at", f"{CLAIM_TTL_HOURS} hours").join(known, "event_id")
    keyed = with_attempt_key(arrived.withColumn("ts", F.col("arrived_at"))).select(
        "attempt_key", "dag_id", "task_id", "event_id", "delivery_id", "arrived_at",
        F.unix_micros("arrived_at").alias("claimed_micros"))
    claims = keyed.groupBy("attempt_key").applyInPandasWithState(
        _claim, CLAIMS, "delivery_id long", "append", GroupStateTimeout.EventTimeTimeout)
    at = F.col("claimed_micros")
    return claims.select("attempt_key", "dag_id", "task_id", "event_id", "delivery_id", F.timestamp_micros(at).alias("claimed_at"),
                         F.timestamp_micros(at + F.lit(CLAIM_MILLIS * 1000)).alias("expires_at"))


def dispatch_claims_stream(spark: SparkSession, location: str) -> DataFrame:
    """Claims made while failure deliveries stream in, each once across
    restarts."""
    failures = failure_events(read_source(spark, location, "pipeline_events"))
    return run_to_sink(repair_claims(stream_source(spark, location, "event_deliveries"), failures), "dispatch_claims", location)


def matched_deliveries(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each failure with each of its deliveries, or once without any:
    ``event_id, dag_id, task_id, ts, delivery_id, arrived_at, delay_seconds,
    delivered``.

    A failure is reported as undelivered when both streams have moved past the
    last moment at which a delivery could match it.
    """
    failures = unpack_failures(events).withWatermark("ts", LATE_ROWS).dropDuplicates(["event_id", "ts"]) \
        .select("event_id", "dag_id", "task_id", "ts")
    arrived = deliveries.withWatermark("arrived_at", LATE_ROWS).select(F.col("event_id").alias("_event"), "delivery_id", "arrived_at")
    near = F.expr(f"event_id = _event AND arrived_at >= ts - INTERVAL {EARLIEST} AND arrived_at <= ts + INTERVAL {LATEST}")
    return failures.join(arrived, near, "left").select(
        "event_id", "dag_id", "task_id", "ts", "delivery_id", "arrived_at",
        whole_units(F.col("ts"), F.col("arrived_at"), 1).alias("delay_seconds"), F.col("delivery_id").isNotNull().alias("delivered"))


def failure_delivery_stream(spark: SparkSession, location: str) -> DataFrame:
    """Failures matched with their deliveries as both stream in."""
    stream = matched_deliveries(stream_source(spark, location, "pipeline_events"), stream_source(spark, location, "event_deliveries"))
    return run_to_sink(stream, "failure_deliveries", location)
