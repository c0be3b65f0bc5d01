"""Refresh telemetry: failure events, the daily circuit breaker, task-log
tails, failure classification and repair-change risk.

The source systems deliver these one event, log or diff at a time; here each
is a table (or a stream, see ``ovenbird.streaming``) processed with joins,
aggregates and windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.dates import iso_day, utc_date, whole_units
from ovenbird.operators.joins import fits_broadcast
from ovenbird.operators.tails import ATTEMPT_KEYS, tail_lines
from ovenbird.session import spread

# Envelope of a task failure on the event bus.
FAILURE_SOURCE = "airflow.dbt"
FAILURE_DETAIL_TYPE = "DbtTaskFailed"

# How long a claim on an attempt key lasts.
CLAIM_TTL_HOURS = 48

# The thirteen models a failure can name.
MODEL_NAMES = (
    "silver_customers", "silver_franchises", "silver_suppliers", "silver_transactions",
    "silver_customer_reviews", "gold_dim_customers", "gold_dim_suppliers",
    "gold_dim_franchises", "gold_fact_sales", "gold_franchise_performance",
    "gold_customer_ltv", "gold_product_performance", "gold_review_sentiment",
)

# Error types, the log markers that identify them, and which ones a repair
# may fix automatically.  Bad data must never be routed to a code fix, so the
# data-quality rule is tested first.
DATA_QUALITY_MARKER = "Failure in test "
MISSING_COLUMN_MARKERS = ("cannot be resolved", "UNRESOLVED_COLUMN")
MISSING_COLUMN_MODEL_MARKER = " in model "
COMPILE_ERROR_MARKER = "Compilation Error"
FIXABLE_TYPES = ("missing_column", "compile_error")


# --------------------------------------------------------------------------
# Failure events
# --------------------------------------------------------------------------

def _json_kind(doc: Column, path: str) -> Column:
    """The JSON type at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``...),
    NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def _parsed(events: DataFrame) -> DataFrame:
    doc = F.try_parse_json(F.col("detail"))
    dag_kind, task_kind = _json_kind(doc, "$.dag_id"), _json_kind(doc, "$.task_id")
    dag_id = F.try_variant_get(doc, "$.dag_id", "string")
    task_id = F.try_variant_get(doc, "$.task_id", "string")
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False))
    ids_ok = (F.coalesce(dag_kind == "STRING", F.lit(False)) & (dag_id != "")
              & F.coalesce(task_kind == "STRING", F.lit(False)) & (task_id != ""))
    reason = (F.when(~F.col("source").eqNullSafe(F.lit(FAILURE_SOURCE)), F.lit("other_source"))
              .when(~F.col("detail_type").eqNullSafe(F.lit(FAILURE_DETAIL_TYPE)),
                    F.lit("other_detail_type"))
              .when(~is_object, F.lit("malformed_detail"))
              .when(~F.coalesce(ids_ok, F.lit(False)), F.lit("missing_ids")))
    try_number = F.when(_json_kind(doc, "$.try_number") == "BIGINT",
                        F.try_variant_get(doc, "$.try_number", "int"))
    log_url = F.when(_json_kind(doc, "$.log_url") == "STRING",
                     F.try_variant_get(doc, "$.log_url", "string"))
    return events.select(
        "event_id", "ts", "source", "detail_type", "detail",
        reason.alias("_reject_reason"),
        dag_id.alias("dag_id"), task_id.alias("task_id"),
        F.try_variant_get(doc, "$.run_id", "string").alias("run_id"),
        F.coalesce(try_number, F.lit(1)).alias("try_number"),
        F.coalesce(log_url, F.lit("")).alias("log_url"),
    )


def unpack_failures(events: DataFrame) -> DataFrame:
    """Task-failure envelopes with their payload unpacked, one row per
    delivered row (stateless, so it also runs on a stream)."""
    return (_parsed(events).where(F.col("_reject_reason").isNull())
            .select("event_id", "ts", "dag_id", "task_id", "run_id", "try_number", "log_url"))


def failure_events(events: DataFrame) -> DataFrame:
    """One row per failure event: ``event_id, ts, dag_id, task_id, run_id,
    try_number, log_url``.  Copies of an event are identical, so any one
    stands for it."""
    return unpack_failures(events).dropDuplicates(["event_id"])


def rejected_events(events: DataFrame) -> DataFrame:
    """Bus events the failure path does not accept, once per event, with the
    first reason that applies."""
    return (_parsed(events).where(F.col("_reject_reason").isNotNull())
            .dropDuplicates(["event_id"])
            .select("event_id", "ts", "source", "detail_type", "detail",
                    F.col("_reject_reason").alias("reason")))


# --------------------------------------------------------------------------
# Daily circuit breaker
# --------------------------------------------------------------------------

def with_attempt_key(failures: DataFrame) -> DataFrame:
    """Add ``claim_day`` (UTC date of ``ts``) and ``attempt_key``
    (``dag#task#yyyy-MM-dd``)."""
    day = utc_date(F.col("ts"))
    return failures.withColumn("claim_day", day).withColumn(
        "attempt_key", F.concat_ws("#", F.col("dag_id"), F.col("task_id"), iso_day(day)))


def first_claims(failures: DataFrame) -> DataFrame:
    """The claiming event of every attempt key: earliest ``ts``, then
    smallest ``event_id``.

    A min-aggregate, so a key with millions of events is reduced on the map
    side before its shuffle.
    """
    keyed = with_attempt_key(failures)
    first = keyed.groupBy("attempt_key").agg(
        F.min(F.struct("ts", "event_id", "dag_id", "task_id", "claim_day")).alias("_first"))
    return first.select("attempt_key", "_first.dag_id", "_first.task_id", "_first.claim_day",
                        "_first.event_id", "_first.ts")


def label_admissions(failures: DataFrame) -> DataFrame:
    """All failure columns plus ``claim_day``, ``attempt_key`` and
    ``admitted``.

    Winners are joined back on ``event_id`` rather than on the attempt key, so
    a key with a huge burst of events does not pile into one task.
    """
    keyed = with_attempt_key(failures)
    winners = first_claims(failures).select(F.col("event_id").alias("_winner"))
    return (keyed.join(winners, keyed["event_id"] == winners["_winner"], "left")
            .withColumn("admitted", F.col("_winner").isNotNull()).drop("_winner"))


def first_per_day(failures: DataFrame) -> DataFrame:
    """Label every failure event ``admitted`` (first of its job, task and UTC
    day) or suppressed."""
    return label_admissions(failures).select(
        "event_id", "ts", "dag_id", "task_id", "claim_day", "attempt_key", "admitted")


def claims_ledger_rows(failures: DataFrame) -> DataFrame:
    """Ledger rows for the claims in ``failures``: ``attempt_key, dag_id,
    task_id, claim_day, event_id, claimed_at, expires_at``."""
    return first_claims(failures).select(
        "attempt_key", "dag_id", "task_id", "claim_day", "event_id",
        F.col("ts").alias("claimed_at"),
        (F.col("ts") + F.expr(f"INTERVAL {CLAIM_TTL_HOURS} HOURS")).alias("expires_at"))


def admission_daily_summary(labelled: DataFrame) -> DataFrame:
    """Failures seen, admitted and suppressed per UTC day."""
    return labelled.groupBy("claim_day").agg(
        F.count(F.lit(1)).alias("failure_events"),
        F.count_if(F.col("admitted")).alias("admitted"),
        F.count_if(~F.col("admitted")).alias("suppressed"),
        F.count_distinct("dag_id", "task_id").alias("distinct_tasks"),
    )


ALREADY_CLAIMED = "circuit_breaker_already_claimed"


def dispatch_replay(failures: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries of failure events, replayed in the order they arrived.

    The breaker claims by the day of processing: the first delivery of a job,
    task and UTC day of arrival starts a repair, and later ones name the claim
    as their reason.  An event delivered on two days can start two.
    """
    events = failures.select("event_id", "dag_id", "task_id", F.col("ts").alias("_failed_at"))
    arrived = deliveries.join(events, "event_id").select(
        F.col("delivery_id").alias("event_id"), F.col("arrived_at").alias("ts"), "dag_id", "task_id",
        F.col("event_id").alias("_event"), "_failed_at")
    return label_admissions(arrived).select(
        F.col("event_id").alias("delivery_id"), F.col("_event").alias("event_id"), "dag_id", "task_id",
        F.col("ts").alias("arrived_at"), "attempt_key", F.col("admitted").alias("started"),
        F.when(~F.col("admitted"), F.lit(ALREADY_CLAIMED)).alias("reason"),
        whole_units(F.col("_failed_at"), F.col("ts"), 1).alias("delay_seconds"))


def failed_after_retry(failures: DataFrame) -> DataFrame:
    """Task runs whose automatic retry failed too (``exhausted``)."""
    return (failures.where(F.col("run_id").isNotNull())
            .groupBy("dag_id", "task_id", "run_id")
            .agg(F.count_distinct("try_number").alias("tries_failed"),
                 F.max("try_number").alias("last_try"),
                 F.min("ts").alias("first_failure_ts"),
                 F.max("ts").alias("last_failure_ts"))
            .withColumn("exhausted", F.col("last_try") >= 2))


# --------------------------------------------------------------------------
# Log tails and classification
# --------------------------------------------------------------------------

def log_tail(lines: DataFrame, n: int = 300) -> DataFrame:
    """The last ``n`` lines of every attempt's log, joined in line order:
    ``dag_id, run_id, task_id, try_number, tail_text, line_count,
    first_line_no, last_line_no, total_lines``."""
    tails = tail_lines(lines, n)
    totals = lines.groupBy(*ATTEMPT_KEYS).agg(F.count_distinct("line_no").alias("total_lines"))
    return tails.join(totals, list(ATTEMPT_KEYS)).select(
        *ATTEMPT_KEYS,
        F.array_join(F.col("tail.message"), "\n").alias("tail_text"),
        F.size("tail").alias("line_count"),
        F.element_at("tail", 1)["line_no"].alias("first_line_no"),
        F.element_at("tail", -1)["line_no"].alias("last_line_no"),
        "total_lines",
    )


def task_output_tail(lines: DataFrame, n: int = 200) -> DataFrame:
    """The last ``n`` lines of each attempt's log as the task prints them."""
    return tail_lines(lines, n).select(
        *ATTEMPT_KEYS, F.array_join(F.col("tail.message"), "\n").alias("tail_text"),
        F.size("tail").alias("line_count"))


def _contains_any(text: Column, markers: Sequence[str]) -> Column:
    cond = None
    for m in markers:
        c = F.contains(text, F.lit(m))
        cond = c if cond is None else cond | c
    return cond


def _first_line(tail: Column, cond) -> Column:
    """Message of the lowest-numbered tail line satisfying ``cond``."""
    return F.try_element_at(F.filter(tail, lambda x: cond(x["message"])), F.lit(1))["message"]


def named_model(line: Column, names: Sequence[str] = MODEL_NAMES) -> Column:
    """The leftmost model name in ``line``, the longest on a tie; NULL if
    none occurs."""
    hits = [F.when(F.instr(line, n) > 0,
                   F.struct(F.instr(line, n).alias("pos"), F.lit(-len(n)).alias("neg_len"),
                            F.lit(n).alias("name")))
            for n in names]
    return F.array_min(F.array(*hits))["name"]


def classify_tails(tails: DataFrame) -> DataFrame:
    """Classify attempts from their tail lines (an array of
    ``struct<line_no, message>`` in line order)."""
    tail = F.col("tail")

    def is_dq(m: Column) -> Column:
        return F.contains(m, F.lit(DATA_QUALITY_MARKER))

    def is_mc(m: Column) -> Column:
        return _contains_any(m, MISSING_COLUMN_MARKERS)

    def is_ce(m: Column) -> Column:
        return F.contains(m, F.lit(COMPILE_ERROR_MARKER))

    def any_line(cond) -> Column:
        return F.exists(tail, lambda x: cond(x["message"]))

    error_type = (F.when(any_line(is_dq), F.lit("data_quality"))
                  .when(any_line(is_mc), F.lit("missing_column"))
                  .when(any_line(is_ce), F.lit("compile_error"))
                  .otherwise(F.lit("unknown")))
    model_line = (F.when(F.col("error_type") == "data_quality", _first_line(tail, is_dq))
                  .when(F.col("error_type") == "missing_column",
                        _first_line(tail, lambda m: F.contains(m, F.lit(MISSING_COLUMN_MODEL_MARKER))))
                  .when(F.col("error_type") == "compile_error", _first_line(tail, is_ce)))
    unresolved = _first_line(tail, lambda m: F.contains(m, F.lit("cannot be resolved")))
    # The text between the line's first two backticks, when it has two.
    backticked = F.when(F.regexp_like(unresolved, F.lit(r"^[^`]*`[^`]*`")),
                        F.regexp_extract(unresolved, r"^[^`]*`([^`]*)`", 1))
    # For a failed not_null test: the text after "not_null_<model>_" up to
    # the next space.
    dq_prefix = F.concat(F.lit("not_null_"), F.col("affected_model"), F.lit("_"))
    after = F.expr("substr(_model_line, instr(_model_line, concat('not_null_', affected_model, '_'))"
                   " + length(concat('not_null_', affected_model, '_')))")
    dq_column = F.when(F.contains(F.col("_model_line"), dq_prefix),
                       F.substring_index(after, " ", 1))
    return (tails.withColumn("error_type", error_type)
            .withColumn("_model_line", model_line)
            .withColumn("affected_model", named_model(F.col("_model_line")))
            .withColumn("affected_column",
                        F.when(F.col("error_type") == "missing_column", backticked)
                        .when(F.col("error_type") == "data_quality", dq_column))
            .withColumn("fixable", F.col("error_type").isin(list(FIXABLE_TYPES)))
            .drop("_model_line"))


def classify_failures(lines: DataFrame, n: int = 300) -> DataFrame:
    """Label each attempt's log ``missing_column``, ``compile_error``,
    ``data_quality`` or ``unknown`` and name the model and column involved."""
    return classify_tails(tail_lines(lines, n)).select(
        *ATTEMPT_KEYS, "error_type", "affected_model", "affected_column", "fixable")


def model_failure_hotspots(classified: DataFrame) -> DataFrame:
    """How often each model fails, per error type, ranked within the type."""
    counts = (classified.where(F.col("affected_model").isNotNull())
              .groupBy("affected_model", "error_type")
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.count_distinct("dag_id", "task_id", "run_id").alias("runs"),
                   F.count_distinct("dag_id").alias("dags")))
    w = Window.partitionBy("error_type").orderBy(F.col("attempts").desc())
    return counts.withColumn("rank_in_type", F.rank().over(w))


def lines_of(attempts: DataFrame, lines: DataFrame) -> DataFrame:
    """The log lines of the given attempts only."""
    keys = attempts.select(*ATTEMPT_KEYS).distinct()
    return lines.join(F.broadcast(keys) if fits_broadcast(keys) else keys, list(ATTEMPT_KEYS), "left_semi")


def failure_triage(failures: DataFrame, lines: DataFrame, n: int = 300) -> DataFrame:
    """Admitted failures with their log tail size and diagnosis.

    Without a log the diagnosis is ``unknown``, not fixable.
    """
    admitted = label_admissions(failures).where(F.col("admitted")).select(
        "event_id", "attempt_key", *ATTEMPT_KEYS)
    admitted = spread(admitted)
    diagnosis = classify_tails(tail_lines(lines_of(admitted, lines), n)).select(
        *ATTEMPT_KEYS, F.size("tail").alias("tail_lines"), "error_type", "affected_model",
        "affected_column", "fixable", F.lit(True).alias("has_log"))
    joined = admitted.join(diagnosis, list(ATTEMPT_KEYS), "left")
    return joined.select(
        "event_id", "attempt_key", "dag_id", "task_id", "run_id", "try_number",
        F.coalesce(F.col("has_log"), F.lit(False)).alias("has_log"),
        F.coalesce(F.col("tail_lines"), F.lit(0)).alias("tail_lines"),
        F.coalesce(F.col("error_type"), F.lit("unknown")).alias("error_type"),
        "affected_model", "affected_column",
        F.coalesce(F.col("fixable"), F.lit(False)).alias("fixable"))


# --------------------------------------------------------------------------
# Repair-change risk
# --------------------------------------------------------------------------

# Auto-merge allow-list of a repair change.
MAX_FILES = 2
MAX_LINES = 80
ALLOWED_PATH_PREFIX = "models/"
RISK_REASONS = ("too_many_files", "too_many_lines", "error_type_not_allowed", "disallowed_paths")


def change_risk(files: DataFrame, max_files: int = MAX_FILES, max_lines: int = MAX_LINES,
                allowed_types: Sequence[str] = FIXABLE_TYPES,
                allowed_prefixes: Sequence[str] = (ALLOWED_PATH_PREFIX,)) -> DataFrame:
    """Score every change set: ``low_risk`` only inside the allow-list,
    otherwise ``needs_review`` with each failed rule listed in order."""
    lines = F.coalesce(F.col("added"), F.lit(0)) + F.coalesce(F.col("removed"), F.lit(0))
    allowed_path = None
    for p in allowed_prefixes:
        c = F.startswith(F.col("path"), F.lit(p))
        allowed_path = c if allowed_path is None else allowed_path | c
    per_file = files.dropDuplicates(["change_id", "path"])
    scored = per_file.groupBy("change_id").agg(
        F.count_distinct("path").alias("files_changed"),
        F.sum(lines).alias("lines_changed"),
        F.min("error_type").alias("error_type"),
        F.bool_or(~F.coalesce(allowed_path, F.lit(False))).alias("_bad_path"),
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("files_changed") > max_files, F.lit(RISK_REASONS[0])),
        F.when(F.col("lines_changed") > max_lines, F.lit(RISK_REASONS[1])),
        F.when(~F.coalesce(F.col("error_type").isin(list(allowed_types)), F.lit(False)),
               F.lit(RISK_REASONS[2])),
        F.when(F.col("_bad_path"), F.lit(RISK_REASONS[3])),
    ))
    return scored.select(
        "change_id", "files_changed", "lines_changed", "error_type",
        F.when(F.size(reasons) == 0, F.lit("low_risk")).otherwise(F.lit("needs_review"))
        .alias("risk_level"),
        reasons.alias("reasons"))


def change_risk_summary(risk: DataFrame) -> DataFrame:
    """Change sets, files and lines per error type and risk level."""
    return risk.groupBy("error_type", "risk_level").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum("files_changed").alias("total_files"),
        F.sum("lines_changed").alias("total_lines"),
    ).withColumn("avg_lines", F.col("total_lines").cast("double") / F.col("changes"))


# --------------------------------------------------------------------------
# Repair follow-up
# --------------------------------------------------------------------------

def next_failures(failures: DataFrame) -> DataFrame:
    """The last failure of every run, and the first later one of its job and
    task: ``dag_id, task_id, run_id, repaired_failure_ts`` and ``next``, a
    ``struct<ts, event_id, run_id, try_number>``.

    A failure after a run's last one belongs to another run.  It is looked for
    within the same UTC day, then among the first failures of later days, so a
    task that fails all the time is split by day.
    """
    task = ["dag_id", "task_id"]
    dated = failures.where(F.col("run_id").isNotNull()).select(
        *task, "run_id", "ts", utc_date(F.col("ts")).alias("_day"),
        F.struct("ts", "event_id", "run_id", "try_number").alias("_failure"))
    # Latest first, so that the frame of later failures only ever grows.
    later = (Window.partitionBy(*task, "_day").orderBy(-F.unix_micros("ts"))
             .rangeBetween(Window.unboundedPreceding, -1))
    runs = (dated.withColumn("_same_day", F.min("_failure").over(later))
            .groupBy(*task, "run_id")
            .agg(F.max_by(F.struct("ts", "_day", "_same_day"), "ts").alias("_last")))
    days = dated.groupBy(*task, "_day").agg(F.min("_failure").alias("_first"))
    days = days.select(*task, "_day", F.lead("_first").over(
        Window.partitionBy(*task).orderBy("_day")).alias("_later_day"))
    return (runs.select(*task, "run_id", "_last.*").join(days, [*task, "_day"])
            .select(*task, "run_id", F.col("ts").alias("repaired_failure_ts"),
                    F.coalesce("_same_day", "_later_day").alias("next")))


def repair_outcomes(changes: DataFrame, failures: DataFrame, lines: DataFrame, n: int = 300) -> DataFrame:
    """Every repair change and repaired run, with the next failure of its job
    and task, and whether that one has the same error (``recurred``)."""
    run = ["dag_id", "task_id", "run_id"]
    repaired = changes.groupBy("change_id", *run).agg(F.min("error_type").alias("error_type"))
    followed = spread(repaired.join(next_failures(failures), run, "left").select(
        "change_id", *run, "error_type", "repaired_failure_ts", F.col("next.run_id").alias("next_run_id"),
        F.col("next.ts").alias("next_failure_ts"), F.col("next.try_number").alias("_next_try")))
    attempts = followed.where(F.col("next_run_id").isNotNull()).select(
        "dag_id", F.col("next_run_id").alias("run_id"), "task_id", F.col("_next_try").alias("try_number"))
    diagnosis = classify_failures(lines_of(attempts, lines), n).select(
        "dag_id", "task_id", F.col("run_id").alias("next_run_id"), F.col("try_number").alias("_next_try"),
        F.col("error_type").alias("next_error_type"))
    return followed.join(diagnosis, ["dag_id", "task_id", "next_run_id", "_next_try"], "left").select(
        "change_id", *run, "error_type", "repaired_failure_ts", "next_run_id", "next_failure_ts",
        "next_error_type",
        F.coalesce(F.col("next_error_type") == F.col("error_type"), F.lit(False)).alias("recurred"))
