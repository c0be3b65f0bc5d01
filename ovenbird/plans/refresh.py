"""The daily refresh: validate sources, publish silver, gate, write gold.

``gated_refresh`` is the pipeline's quality gate as one driver program: silver
relations are stored and checked; gold is written only when no error-level
check fails, and checked as written.  Every model is stored once, and what
builds on it reads the stored table.

A trial build does the same into namespaces of its own, for all models or for
one changed model and everything downstream of it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators.checks import ERROR, REPORT_SCHEMA, quality_report
from ovenbird.plans.layers import FACT_MARTS, GOLD_MODELS, REPORTING_DATE, SILVER_MODELS, Models
from ovenbird.plans.lineage import UPSTREAM, downstream
from ovenbird.plans.quality import GOLD_CHECKS, SILVER_CHECKS
from ovenbird.sources.bronze import validate_sources
from ovenbird.sources.sinks import ISOLATED_TARGET, namespace_for, publish_view

SILVER_SOURCES = ("sales_customers", "sales_franchises", "sales_suppliers",
                  "sales_transactions", "media_customer_reviews")
LAYERED_SCHEMA = f"layer string, {REPORT_SCHEMA}"
ROW_COUNT_SCHEMA = "table_name string, row_count bigint"
DEFAULT_SCHEMA = "analytics"
ALL_MODELS = SILVER_MODELS + GOLD_MODELS

log = logging.getLogger(__name__)


def _publish(models: Models, names: Collection[str], namespace: str, parallelism: int = 4) -> dict[str, int]:
    """Store independent models side by side; return the rows of each."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = [(name, pool.submit(models.publish, name, namespace)) for name in names]
        return {name: rows.result() for name, rows in found}


def _checked(models: Models, checks: tuple, selected: Collection[str]) -> list:
    chosen = [c for c in checks if c.model in selected]
    return quality_report(models.for_checks(), chosen).collect() if chosen else []


def publish_silver(models: Models, target: str, schema: str, selected: Collection[str] = SILVER_MODELS) -> None:
    """Store the selected silver relations in the target's namespace.
    Production ones can also be read by name alone in this session."""
    names = [name for name in SILVER_MODELS if name in selected]
    for name in names:
        models[name]  # built here, so that no two threads build the same one
    _publish(models, names, namespace_for("silver", target, schema))
    if target != ISOLATED_TARGET:
        for name in names:
            publish_view(models[name], name)


def publish_gold(models: Models, target: str, schema: str, selected: Collection[str] = GOLD_MODELS) -> dict[str, int]:
    """Replace the selected gold tables in full: dimensions, fact and reviews
    first, then the marts that read the stored fact."""
    counts: dict[str, int] = {}
    for name in SILVER_MODELS:
        if sum(name in UPSTREAM[model] for model in selected) > 1:
            models.keep(name)
    for wave in ([m for m in GOLD_MODELS if m not in FACT_MARTS], FACT_MARTS):
        names = [name for name in wave if name in selected]
        for name in names:
            models[name]
        counts |= _publish(models, names, namespace_for("gold", target, schema))
    return counts


def silver_refresh(spark: SparkSession, location: str, target: str = "prod",
                   schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Validate the raw schemas, store the five silver relations and return
    the sixteen silver check results."""
    validate_sources(spark, location, SILVER_SOURCES)
    models = Models(spark, location)
    publish_silver(models, target, schema)
    return quality_report(models, SILVER_CHECKS)


def gold_refresh(spark: SparkSession, location: str, as_of: dt.date | None = REPORTING_DATE,
                 target: str = "prod", schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Rebuild and write all eight gold tables, check them, and return one
    row per table with the number of rows written.  A failing gold check does
    not undo the writes."""
    models = Models(spark, location, as_of)
    counts = publish_gold(models, target, schema)
    for row in _checked(models, GOLD_CHECKS, GOLD_MODELS):
        if row["status"] == "fail":
            log.warning("gold check failed: %s.%s %s, %s", *row[:3], row["failures"])
    return spark.createDataFrame([(name, counts[name]) for name in GOLD_MODELS], ROW_COUNT_SCHEMA)


def gate_is_open(silver_rows: list) -> bool:
    """Gold may be written when no error-level silver check fails."""
    return not any(r["severity"] == ERROR and r["status"] == "fail" for r in silver_rows)


def gated_refresh(spark: SparkSession, location: str, as_of: dt.date | None = REPORTING_DATE,
                  target: str = "prod", schema: str = DEFAULT_SCHEMA,
                  selected: Collection[str] = ALL_MODELS) -> DataFrame:
    """Clean, check silver, write gold only through an open gate, check gold.

    Only ``selected`` models are stored and checked.  Returns the silver check
    rows (``layer = 'silver'``) and, when gold was written, the gold check
    rows (``layer = 'gold'``).  Warnings never block.
    """
    validate_sources(spark, location, SILVER_SOURCES)
    models = Models(spark, location, as_of)
    publish_silver(models, target, schema, selected)
    silver_rows = _checked(models, SILVER_CHECKS, selected)
    rows = [("silver", *r) for r in silver_rows]
    if gate_is_open(silver_rows):
        publish_gold(models, target, schema, selected)
        rows += [("gold", *r) for r in _checked(models, GOLD_CHECKS, selected)]
    return spark.createDataFrame(rows, LAYERED_SCHEMA)


def ci_trial_build(spark: SparkSession, location: str, as_of: dt.date | None = REPORTING_DATE,
                   schema: str = DEFAULT_SCHEMA, model: str | None = None) -> DataFrame:
    """A trial build on real inputs into ``<schema>_silver`` and
    ``<schema>_gold``, of all models or of ``model`` and what reads it.
    Production is untouched; whether the build passed is logged."""
    selected = ALL_MODELS if model is None else downstream(model)
    report = gated_refresh(spark, location, as_of, ISOLATED_TARGET, schema, selected)
    log.warning("trial build of %s %s", model or "all models", "passed" if report_passed(report) else "failed")
    return report


def report_passed(report: DataFrame) -> bool:
    """Whether a whole build passed (no failing check)."""
    return report.where("status = 'fail'").isEmpty()
