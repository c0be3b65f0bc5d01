"""Declarative data checks: unique, not_null, accepted_values, relationships.

Each check has a *violations* form (a DataFrame of offending values or rows)
and a *failure count* used by the suite report.  A check passes when it finds
nothing.  NULL never violates ``unique``, ``accepted_values`` or
``relationships``; it is what ``not_null`` looks for.

The suite report fuses work per relation: every ``not_null`` and
``accepted_values`` count of one relation comes from a single aggregate, the
keys of all ``unique`` checks share one shuffle, and ``relationships`` counts
aggregate by key *before* shuffling, so a hot key is pre-combined on the map
side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.operators.totals import dealt

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"

ERROR = "error"
WARN = "warn"

REPORT_SCHEMA = ("model string, column_name string, check_name string, severity string, "
                 "failures bigint, status string")


@dataclass(frozen=True)
class Check:
    """One declared check on ``model.column``."""

    model: str
    column: str
    kind: str
    severity: str = ERROR
    values: tuple[str, ...] = field(default=())
    parent: str | None = None
    parent_column: str | None = None


def as_text(c: Column) -> Column:
    """Values compared as text; booleans read ``true`` and ``false``."""
    return c.cast("string")


def unique_violations(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Non-NULL values in two or more rows, for each of some ``unique`` checks:
    ``model, column_name, value, occurrences``, values as text.

    Nearly every key is different, so counting before the shuffle would only
    fill memory.  The keys of all checks are dealt together, once.
    """
    keys = reduce(DataFrame.unionByName, [
        models[c.model].where(F.col(c.column).isNotNull()).select(F.lit(i).alias("_check"), as_text(F.col(c.column)).alias("value"))
        for i, c in enumerate(checks)])
    names = F.array(*(F.struct(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name")) for c in checks))
    return (dealt(keys, "_check", "value").groupBy("_check", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.get(names, F.col("_check")).alias("_name"), "value", "occurrences")
            .select("_name.*", "value", "occurrences"))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def accepted_value_violations(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (compared as exact text):
    ``value, occurrences``."""
    text = as_text(F.col(column))
    return (df.where(text.isNotNull() & ~text.isin(list(values)))
            .groupBy(text.alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame,
                            parent_column: str) -> DataFrame:
    """Non-NULL child keys with no equal parent key: ``value, child_rows``.

    Child keys are counted first, so the anti-join sees one row per distinct
    key instead of every child row.
    """
    keys = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull())
    return keys.join(parents, "value", "left_anti")


def _status(failures: Column, severity: Column) -> Column:
    return (F.when(failures == 0, F.lit("pass"))
            .when(severity == F.lit(WARN), F.lit("warn"))
            .otherwise(F.lit("fail")))


def _report_row(df: DataFrame, check: Check, failures: Column) -> DataFrame:
    return df.select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        failures.cast("long").alias("failures"),
    )


def _report_rows(checks: Sequence[Check]) -> Column:
    """Report rows of checks whose failures are the columns ``_f0``, ``_f1``, ..."""
    return F.array(*(F.struct(
        F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"),
        F.lit(c.severity).alias("severity"), F.col(f"_f{i}").cast("long").alias("failures"))
        for i, c in enumerate(checks)))


def quality_report(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run a suite: one row per check with ``failures`` and ``status``.

    ``failures`` counts repeated values (unique), NULL rows (not_null),
    distinct values outside the domain (accepted_values) and child rows with
    no parent (relationships).  Status is ``pass`` at 0, else ``warn`` or
    ``fail`` by severity.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        by_model.setdefault(check.model, []).append(check)

    for model, model_checks in by_model.items():
        df = models[model]
        fused = [c for c in model_checks if c.kind in (NOT_NULL, ACCEPTED_VALUES)]
        if fused:
            aggs = []
            for i, c in enumerate(fused):
                if c.kind == NOT_NULL:
                    aggs.append(F.count_if(F.col(c.column).isNull()).alias(f"_f{i}"))
                else:
                    text = as_text(F.col(c.column))
                    bad = F.when(~text.isin(list(c.values)), text)
                    aggs.append(F.count_distinct(bad).alias(f"_f{i}"))
            parts.append(df.agg(*aggs).select(F.inline(_report_rows(fused))))
        for c in model_checks:
            if c.kind == RELATIONSHIPS:
                v = relationship_violations(df, c.column, models[c.parent], c.parent_column)
                parts.append(_report_row(v.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("_f")),
                                         c, F.col("_f")))
            elif c.kind not in (UNIQUE, NOT_NULL, ACCEPTED_VALUES):
                raise ValueError(f"unknown check kind {c.kind!r}")

    unique = [c for c in checks if c.kind == UNIQUE]
    if unique:
        # One row of counts, so that checks without repeated values are there too.
        repeated = unique_violations(models, unique).agg(*(
            F.count_if((F.col("model") == c.model) & (F.col("column_name") == c.column)).alias(f"_f{i}") for i, c in enumerate(unique)))
        parts.append(repeated.select(F.inline(_report_rows(unique))))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("failures"), F.col("severity")))
