"""The declared data checks of the silver and gold layers, and reports on them.

Sixteen silver checks and twenty gold checks.  The reports run a whole suite
as one Spark job: per-relation checks are fused into one aggregate, key checks
pre-aggregate before their shuffle, and only the small report reaches the
driver when it is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.labels import (RECENCY_LABELS, REPUTATION_LABELS, SENTIMENT_LABELS,
                                       VALUE_LABELS)
from ovenbird.operators.checks import (ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, UNIQUE, WARN,
                                       Check, accepted_value_violations, quality_report,
                                       relationship_violations, unique_violations)

GENDER_VALUES = ("Female", "Male", "Unknown")
BOOLEAN_VALUES = ("true", "false")


def _key_checks(model: str, column: str) -> list[Check]:
    return [Check(model, column, UNIQUE), Check(model, column, NOT_NULL)]


SILVER_CHECKS: tuple[Check, ...] = (
    *_key_checks("silver_customers", "customer_id"),
    Check("silver_customers", "gender", ACCEPTED_VALUES, values=GENDER_VALUES),
    *_key_checks("silver_franchises", "franchise_id"),
    # An unknown main supplier is reported but never blocks a refresh.
    Check("silver_franchises", "supplier_id", RELATIONSHIPS, severity=WARN,
          parent="silver_suppliers", parent_column="supplier_id"),
    *_key_checks("silver_suppliers", "supplier_id"),
    *_key_checks("silver_transactions", "transaction_id"),
    Check("silver_transactions", "has_price_mismatch", ACCEPTED_VALUES, values=BOOLEAN_VALUES),
    Check("silver_transactions", "customer_id", RELATIONSHIPS,
          parent="silver_customers", parent_column="customer_id"),
    Check("silver_transactions", "franchise_id", RELATIONSHIPS,
          parent="silver_franchises", parent_column="franchise_id"),
    *_key_checks("silver_customer_reviews", "review_id"),
    Check("silver_customer_reviews", "sentiment_bucket", ACCEPTED_VALUES, values=SENTIMENT_LABELS),
)

GOLD_CHECKS: tuple[Check, ...] = (
    *_key_checks("gold_dim_customers", "customer_id"),
    *_key_checks("gold_dim_suppliers", "supplier_id"),
    *_key_checks("gold_dim_franchises", "franchise_id"),
    *_key_checks("gold_fact_sales", "transaction_id"),
    Check("gold_fact_sales", "customer_id", RELATIONSHIPS,
          parent="gold_dim_customers", parent_column="customer_id"),
    Check("gold_fact_sales", "franchise_id", RELATIONSHIPS,
          parent="gold_dim_franchises", parent_column="franchise_id"),
    Check("gold_franchise_performance", "franchise_id", NOT_NULL),
    *_key_checks("gold_customer_ltv", "customer_id"),
    Check("gold_customer_ltv", "customer_status", ACCEPTED_VALUES, values=RECENCY_LABELS),
    Check("gold_customer_ltv", "value_segment", ACCEPTED_VALUES, values=VALUE_LABELS),
    *_key_checks("gold_product_performance", "product"),
    *_key_checks("gold_review_sentiment", "franchise_id"),
    Check("gold_review_sentiment", "reputation_tier", ACCEPTED_VALUES, values=REPUTATION_LABELS),
)

ALL_CHECKS = SILVER_CHECKS + GOLD_CHECKS


def silver_quality_report(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One row per silver check: ``model, column_name, check_name, severity,
    failures, status``."""
    return quality_report(silver, SILVER_CHECKS)


def gold_quality_report(gold: Mapping[str, DataFrame]) -> DataFrame:
    """One row per gold check, same columns as the silver report."""
    return quality_report(gold, GOLD_CHECKS)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_key_violations(models: Mapping[str, DataFrame],
                          checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Every repeated non-NULL key of every unique check: ``model,
    column_name, key_value, occurrences``."""
    repeated = unique_violations(models, [c for c in checks if c.kind == UNIQUE])
    return repeated.withColumnRenamed("value", "key_value")


def null_key_counts(models: Mapping[str, DataFrame],
                    checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """NULL and total row counts for every not_null check: ``model,
    column_name, null_rows, total_rows``.  One aggregate per relation."""
    by_model: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == NOT_NULL:
            by_model.setdefault(c.model, []).append(c.column)
    parts = []
    for model, cols in by_model.items():
        counts = models[model].agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(col).isNull()).alias(f"_n{i}") for i, col in enumerate(cols)])
        parts.append(counts.select(F.inline(F.array(*(F.struct(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            F.col(f"_n{i}").cast("long").alias("null_rows"), F.col("_total").cast("long").alias("total_rows"))
            for i, col in enumerate(cols))))))
    return _union(parts)


def accepted_value_report(models: Mapping[str, DataFrame],
                          checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Values outside each declared domain: ``model, column_name, bad_value,
    occurrences``.  Empty when the models are correct."""
    parts = []
    for c in checks:
        if c.kind != ACCEPTED_VALUES:
            continue
        v = accepted_value_violations(models[c.model], c.column, c.values)
        parts.append(v.select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                              F.col("value").alias("bad_value"),
                              F.col("occurrences").cast("long").alias("occurrences")))
    return _union(parts)


def referential_orphans(models: Mapping[str, DataFrame],
                        checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Child key values with no parent, per relationship check: ``model,
    column_name, parent_model, orphan_value, child_rows, severity``."""
    parts = []
    for c in checks:
        if c.kind != RELATIONSHIPS:
            continue
        v = relationship_violations(models[c.model], c.column, models[c.parent], c.parent_column)
        parts.append(v.select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                              F.lit(c.parent).alias("parent_model"),
                              F.col("value").cast("long").alias("orphan_value"),
                              F.col("child_rows").cast("long").alias("child_rows"),
                              F.lit(c.severity).alias("severity")))
    return _union(parts)


# Twelve or more consecutive ASCII digits: long enough to be a card number.
CARD_DIGITS_PATTERN = "[0-9]{12,}"


def card_exposure_audit(relations: Mapping[str, DataFrame],
                        pattern: str = CARD_DIGITS_PATTERN) -> DataFrame:
    """Text columns holding a run of digits long enough to be a card number:
    ``relation, column_name, hits``; clean columns are absent.  One scan per
    relation counts hits for all its text columns."""
    parts = []
    for name, df in relations.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not cols:
            continue
        counts = df.agg(*[F.count_if(F.col(c).rlike(pattern)).alias(f"_h{i}")
                          for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _h{i}" for i, c in enumerate(cols))
        parts.append(counts.select(F.lit(name).alias("relation"),
                                   F.expr(f"stack({len(cols)}, {stack}) as (column_name, hits)")))
    out = _union(parts)
    return out.select("relation", "column_name", F.col("hits").cast("long").alias("hits")) \
        .where(F.col("hits") > 0)


def mart_reconciliation(silver_transactions: DataFrame, fact: DataFrame,
                        franchise_performance: DataFrame, customer_ltv: DataFrame,
                        product_performance: DataFrame) -> DataFrame:
    """Revenue and row counts of the silver lines, the fact and the three
    sales marts, and whether each revenue equals the fact's."""
    def totals(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.sum(column).alias("total_revenue"),
                      F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("relation"), "total_revenue", "row_count")

    rows = _union([
        totals("silver_transactions", silver_transactions, "total_price"),
        totals("gold_fact_sales", fact, "total_price"),
        totals("gold_franchise_performance", franchise_performance, "total_revenue"),
        totals("gold_customer_ltv", customer_ltv, "lifetime_value"),
        totals("gold_product_performance", product_performance, "total_revenue"),
    ])
    # The five rows share one window to see the fact's total.
    fact_total = F.max(F.when(F.col("relation") == "gold_fact_sales", F.col("total_revenue"))) \
        .over(Window.partitionBy())
    return rows.select("relation", "total_revenue", "row_count",
                       F.col("total_revenue").eqNullSafe(fact_total).alias("matches_fact"))
