"""Model lineage and the context of missing-column failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.plans.gold import FACT_COLUMNS

# Which relations each model reads.
UPSTREAM: dict[str, tuple[str, ...]] = {
    "silver_customers": ("sales_customers",),
    "silver_franchises": ("sales_franchises",),
    "silver_suppliers": ("sales_suppliers",),
    "silver_transactions": ("sales_transactions",),
    "silver_customer_reviews": ("media_customer_reviews",),
    "gold_dim_customers": ("silver_customers",),
    "gold_dim_suppliers": ("silver_suppliers",),
    "gold_dim_franchises": ("silver_franchises", "silver_suppliers"),
    "gold_fact_sales": ("silver_transactions", "silver_customers", "silver_franchises"),
    "gold_franchise_performance": ("gold_fact_sales",),
    "gold_customer_ltv": ("gold_fact_sales",),
    "gold_product_performance": ("gold_fact_sales",),
    "gold_review_sentiment": ("silver_customer_reviews", "silver_franchises"),
}


def downstream(model: str) -> list[str]:
    """A model and every model that reads it, directly or through others."""
    if model not in UPSTREAM:
        raise ValueError(f"{model!r} is no model")
    found = [model]
    for name, reads in UPSTREAM.items():  # listed after what they read
        if name not in found and any(r in found for r in reads):
            found.append(name)
    return found


def _layer(relation: str) -> str:
    if relation.startswith("silver_"):
        return "silver"
    if relation.startswith("gold_"):
        return "gold"
    return "bronze"


def missing_column_context(classified: DataFrame, upstream: Mapping[str, Sequence[str]],
                           published: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per missing-column failure and upstream relation of its model:
    the relation's layer, whether it has the missing column, the column names
    it does have, and those of the failing model as it was last stored (NULL
    if never), which show a column that was only renamed.

    The lineage and schema tables are a few hundred rows and are broadcast.
    """
    spark = classified.sparkSession
    schemas = {"gold_fact_sales": list(FACT_COLUMNS), **upstream}
    lineage = spark.createDataFrame(
        [(m, up, _layer(up)) for m, ups in UPSTREAM.items() for up in ups],
        "affected_model string, upstream_relation string, upstream_layer string")
    columns = spark.createDataFrame(
        [(rel, list(cols)) for rel, cols in schemas.items()],
        "upstream_relation string, upstream_columns array<string>")
    shapes = spark.createDataFrame([(model, list(cols)) for model, cols in published.items()],
                                   "affected_model string, model_columns array<string>")
    failures = classified.where(F.col("error_type") == "missing_column").select(
        "dag_id", "run_id", "task_id", "try_number", "affected_model",
        F.col("affected_column").alias("missing_column"))
    joined = (failures.join(F.broadcast(lineage), "affected_model", "left")
              .join(F.broadcast(columns), "upstream_relation", "left")
              .join(F.broadcast(shapes), "affected_model", "left"))
    return joined.select(
        "dag_id", "run_id", "task_id", "try_number", "affected_model", "missing_column",
        "upstream_relation", "upstream_layer",
        F.when(F.col("upstream_relation").isNotNull(),
               F.coalesce(F.array_contains("upstream_columns", F.col("missing_column")),
                          F.lit(False))).alias("column_exists"),
        "upstream_columns", "model_columns")
