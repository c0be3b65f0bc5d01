"""Assemble whole layers: raw tables -> silver relations -> gold tables."""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ovenbird.plans import gold, silver
from ovenbird.session import spread
from ovenbird.sources.bronze import read_source
from ovenbird.sources.schemas import declared_schema
from ovenbird.sources.sinks import namespace_for, publish_table

SILVER_MODELS = ("silver_customers", "silver_franchises", "silver_suppliers",
                 "silver_transactions", "silver_customer_reviews")
GOLD_MODELS = ("gold_dim_customers", "gold_dim_suppliers", "gold_dim_franchises",
               "gold_fact_sales", "gold_franchise_performance", "gold_customer_ltv",
               "gold_product_performance", "gold_review_sentiment")
FACT_MARTS = ("gold_franchise_performance", "gold_customer_ltv", "gold_product_performance")

# The date recency is measured from when a run pins it (the marts' checks use
# the first day after the sales period).
REPORTING_DATE = dt.date(2025, 1, 1)


SILVER_SOURCES: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "silver_customers": (silver.silver_customers, "sales_customers"),
    "silver_franchises": (silver.silver_franchises, "sales_franchises"),
    "silver_suppliers": (silver.silver_suppliers, "sales_suppliers"),
    "silver_transactions": (silver.silver_transactions, "sales_transactions"),
    "silver_customer_reviews": (silver.silver_customer_reviews, "media_customer_reviews"),
}


def silver_columns(spark: SparkSession) -> dict[str, list[str]]:
    """Columns of the silver relations, told by the declared raw schemas."""
    return {name: build(spark.createDataFrame([], declared_schema(source))).columns
            for name, (build, source) in SILVER_SOURCES.items()}


def published_columns(spark: SparkSession) -> dict[str, list[str]]:
    """Columns of every model as it is stored now; models never stored are
    left out."""
    tables = {name: f"{namespace_for(name.split('_')[0])}.{name}" for name in SILVER_MODELS + GOLD_MODELS}
    return {name: spark.table(table).columns for name, table in tables.items() if spark.catalog.tableExists(table)}


def franchise_sales(spark: SparkSession, location: str) -> DataFrame:
    """The fact's rows and columns minus the customer attributes, without
    the customer join (see ``gold.franchise_sales``)."""
    return gold.franchise_sales(
        silver.silver_transactions(read_source(spark, location, "sales_transactions")),
        silver.silver_franchises(read_source(spark, location, "sales_franchises")),
    )


class Models(Mapping):
    """Every silver and gold model over the raw tables at ``location``, built
    when it is first asked for.  A published model is read from its table by
    all that build on it."""

    def __init__(self, spark: SparkSession, location: str, as_of: dt.date | None = REPORTING_DATE):
        def raw(name: str) -> DataFrame:
            return read_source(spark, location, name)

        self._definitions: dict[str, Callable[[], DataFrame]] = {
            **{name: partial(lambda build, source: build(raw(source)), *reads) for name, reads in SILVER_SOURCES.items()},
            "gold_dim_customers": lambda: gold.gold_dim_customers(self["silver_customers"]),
            "gold_dim_suppliers": lambda: gold.gold_dim_suppliers(self["silver_suppliers"]),
            "gold_dim_franchises": lambda: gold.gold_dim_franchises(self["silver_franchises"],
                                                                    self["silver_suppliers"]),
            "gold_fact_sales": lambda: gold.gold_fact_sales(
                self["silver_transactions"], self["silver_customers"], self["silver_franchises"]),
            "gold_franchise_performance": lambda: gold.gold_franchise_performance(self.sales()),
            "gold_customer_ltv": lambda: gold.customer_ltv_from_sales(self.sales(), self["silver_customers"], as_of),
            "gold_product_performance": lambda: gold.gold_product_performance(self.sales()),
            "gold_review_sentiment": lambda: gold.gold_review_sentiment(self["silver_customer_reviews"],
                                                                        self["silver_franchises"]),
        }
        self._built: dict[str, DataFrame] = {}
        self._stored: set[str] = set()
        self._sales: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._definitions[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._definitions)

    def __len__(self) -> int:
        return len(self._definitions)

    def sales(self) -> DataFrame:
        """The fact's lines for the marts: the published fact, or the same
        lines without the customer join, which no mart needs."""
        if self._sales is None:
            self._sales = gold.franchise_sales(self["silver_transactions"], self["silver_franchises"])
        return self._sales

    def keep(self, name: str) -> None:
        """Store a relation for this run, so that all that read it clean it once."""
        if name not in self._stored:
            self._built[name] = spread(self[name])
            self._stored.add(name)

    def for_checks(self) -> Mapping[str, DataFrame]:
        """All models, with the fact's lines in place of the fact.  Joining the
        customers never adds or removes a line, so checks on keys find the same
        without a shuffle of all lines."""
        return ChainMap({"gold_fact_sales": self.sales()}, self)

    def publish(self, name: str, namespace: str) -> int:
        """Store one model as ``namespace.name``; return its row count."""
        self._built[name], rows = publish_table(self[name], namespace, name)
        self._stored.add(name)
        if name == "gold_fact_sales":
            self._sales = self._built[name]
        return rows
