"""Gold models: the sales star schema and its marts.

``gold_fact_sales`` is the one wide join; every mart aggregates the fact.
Joins are left outer so no sale is lost to a missing dimension row.  The
franchise dimension is small by nature (one row per shop) and is broadcast
once its size has been checked; customers are stored and then joined with a
shuffle, so AQE can split a hot customer key (the walk-in account).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.arithmetic import round_ratio
from ovenbird.functions.dates import utc_month_start
from ovenbird.functions.labels import recency_status, reputation_tier, value_segment
from ovenbird.functions.ratings import rating_tenths
from ovenbird.operators.joins import join_dimension
from ovenbird.operators.ranking import global_rank, rank_within, share_of_total, top_n_per_group
from ovenbird.operators.totals import group_totals
from ovenbird.session import checkpointed, spread


def gold_dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension without street address or loyalty score."""
    return customers.select(
        "customer_id", "full_name", "first_name", "last_name", "email_address", "phone_number",
        "city", "state", "country", "continent", "postal_zip_code", "gender")


def gold_dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Supplier dimension with approval flag and location."""
    return suppliers.select(
        "supplier_id", "supplier_name", "ingredient", "continent", "city", "district",
        "supplier_size", "is_approved", "latitude", "longitude")


def gold_dim_franchises(franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Franchises with their main supplier; an unknown supplier leaves the
    supplier columns (its ID included) NULL."""
    s = suppliers.select(
        F.col("supplier_id").alias("_sid"), "supplier_name",
        F.col("ingredient").alias("primary_ingredient"),
        F.col("is_approved").alias("supplier_is_approved"))
    joined = join_dimension(franchises, s, F.col("supplier_id") == F.col("_sid"))
    return joined.select(
        "franchise_id", "franchise_name", "city", "district", "zipcode", "country",
        "franchise_size", "latitude", "longitude", F.col("_sid").alias("supplier_id"),
        "supplier_name", "primary_ingredient", "supplier_is_approved")


FACT_COLUMNS = (
    "transaction_id", "transaction_date", "transaction_ts", "customer_id", "customer_name",
    "customer_country", "franchise_id", "franchise_name", "franchise_city", "franchise_country",
    "product", "quantity", "unit_price", "total_price", "payment_method", "has_price_mismatch",
)


CUSTOMER_ATTRIBUTES = ("customer_name", "customer_country")
SALES_COLUMNS = tuple(c for c in FACT_COLUMNS if c not in CUSTOMER_ATTRIBUTES)


def franchise_sales(transactions: DataFrame, franchises: DataFrame) -> DataFrame:
    """Till lines with franchise attributes: the fact without its customer
    attributes.

    Customers are unique per ID, so joining them never adds or removes a
    row.  Marts that use no customer attribute read these lines and skip the
    customer join, which at scale is a full shuffle of the till lines.
    """
    f = franchises.select(F.col("franchise_id").alias("_fid"), "franchise_name",
                          F.col("city").alias("franchise_city"),
                          F.col("country").alias("franchise_country"))
    t = transactions.drop("card_number_masked")
    return join_dimension(t, f, F.col("franchise_id") == F.col("_fid")).select(*SALES_COLUMNS)


def gold_fact_sales(transactions: DataFrame, customers: DataFrame,
                    franchises: DataFrame) -> DataFrame:
    """Line-item fact with customer and franchise attributes.

    Customers are unique per ID, so that join never multiplies rows; a
    franchise ID that repeats in the franchise feed yields one fact row per
    franchise row.  The masked card number is left out.

    The customers are stored first.  Their deduplication partitions them by
    ID, and a join that relied on it could not split the walk-in account.
    """
    c = spread(customers.select(F.col("customer_id").alias("_cid"),
                         F.col("full_name").alias("customer_name"),
                         F.col("country").alias("customer_country")))
    sales = franchise_sales(transactions, franchises)
    fact = sales.join(c, sales["customer_id"] == c["_cid"], "left")
    return fact.select(*FACT_COLUMNS)


def with_sales_month(fact: DataFrame) -> DataFrame:
    """Add ``sales_month``: 00:00 UTC on the first day of the sale's month."""
    return fact.withColumn("sales_month", utc_month_start(F.col("transaction_date")))


def avg_order_value(revenue: Column, orders: Column) -> Column:
    """Revenue per distinct order, rounded half-up to 2 places."""
    return round_ratio(revenue, orders)


FRANCHISE_MONTH_KEYS = ("franchise_id", "franchise_name", "franchise_city", "franchise_country",
                        "sales_month")


def top_product_per_franchise_month(sales: DataFrame) -> DataFrame:
    """The highest-revenue product of every franchise and (non-NULL) month;
    ties go to the smallest product name."""
    product_revenue = (sales.where(F.col("sales_month").isNotNull())
                       .groupBy("franchise_id", "sales_month", "product")
                       .agg(F.sum("total_price").alias("_revenue")))
    top = top_n_per_group(product_revenue, ["franchise_id", "sales_month"],
                          [F.col("_revenue").desc_nulls_last(), F.col("product").asc_nulls_last()])
    return top.select("franchise_id", "sales_month", F.col("product").alias("top_product"))


def gold_franchise_performance(fact: DataFrame) -> DataFrame:
    """Monthly franchise scorecard with top product and revenue rank."""
    sales = with_sales_month(fact)
    monthly = group_totals(
        sales, FRANCHISE_MONTH_KEYS,
        [F.sum("total_price").alias("total_revenue"), F.sum("quantity").alias("total_units_sold")],
        {"total_orders": "transaction_id", "unique_customers": "customer_id"},
    ).withColumn("avg_order_value", avg_order_value(F.col("total_revenue"), F.col("total_orders")))
    top = top_product_per_franchise_month(sales)
    # A NULL month never matches, so its top product stays NULL.
    scored = monthly.join(top, ["franchise_id", "sales_month"], "left")
    ranked = rank_within(scored, ["sales_month"], "total_revenue", "revenue_rank_in_month")
    return ranked.select(*FRANCHISE_MONTH_KEYS, "total_revenue", "total_units_sold",
                         "total_orders", "unique_customers", "avg_order_value", "top_product",
                         "revenue_rank_in_month")


def _customer_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_distinct("transaction_id").alias("total_orders"),
        F.sum("total_price").alias("lifetime_value"),
    )


def _with_ltv_labels(ltv: DataFrame, as_of: dt.date | None, recency_cuts: tuple[int, int],
                     value_cuts: tuple[float, float]) -> DataFrame:
    as_of_col = F.current_date() if as_of is None else F.lit(as_of)
    days = F.datediff(as_of_col, F.col("last_purchase_date"))
    return ltv.select(
        "customer_id", "customer_name", "customer_country", "first_purchase_date",
        "last_purchase_date", "total_orders", "lifetime_value",
        avg_order_value(F.col("lifetime_value"), F.col("total_orders")).alias("avg_order_value"),
        days.alias("days_since_last_purchase"),
        recency_status(days, recency_cuts).alias("customer_status"),
        value_segment(F.col("lifetime_value"), value_cuts).alias("value_segment"),
    )


def gold_customer_ltv(fact: DataFrame, as_of: dt.date | None = None,
                      recency_cuts: tuple[int, int] = (30, 90),
                      value_cuts: tuple[float, float] = (200, 75)) -> DataFrame:
    """Lifetime value per customer who bought, with recency and segment.

    ``as_of`` defaults to today.  A repeated transaction counts once as an
    order and every time as value.
    """
    ltv = _customer_totals(fact, ["customer_id", "customer_name", "customer_country"])
    return _with_ltv_labels(ltv, as_of, recency_cuts, value_cuts)


def customer_ltv_from_sales(sales: DataFrame, customers: DataFrame,
                            as_of: dt.date | None = None,
                            recency_cuts: tuple[int, int] = (30, 90),
                            value_cuts: tuple[float, float] = (200, 75)) -> DataFrame:
    """``gold_customer_ltv`` computed by aggregating first.

    Till lines (``franchise_sales``) are reduced to one row per customer —
    partial aggregation absorbs even a customer with a third of all lines —
    and only then joined to the customer dimension for name and country.
    Customers are unique per ID, so the result equals grouping the fact.
    """
    totals = _customer_totals(sales, ["customer_id"])
    c = customers.select(F.col("customer_id").alias("_cid"),
                         F.col("full_name").alias("customer_name"),
                         F.col("country").alias("customer_country"))
    ltv = totals.join(c, totals["customer_id"] == c["_cid"], "left").drop("_cid")
    return _with_ltv_labels(ltv, as_of, recency_cuts, value_cuts)


def gold_product_performance(fact: DataFrame) -> DataFrame:
    """Chain-wide product revenue mix, share of total and revenue rank."""
    products = group_totals(
        fact, ["product"],
        [F.sum("quantity").alias("total_units_sold"), F.sum("total_price").alias("total_revenue"),
         round_ratio(F.sum("unit_price"), F.count("unit_price")).alias("avg_unit_price")],
        {"total_orders": "transaction_id", "franchises_selling": "franchise_id", "unique_customers": "customer_id"},
    )
    # One row per product: stored once, so the share and the rank below read
    # this small table instead of recomputing the fact.
    products = checkpointed(products)
    products = share_of_total(products, "total_revenue", "pct_of_total_revenue")
    ranked = global_rank(products, "total_revenue", "revenue_rank")
    return ranked.select("product", "total_orders", "total_units_sold", "total_revenue",
                         "avg_unit_price", "franchises_selling", "unique_customers",
                         "pct_of_total_revenue", "revenue_rank")


def review_totals(reviews: DataFrame, keys: list[str]) -> DataFrame:
    """Review counts per sentiment and the exact mean rating per group.

    Ratings are summed as whole tenths, so the mean is exact and independent
    of partition order; it is rounded half-up to 2 places.
    """
    bucket = F.col("sentiment_bucket")
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        round_ratio(F.sum(rating_tenths(F.col("star_rating"))),
                    F.count("star_rating") * F.lit(10)).alias("avg_star_rating"),
        F.count_if(bucket == "Positive").alias("positive_reviews"),
        F.count_if(bucket == "Neutral").alias("neutral_reviews"),
        F.count_if(bucket == "Negative").alias("negative_reviews"),
        F.count_if(bucket == "Unrated").alias("unrated_reviews"),
    )


def gold_review_sentiment(reviews: DataFrame, franchises: DataFrame) -> DataFrame:
    """Reputation scorecard per franchise row, franchises without reviews
    included.  Reviews are aggregated before the join; reviews of unknown
    franchises are not counted."""
    totals = review_totals(reviews.where(F.col("franchise_id").isNotNull()), ["franchise_id"])
    joined = franchises.select("franchise_id", "franchise_name", "city", "country") \
        .join(totals, "franchise_id", "left")
    counts = ["total_reviews", "positive_reviews", "neutral_reviews", "negative_reviews",
              "unrated_reviews"]
    for c in counts:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("long")))
    return joined.select(
        "franchise_id", "franchise_name", "city", "country", "total_reviews", "avg_star_rating",
        "positive_reviews", "neutral_reviews", "negative_reviews", "unrated_reviews",
        reputation_tier(F.col("avg_star_rating")).alias("reputation_tier"))
