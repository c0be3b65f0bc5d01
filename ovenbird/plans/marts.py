"""Business marts built on the silver relations and the sales fact.

Every mart is one or two aggregations over the fact (or a silver relation),
so each scales with a partial (map-side) aggregate and one shuffle on its
group keys.  Top-n marts use the pre-shuffle group limit of
``top_n_per_group``; shares take their denominators from a per-group
aggregate joined back on the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.arithmetic import ratio, round_ratio
from ovenbird.functions.dates import month_start, utc_date, utc_month_start
from ovenbird.functions.labels import REPUTATION_LABELS, reputation_tier, sentiment_bucket
from ovenbird.functions.ratings import rating_tenths
from ovenbird.operators.approx import approx_distinct
from ovenbird.operators.joins import join_dimension
from ovenbird.operators.ranking import ascending_nulls_last, top_n_per_group
from ovenbird.operators.totals import group_totals
from ovenbird.plans.gold import with_sales_month
from ovenbird.plans.silver import SILVER_TRANSACTION_COLUMNS


def country_month_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders, customers and franchises per franchise country and
    month."""
    return group_totals(with_sales_month(fact), ["franchise_country", "sales_month"], [F.sum("total_price").alias("revenue")],
                        {"orders": "transaction_id", "customers": "customer_id", "franchises": "franchise_id"})


def payment_method_mix(fact: DataFrame) -> DataFrame:
    """Each payment method's revenue, orders and share of its month's revenue."""
    by_method = with_sales_month(fact).groupBy("sales_month", "payment_method").agg(
        F.sum("total_price").alias("revenue"),
        F.count_distinct("transaction_id").alias("orders"),
    )
    month_total = by_method.groupBy("sales_month").agg(F.sum("revenue").alias("_month_revenue"))
    joined = by_method.join(month_total, by_method["sales_month"].eqNullSafe(
        month_total["sales_month"]), "left").drop(month_total["sales_month"])
    return joined.select(
        "sales_month", "payment_method", "revenue", "orders",
        round_ratio(F.col("revenue") * F.lit(100), F.col("_month_revenue")).alias("revenue_share"))


def price_mismatch_by_franchise(transactions: DataFrame) -> DataFrame:
    """Per franchise: valid lines, mismatched lines, the summed gap between
    stated and computed totals, and the mismatch rate."""
    mismatched = F.col("has_price_mismatch")
    gap = F.col("total_price") - F.col("quantity") * F.col("unit_price")
    return transactions.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_if(mismatched).alias("mismatched"),
        F.coalesce(F.sum(F.when(mismatched, gap)), F.lit(0).cast("long")).alias("mismatch_amount"),
    ).withColumn("mismatch_rate", ratio(F.col("mismatched"), F.col("line_items")))


def customer_segment_matrix(ltv: DataFrame) -> DataFrame:
    """Customers, lifetime value and mean orders per status and segment."""
    return ltv.groupBy("customer_status", "value_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").alias("lifetime_value"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_orders"),
    )


def franchise_top_products(fact: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products by revenue per franchise and month."""
    revenue = (with_sales_month(fact).where(F.col("sales_month").isNotNull())
               .groupBy("franchise_id", "sales_month", "product")
               .agg(F.sum("total_price").alias("revenue")))
    top = top_n_per_group(revenue, ["franchise_id", "sales_month"],
                          [F.col("revenue").desc_nulls_last(), F.col("product").asc_nulls_last()],
                          n=n, position_col="position")
    return top.select("franchise_id", "sales_month", F.col("position").cast("int"), "product",
                      "revenue")


def top_customers_by_country(ltv: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most valuable customers of each customer country."""
    top = top_n_per_group(ltv, ["customer_country"],
                          [F.col("lifetime_value").desc_nulls_last(),
                           F.col("customer_id").asc_nulls_last()],
                          n=n, position_col="position")
    return top.select("customer_country", F.col("position").cast("int"), "customer_id",
                      "customer_name", "lifetime_value", "total_orders")


def review_sentiment_monthly(reviews: DataFrame) -> DataFrame:
    """Sentiment counts and exact mean rating per franchise and month."""
    bucket = F.col("sentiment_bucket")
    month = utc_month_start(utc_date(F.col("review_date")))
    return reviews.groupBy("franchise_id", month.alias("review_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(bucket == "Positive").alias("positive"),
        F.count_if(bucket == "Neutral").alias("neutral"),
        F.count_if(bucket == "Negative").alias("negative"),
        F.count_if(bucket == "Unrated").alias("unrated"),
        round_ratio(F.sum(rating_tenths(F.col("star_rating"))),
                    F.count("star_rating") * F.lit(10)).alias("avg_star_rating"),
    )


def reputation_vs_revenue(sentiment: DataFrame, performance: DataFrame) -> DataFrame:
    """Each franchise's reputation beside its total sales."""
    reputation = sentiment.select("franchise_id", "reputation_tier", "avg_star_rating",
                                  "total_reviews").distinct()
    sales = performance.groupBy("franchise_id").agg(F.sum("total_revenue").alias("revenue"),
                                                    F.sum("total_orders").alias("orders"))
    return reputation.join(sales, reputation["franchise_id"].eqNullSafe(sales["franchise_id"]),
                           "left").drop(sales["franchise_id"])


def franchise_daily_sales(transactions: DataFrame) -> DataFrame:
    """Daily revenue, orders, units and customers per franchise."""
    return group_totals(transactions, ["franchise_id", "transaction_date"],
                        [F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units")],
                        {"orders": "transaction_id", "customers": "customer_id"}) \
        .select("franchise_id", "transaction_date", "revenue", "orders", "units", "customers")


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """How often each extracted rating occurs, ratingless reviews included,
    with its share of all reviews."""
    counts = reviews.groupBy("star_rating").agg(F.count(F.lit(1)).alias("reviews"))
    # A rating is 0-5 with one decimal, so there are at most 61 groups: the
    # grand total is a window over that bounded table.
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.select(
        "star_rating", sentiment_bucket(F.col("star_rating")).alias("sentiment_bucket"), "reviews",
        round_ratio(F.col("reviews") * F.lit(100), total).alias("share"))


def purchase_cohorts(fact: DataFrame) -> DataFrame:
    """Monthly retention: cohort size and the customers of each cohort active
    in each following month.

    Activity is first reduced to distinct (customer, month) pairs, so a
    customer with a million purchases is one row per month before the
    cohort join.
    """
    activity = (fact.where(F.col("transaction_date").isNotNull())
                .select("customer_id", month_start(F.col("transaction_date")).alias("month"))
                .distinct())
    cohorts = activity.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = activity.join(cohorts, activity["customer_id"].eqNullSafe(cohorts["customer_id"])) \
        .drop(cohorts["customer_id"])
    active = joined.groupBy("cohort_month", F.months_between("month", "cohort_month")
                            .cast("int").alias("months_since")) \
        .agg(F.count_distinct("customer_id").alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since", "active_customers", "cohort_size",
                      ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"))


SUPPLIER_KEYS = ("supplier_id", "supplier_name", "primary_ingredient", "supplier_is_approved")


def supplier_revenue(fact: DataFrame, franchise_dim: DataFrame) -> DataFrame:
    """Revenue through each main supplier's franchises; franchises with an
    unknown supplier form the all-NULL group."""
    dim = franchise_dim.select(F.col("franchise_id").alias("_fid"), *SUPPLIER_KEYS)
    joined = join_dimension(fact.select("franchise_id", "transaction_id", "total_price", "quantity"),
                            dim, F.col("franchise_id") == F.col("_fid"))
    # Franchises are the fact's: a sale at a franchise missing from the
    # dimension still flows through that franchise (into the NULL group).
    return group_totals(joined, SUPPLIER_KEYS, [F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units")],
                        {"franchises": "franchise_id", "orders": "transaction_id"}) \
        .select(*SUPPLIER_KEYS, "franchises", "revenue", "orders", "units")


def approx_franchise_month_customers(fact: DataFrame) -> DataFrame:
    """Monthly franchise revenue (exact) with a sketch-based estimate of
    distinct customers."""
    return with_sales_month(fact).groupBy("franchise_id", "sales_month").agg(
        F.sum("total_price").alias("total_revenue"),
        approx_distinct(F.col("customer_id")).alias("approx_customers"),
    )


def approx_product_reach(fact: DataFrame) -> DataFrame:
    """Per product: exact revenue and estimated distinct customers and
    franchises."""
    return fact.groupBy("product").agg(
        F.sum("total_price").alias("total_revenue"),
        approx_distinct(F.col("customer_id")).alias("approx_customers"),
        approx_distinct(F.col("franchise_id")).alias("approx_franchises"),
    )


def customer_duplicate_report(raw_customers: DataFrame) -> DataFrame:
    """Customer IDs arriving more than once in the raw feed, with how many
    distinct rows and distinct cleaned emails their copies carry."""
    cols = raw_customers.columns
    row = F.struct(*[F.col(c) for c in cols])
    email = F.lower(F.trim(F.col("email_address")))
    return (raw_customers.where(F.col("customerID").isNotNull())
            .groupBy(F.col("customerID").alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.count_distinct(row).alias("distinct_rows"),
                 F.count_distinct(email).alias("distinct_emails"))
            .where(F.col("raw_rows") > 1))


def transaction_preview(transactions: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned till lines by ID, then every other column,
    NULLs last; a distributed top-n, not a sort of the whole table."""
    return transactions.orderBy(*ascending_nulls_last(SILVER_TRANSACTION_COLUMNS)).limit(n)


def supplier_scorecard(suppliers: DataFrame, franchises: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per supplier: the franchises it serves, their reviews and how many of
    them have each reputation.

    Reviews are reduced to one row per franchise first.  A franchise counts
    once for a supplier, however often its row repeats.
    """
    def mean_rating(tenths: str, rated: str) -> Column:
        return round_ratio(F.col(tenths), F.col(rated) * F.lit(10))

    totals = reviews.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum(rating_tenths(F.col("star_rating"))).alias("_tenths"),
        F.count("star_rating").alias("_rated"))
    served = franchises.where(F.col("supplier_id").isNotNull()).select("supplier_id", "franchise_id").distinct()
    tier = reputation_tier(mean_rating("_tenths", "_rated"))
    tiers = ("strong_franchises", "mixed_franchises", "poor_franchises", "unreviewed_franchises")
    scores = served.join(totals, "franchise_id", "left").withColumn("_tier", tier).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("franchises_served"), F.sum("_reviews").alias("total_reviews"),
        F.sum("_tenths").alias("_tenths"), F.sum("_rated").alias("_rated"),
        *(F.count_if(F.col("_tier") == label).alias(c) for c, label in zip(tiers, REPUTATION_LABELS)))
    rating = mean_rating("_tenths", "_rated")

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)

    return (suppliers.select("supplier_id", "supplier_name", "is_approved").distinct()
            .join(scores, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "is_approved", count("franchises_served"),
                    count("total_reviews"), rating.alias("avg_star_rating"),
                    reputation_tier(rating).alias("reputation_tier"), *(count(c) for c in tiers)))
