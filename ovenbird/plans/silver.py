"""Silver models: cleaned, typed relations built from the raw tables.

Each model is a pure ``DataFrame -> DataFrame`` function, so it runs the same
on a batch read and on a stream (the stateless ones).  Only
``silver_customers`` deduplicates; repeated franchise, supplier, transaction
and review IDs are kept and caught by the data checks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.cleaning import (clean_gender, clean_lower, clean_title, clean_upper,
                                         full_name, mask_card, parse_flag, price_mismatch,
                                         trim_spaces)
from ovenbird.functions.dates import utc_date
from ovenbird.functions.labels import sentiment_bucket
from ovenbird.functions.ratings import RATING_PATTERN, extract_rating
from ovenbird.operators.ranking import ascending_nulls_last, dedupe

CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "full_name", "email_address", "phone_number",
    "address", "city", "state", "country", "continent", "postal_zip_code", "gender",
    "customer_loyalty_score",
)


def silver_customers(raw: DataFrame) -> DataFrame:
    """Standardise customers and keep exactly one row per customer ID.

    Names and places are title-cased, emails lower-cased, gender mapped to
    Female / Male / Unknown.  Among rows sharing an ID the survivor is the
    smallest by the cleaned columns in output order (NULLs last), so the
    result does not depend on partitioning.
    """
    first = clean_title("first_name")
    last = clean_title("last_name")
    cleaned = raw.where(F.col("customerID").isNotNull()).select(
        F.col("customerID").alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        full_name(first, last).alias("full_name"),
        clean_lower("email_address").alias("email_address"),
        trim_spaces("phone_number").alias("phone_number"),
        trim_spaces("address").alias("address"),
        clean_title("city").alias("city"),
        clean_title("state").alias("state"),
        clean_title("country").alias("country"),
        clean_title("continent").alias("continent"),
        F.col("postal_zip_code"),
        clean_gender("gender").alias("gender"),
        F.col("customer_loyalty_score").cast("double").alias("customer_loyalty_score"),
    )
    return dedupe(cleaned, ["customer_id"], ascending_nulls_last(CUSTOMER_COLUMNS[1:]))


def silver_franchises(raw: DataFrame) -> DataFrame:
    """Standardise franchise locations; rows without an ID are dropped."""
    return raw.where(F.col("franchiseID").isNotNull()).select(
        F.col("franchiseID").alias("franchise_id"),
        trim_spaces("name").alias("franchise_name"),
        clean_title("city").alias("city"),
        clean_title("district").alias("district"),
        trim_spaces("zipcode").alias("zipcode"),
        clean_title("country").alias("country"),
        clean_upper("size").alias("franchise_size"),
        F.col("longitude"),
        F.col("latitude"),
        F.col("supplierID").alias("supplier_id"),
    )


def silver_suppliers(raw: DataFrame) -> DataFrame:
    """Standardise suppliers; approval becomes a strict, never-NULL flag."""
    return raw.where(F.col("supplierID").isNotNull()).select(
        F.col("supplierID").alias("supplier_id"),
        trim_spaces("name").alias("supplier_name"),
        clean_lower("ingredient").alias("ingredient"),
        clean_title("continent").alias("continent"),
        clean_title("city").alias("city"),
        clean_title("district").alias("district"),
        clean_upper("size").alias("supplier_size"),
        F.col("longitude"),
        F.col("latitude"),
        parse_flag("approved").alias("is_approved"),
    )


def valid_line_items(raw: DataFrame) -> DataFrame:
    """Till lines the silver layer accepts: all three IDs present, a positive
    quantity and a non-negative unit price (free items stay)."""
    return raw.where(
        F.col("transactionID").isNotNull()
        & F.col("customerID").isNotNull()
        & F.col("franchiseID").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unitPrice") >= 0)
    )


def silver_transactions(raw: DataFrame) -> DataFrame:
    """Validate till lines, mask card numbers and flag totals that disagree
    with quantity times unit price (flagged rows are kept)."""
    return valid_line_items(raw).select(
        F.col("transactionID").alias("transaction_id"),
        F.col("customerID").alias("customer_id"),
        F.col("franchiseID").alias("franchise_id"),
        F.col("dateTime").alias("transaction_ts"),
        utc_date(F.col("dateTime")).alias("transaction_date"),
        trim_spaces("product").alias("product"),
        F.col("quantity"),
        F.col("unitPrice").alias("unit_price"),
        F.col("totalPrice").alias("total_price"),
        clean_lower("paymentMethod").alias("payment_method"),
        mask_card("cardNumber").alias("card_number_masked"),
        price_mismatch("totalPrice", "quantity", "unitPrice").alias("has_price_mismatch"),
    )


SILVER_TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "franchise_id", "transaction_ts", "transaction_date",
    "product", "quantity", "unit_price", "total_price", "payment_method", "card_number_masked",
    "has_price_mismatch",
)


# Reasons a raw till line is refused, in the order they are tested.
REJECT_REASONS = ("null_transaction_id", "null_customer_id", "null_franchise_id",
                  "bad_quantity", "bad_unit_price")


def transaction_rejects(raw: DataFrame) -> DataFrame:
    """Raw till lines that ``silver_transactions`` drops, unchanged, with the
    first rule each one breaks.  Together with the accepted lines they are
    exactly the input."""
    reason = (F.when(F.col("transactionID").isNull(), F.lit(REJECT_REASONS[0]))
              .when(F.col("customerID").isNull(), F.lit(REJECT_REASONS[1]))
              .when(F.col("franchiseID").isNull(), F.lit(REJECT_REASONS[2]))
              .when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), F.lit(REJECT_REASONS[3]))
              .when(F.coalesce(F.col("unitPrice") < 0, F.lit(True)), F.lit(REJECT_REASONS[4])))
    return raw.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def silver_customer_reviews(raw: DataFrame, rating_pattern: str = RATING_PATTERN) -> DataFrame:
    """Clean reviews, read the embedded star rating and bucket its sentiment.

    The rating is read from the untrimmed text, once, and reused for the
    bucket.
    """
    rating = extract_rating(F.col("review"), rating_pattern)
    text = trim_spaces("review")
    return (raw.where(F.col("new_id").isNotNull())
            .select(
                F.col("new_id").alias("review_id"),
                F.col("franchiseID").alias("franchise_id"),
                F.col("review_date"),
                text.alias("review_text"),
                F.length(text).alias("review_char_length"),
                rating.alias("star_rating"))
            .withColumn("sentiment_bucket", sentiment_bucket(F.col("star_rating"))))
