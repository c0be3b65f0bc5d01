"""What was known of customers and franchises at any time in the past.

A customer's recency status and value segment change with every purchase and
with the days that pass without one.  Both follow from the purchase days, so
the versions between two purchases are known in advance, and a stored history
changes only where sales were added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.functions.arithmetic import round_ratio
from ovenbird.functions.dates import utc_date
from ovenbird.functions.labels import recency_status, reputation_tier, value_segment
from ovenbird.functions.ratings import rating_tenths
from ovenbird.session import checkpointed
from ovenbird.sources.parted import part_folders, read_parts, replace_parts

RECENCY_CUTS = (30, 90)
# Parts that customers are stored in.
PARTS = 32


def purchase_days(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """``customer_id, day, value``: each customer's purchases by day, so that a
    customer has at most one row a day, however many lines."""
    return (sales.where(F.col("transaction_date") <= F.lit(as_of))
            .groupBy("customer_id", F.col("transaction_date").alias("day")).agg(F.sum("total_price").alias("value")))


def versions(days: DataFrame) -> DataFrame:
    """``customer_id, valid_from, valid_to, customer_status, value_segment``:
    the longest runs of days with one status and segment.  The last run has no
    end, as if no purchase ever followed."""
    by_day = Window.partitionBy("customer_id").orderBy("day")
    starts = [0, *(cut + 1 for cut in RECENCY_CUTS)]  # days after a purchase when the status changes
    steps = F.array(*(F.struct(F.lit(n).alias("after"), recency_status(F.lit(n), RECENCY_CUTS).alias("customer_status"))
                      for n in starts))
    pieces = (days.withColumn("value_segment", value_segment(F.sum("value").over(by_day)))
              .withColumn("_next", F.lead("day").over(by_day))
              .select("customer_id", "day", "value_segment", "_next", F.inline(steps))
              .withColumn("valid_from", F.date_add("day", F.col("after")))
              .where(F.col("_next").isNull() | (F.col("valid_from") < F.col("_next"))))
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    state = F.struct("customer_status", "value_segment")
    runs = pieces.withColumn("_before", F.lag(state).over(in_order)).where(~F.col("_before").eqNullSafe(state))
    return runs.select("customer_id", "valid_from", F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"),
                       "customer_status", "value_segment")


def merge_history(sales: DataFrame, as_of: dt.date, root: str) -> DataFrame:
    """Merge sales into the stored history and return it as of ``as_of``.

    Each customer's purchase days have a checksum in the store.  Only customers
    whose checksum differs get new versions, and only the parts that hold them
    are rewritten, so merging the same sales again writes nothing.
    """
    spark = sales.sparkSession
    days = checkpointed(purchase_days(sales, as_of))
    sums = days.groupBy("customer_id").agg(F.bit_xor(F.xxhash64("day", "value")).alias("purchases"))
    version = F.struct("valid_from", "valid_to", "customer_status", "value_segment")

    def histories(some: DataFrame) -> DataFrame:
        """One row per customer, with the checksum and all versions."""
        return (versions(some).groupBy("customer_id").agg(F.array_sort(F.collect_list(version)).alias("versions"))
                .join(sums, "customer_id").select("customer_id", "purchases", "versions"))

    schema = histories(days.limit(0)).schema
    part = F.pmod(F.xxhash64("customer_id"), F.lit(PARTS)).cast("string")
    if part_folders(spark, root):
        stored = read_parts(spark, root, schema)
        known = stored.select("customer_id", F.col("purchases").alias("_known"))
        changed = checkpointed(sums.join(known, "customer_id", "full")
                               .where(~F.col("purchases").eqNullSafe(F.col("_known"))).select("customer_id"))
        touched = [r["part"] for r in changed.select(part.alias("part")).distinct().collect()]
        if touched:
            kept = read_parts(spark, root, schema, touched).join(changed, "customer_id", "left_anti")
            renewed = histories(days.join(changed, "customer_id", "left_semi"))
            replace_parts(kept.unionByName(renewed), root, part, touched)
    else:
        replace_parts(histories(days), root, part, [])
    ended = F.when(F.col("valid_to") < F.lit(as_of), F.col("valid_to"))
    return (read_parts(spark, root, schema).select("customer_id", F.inline("versions")).where(F.col("valid_from") <= F.lit(as_of))
            .select("customer_id", "valid_from", ended.alias("valid_to"), "customer_status", "value_segment"))


def states_before(lines: DataFrame, history: DataFrame) -> DataFrame:
    """``customer_id, transaction_date, status_before, segment_before``: each
    customer's version on the day before every day they bought on.

    An as-of join: days and versions are sorted together, and each day takes
    the last version before it.  A customer has one row a day at most, so an
    account that many people share is no larger than others.
    """
    state = F.struct("customer_status", "value_segment")
    asked = lines.where(F.col("transaction_date").isNotNull()).select("customer_id", "transaction_date").distinct()
    both = (history.select("customer_id", F.col("valid_from").alias("_day"), F.lit(None).cast("date").alias("transaction_date"),
                           state.alias("_state"))
            .unionByName(asked.select("customer_id", F.date_sub("transaction_date", 1).alias("_day"), "transaction_date"),
                         allowMissingColumns=True))
    # A version that begins on the day itself counts, so it comes first.
    order = Window.partitionBy("customer_id").orderBy("_day", F.col("transaction_date").asc_nulls_first())
    return (both.withColumn("_last", F.last("_state", ignorenulls=True).over(order)).where(F.col("transaction_date").isNotNull())
            .select("customer_id", "transaction_date", F.col("_last.customer_status").alias("status_before"),
                    F.col("_last.value_segment").alias("segment_before")))


def _sums(prefix: str = "") -> list[Column]:
    return [F.sum(prefix + c).alias(c) for c in ("rated", "tenths")]


def ratings_before(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """``lines`` with ``rated`` and ``tenths``: number and sum (in tenths of a
    star) of the franchise's ratings that are older than each line.

    Lines and reviews are sorted together within one franchise and day, after
    a row that carries the totals of all earlier days.  So no task sorts all
    lines of a large franchise.
    """
    day, at = utc_date(F.col("_ts")), F.unix_micros("_ts")
    rated = (reviews.where(F.col("star_rating").isNotNull() & F.col("review_date").isNotNull() & F.col("franchise_id").isNotNull())
             .select("franchise_id", F.col("review_date").alias("_ts"), F.lit(1).cast("long").alias("rated"),
                     rating_tenths(F.col("star_rating")).cast("long").alias("tenths"))
             .select("franchise_id", day.alias("_day"), at.alias("_at"), "rated", "tenths"))
    own = lines.where(F.col("transaction_ts").isNotNull()).select(
        "franchise_id", utc_date(F.col("transaction_ts")).alias("_day"), F.unix_micros("transaction_ts").alias("_at"),
        F.struct(*lines.columns).alias("_line"))
    none = [F.lit(0).cast("long").alias(c) for c in ("rated", "tenths")]
    days = rated.select("franchise_id", "_day", "rated", "tenths") \
        .unionByName(own.select("franchise_id", "_day").distinct().select("*", *none)).groupBy("franchise_id", "_day").agg(*_sums())
    earlier = Window.partitionBy("franchise_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("franchise_id", "_day", F.lit(-(1 << 62)).alias("_at"),
                          *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("rated", "tenths")))
    older = Window.partitionBy("franchise_id", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    every = own.select("*", *none).unionByName(opening.unionByName(rated), allowMissingColumns=True)
    dated = every.select("_line", *(F.sum(c).over(older).alias(c) for c in ("rated", "tenths"))).where(F.col("_line").isNotNull())
    return dated.select("_line.*", "rated", "tenths").unionByName(
        lines.where(F.col("transaction_ts").isNull()).select("*", *none))


def point_in_time_sales(settled: DataFrame, history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every settled till line with what was known when it was sold: the
    customer's status and segment on the day before, and the franchise's
    ratings until then."""
    lines = settled.select("transaction_id", "transaction_ts", "transaction_date", "customer_id", "franchise_id", "total_price")
    # Both sides are stored, so the join can split a customer of very many lines.
    states = checkpointed(states_before(lines, history).hint("rebalance"))
    rated = ratings_before(lines, reviews)
    average = round_ratio(F.col("tenths"), F.col("rated") * F.lit(10))
    return (rated.join(states, ["customer_id", "transaction_date"], "left").withColumn("avg_rating_before", average)
            .select("transaction_id", "transaction_ts", "customer_id", "franchise_id", "total_price", "status_before",
                    "segment_before", F.col("rated").alias("rated_reviews_before"), "avg_rating_before",
                    reputation_tier(F.col("avg_rating_before")).alias("reputation_before")))


def survival_curve(transactions: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of customers still buying after each number of days, per country.

    A customer churns on the first day with no purchase on it or in the 90 days
    before.  Those who have not by ``as_of`` leave the count of customers at
    risk without lowering the share (the Kaplan-Meier estimate).
    """
    bought = transactions.where(F.col("transaction_date") <= F.lit(as_of)) \
        .select("customer_id", F.col("transaction_date").alias("day")).distinct()
    by_day = Window.partitionBy("customer_id").orderBy("day")
    over = F.date_add("day", RECENCY_CUTS[1] + 1)
    gap = (F.col("_next").isNull() | (F.col("_next") > over)) & (over <= F.lit(as_of))
    lives = bought.withColumn("_next", F.lead("day").over(by_day)).groupBy("customer_id").agg(
        F.min("day").alias("_first"), F.min(F.when(gap, over)).alias("_end"))
    countries = customers.select("customer_id", F.col("country").alias("customer_country"))
    ends = (lives.join(countries, "customer_id", "left")
            .groupBy("customer_country", F.datediff(F.coalesce("_end", F.lit(as_of)), "_first").alias("day"))
            .agg(F.count(F.lit(1)).alias("_left"), F.count("_end").alias("churned")))
    longest_first = Window.partitionBy("customer_country").orderBy(F.desc("day"))
    until = Window.partitionBy("customer_country").orderBy("day")
    return (ends.withColumn("at_risk", F.sum("_left").over(longest_first)).where("churned > 0")
            .select("customer_country", "day", "at_risk", "churned",
                    F.product(1 - F.col("churned") / F.col("at_risk")).over(until).alias("survival")))
