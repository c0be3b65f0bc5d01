"""Products that customers buy on the same day."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.session import checkpointed

# The walk-in account stands for many people.
SHARED_ACCOUNTS = (99999999,)


def products_bought_together(transactions: DataFrame, one_in: int = 1000,
                             left_out: Collection[int] = SHARED_ACCOUNTS) -> DataFrame:
    """``antecedent, consequent, baskets, support, confidence, lift`` for every
    set of products that at least one in ``one_in`` baskets holds, and each
    product in it.

    A basket is what one customer bought on one day, whatever the case of the
    names.  Frequent sets are grown from prefix trees that Spark divides by
    product, so sets that no basket holds are never counted.
    """
    lines = transactions.where(F.col("product").isNotNull() & F.col("transaction_date").isNotNull()
                               & ~F.col("customer_id").isin(list(left_out)))
    baskets = checkpointed(lines.groupBy("customer_id", "transaction_date")
                           .agg(F.collect_set(F.lower("product")).alias("items")).select("items"))
    total = baskets.count()
    # The limit is set a little low and then applied in whole numbers.
    grown = FPGrowth(minSupport=(1 - 1e-6) / one_in, minConfidence=0.0).fit(baskets).freqItemsets
    sets = checkpointed(grown.where(F.col("freq") * one_in >= total).select(F.array_sort("items").alias("items"), "freq"))
    parts = sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items")) \
        .withColumn("antecedent", F.array_except("items", F.array("consequent")))
    before = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_consequent"))
    confidence = F.col("freq") / F.col("_antecedent")
    return parts.join(before, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", F.col("freq").alias("baskets"), (F.col("freq") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("_consequent") / F.lit(total))).alias("lift"))
