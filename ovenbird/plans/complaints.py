"""Words that set a franchise's negative reviews apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.operators.ranking import top_n_per_group
from ovenbird.session import checkpointed


def complaint_words(reviews: DataFrame, n: int = 10, at_least: int = 2, times: int = 2) -> DataFrame:
    """``franchise_id, word_rank, word, negative_reviews, negative_share,
    positive_share``: the ``n`` words in most of a franchise's negative reviews.

    A word counts once a review, in lower case.  It needs ``at_least`` negative
    reviews, and a share of them at least ``times`` its share of all the
    chain's positive reviews.  Reviews equal in all columns are one.
    """
    words = F.regexp_extract_all("review_text", F.lit(r"\p{L}+"), F.lit(0))
    judged = (reviews.where(F.col("franchise_id").isNotNull() & F.col("review_text").isNotNull()
                            & F.col("sentiment_bucket").isin("Negative", "Positive")).distinct()
              .select("franchise_id", (F.col("sentiment_bucket") == "Negative").alias("negative"),
                      F.array_distinct(F.transform(words, F.lower)).alias("words")))
    # Counts by franchise are small beside the reviews, and everything else follows from them.
    sizes = checkpointed(judged.groupBy("franchise_id", "negative").agg(F.count(F.lit(1)).alias("reviews")))
    counts = checkpointed(judged.select("franchise_id", "negative", F.explode("words").alias("word"))
                          .groupBy("franchise_id", "word").agg(F.count_if("negative").alias("negative_reviews"),
                                                               F.count_if(~F.col("negative")).alias("_positive")))
    positive = sizes.where(~F.col("negative")).agg(F.sum("reviews")).first()[0] or 0
    chain = counts.groupBy("word").agg(F.sum("_positive").alias("_positive"))
    found = (counts.where(F.col("negative_reviews") >= at_least).drop("_positive").join(chain, "word")
             .join(sizes.where("negative").drop("negative"), "franchise_id"))
    # Shares are compared in whole numbers, so that equal ones are equal.
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    apart = exact("negative_reviews") * positive >= exact("_positive") * exact("reviews") * times
    order = [F.col("negative_reviews").desc(), F.col("_positive"), F.col("word")]
    return top_n_per_group(found.where(apart), ["franchise_id"], order, n, position_col="word_rank").select(
        "franchise_id", "word_rank", "word", "negative_reviews",
        (F.col("negative_reviews") / F.col("reviews")).alias("negative_share"),
        (F.col("_positive") / F.lit(max(1, positive))).alias("positive_share"))
