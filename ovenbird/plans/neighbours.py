"""Franchises that compete for the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.session import checkpointed

# log2 of a sketch's entries: sets up to 8,192 are exact, larger ones off by about 1%.
DEFAULT_LG_K = 13
# Franchises of a district whose sketches travel together (64 KB each at most).
BLOCK = 64


def neighbour_customer_overlap(transactions: DataFrame, franchises: DataFrame, lg_k: int = DEFAULT_LG_K,
                               block: int = BLOCK) -> DataFrame:
    """``city, district, franchise_a, franchise_b, approx_shared,
    approx_combined`` for every two franchises of one district.

    Each franchise's customers are one theta sketch, whose size has a limit
    however many there are.  Sketches can be intersected, so the till lines are
    read once and never joined with each other.

    A district with many franchises has far more pairs than franchises, so
    sketches aren't sent along with each pair.  A district's franchises are
    dealt to blocks, and each two blocks meet once.
    """
    district = ["city", "district"]
    places = franchises.where(F.col("city").isNotNull() & F.col("district").isNotNull()).select(*district, "franchise_id").distinct()
    blocks = places.groupBy(*district).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("_blocks"))
    sketches = transactions.groupBy("franchise_id").agg(F.theta_sketch_agg("customer_id", lg_k).alias("sketch"))
    dealt = checkpointed(places.join(blocks, district).join(sketches, "franchise_id", "left")
                         .groupBy(*district, "_blocks", F.pmod(F.xxhash64("franchise_id"), F.col("_blocks")).cast("int").alias("_block"))
                         .agg(F.collect_list(F.struct("franchise_id", "sketch")).alias("members")))
    last = F.col("_blocks") - 1
    one = dealt.select(*district, F.col("_block").alias("_i"), F.explode(F.sequence("_block", last)).alias("_j"), F.col("members").alias("_one"))
    other = dealt.select(*district, F.explode(F.sequence(F.lit(0), "_block")).alias("_i"), F.col("_block").alias("_j"),
                         F.col("members").alias("_other"))
    # Within a block each pair comes up in both orders, and one of them counts.
    pairs = (one.join(other, [*district, "_i", "_j"])
             .select(*district, "_i", "_j", "_other", F.inline("_one").alias("_a", "_sketch_a"))
             .select(*district, "_i", "_j", "_a", "_sketch_a", F.inline("_other").alias("_b", "_sketch_b"))
             .where((F.col("_i") < F.col("_j")) | (F.col("_a") < F.col("_b"))))
    none = F.lit(0).cast("long")
    single = F.coalesce(*(F.theta_sketch_estimate(f"_sketch_{side}") for side in "ab"), none)
    sold = F.col("_sketch_a").isNotNull() & F.col("_sketch_b").isNotNull()
    both = ("_sketch_a", "_sketch_b")
    return pairs.select(
        *district, F.least("_a", "_b").alias("franchise_a"), F.greatest("_a", "_b").alias("franchise_b"),
        F.when(sold, F.theta_sketch_estimate(F.theta_intersection(*both))).otherwise(none).alias("approx_shared"),
        F.when(sold, F.theta_sketch_estimate(F.theta_union(*both, F.lit(lg_k)))).otherwise(single).alias("approx_combined"))
