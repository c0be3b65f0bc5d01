"""Approximate distinct counts from mergeable sketches.

``hll_sketch_agg`` builds an HLL sketch per group (at ``lg_k = 12`` about
4 KB, whatever the group size), partial sketches merge across partitions,
and small groups stay in the sketch's exact list mode.  Repeated values
never change a sketch, so repeated rows never change the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the sketch's register count: relative error about 1.6%.
DEFAULT_LG_K = 12


def approx_distinct(c: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def distinct_sketch(c: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """A binary sketch of ``c``'s distinct values, for storing and merging
    later with ``merged_estimate``."""
    return F.hll_sketch_agg(c, lg_k)


def merged_estimate(sketch: Column) -> Column:
    """Distinct-count estimate of the union of stored sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
