"""Sources mixed to target weights by Poisson replication.

Each source has a mean repetition rate that brings it to its share of the
mix.  A document's number of copies is drawn from the Poisson distribution of
that rate, by inverting it at a uniform number hashed from the seed and the
document, so a repeated task draws the same copies and no task needs to know
another's.  The copies are then shuffled across all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import stored

# Entries of all distributions together that a broadcast may hold (8 MB).
BROADCAST_ENTRIES = 1_000_000


def poisson_steps(rate: float) -> tuple[int, np.ndarray]:
    """The Poisson distribution of ``rate`` where it is not 0 or 1 to double
    precision: the first count, and P(count <= k) from there on."""
    spread = 9 * np.sqrt(rate) + 20
    first = max(0, int(rate - spread))
    k = np.arange(first, int(rate + spread) + 1, dtype=float)
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.maximum(k[1:], 1) / max(rate, 1e-300)))])
    weights = np.exp(logs.min() - logs)
    return first, np.cumsum(weights) / weights.sum()


def repetition_rates(documents: DataFrame, weights: Mapping[str | None, float] | None, power: float,
                     epochs: float) -> DataFrame:
    """``_source, _first, _steps``: each source's distribution of copies.

    A source's size is its characters (and one for each document's end).  Its
    share of the mix is its weight over all weights, or without ``weights``
    its size to ``power``, which lifts small sources.  ``epochs`` is the size
    of the mix over that of the input.
    """
    sizes = documents.groupBy(F.col("source").cast("string").alias("_source")).agg(
        F.sum(F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)) + 1).cast("double").alias("_size"))
    if weights is None:
        sizes = sizes.withColumn("_weight", F.pow("_size", F.lit(power)))
    else:
        given = documents.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "_name string, _weight double")
        sizes = sizes.join(given, F.col("_source").eqNullSafe(F.col("_name")), "left") \
            .withColumn("_weight", F.coalesce("_weight", F.lit(0.0))).drop("_name")
    sizes = stored(sizes, "source-sizes")
    total, shares = sizes.agg(F.sum("_size"), F.sum("_weight")).first()
    rate = F.col("_weight") / F.lit(shares or 1.0) * F.lit((total or 0.0) * epochs) / F.col("_size")

    @F.pandas_udf("_first int, _steps array<double>")
    def steps(rates: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_steps(r) for r in rates], columns=["_first", "_steps"])

    return stored(sizes.select("_source", steps(rate).alias("_s")).select("_source", "_s.*"), "rates")


def uniform(*parts: Column) -> Column:
    """A number from 0 to below 1 hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None, power: float = 0.7,
                epochs: float = 1.0, seed: int = 17, number: str = "copy") -> DataFrame:
    """The documents' own columns, each row as often as it is drawn, in random
    order, with the column ``number`` counting a document's copies from 1; one
    that has this name already is replaced.

    Documents without a source are a source of their own; a source without a
    given weight gets none.  Rows with the same id and text are drawn alike.
    """
    rates = repetition_rates(documents, weights, power, epochs)
    entries = rates.agg(F.sum(F.size("_steps"))).first()[0] or 0
    if entries <= BROADCAST_ENTRIES:
        rates = F.broadcast(rates)
    own = [c for c in documents.columns if c.lower() != number.lower()]
    drawn = uniform(F.lit(seed), F.col("doc_id"), F.col("text").cast("string"))
    copies = F.col("_first") + F.size(F.filter("_steps", lambda p: p <= F.col("_u")))
    # The documents' own columns travel as one, so that none can clash with a step's.
    return (documents.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("_document"), drawn.alias("_u"),
                             F.col("source").cast("string").alias("_from"))
            .join(rates, F.col("_from").eqNullSafe(F.col("_source")))
            .withColumn("_n", copies).where(F.col("_n") > 0)
            .select("_document", "_u", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
            .withColumn("_at", F.xxhash64(F.lit(seed + 1), "_u", "_copy"))
            .repartition("_at").sortWithinPartitions("_at").select("_document.*", F.col("_copy").alias(number)))
