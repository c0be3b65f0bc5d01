"""Hard negatives for contrastive training, found by angular triangle filtering.

An anchor's positives are the best other vectors of its label.  A hard negative
of a positive has another label and a score just below the positive's.  Scores
are inner products of integer vectors, so they are exact and tie alike anywhere.

Every vector's angles to a few reference directions are stored with it.  By the
triangle inequality on the sphere, two vectors are at least as far apart as
their angles to any reference differ, and no further than the two angles add up
to.  The cosines of these limits, times both lengths and widened by what
rounding can do, bound a pair's score.  Only pairs whose bounds overlap the
scores wanted are multiplied out.

Anchors and vectors are dealt to parts of a fixed size, and each two parts meet
in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import stored
from ovenbird.operators.ranking import dedupe, top_n_per_group

# Vectors and anchors that meet in one task.
ROWS_PART, ANCHORS_PART = 50_000, 2_000
# Reference directions, and the vectors that they are chosen from (about).
REFERENCES, SAMPLE = 12, 4_000
# Two vectors of this squared length have a score that fits in 64 bits.
LONGEST = 2.0 ** 62
# Up to here every sum of products is exact in double precision.
EXACT = 2.0 ** 52

MEASURED = ("vec_id long, label string, asked boolean, width int, norm double, vector binary, "
            "angles binary")
Bounds = tuple[np.ndarray, np.ndarray]


def spread_directions(vectors: np.ndarray, n: int = REFERENCES) -> np.ndarray:
    """Unit vectors far apart from each other: each next one is the vector with
    the smallest cosine to those chosen before."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(n, len(units)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def score_bounds(anchor: np.ndarray, angles: np.ndarray, lengths: np.ndarray) -> Bounds:
    """The least and the greatest score that an anchor can have with vectors,
    by the angles of both to the references and the products of lengths."""
    apart = np.abs(angles - anchor).max(axis=1)
    total = angles + anchor
    reach = np.minimum(total, 2 * np.pi - total).min(axis=1)
    slack = 1e-6 * lengths + 1  # an angle's rounding error is below 1e-7
    return lengths * np.cos(reach) - slack, lengths * np.cos(apart) + slack


def scores(anchor: np.ndarray, vectors: np.ndarray, longest: float) -> np.ndarray:
    """Exact integer inner products; ``longest`` bounds their size."""
    if longest < EXACT:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


def measure(rows: DataFrame, scale: int) -> DataFrame:
    """Integer vectors with their lengths and their angles to the references."""
    def whole(column: pa.Array) -> np.ndarray:
        """Vectors of one width as whole numbers."""
        return np.floor(np.asarray(column.flatten(), np.float64).reshape(len(column), -1) * scale)

    size = rows.count()
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(1_000_000 * SAMPLE / max(1, size))) \
        .select("vector", F.size("vector").alias("width")).toPandas()
    references = {int(width): spread_directions(np.stack(group["vector"].to_numpy()).astype(np.float64))
                  for width, group in sample.groupby("width") if width}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch.column("width"))
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                vectors = whole(part.column("vector"))
                norms = np.linalg.norm(vectors, axis=1)
                towards = references.get(int(width), np.eye(1, width))
                cosines = vectors / np.maximum(norms, 1)[:, None] @ towards.T
                angles = np.arccos(np.clip(cosines, -1, 1))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("vec_id", "label", "asked", "width")), pa.array(norms),
                     pa.array([v.tobytes() for v in vectors], pa.binary()),
                     pa.array([a.tobytes() for a in angles], pa.binary())],
                    ["vec_id", "label", "asked", "width", "norm", "vector", "angles"])

    return stored(rows.withColumn("width", F.size("vector")).mapInArrow(convert, MEASURED), "measured")


def matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def meet(anchors: DataFrame, rows: DataFrame, choose: Callable[..., Iterator[tuple]], schema: str,
         n_anchors: int, n_rows: int) -> DataFrame:
    """Bring every anchor together with all vectors of its width.  For each
    anchor, ``choose(anchor, rows, bounds, score)`` yields rows of ``schema``,
    where ``score`` multiplies out the vectors that it is given."""
    a_parts, v_parts = max(1, -(-n_anchors // ANCHORS_PART)), max(1, -(-n_rows // ROWS_PART))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    names = [field.split()[0] for field in schema.split(", ")]

    def compare(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(asking) and len(found):
            vectors, angles, norms = matrix(found["vector"]), matrix(found["angles"]), found["norm"].to_numpy()
            found = {c: found[c].to_numpy() for c in ("vec_id", "label")}
            for anchor, vector, own in zip(asking.itertuples(), matrix(asking["vector"]), matrix(asking["angles"])):
                lengths = norms * anchor.norm
                out += choose(anchor, found, score_bounds(own, angles, lengths),
                              lambda at: scores(vector, vectors[at], lengths.max(initial=0)))
        return pd.DataFrame(out, columns=names)

    keys = ("width", "a_part", "v_part")
    return dealt(anchors, "a_part", a_parts, "v_part", v_parts).groupBy(*keys) \
        .cogroup(dealt(rows, "v_part", v_parts, "a_part", a_parts).groupBy(*keys)).applyInPandas(compare, schema)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for every row that ``is_anchor`` picks and each of its
    best ``positives``, the best ``negatives`` whose score is between ``low``
    and ``high`` percent of the positive's.

    A component ``x`` counts as ``floor(scale * x)``.  Higher scores come
    first, ties by the smaller id.  Rows without an id or a label take no part,
    nor do vectors that are null, empty, hold a null or non-finite number, or
    are so long that a score would not fit in 64 bits.  Of rows with the same
    id one counts.  Vectors of different widths are never compared.
    """
    limit = F.lit(float("inf"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (F.abs(x) * scale + 1) * (F.abs(x) * scale + 1))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.coalesce(is_anchor, F.lit(False)).alias("asked"),
        F.col("embedding").cast("array<double>").alias("vector")) \
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & usable) \
        .where(squares < LONGEST)
    rows = measure(stored(dedupe(rows, ["vec_id"], [F.col("label"), F.col("vector")]), "labelled"), scale)
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    vectors = rows.drop("asked")
    anchors = rows.where("asked").drop("asked")

    def best_positives(anchor, found: dict, bounds: Bounds, score: Callable) -> Iterator[tuple]:
        least, most = bounds
        own = np.flatnonzero((found["label"] == anchor.label) & (found["vec_id"] != anchor.vec_id))
        if len(own) > positives:  # drop those that cannot beat the best ones' least scores
            own = own[most[own] >= np.partition(least[own], -positives)[-positives]]
        exact = score(own)
        order = np.lexsort((found["vec_id"][own], -exact))[:positives]
        yield from ((anchor.vec_id, int(found["vec_id"][own[k]]), int(exact[k])) for k in order)

    near = top_n_per_group(
        meet(anchors, vectors, best_positives, "anchor_id long, positive_id long, positive_score long", n_anchors, n_rows),
        ["anchor_id"], [F.col("positive_score").desc(), F.col("positive_id")], positives)
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    asking = stored(anchors.join(stored(wanted, "positives"), "vec_id"), "anchors")

    def below_positives(anchor, found: dict, bounds: Bounds, score: Callable) -> Iterator[tuple]:
        least, most = bounds
        goals = [(i, s) for i, s in zip(anchor.positive_ids, anchor.positive_scores) if s >= 0]
        if not goals:  # a share of a negative score lies above it
            return
        top, bottom = max(s for _, s in goals), min(s for _, s in goals) * low / 100
        others = np.flatnonzero((found["label"] != anchor.label) & (most >= bottom - 1) & (least <= top * high / 100 + 1))
        exact = score(others)
        order = np.lexsort((found["vec_id"][others], -exact))
        others, exact = others[order], exact[order]
        for positive, goal in goals:
            # Scores n with low * goal <= 100 * n <= high * goal, from a descending list.
            first = np.searchsorted(-exact, -(high * int(goal) // 100))
            last = np.searchsorted(-exact, -(-(-low * int(goal) // 100)), side="right")
            yield from ((anchor.vec_id, int(positive), int(found["vec_id"][others[k]]), int(goal), int(exact[k]))
                        for k in range(first, min(last, first + negatives)))

    found = meet(asking, vectors, below_positives,
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
                 n_anchors, n_rows)
    return top_n_per_group(found, ["anchor_id", "positive_id"], [F.col("negative_score").desc(), F.col("negative_id")],
                           negatives, "rank") \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
