"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put in a leaf.  A
query walks the tree best bin first: a priority queue holds the branches it
passed, and the closest is opened next, so leaves come in order of promise.
How many are read is calibrated: the visits widen until the true neighbours of
sample queries, found by brute force over all rows, are met often enough.

Equal vectors are one entry that knows its smallest ids, so copies cost
nothing.  A leaf of many vectors, or one that many queries visit, is cut into
parts that separate tasks compare.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import stored
from ovenbird.operators.ranking import top_n_per_group

# Vectors that the tree is fitted on, and queries that calibrate it, at most (about).
FIT_SAMPLE, CALIBRATION_QUERIES = 20_000, 200
# Groups of up to LEAF_SAMPLE of them are leaves: some 64 in all, however many
# vectors there are, so that work for a query grows no faster than the table.  A
# larger sample gives more and smaller leaves.
BRANCHES, LEAF_SAMPLE, ROUNDS = 8, 1000, 10
TARGET_RECALL = 0.98
# Vectors of a leaf, and queries that visit it, compared by one task.
PART = 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; cosines are then products."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pd.Series | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()) \
        .astype(np.float64)


@dataclass
class Tree:
    """Nested centres; a leaf has none and carries a number."""

    leaf: int | None = None
    centres: np.ndarray | None = None
    children: list[Tree] = field(default_factory=list)

    @classmethod
    def fit(cls, rows: np.ndarray, random: np.random.Generator, numbers: Iterator[int]) -> Tree:
        """Split rows by k-means until groups are small."""
        if len(rows) > LEAF_SAMPLE:
            centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(ROUNDS):
                nearest = np.argmax(rows @ centres.T, axis=1)
                sums = np.stack([rows[nearest == k].sum(0) if (nearest == k).any() else centres[k]
                                 for k in range(len(centres))])
                centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
            nearest = np.argmax(rows @ centres.T, axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                return cls(None, centres[used], [cls.fit(rows[nearest == k], random, numbers) for k in used])
        return cls(next(numbers))

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        if self.leaf is not None:
            return np.full(len(rows), self.leaf)
        nearest, out = np.argmax(rows @ self.centres.T, axis=1), np.empty(len(rows), np.int64)
        for k, child in enumerate(self.children):
            out[nearest == k] = child.place(rows[nearest == k])
        return out

    def visit(self, row: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue: list[tuple[float, int, Tree]] = [(0.0, 0, self)]
        passed = 0
        while queue:
            _, _, node = heapq.heappop(queue)
            while node.leaf is None:
                near = -(node.centres @ row)
                best = int(np.argmin(near))
                for k, child in enumerate(node.children):
                    if k != best:
                        passed += 1
                        heapq.heappush(queue, (float(near[k]), passed, child))
                node = node.children[best]
            yield node.leaf


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision, on the vectors as given."""
    def scaled(v: np.ndarray) -> np.ndarray:
        """Multiplied by a power of two, which loses no digit and keeps squares finite."""
        return np.ldexp(v, -np.frexp(np.abs(v).max(axis=-1, keepdims=True))[1])

    vectors, query = scaled(vectors), scaled(query)
    lengths = np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(1) / lengths


def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, n: int
         ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every query, the ``n`` nearest vectors' rows and cosines."""
    units = unit(vectors)
    for first in range(0, len(queries), 256):
        near = unit(queries[first:first + 256]) @ units.T
        for query, row in zip(queries[first:first + 256], near):
            at = np.arange(len(row))
            if len(row) > n:
                at = np.flatnonzero(row >= np.partition(row, -n)[-n] - 1e-12)  # ties are settled below
            scores = cosines(query, vectors[at])
            order = np.lexsort((ids[at], -scores))[:n]
            yield at[order], scores[order]


def usable(vector: Column) -> Column:
    """Whether a vector is set, has only finite parts and is not all zero."""
    limit = F.lit(float("inf"))
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
            & F.exists(vector, lambda x: x != 0))


def nearest(embeddings: DataFrame, is_query: Column, n: int = 5, target: float = TARGET_RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row that ``is_query``
    (on ``vec_id``) picks, its ``n`` nearest other rows by cosine, ties to the
    smaller id.

    Rows without an id, and vectors that are not ``usable`` or not as long as
    most, take no part.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")) \
        .where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (sizes["n"] if sizes else 0))
    # A query's own id may be among the smallest of its copies, so one more is kept.
    ids = top_n_per_group(rows, ["vector"], [F.col("vec_id")], n + 1) \
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where(is_query).select("vec_id", "vector")
    entries = stored(ids.join(asked.select("vector", F.lit(True).alias("asked")).distinct(), "vector", "left")
                     .select(F.col("ids")[0].alias("entry"), "ids", "vector", F.coalesce("asked", F.lit(False)).alias("asked")),
                     "vectors")
    count, queries = entries.agg(F.count(F.lit(1)), F.count_if("asked")).first()

    def sample(size: int, of: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("entry", F.lit(seed)), F.lit(1_000_000)) < F.lit(1_000_000 * size / max(1, of))

    fitted = entries.where(sample(FIT_SAMPLE, count, 1)).select("entry", "vector").toPandas().sort_values("entry")
    tree = Tree(0)
    if len(fitted):
        tree = Tree.fit(unit(matrix(fitted["vector"])), np.random.default_rng(5), iter(range(1 << 30)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.place(unit(matrix(batch.column("vector"))))
                yield batch.append_column("leaf", pa.array(leaf, pa.int32()))

    placed = stored(entries.mapInArrow(
        place, "entry long, ids array<bigint>, vector array<double>, asked boolean, leaf int"), "leaves")
    held = {r["leaf"]: (r["rows"], r["ids"]) for r in placed.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.size("ids")).alias("ids")).collect()}
    trial = placed.where("asked").where(sample(CALIBRATION_QUERIES, queries, 2)).select("entry", "vector").toPandas()
    visits = calibrate(placed, trial, tree, n, target)

    def leaves(vector: np.ndarray) -> list[int]:
        out, ids_met = [], 0
        for leaf in tree.visit(vector):
            if len(out) >= visits and ids_met > n:
                break
            out.append(leaf)
            ids_met += held.get(leaf, (0, 0))[1]
        return out

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                met = [leaves(v) for v in unit(matrix(batch.column("vector")))]
                yield batch.append_column("leaf", pa.array(met, pa.list_(pa.int32())))

    walked = stored(placed.where("asked").select("entry", "vector").mapInArrow(
        walk, "entry long, vector array<double>, leaf array<int>")
        .select("entry", "vector", F.explode("leaf").alias("leaf")), "visits")
    visitors = {r["leaf"]: r["count"] for r in walked.groupBy("leaf").count().collect()}
    parts = placed.sparkSession.createDataFrame(
        [(leaf, -(-size // PART), -(-visitors[leaf] // PART)) for leaf, (size, _) in held.items() if leaf in visitors],
        "leaf int, v_parts int, q_parts int")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its side's parts, for every part of the other side."""
        return (df.join(F.broadcast(parts), "leaf")  # one row per leaf of the fitted tree
                .withColumn(f"{own}_part", F.pmod(F.xxhash64("entry"), F.col(f"{own}_parts")).cast("int"))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .drop("v_parts", "q_parts"))

    def compare(asking: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(vectors):
            return pd.DataFrame({"entry": [], "vec_id": [], "score": []})
        out = []
        lists, own = vectors["ids"].to_numpy(), vectors["entry"].to_numpy()
        for entry, (at, scores) in zip(asking["entry"], best(matrix(asking["vector"]), matrix(vectors["vector"]), own, n + 1)):
            met = [(entry, int(i), s) for row, s in zip(at, scores) for i in lists[row]]
            out += sorted(met, key=lambda m: (-m[2], m[1]))[:n + 1]
        return pd.DataFrame(out, columns=["entry", "vec_id", "score"])

    keys = ("leaf", "v_part", "q_part")
    found = dealt(walked, "q", "v").groupBy(*keys) \
        .cogroup(dealt(placed.select("entry", "ids", "vector", "leaf"), "v", "q").groupBy(*keys)) \
        .applyInPandas(compare, "entry long, vec_id long, score double")
    order = [F.col("score").desc(), F.col("vec_id")]
    found = stored(top_n_per_group(found, ["entry"], order, n + 1), "nearest")
    answers = stored(found.groupBy("entry").agg(F.collect_list(F.struct("vec_id", "score")).alias("near"))
                     .join(placed.where("asked").select("entry", "vector"), "entry").select("vector", "near"), "answers")
    others = F.filter("near", lambda m: m["vec_id"] != F.col("query_id"))
    ranked = F.slice(F.array_sort(others, lambda x, y: F.when(
        (x["score"] > y["score"]) | ((x["score"] == y["score"]) & (x["vec_id"] < y["vec_id"])), -1).otherwise(1)), 1, n)
    return (asked.withColumnRenamed("vec_id", "query_id").join(answers, "vector")
            .select("query_id", F.posexplode(ranked).alias("at", "m"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "m.vec_id", "m.score"))


def calibrate(placed: DataFrame, trial: pd.DataFrame, tree: Tree, n: int, target: float) -> int:
    """How many leaves to visit, so that this share of the trial queries'
    true neighbours lies in them."""
    if not len(trial) or tree.leaf is not None:
        return 1
    queries = matrix(trial["vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entry, leaf = (np.asarray(batch.column(c)) for c in ("entry", "leaf"))
                met = [(q, int(leaf[row]), s) for q, (at, scores) in
                       enumerate(best(queries, matrix(batch.column("vector")), entry, n + 1)) for row, s in zip(at, scores)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*met), (pa.int32(), pa.int32(), pa.float64()))], ["q", "leaf", "score"])

    true = top_n_per_group(placed.select("entry", "vector", "leaf").mapInArrow(search, "q int, leaf int, score double"),
                           ["q"], [F.col("score").desc(), F.col("leaf")], n + 1).toPandas()
    turns = []
    for q, near in true.groupby("q"):
        turn = {leaf: k + 1 for k, leaf in enumerate(tree.visit(unit(queries[q:q + 1])[0]))}
        turns += [turn[leaf] for leaf in near["leaf"]]
    return int(np.quantile(turns, target, method="higher"))
