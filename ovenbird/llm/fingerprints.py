"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Equal fingerprints are one node.  Two fingerprints that differ in at most
``distance`` of 64 bits agree in at least two of ``distance + 2`` bit blocks,
so every pair of blocks deals the fingerprints to cells, and linked ones meet
in a cell.  There, a table of each fingerprint's Hamming distances to fixed
reference fingerprints (pivots) does the work: by the triangle inequality, two
fingerprints within ``distance`` have distances to any pivot that differ by no
more.  Cells are sorted by the first pivot's distance and read in a window of
it, the other pivots discard most pairs left, and only the survivors' own bits
are compared.

A cell gives links from its members to one of each connected set, never all
its pairs.  Cells of many fingerprints are cut into parts, and each two parts
meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import stored
from ovenbird.operators.components import connected_components

HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)
# Fingerprints of one cell that are compared in one part.
PART = 2000
# Shingles of one text that are hashed at once.
HASHED = 100_000


def simhash(text: str | None, shingle: int) -> int:
    """64 bits, each set where over half the word shingles' hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    n, ends, set_bits = len(words) - last, ends[last:], np.zeros(64, np.int64)
    for k in range(0, n, HASHED):
        hashes = b"".join([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[k:k + HASHED].tolist(), ends[k:k + HASHED].tolist())])
        set_bits += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) of whole texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(read, "doc_id long, fingerprint long")


def block_masks(distance: int) -> list[int]:
    """For every two of ``distance + 2`` bit blocks, a signed mask of them."""
    edges = [64 * k // (distance + 2) for k in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(blocks, 2))]


def near_pairs(cell: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in the same cell within ``distance`` bits of each other.
    Rows are sorted by cell and then by distance to the first pivot."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, gap = np.arange(len(prints)), 0
    while len(left):
        gap += 1
        left = left[left + gap < len(prints)]
        right = left + gap
        close = (cell[left] == cell[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[close], right[close]  # a row's later partners are only further away
        near = np.abs(table[left, 1:] - table[right, 1:]).max(1, initial=0) <= distance
        a, b = left[near], right[near]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        yield a[same], b[same]


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]``; ``roots`` names each row's set
    by its smallest row."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints that connect exactly those
    which chains of links of at most ``distance`` bits connect."""
    cells = F.array(*(F.struct(F.lit(k).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for k, m in enumerate(block_masks(distance))))
    dealt = prints.select("fingerprint", F.explode(cells).alias("c")).select("fingerprint", "c.*")
    large = stored(dealt.groupBy("block", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PART)
                   .select("block", "bits", F.ceil(F.col("n") / PART).cast("int").alias("parts")), "cells")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("i"), F.greatest("part", other).alias("j")))
    dealt = (dealt.join(large, ["block", "bits"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
             .select("fingerprint", "block", "bits", F.explode(meetings).alias("m"))
             .select("fingerprint", F.xxhash64("block", "bits", "m").alias("cell")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def connected(cell: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            found = found.view(np.uint64)
            order = np.lexsort((np.bitwise_count(found ^ PIVOTS[0]), cell))
            cell, found = cell[order], found[order]
            roots = np.arange(len(found))
            for a, b in near_pairs(cell, found, distance):
                roots = merge(roots, a, b)
            tied = np.flatnonzero(roots != np.arange(len(found)))
            return pa.RecordBatch.from_arrays(
                [pa.array(found[tied].view(np.int64)), pa.array(found[roots[tied]].view(np.int64))], ["a", "b"])

        cell, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cell = np.concatenate([cell, np.asarray(batch.column("cell"))])
            found = np.concatenate([found, np.asarray(batch.column("fingerprint"))])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            yield connected(cell[:whole], found[:whole])
            cell, found = cell[whole:], found[whole:]
        yield connected(cell, found)

    return dealt.repartition("cell").sortWithinPartitions("cell").select("cell", "fingerprint") \
        .mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document: the smallest
    id among documents that links of at most ``distance`` bits reach.

    Null texts are empty; texts without words share the fingerprint zero.
    Repeated rows link to each other.  Documents without an id belong to
    their component but never name it.
    """
    rows = stored(fingerprints(documents, shingle), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "nodes")
    sets = connected_components(links(nodes.select("fingerprint"), distance))
    placed = nodes.join(sets, nodes["fingerprint"] == sets["node"], "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = stored(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component-names")
    placed = stored(placed.join(named, "component").select("fingerprint", "component_id"), "components")
    # Both sides are read from files, so the join can split a fingerprint of many copies.
    return rows.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")
