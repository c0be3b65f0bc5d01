"""Lexical retrieval packing: token windows filled with related documents.

Documents are encoded once and dealt to shards by their most telling token, so
related ones meet.  Every shard holds a BM25 inverted index of its documents.
A seed document opens a window; the index returns its nearest unused
neighbours, which fill the window greedily, and where none fits any more the
best one is cut to the window's end and its rest seeds the next window.  So
only a shard's last window needs padding.

Document frequencies cover the whole corpus.  They are one number for each id
of the tokenizer, so their size is bounded by its vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import stored, text_slices
from ovenbird.llm.tokens import encoder

# BM25's usual saturation and length parameters.
K1, B = 1.2, 0.75
# Strongest terms of a seed that the index is asked for, and neighbours ranked.
QUERY_TERMS, RANKED = 16, 64
# Ids that one index holds; a shard with more is indexed in several blocks.
BLOCK_IDS = 8_000_000

ENCODED = "doc_id long, ids binary, n_ids long, topic int"
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def _strongest(ids: np.ndarray) -> int:
    """The id that best tells what a document is about: frequent in it, and
    rare in general (merges are numbered from the most frequent on)."""
    found, counts = np.unique(ids, return_counts=True)
    return int(found[np.argmax(counts / (counts + K1) * np.log1p(found))]) if len(found) else -1


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, ids, n_ids, topic``: whole texts with ``end_id`` appended;
    ids are little-endian unsigned 32-bit numbers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, "text"):
                flat, counts = to_ids.encode(part.column("text"))
                ends = np.cumsum(counts)
                docs = [flat[e - n:e] for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([np.append(d, end_id).astype("<u4").tobytes() for d in docs], pa.binary()),
                    pa.array(counts + 1),
                    pa.array([_strongest(d) for d in docs], pa.int32()),
                ], names=["doc_id", "ids", "n_ids", "topic"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(encode, ENCODED)


def id_weights(encoded: DataFrame, n_documents: int) -> np.ndarray:
    """Inverse document frequency of every id, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.unique(np.frombuffer(ids.as_py(), "<u4"))
                if found[-1] >= len(total):
                    total = np.pad(total, (0, int(found[-1]) + 1 - len(total)))
                total[found] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long") \
        .groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1)
    n[counts["id"]] = counts["n"]
    return np.log1p((n_documents - n + 0.5) / (n + 0.5)).astype(np.float32)


class Index:
    """BM25 inverted index of a block of documents."""

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray):
        self.n = n = len(documents)
        lengths = np.array([len(d) for d in documents])
        keys = np.concatenate(documents).astype(np.int64) * n + np.repeat(np.arange(n), lengths)
        keys, counts = np.unique(keys, return_counts=True)
        terms, self.docs = np.divmod(keys, n)
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.scores = weights[terms] * counts * (K1 + 1) / (counts + norm[self.docs])
        self.first = np.searchsorted(terms, np.arange(len(weights) + 1))
        by_doc = np.lexsort((-self.scores, self.docs))
        begins = np.searchsorted(self.docs[by_doc], np.arange(n + 1))
        self.top = [terms[by_doc[a:min(b, a + QUERY_TERMS)]] for a, b in zip(begins, begins[1:])]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The best unused documents for a seed, best first."""
        rows = [slice(self.first[t], self.first[t + 1]) for t in self.top[seed]]
        scores = np.bincount(np.concatenate([self.docs[r] for r in rows]),
                             np.concatenate([self.scores[r] for r in rows]), self.n)
        scores[~unused] = 0
        best = np.argpartition(-scores, RANKED)[:RANKED] if self.n > RANKED else np.arange(self.n)
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]


def fill_windows(documents: list[np.ndarray], weights: np.ndarray, window: int
                 ) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of ``(document, start, length)``.  Every id lies in
    one piece, and every window but the last is full."""
    tails = []
    for d, ids in enumerate(documents):
        whole = len(ids) // window * window
        yield from ([(d, at, window)] for at in range(0, whole, window))
        if len(ids) > whole:
            tails.append((d, whole))
    if not tails:
        return
    index = Index([documents[d][at:] for d, at in tails], weights)
    left = np.array([len(documents[d]) - at for d, at in tails])
    done = np.array([at for _, at in tails])
    unused = np.ones(len(tails), bool)
    queue, rest = 0, None
    pieces: list[tuple[int, int, int]] = []
    room = window

    def place(t: int) -> int | None:
        """Put as much of a tail as fits; the tail again if some is left."""
        nonlocal room
        n = min(room, int(left[t]))
        pieces.append((tails[t][0], int(done[t]), n))
        done[t] += n
        left[t] -= n
        room -= n
        unused[t] = False
        return t if left[t] else None

    while True:
        while queue < len(tails) and not unused[queue]:
            queue += 1
        if rest is None and queue == len(tails):
            break
        seed = queue if rest is None else rest
        rest = place(seed)
        if room:
            ranked = index.neighbours(seed, unused)
            for t in ranked:
                if left[t] <= room:
                    place(t)
            if room:
                ranked = ranked[unused[ranked]]
                if len(ranked):
                    rest = place(ranked[0])
        if not room:
            yield pieces
            pieces, room = [], window
    if pieces:
        yield pieces


def pack(documents: DataFrame, tokenizer: str, end_id: int, window: int = 4096,
         block_ids: int = BLOCK_IDS) -> DataFrame:
    """Pack all documents into windows of ``window`` ids.

    One row per piece: ``doc_id, start`` (ids of its document before it),
    ``length, doc_tokens`` (ids of the document, with its end id),
    ``sequence_id, offset`` (ids before it in its window) and ``ids``
    (little-endian unsigned 32-bit numbers).

    A null text is empty and yields its end id alone; repeated rows and
    repeated or null document ids are packed like any other row; no documents
    give no pieces.
    """
    encoded = stored(encode_documents(documents, tokenizer, end_id), "encoded")
    n_documents, n_ids = encoded.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_ids"), F.lit(0))).first()
    weights = id_weights(encoded, n_documents)
    shards = max(1, -(-n_ids // block_ids))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        keys: list[int | None] = []
        block: list[np.ndarray] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows: list[tuple] = []
            size = 0
            for pieces in fill_windows(block, weights, window):
                offset = 0
                for d, start, n in pieces:
                    rows.append((keys[d], start, n, len(block[d]), sequence, offset,
                                 block[d][start:start + n].tobytes()))
                    offset += n
                sequence += 1
                size += offset
                if size > 1_000_000:
                    yield _as_batch(rows)
                    rows, size = [], 0
            yield _as_batch(rows)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                keys.append(doc_id)
                block.append(np.frombuffer(ids.as_buffer(), "<u4"))
                held += len(block[-1])
                if held >= block_ids * 5 // 4:
                    yield from packed()
                    keys, block, held = [], [], 0
        if block:
            yield from packed()

    return (encoded.repartitionByRange(shards, "topic", "doc_id")
            .sortWithinPartitions("topic", "doc_id", "ids").select("doc_id", "ids")
            .mapInArrow(pack_shard, PIECES))


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)
