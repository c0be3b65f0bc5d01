"""Repeated passages removed across documents, found by difference-cover anchors.

A passage is a window of ``WINDOW`` words.  Hashing every window of a corpus
costs more than the corpus, so first only anchors are hashed: 7-word sequences
that start at positions 0, 1 or 3 modulo 7.  These numbers are a difference
cover: for any two positions some shift below 7 brings both onto it, so two
equal windows always share an anchor at the same place in both.  Then the
windows around anchors seen twice are hashed whole, which extends a shared
anchor to exactly the windows that are equal.

Texts travel in blocks, one row for a few megabytes.  A block sends every hash
once, packed and dealt by value, so a passage that very many documents share
costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import positions, split_words, stored, text_slices

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
# Bytes of text in a block, and for each part that hashes are dealt to.
BLOCK_BYTES, PART_BYTES = 4_000_000, 24_000_000
NO_ID = np.iinfo(np.int64).max

BLOCKS = "block long, doc_ids array<bigint>, texts array<string>"
SENT = "part int, block long, hashes binary, owners binary"
ANSWER = "block long, hashes binary"
CLEANED = "doc_id long, n_words long, n_removed long, text string"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words of each text."""
    counts, words = split_words(texts)
    values = pd.util.hash_array(np.asarray(words.dictionary.to_pylist(), object), categorize=False) \
        if len(words.dictionary) else np.zeros(0, np.uint64)
    return values[np.asarray(words.indices, np.int64)], counts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(out)]
    out ^= out >> np.uint64(32)
    return out * np.uint64(0xD6E8FEB86659FD93)


def _owners(row: dict, counts: np.ndarray) -> np.ndarray:
    """The document id of every word; documents without one come last."""
    ids = np.array([NO_ID if d is None else d for d in row["doc_ids"]], np.int64)
    return np.repeat(ids, counts)


def windows(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows that lie in one document."""
    starts = np.flatnonzero(positions(counts)[1] >= WINDOW)
    return starts, window_hashes(words, WINDOW)[starts]


def first_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different hash with its smallest owner."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    fresh = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    return hashes[fresh], owners[fresh]


def anchor_hashes(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the anchors; a document's positions count from its
    own start."""
    text, left = positions(counts)
    place = counts[text] - left
    starts = np.flatnonzero((left >= ANCHOR) & np.isin(place % PERIOD, COVER))
    return starts, window_hashes(words, ANCHOR)[starts]


def in_blocks(documents: DataFrame) -> DataFrame:
    """Documents gathered into rows of a few megabytes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text", BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([part.column("text").to_pylist()], pa.list_(pa.string()))],
                    ["block", "doc_ids", "texts"])
                block += 1

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(gather, BLOCKS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _send(block: int, hashes: np.ndarray, owners: np.ndarray | None, parts: int) -> pa.RecordBatch:
    """Sorted hashes cut into ``parts`` ranges of values."""
    bounds = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
    ranges = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    # An anchor's upper 40 bits tell it apart well enough: a false match only costs a hash more.
    packed = hashes if owners is not None else (hashes >> np.uint64(24))
    width = 8 if owners is not None else 5
    data = packed.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return pa.RecordBatch.from_arrays([
        pa.array([k for k, _, _ in ranges], pa.int32()), pa.array([block] * len(ranges), pa.int64()),
        pa.array([data[a:b].tobytes() for _, a, b in ranges], pa.binary()),
        pa.array([None if owners is None else owners[a:b].tobytes() for _, a, b in ranges], pa.binary()),
    ], ["part", "block", "hashes", "owners"])


def _answer(sent: DataFrame, choose: Callable[[np.ndarray, np.ndarray | None], np.ndarray], parts: int) -> DataFrame:
    """Bring each part's hashes together and return to every block the ones
    of its own that ``choose`` picks from a part's hashes and owners."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen(rows: list[tuple]) -> pa.RecordBatch:
            width = 5 if rows[0][2] is None else 8
            sizes = [len(h) // width for _, h, _ in rows]
            raw = np.zeros((sum(sizes), 8), np.uint8)
            raw[:, :width] = np.frombuffer(b"".join(h for _, h, _ in rows), np.uint8).reshape(-1, width)
            hashes = raw.view("<u8").ravel()
            owners = None if width == 5 else np.frombuffer(b"".join(o for _, _, o in rows), np.int64)
            picked = choose(hashes, owners)
            ends = np.cumsum(sizes)
            out = [(b, hashes[e - n:e][picked[e - n:e]]) for (b, _, _), e, n in zip(rows, ends, sizes)]
            out = [(b, h) for b, h in out if len(h)]
            return pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in out], pa.int64()),
                 pa.array([np.ascontiguousarray(h).view(np.uint8).reshape(-1, 8)[:, :width].tobytes() for _, h in out],
                          pa.binary())], ["block", "hashes"])

        part, rows = None, []
        for batch in batches:
            for p, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "block", "hashes", "owners"))):
                if rows and p != part:
                    yield chosen(rows)
                    rows = []
                part = p
                rows.append(tuple(row))
        if rows:
            yield chosen(rows)

    answers = sent.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(compare, ANSWER)
    return answers.groupBy("block").agg(F.collect_list("hashes").alias("found"))


def _seen_twice(hashes: np.ndarray, owners: np.ndarray | None) -> np.ndarray:
    """Hashes that more than one block sent."""
    _, at, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    return uses[at] > 1


def _owned_before(hashes: np.ndarray, owners: np.ndarray | None) -> np.ndarray:
    """Hashes that a smaller document of another block also has."""
    order = np.lexsort((owners, hashes))
    fresh = np.append(True, np.diff(hashes[order]) != 0)[:len(hashes)]
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(hashes)), 0))
    out = np.empty(len(hashes), bool)
    out[order] = owners[order] > owners[order][first]
    return out


def _unpack(found: list[bytes] | None, width: int) -> np.ndarray:
    data = np.frombuffer(b"".join(found or []), np.uint8).reshape(-1, width)
    raw = np.zeros((len(data), 8), np.uint8)
    raw[:, :width] = data
    return np.sort(raw.view("<u8").ravel())


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every word covered by a window whose words also start in a
    document with a smaller id.

    Returns ``doc_id, n_words, n_removed`` and ``text``, the kept words joined
    by single spaces.  Null texts have no words.  Rows that share an id do not
    count as smaller than each other; documents without an id come after all.
    """
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    # Stored, since every pass must find the same texts in a block.
    blocks = stored(in_blocks(documents), "blocks")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, counts = word_hashes(pa.array(row["texts"], pa.string()))
            yield _send(row["block"], np.unique(anchor_hashes(words, counts)[1]), None, parts)

    def around_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, counts = word_hashes(pa.array(row["texts"], pa.string()))
            at, anchor = anchor_hashes(words, counts)
            shared = at[_among(anchor >> np.uint64(24), _unpack(row["found"], 5))]
            before = np.concatenate([[0], np.cumsum(np.bincount(shared, minlength=len(words)))])
            starts, hashes = windows(words, counts)
            near = before[starts + PERIOD] > before[starts]
            yield _send(row["block"], *first_owners(hashes[near], _owners(row, counts)[starts[near]]), parts)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, counts = word_hashes(pa.array(row["texts"], pa.string()))
            starts, hashes = windows(words, counts)
            owners = _owners(row, counts)[starts]
            known, first = first_owners(hashes, owners)
            repeated = _among(hashes, _unpack(row["found"], 8))
            if len(known):
                repeated |= owners > first[np.searchsorted(known, hashes)]
            edges = np.bincount(starts[repeated], minlength=len(words) + WINDOW + 1)
            edges = edges - np.concatenate([np.zeros(WINDOW, np.int64), edges[:-WINDOW]])
            kept = np.cumsum(edges)[:len(words)] == 0
            ends = np.cumsum(counts)
            texts, removed = [], []
            for text, end, n in zip(row["texts"], ends, counts):
                own = kept[end - n:end]
                split = (text or "").encode().split()
                texts.append(b" ".join(split if own.all() else compress(split, own)).decode())
                removed.append(n - int(own.sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    shared = _answer(blocks.mapInArrow(anchors, SENT), _seen_twice, parts)
    sent = blocks.join(shared, "block", "left").mapInArrow(around_anchors, SENT)
    earlier = _answer(sent, _owned_before, parts)
    return blocks.join(earlier, "block", "left").mapInArrow(clean, CLEANED)
