"""Phrases whose words keep company, mined set by set (SETM).

The corpus is a relation of word occurrences, sorted by piece of text and
position, and stored once.  A merge join of the relation with itself at
adjacent positions gives the occurrences of phrases one word longer.  They are
grouped and counted, and a semi-join with the frequent groups leaves those that
are joined again for the next length.

Occurrences travel in blocks, one row for some megabytes of text of one
language.  A block sends each part of the hash space one row with the groups it
has there, so a phrase that is everywhere costs one entry a block.  Counting by
hash can only take a rare phrase for a frequent one; what is left is counted
again by its words, so no count depends on a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import stored, text_slices
from ovenbird.llm.passages import window_hashes
from ovenbird.operators.ranking import top_n_per_group

# Bytes of text in a block, and for each part of the hash space.
BLOCK_BYTES, PART_BYTES = 24_000_000, 48_000_000
# A group is sent as this many bits of its hash within a part, and its count in
# units of a fifteenth of what makes it frequent, rounded up.
HASH_BITS, ENOUGH = 28, 15

WORD, SPACE, END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\v\f\r")] = END
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# What is known of an occurrence: it follows the one before it in the same
# piece, and a frequent phrase begins with it.
FOLLOWS, BEGINS = 1, 2
RELATION = "block long, lang string, words array<string>, codes binary, marks binary"
NAMES = ["block", "lang", "words", "codes", "marks"]


def split_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in order, and which follow the word before them
    in the same piece.  A null text is empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    kinds = KINDS[data]
    changes = np.zeros(len(data) + 1, bool)
    changes[1:-1] = (kinds[1:] == WORD) != (kinds[:-1] == WORD)
    changes[bounds] = True
    starts = np.flatnonzero(changes)
    runs = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    real = kinds[starts[:-1]] == WORD
    ends = np.append(kinds == END, False)
    ends[bounds] = True
    piece = np.cumsum(ends, dtype=np.int32)[starts[:-1][real]]
    return runs.filter(pa.array(real)).dictionary_encode(), np.diff(piece, prepend=-1) == 0


def occurrences(documents: DataFrame) -> DataFrame:
    """The stored relation of all word occurrences, in blocks of one language."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        held: dict[str, list[tuple[pa.Array, np.ndarray]]] = {}

        def blocks() -> Iterator[pa.RecordBatch]:
            nonlocal block
            for lang, parts in held.items():
                words = pa.chunked_array([w for w, _ in parts]).unify_dictionaries().combine_chunks()
                words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
                follows = np.concatenate([f for _, f in parts]).astype(np.uint8)
                yield _row(block, lang, words.dictionary.cast(pa.string()), np.asarray(words.indices), follows * FOLLOWS | BEGINS)
                block += 1

        for batch in batches:
            for part in text_slices(batch, "text", 4_000_000):
                for lang in part.column("lang").unique().to_pylist():
                    words, follows = split_pieces(part.column("text").filter(pc.equal(part.column("lang"), lang)))
                    if len(words):
                        held.setdefault(lang, []).append((words, follows))
                size += part.column("text").nbytes
                if size > BLOCK_BYTES:
                    yield from blocks()
                    held, size = {}, 0
        yield from blocks()

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    return stored(rows.mapInArrow(gather, RELATION), "occurrences")


def _row(block: int, lang: str, words: pa.Array, codes: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """A block; its codes are kept byte by byte, for the upper ones are mostly zero."""
    planes = np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()
    lists = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([lang]), lists, pa.array([planes], pa.binary()), pa.array([marks.astype(np.uint8).tobytes()], pa.binary())], NAMES)


class Block:
    """Sorted occurrences of one block, where phrases of ``length`` words begin."""

    def __init__(self, row: pa.RecordBatch, length: int):
        self.block, self.lang = row.column("block")[0].as_py(), row.column("lang")[0].as_py()
        self.words, self.length = row.column("words")[0].values, length
        self.codes = np.ascontiguousarray(np.frombuffer(row.column("codes")[0].as_buffer(), np.uint8).reshape(4, -1).T) \
            .view("<u4").ravel().astype(np.int64)
        marks = np.frombuffer(row.column("marks")[0].as_buffer(), np.uint8)
        self.follows, self.begins = marks & FOLLOWS > 0, marks & BEGINS > 0

    def joined(self) -> np.ndarray:
        """Where phrases one word longer begin: at neighbouring occurrences
        that both begin a frequent one."""
        return np.flatnonzero(self.begins[:-1] & self.begins[1:] & self.follows[1:])

    def keys(self, at: np.ndarray, parts: int) -> np.ndarray:
        """Part and hash of the phrases one word longer that begin there."""
        texts = np.append(self.words.to_numpy(zero_copy_only=False), self.lang)
        hashes = pd.util.hash_array(texts, categorize=False)
        found = window_hashes(hashes[self.codes] + hashes[-1], self.length + 1)[at]
        return found % np.uint64(parts) << np.uint64(HASH_BITS) | found >> np.uint64(64 - HASH_BITS)

    def kept(self, at: np.ndarray) -> pa.RecordBatch:
        """The occurrences that phrases one word longer beginning there cover."""
        begins = np.zeros(len(self.codes), bool)
        begins[at] = True
        covered = begins.copy()
        for k in range(1, self.length + 1):
            covered[at + k] = True
        place = np.flatnonzero(covered)
        follows = self.follows[place] & (np.diff(place, prepend=-2) == 1)
        used, codes = np.unique(self.codes[place], return_inverse=True)
        return _row(self.block, self.lang, self.words.take(pa.array(used)), codes, follows * FOLLOWS | begins[place] * BEGINS)

    def counted(self) -> pa.RecordBatch:
        """Every phrase that begins here, with its number of occurrences."""
        at = np.flatnonzero(self.begins)
        key = self.codes[at]
        for k in range(1, self.length):  # numbered again at each word, so that keys stay small
            key = np.unique(key, return_inverse=True)[1] * len(self.words) + self.codes[at + k]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        first = at[first]
        text = pc.binary_join_element_wise(*(self.words.take(pa.array(self.codes[first + k])) for k in range(self.length)), " ")
        return pa.RecordBatch.from_arrays([pa.array([self.lang] * len(first), pa.string()), text, pa.array(counts)],
                                          ["lang", "phrase", "n"])


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[Block, pa.RecordBatch]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            yield Block(row, length), row


def counts(relation: DataFrame, length: int) -> DataFrame:
    """``lang, phrase, n``: exact occurrences of the relation's phrases."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in _blocks(batches, length):
            yield block.counted()

    return relation.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def longer(relation: DataFrame, length: int, min_count: int, parts: int) -> DataFrame:
    """From the occurrences of frequent phrases of ``length`` words to those of
    phrases one word longer."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in _blocks(batches, length):
            keys, n = np.unique(block.keys(block.joined(), parts), return_counts=True)
            units = np.minimum(ENOUGH, -(-n * ENOUGH // min_count)).astype(np.uint32)
            groups = (keys & np.uint64((1 << HASH_BITS) - 1)).astype(np.uint32) << np.uint32(4) | units
            part = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
            used, first = np.unique(part, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([block.block] * len(used), pa.int64()),
                 pa.array([g.astype("<u4").tobytes() for g in np.split(groups, first[1:])][:len(used)], pa.binary())],
                ["part", "block", "groups"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(part: int, rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            every = np.concatenate([g for _, g in rows])
            hashes, at = np.unique(every >> np.uint32(4), return_inverse=True)
            enough = np.bincount(at, every & np.uint32(15), len(hashes)) >= ENOUGH
            found = [(block, (g >> np.uint32(4))[enough[np.searchsorted(hashes, g >> np.uint32(4))]]) for block, g in rows]
            found = [(block, g) for block, g in found if len(g)]
            return pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in found], pa.int64()), pa.array([part] * len(found), pa.int32()),
                 pa.array([g.astype("<u4").tobytes() for _, g in found], pa.binary())], ["block", "part", "groups"])

        part, rows = None, []
        for batch in batches:
            for p, block, groups in zip(batch.column("part").to_pylist(), batch.column("block").to_pylist(), batch.column("groups")):
                if rows and p != part:
                    yield frequent(part, rows)
                    rows = []
                part = p
                rows.append((block, np.frombuffer(groups.as_py(), "<u4")))
        if rows:
            yield frequent(part, rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row in _blocks(batches, length):
            known = [np.frombuffer(f["groups"], "<u4").astype(np.uint64) | np.uint64(f["part"] << HASH_BITS)
                     for f in row.column("found")[0].as_py()]
            at = block.joined()
            yield block.kept(at[np.isin(block.keys(at, parts), np.concatenate(known))])

    answers = (relation.mapInArrow(send, "part int, block long, groups binary")
               .repartition(parts, "part").sortWithinPartitions("part")
               .mapInArrow(choose, "block long, part int, groups binary")
               .groupBy("block").agg(F.collect_list(F.struct("part", "groups")).alias("found")))
    return stored(relation.join(answers, "block").mapInArrow(keep, RELATION), f"phrases-{length + 1}")


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def collocations(documents: DataFrame, max_words: int = 3, min_count: int = 10, inside: int = 50,
                 top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every
    language whose words keep company most.

    A phrase has 2 to ``max_words`` words of one piece and occurs ``a`` times,
    ``min_count`` or more.  Cut in two, its parts occur ``l`` and ``r`` times;
    the score is a million times ``a * a / (l * r)``, rounded down, at the cut
    where it is lowest.  A phrase goes when a longer one holds it in at least
    ``inside`` percent of its occurrences.  ``n`` counts the language's words.

    Documents without a language have the language ``und``; null texts are
    empty; repeated rows count every time.
    """
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    relation = occurrences(documents)
    words = stored(counts(relation, 1), "words")
    known, found = words.where(F.col("n") >= min_count), None
    for length in range(1, max_words):
        relation = longer(relation, length, min_count, max(1, -(-size // PART_BYTES)))
        phrases = stored(counts(relation, length + 1).where(F.col("n") >= min_count), "phrase-counts")
        found = phrases if found is None else found.unionByName(phrases)
    known = known.unionByName(found)

    split = F.split("phrase", " ")
    part = lambda first, n: F.array_join(F.slice("w", first, n), " ")
    cuts = (found.withColumnRenamed("n", "a").withColumn("w", split)
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("w") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (_exact(F.col(c)) for c in "alr")
    cuts = cuts.withColumn("x", a * a * 1_000_000).withColumn("y", l * r).withColumn("score", F.expr("x div y"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    holders = found.withColumn("w", split).where(F.size("w") > 2) \
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.size("w") - 1))) \
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1))) \
        .select("lang", part(F.col("first"), F.col("size")).alias("phrase"), "n") \
        .groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    alone = scored.join(holders, ["lang", "phrase"], "left") \
        .where(F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * inside))
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "languages")
    best = top_n_per_group(alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                           [F.desc("score"), F.desc("a"), F.col("phrase")], top, "rank")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
