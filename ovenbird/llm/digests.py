"""Digests of the features that a text is least likely to share by chance.

Every window of ``WINDOW`` bytes has an entropy.  Its rarity is how seldom
windows of all texts have that entropy, and the rarest window of a
neighbourhood is the one to remember a text by.  Windows that are the rarest of
enough neighbourhoods are a text's features.

The features enter Bloom filters, and a full filter is followed by the next, so
a digest grows with its text and a change in one place leaves other filters as
they were.  Two digests are compared filter by filter, by the bits they share
beyond those that chance would give.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ovenbird.llm.common import text_slices

WINDOW = 32
# Neighbouring windows that a feature is the rarest of, and how many of the
# neighbourhoods around it must agree.
NEIGHBOURS, POPULAR = 32, 8
# Entropies are told apart in this many steps; the lowest tenth, such as lines
# of one repeated character, is no feature of any text.
LEVELS, DULL = 1000, 100
# Bits of a filter, features it holds and bits set for each.
BITS, HELD, SET = 2048, 160, 5
# Bytes of text worked on at once, so that they stay in a core's cache.
SLICE = 1_000_000

# n * log2(n) in whole 65,536ths: the entropy of a window falls by the sum over its byte values.
WEIGHTS = np.array([round(n * np.log2(n) * 65_536) if n else 0 for n in range(WINDOW + 2)], np.int64)
NONE = np.iinfo(np.int64).max


def padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each ends.  A null text is empty;
    one shorter than a window is filled up with zeros."""
    texts = pa.concat_arrays([pc.utf8_rpad(pc.fill_null(texts, "").cast(pa.large_string()), WINDOW, "\0")])
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds[1:] - bounds[0]


def entropy_levels(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The entropy of the window from each byte on, from 0 to ``LEVELS``; -1
    where the window would leave its text."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, min(WINDOW, len(data) - 1) + 1):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    steps = np.diff(WEIGHTS)
    total = np.cumsum(steps[before])  # each byte joins the window ...
    total[WINDOW:] -= np.cumsum(steps[after[:-WINDOW]])  # ... that the one WINDOW before it leaves
    levels = np.full(len(data), -1, np.int64)
    levels[:len(data) - WINDOW + 1] = LEVELS - total[WINDOW - 1:] * LEVELS // WEIGHTS[WINDOW]
    for lag in range(1, WINDOW):
        levels[ends - lag] = -1
    return levels


def rarity(documents: DataFrame, column: str = "text") -> np.ndarray:
    """For every entropy level, its place from the rarest to the most common
    among the windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 2, np.int64)
        for batch in batches:
            for part in text_slices(batch, column, SLICE):
                total += np.bincount(entropy_levels(*padded(part.column(column))) + 1, minlength=LEVELS + 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(total[1:])], ["level", "n"])

    counts = documents.select(F.col(f"`{column}`").cast("string").alias(column)).mapInArrow(count, "level long, n long") \
        .groupBy("level").agg(F.sum("n").alias("n")).toPandas()  # one row a level
    n = np.zeros(LEVELS + 1, np.int64)
    n[counts["level"]] = counts["n"]
    places = np.empty(LEVELS + 1, np.int64)
    places[np.argsort(n, kind="stable")] = np.arange(LEVELS + 1)
    return places


def features(data: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where the features of all texts begin."""
    levels = entropy_levels(data, ends)
    at = np.arange(len(data))
    rank = np.where(levels >= DULL, places[levels] << 40 | at, NONE)  # of equals, the first
    fill = np.full(NEIGHBOURS - 1, NONE)
    rarest, width = np.concatenate([fill, rank, fill]), 1
    while width < NEIGHBOURS:
        step = min(width, NEIGHBOURS - width)
        rarest, width = np.minimum(rarest[:-step], rarest[step:]), width + step
    votes = np.bincount(rarest[rarest != NONE] & (1 << 40) - 1, minlength=len(data))
    return np.flatnonzero(votes >= POPULAR)


def digests(texts: pa.Array, places: np.ndarray) -> list[bytes]:
    """The chained filters of every text, end to end."""
    data, ends = padded(texts)
    if not len(data):
        return [b""] * len(texts)
    starts = features(data, ends, places)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts]
    hashes = np.zeros(len(starts), np.uint64)
    for part in np.ascontiguousarray(windows).view("<u8").reshape(len(starts), WINDOW // 8).T:
        hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    text = np.searchsorted(ends, starts, side="right")
    counts = np.bincount(text, minlength=len(texts))
    n_filters = -(-counts // HELD)
    first = np.cumsum(n_filters) - n_filters
    turn = np.arange(len(starts)) - (np.cumsum(counts) - counts)[text]
    filters = np.zeros((int(n_filters.sum()), BITS), bool)
    for k in range(SET):
        filters[first[text] + turn // HELD, (hashes >> np.uint64(9 + 11 * k)).astype(np.int64) % BITS] = True
    packed = np.packbits(filters, axis=1)
    return [packed[a:a + n].tobytes() for a, n in zip(first, n_filters)]


def compare(one: bytes, other: bytes) -> float:
    """From 0 (no more in common than chance gives) to 1 (equal).

    Each filter of the shorter digest is held against its best match, and
    counts by the bits it has.  Without features, only equal digests are alike.
    """
    if one == other or not one or not other:
        return float(one == other)
    short, long = sorted((np.frombuffer(d, "<u8").reshape(-1, BITS // 64) for d in (one, other)), key=len)
    n_short, n_long = (np.bitwise_count(d).sum(1, dtype=np.int64) for d in (short, long))
    best = np.zeros(len(short))
    for k, own in enumerate(short):
        shared = np.bitwise_count(own & long).sum(1, dtype=np.int64)
        chance = n_short[k] * n_long / BITS
        best[k] = ((shared - chance) / np.maximum(np.minimum(n_short[k], n_long) - chance, 1)).max()
    return float(np.clip(np.average(best, weights=n_short), 0, 1))


def likeness(one: Column, other: Column) -> Column:
    """``compare`` for two columns of digests; null where either is null."""
    @F.pandas_udf("double")
    def compared(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else compare(a, b) for a, b in zip(ones, others)], dtype=float)
    return compared(one, other)


def digested(df: DataFrame, columns: Sequence[str], places: np.ndarray) -> DataFrame:
    """``df`` with the texts of ``columns`` replaced by their digests.

    Equal texts have equal digests, given the same ``places`` (of ``rarity``).
    Null and empty texts, and those of dull windows alone, have an empty one.
    A text that a batch holds more than once is worked on once.
    """
    fields = [StructField(f.name, BinaryType()) if f.name in columns else f for f in df.schema.fields]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, columns[0], 4 * SLICE):
                texts = pa.concat_arrays([part.column(c) for c in columns]).fill_null("").dictionary_encode()
                each = pa.RecordBatch.from_arrays([texts.dictionary], ["text"])
                found = pa.array([d for s in text_slices(each, "text", SLICE) for d in digests(s.column("text"), places)],
                                 pa.binary()).take(texts.indices)
                new = {c: found.slice(k * part.num_rows, part.num_rows) for k, c in enumerate(columns)}
                yield pa.RecordBatch.from_arrays([new.get(c, part.column(c)) for c in part.schema.names], part.schema.names)

    return df.select(*(F.col(f"`{c}`").cast("string").alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns)) \
        .mapInArrow(replace, StructType(fields))
