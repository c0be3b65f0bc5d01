"""Quality rules from repeated word sequences, found by suffix arrays.

The words of many texts are sorted at once into suffix arrays, one text after
another: suffixes are ranked by their first word, then by 2, 4, 8 ... words,
and only those still tied are ranked again.  The ranks of each length also
give the longest common prefix of neighbours in the array, without another
pass over the words.  A prefix shared with a neighbour is a repeat; the union
of all maximal repeats is what a text says more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.common import positions, split_words, text_slices

# Words that a repeat must have to count, the largest share of a text's words
# that repeats may cover, and the longest one allowed.
MIN_REPEAT, MAX_COVERED, MAX_LONGEST = 8, 0.3, 100
FEWEST_WORDS = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULED = "doc_id long, " + ", ".join(f"{m} long" for m in (*MEASURES, "covered_words", "longest_repeat"))


def longest_repeats(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every word, the length of the longest sequence that starts there
    and also starts elsewhere in the same text."""
    n = len(codes)
    text, left = positions(counts)
    keys = text * (int(codes.max(initial=0)) + 1) + codes
    order = np.argsort(keys, kind="stable")
    fresh = np.diff(keys[order], prepend=-1) != 0
    heads = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.full(n + 1, -1)
    rank[order] = heads
    suffixes, ranks, length = order.copy(), [rank.copy()], 1
    tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))  # places in the array whose suffix is not alone
    while len(tied):
        at = suffixes[tied]
        second = np.where(left[at] > length, rank[np.minimum(at + length, n)], -1)
        first = rank[at]
        by = np.lexsort((second, first))
        at, first, second = at[by], first[by], second[by]
        suffixes[tied] = at
        fresh = (np.diff(first, prepend=-2) != 0) | (np.diff(second, prepend=-2) != 0)
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        ranks.append(rank.copy())
        tied = tied[~fresh | ~np.append(fresh[1:], True)]
        length *= 2
    # Common prefixes of neighbours: add up the lengths at which ranks agree.
    near = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    a, b, shared = suffixes[near].copy(), suffixes[near + 1].copy(), np.zeros(len(near), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = (ranks[k][a] == ranks[k][b]) & (a < n) & (b < n)
        shared[same] += 1 << k
        a[same] += 1 << k
        b[same] += 1 << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, suffixes[near], shared)
    np.maximum.at(longest, suffixes[near + 1], shared)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words the spans cover."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``RULED`` after the id, for whole texts."""
    counts, words = split_words(texts)
    n = int(counts.sum())
    longest = longest_repeats(np.asarray(words.indices, np.int64), counts)
    text, _ = positions(counts)
    filled = pc.fill_null(texts, "")
    spaces = np.asarray(pc.count_substring_regex(filled, r"[ \t-\r]"))

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text[mask], minlength=len(counts))

    threes = np.flatnonzero(longest >= 3)
    repeats = np.flatnonzero(longest >= MIN_REPEAT)
    top = np.zeros(len(counts), np.int64)
    np.maximum.at(top, text, longest)
    return [counts, np.asarray(pc.utf8_length(filled)) - spaces,
            np.asarray(pc.count_substring_regex(filled, r"[#*$%&|<>]")),
            np.array([repeated_lines(t.as_py()) for t in texts], np.int64),
            per_text(covered(threes, np.full(len(threes), 3), n)),
            per_text(covered(repeats, longest[repeats], n)), top]


def quality_rules(documents: DataFrame) -> DataFrame:
    """Measures of every whole text, ``base_failed`` (too short, or mostly
    repeated three-word windows) and ``kept``: what also passes the limits on
    repeats.  Null texts have no words and fail."""

    def rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [pa.array(m, pa.int64()) for m in measure(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *found], ["doc_id", *MEASURES, "covered_words", "longest_repeat"])

    ruled = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rule, RULED)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passed = (F.col("covered_words") <= MAX_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= MAX_LONGEST)
    return ruled.withColumn("base_failed", failed).withColumn("kept", ~failed & passed)
