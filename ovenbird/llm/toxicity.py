"""Toxicity scores from subword-bag embeddings.

A text is the average of its subwords' embeddings: the character n-grams of
its different words, hashed to rows of one table.  The table and a softmax layer over the
average are trained together.  A misspelt word that training never saw still
shares most n-grams with the word it hides, and so most of its embedding.

The layer is linear, so after training each subword adds one fixed number to
the score, whatever the text.  Scoring sums these numbers over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ovenbird.llm.common import ragged, text_slices

NGRAMS = (4, 5, 6)  # in bytes of UTF-8, the word's ends included
BUCKETS = 1 << 17
DIMENSIONS = 8
# Labelled rows of each class that training reads at most (about).
PER_CLASS = 3000
EPOCHS, BATCH, RATE = 8, 64, 0.5
# Neutral subwords that every text is taken to hold, so that a few words alone
# seldom decide.
NEUTRAL = 200
TOXIC_FROM = 0.7


def held_out(doc_id: Column) -> Column:
    """The third of the documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every n-gram of the words, and each word's n-gram count."""
    marked = pc.cast(pc.binary_join_element_wise("<", words, ">", ""), pa.large_binary())
    ends = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset:marked.offset + len(marked) + 1]
    data = np.frombuffer(marked.buffers()[2], np.uint8) if ends[-1] else np.zeros(0, np.uint8)
    data = data[:ends[-1]].astype(np.uint64)
    sizes = np.diff(ends)
    rolling = data.copy()
    found, counts = [], []
    for n in range(2, max(NGRAMS) + 1):
        rolling = rolling[:-1] * np.uint64(1_000_003) + data[n - 1:]
        if n in NGRAMS:
            each = np.maximum(sizes - n + 1, 0)
            mixed = rolling * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 17)
            found.append(mixed[ragged(ends[:-1], each)].astype(np.int64))
            counts.append(each)
    order = np.argsort(np.concatenate([np.repeat(np.arange(len(words)), c) for c in counts]), kind="stable")
    return np.concatenate(found)[order], np.sum(counts, axis=0)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Lower-case words between spaces and line ends, coded, with the number
    of words of each text."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    return np.asarray(pc.list_value_length(words), np.int64), words.flatten().dictionary_encode()


class SubwordClassifier:
    """Binary softmax over averaged subword embeddings."""

    def __init__(self, table: np.ndarray, bias: float):
        self.table, self.bias = table.astype(np.float32), float(bias)

    @classmethod
    def train(cls, texts: pa.Array, labels: np.ndarray, seed: int = 7) -> SubwordClassifier:
        """Train embeddings and output layer jointly with Adagrad; both
        classes weigh the same."""
        bags = []
        for k in range(len(texts)):
            _, words = split_words(texts.slice(k, 1))
            rows, _ = subwords(words.dictionary)
            found, sums = np.unique(rows, return_counts=True)
            bags.append((found.astype(np.int32), (sums / max(1, sums.sum())).astype(np.float32)))
        random = np.random.default_rng(seed)
        embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        layer = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
        bias = np.zeros(2, np.float32)
        seen = [np.full_like(p, 1e-6) for p in (embeddings, layer, bias)]
        weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
        for _ in range(EPOCHS):
            order = random.permutation(len(bags))
            for first in range(0, len(order), BATCH):
                chosen = order[first:first + BATCH]
                sizes = np.array([len(bags[k][0]) for k in chosen])
                rows = np.concatenate([bags[k][0] for k in chosen])
                shares = np.concatenate([bags[k][1] for k in chosen])
                doc = np.repeat(np.arange(len(chosen)), sizes)
                parts = embeddings[rows] * shares[:, None]
                mean = np.stack([np.bincount(doc, p, len(chosen)) for p in parts.T], 1)
                logits = mean @ layer + bias
                odds = np.exp(logits - logits.max(1, keepdims=True))
                error = odds / odds.sum(1, keepdims=True)
                error[np.arange(len(chosen)), labels[chosen]] -= 1
                error *= weight[chosen, None] / len(chosen)
                back = (error @ layer.T).astype(np.float32)[doc] * shares[:, None]
                steps = (np.stack([np.bincount(rows, b, BUCKETS) for b in back.T], 1), mean.T @ error, error.sum(0))
                for values, step, total in zip((embeddings, layer, bias), steps, seen):
                    total += step ** 2
                    values -= RATE * step / np.sqrt(total)
        return cls(embeddings @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label 1 for each whole text."""
        per_text, words = split_words(texts)
        rows, counts = subwords(words.dictionary)
        word = np.repeat(np.arange(len(counts)), counts)
        sums = np.bincount(word, self.table[rows], len(counts))
        different = np.unique(np.repeat(np.arange(len(per_text)), per_text) * len(counts) + np.asarray(words.indices))
        doc, codes = np.divmod(different, max(1, len(counts)))
        total = np.bincount(doc, sums[codes], len(per_text))
        n = np.bincount(doc, counts[codes], len(per_text))
        return 1 / (1 + np.exp(-np.clip(total / (n + NEUTRAL) + self.bias, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> SubwordClassifier:
    """Train on at most about ``per_class`` labelled documents of each class,
    chosen by a hash of their ids, none of them held out."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    rate = F.when(F.col("toxic") == 1, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    chosen = known.where(draw < rate)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", F.col("text").cast("string"), "toxic").toArrow().sort_by("doc_id")
    return SubwordClassifier.train(rows["text"].combine_chunks(), np.asarray(rows["toxic"], np.int64))


def toxicity_scores(documents: DataFrame, model: SubwordClassifier, into: str = "score") -> DataFrame:
    """A score (0 to 1) for every document in the column ``into``, beside its
    own columns; one that has this name already is replaced.

    Null and empty texts get the score of a text that says nothing.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.score(part.column("text")))], [*part.schema.names, into])

    kept = documents.drop(into).withColumn("text", F.col("text").cast("string"))
    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(into, DoubleType())]))
