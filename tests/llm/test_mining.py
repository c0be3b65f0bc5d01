"""Collocations, hard negatives and digests against brute-force versions, on
small made-up rows with nulls, empty texts, ties, repeated rows and odd vectors."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ovenbird.llm import collocations, digests, hard_negatives
from ovenbird.llm.tokens import Encoder, tokenizer_file


# ---------------------------------------------------------------- collocations

def phrase_rows(rows, min_count, inside, top):
    """The collocations of ``(text, lang)`` rows, counted phrase by phrase."""
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    found[lang or "und"][tuple(words[i:i + size])] += 1
    out = set()
    for lang, counts in found.items():
        kept = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        held = {q for p, b in kept.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * b >= inside * kept[q]}
        scored = []
        for p, a in kept.items():
            score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in held:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def talk():
    draw = random.Random(8)
    words = ["The", "oven", "is", "hot", "brot", "É", "é", "a-b", "ÀB", "x"]
    say = lambda n: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b"]) for _ in range(n))
    rows = [(say(draw.randint(0, 60)), draw.choice(["en", "de", None])) for _ in range(200)]
    return rows + [(None, "en"), ("", None), (" .,;\n", "fr"), ("one", "fr"), (say(3000), "en")] + rows[:20]


@pytest.mark.parametrize("block_bytes", [1_000, 24_000_000])
def test_collocations_match_brute_force(spark, talk, monkeypatch, block_bytes):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(collocations, "PART_BYTES", 10_000)
    df = spark.createDataFrame([(t, lang, 5) for t, lang in talk], "text string, lang string, n int").repartition(3)
    found = [tuple(r) for r in collocations.collocations(df, min_count=7, inside=30, top=40).collect()]
    assert set(found) == phrase_rows(talk, 7, 30, 40) and len(found) == len(set(found)) > 60
    assert collocations.collocations(df.limit(0)).count() == 0


# ------------------------------------------------------------- hard negatives

def test_hard_negatives_match_brute_force(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(5, 12))
    vectors = (centres[draw.integers(0, 5, 600)] + draw.normal(size=(600, 12)) * 0.7).round(1)
    vectors[50:80] = vectors[50]  # ties
    vectors[90] = 0
    labels = draw.integers(0, 4, 600).tolist()
    rows = [(k, v.tolist(), labels[k]) for k, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [float("nan")] * 12, 1), (1002, [None] * 12, 1), (1003, [1.0] * 12, None),
           (1010, [1e300] * 12, 1), (1020, [1.0, 2.0], 1), (1030, [], 1), (None, [1.0] * 12, 1), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for anchor in range(0, 600, 10):
        score = whole @ whole[anchor]
        order = [k for k in np.lexsort((np.arange(600), -score)) if k != anchor]
        for positive in [k for k in order if labels[k] == labels[anchor]][:3]:
            near = [k for k in order if labels[k] != labels[anchor] and 80 * score[positive] <= 100 * score[k] <= 100 * score[positive]]
            expected |= {(anchor, positive, r, k, score[positive], score[k]) for r, k in enumerate(near[:4], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 200
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_parts_and_long_vectors_change_nothing(spark, monkeypatch):
    draw = np.random.default_rng(7)
    vectors = draw.integers(-40_000_000, 40_000_000, (80, 3))  # products beyond double precision
    df = spark.createDataFrame([(k, (v / 1.0).tolist(), k % 2) for k, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>, label int")
    whole = {tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") < 20, scale=1).collect()}
    monkeypatch.setattr(hard_negatives, "ROWS_PART", 7)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PART", 6)
    assert {tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") < 20, scale=1).collect()} == whole
    assert all(s == int(vectors[a] @ vectors[p]) for a, p, _, _, s, _ in whole) and whole


def test_bounds_hold_every_score():
    draw = np.random.default_rng(9)
    vectors = np.floor(draw.normal(size=(300, 6)) * 90)
    lengths, references = np.linalg.norm(vectors, axis=1), hard_negatives.spread_directions(vectors, 5)
    angles = np.arccos(np.clip(vectors / lengths[:, None] @ references.T, -1, 1))
    wide = 0
    for k in range(40):
        least, most = hard_negatives.score_bounds(angles[k], angles, lengths * lengths[k])
        score = vectors @ vectors[k]
        assert (least <= score).all() and (score <= most).all()
        wide += np.mean((most - least) / (lengths * lengths[k]))
    assert wide / 40 < 1.6  # of at most 2


# --------------------------------------------------------------------- digests

def test_entropy_levels_match_brute_force():
    draw = random.Random(2)
    texts = ["", None, "short", "é" * 40, *("".join(draw.choices("abcdé \n", k=n)) for n in (31, 32, 33, 200))]
    data, ends = digests.padded(pa.array(texts))
    levels, start, size = digests.entropy_levels(data, ends), 0, digests.WINDOW
    for end in ends:
        for i in range(start, end):
            counts = Counter(data[i:i + size].tolist())
            entropy = -sum(n / size * math.log2(n / size) for n in counts.values()) / math.log2(size)
            assert levels[i] == -1 if i + size > end else abs(levels[i] - entropy * digests.LEVELS) <= 1
        start = end


def test_likeness_follows_the_shared_part(spark):
    draw = random.Random(4)
    say = lambda n: " ".join("".join(draw.choices("aeiounrstlmd", k=draw.randint(2, 9))) for _ in range(n))
    rows = [(k, say(n), say(n)) for k, n in enumerate([80, 300, 3000, 30_000])]
    rows = [(k, a, a[:len(a) * 2 // 3] + b[:len(a) // 3], b) for k, a, b in rows]
    odd = [(10, None, "", "a few words"), (11, "-" * 500, "-" * 500, ""), (12, rows[0][1], rows[0][1], None)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, edited string, other string")
    places = digests.rarity(df)
    assert sorted(places) == list(range(digests.LEVELS + 1))
    found = digests.digested(df, ["text", "edited", "other"], places)
    near = {r[0]: r[1:] for r in found.select("doc_id", digests.likeness(F.col("text"), F.col("edited")),
                                              digests.likeness(F.col("text"), F.col("other"))).collect()}
    for k, *_ in rows:
        assert abs(near[k][0] - 2 / 3) < 0.12 and near[k][1] < 0.12
    assert near[10] == (1.0, 0.0) and near[11] == (1.0, 1.0) and near[12] == (1.0, 0.0)
    same = found.where("doc_id in (0, 12)").select("text").distinct().count()
    assert same == 1 and digests.digested(df.limit(0), ["text"], places).count() == 0


# ------------------------------------------------------------------- tokenizer

def test_encoder_forgets_and_stays_right(monkeypatch):
    draw = random.Random(1)
    texts = ["".join(draw.choices("aB'sS tT.,;-12 éÜß\n\t<|>́Σς×\x0b", k=draw.randint(0, 60))) for _ in range(3000)]
    monkeypatch.setattr("ovenbird.llm.tokens.REMEMBERED", 20_000)
    encoder = Encoder(tokenizer_file())
    for first in range(0, 3000, 200):
        part = texts[first:first + 200]
        ids, counts = encoder.encode(pa.array(part))
        expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in part]
        assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])
        assert encoder.held < 200_000
