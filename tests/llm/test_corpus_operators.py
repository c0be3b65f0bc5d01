"""Corpus operators against brute force, exact round trips and held-out
accuracy, on small rows that hold nulls, empty and long texts and repeats."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ovenbird.llm import archives, fingerprints, id_files, mixing, neighbours, packing, passages, pseudonyms, repetition
from ovenbird.llm.common import arrow_uri, open_folder
from ovenbird.llm.tokens import Encoder, tokenizer_file
from ovenbird.llm.toxicity import TOXIC_FROM, SubwordClassifier, toxicity_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, shared passages."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    say = lambda n: " ".join(draw.choices(words, k=n))
    shared = say(40)
    base = say(300)
    out = [None, "", " \n\t ", "one", "two words", base, base, base + " more", base.replace(" ", "\n", 9)]
    out += [say(60) + " " + shared + "\n" + say(30) for _ in range(12)]
    out += ["same line\nsame line\n\nsame line", "x y z " * 40, say(9000), "Ünï çödé 'S it's 12é3 <|endoftext|> Σ ΑΣ", "a\x1cb c\vd"]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(3 * k, t, "abc"[k % 3] if k % 5 else None, "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(texts, end_id):
    plain = Tokenizer.from_file(tokenizer_file())
    return {3 * k: plain.encode(t or "", add_special_tokens=False).ids + [end_id] for k, t in enumerate(texts)}


def test_encoder_equals_the_library(texts):
    ids, counts = Encoder(tokenizer_file()).encode(pa.array(texts, pa.string()))
    expected = [v[:-1] for v in encoded(texts, 0).values()]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_packing_holds_every_id_once(documents, texts, empty):
    expected = encoded(texts, 2)
    pieces = packing.pack(documents, tokenizer_file(), 2, window=64, block_ids=6000).toPandas()
    for doc_id, rows in pieces.groupby("doc_id"):
        rows = rows.sort_values("start")
        assert (rows["start"] == rows["length"].cumsum() - rows["length"]).all()
        assert np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() == expected[doc_id]
        assert (rows["doc_tokens"] == len(expected[doc_id])).all()
    assert set(pieces["doc_id"]) == set(expected)
    for _, rows in pieces.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all() and rows["length"].sum() <= 64
    assert pieces["length"].sum() >= 0.95 * 64 * pieces["sequence_id"].nunique()
    assert packing.pack(empty, tokenizer_file(), 2).count() == 0


def test_related_documents_share_a_window():
    draw = np.random.default_rng(1)
    docs = [draw.integers(500 * (k % 4), 500 * (k % 4) + 400, 30).astype(np.uint32) for k in range(40)]
    windows = list(packing.fill_windows(docs, np.ones(2000, np.float32), 120))
    assert np.mean([len({d % 4 for d, _, _ in w}) == 1 for w in windows]) > 0.7


def test_id_files_round_trip(documents, texts, empty, spark):
    folder, written = id_files.write_id_files(documents, tokenizer_file(), 1)
    rows = id_files.read_id_files(folder, written).orderBy("doc_id").collect()
    expected, before = encoded(texts, 1), 0
    assert [r["doc_id"] for r in rows] == sorted(expected)
    for r in rows:
        assert (r["start"], r["n_tokens"]) == (before, len(expected[r["doc_id"]]))
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected[r["doc_id"]]
        before += r["n_tokens"]
    files, path = open_folder(folder)
    file = id_files.IdFile(files, f"{path}/{written.orderBy('file').first()['file']}")
    assert [file.document(k).tolist() for k in range(file.count)] == [expected[d] for d in file.doc_ids(0, file.count)]
    assert id_files.read_id_files(*id_files.write_id_files(empty, tokenizer_file(), 1)).count() == 0
    odd = spark.createDataFrame([(None, "a"), (5, "b"), (5, None), (-7, "c")], "doc_id long, text string")
    assert id_files.read_id_files(*id_files.write_id_files(odd, tokenizer_file(), 1)).count() == 4


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 900_000_000_000], list(range(0, 90_000, 7))])
def test_elias_fano_select(values):
    coded = id_files.EliasFano.from_bytes(id_files.EliasFano.of(np.array(values, np.int64)).to_bytes())
    assert coded.between(0, len(values)).tolist() == values
    for first, last in [(0, 1), (255, 257), (300, 900), (len(values) - 3, len(values))]:
        if 0 <= first < last <= len(values):
            assert coded.between(first, last).tolist() == values[first:last]
    assert [coded.select(i) for i in range(0, len(values), 11)] == values[::11]


def test_archives_round_trip(spark, monkeypatch):
    pages = [(4, "http://a/ü", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (9, None, None), (7, "http://c\r\nX: y", ""),
             (8, "http://d", "x" * 9_000_000), (5, "http://e", "<p>é</p>"), (None, "http://f", "<p>é</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in archives.read_archives(*archives.write_archives(df, "2024-01-01T00:00:00Z")).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert rows[page_id]["payload_bytes"] == len(data)
        assert rows[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if rows[page_id]["record_type"] == "response":
            assert rows[page_id]["html"] == (html or "")
    assert {k: r["refers_to"] for k, r in rows.items()} == {4: 2, 2: None, 9: 7, 7: None, 8: None, 5: 2, None: None}
    assert archives.read_archives(*archives.write_archives(df.limit(0), "2024-01-01T00:00:00Z")).count() == 0


@pytest.mark.parametrize("uri, expected", [
    ("file:/a/b", "/a/b"), ("file:///a/b", "/a/b"), ("/a/b", "/a/b"), ("s3a://bucket/a", "s3://bucket/a"), ("s3n://bucket/a", "s3://bucket/a"),
    ("hdfs://host:8020/a", "hdfs://host:8020/a"), ("gs://bucket/a", "gs://bucket/a"), ("viewfs://c/a", "viewfs://c/a")])
def test_paths_are_named_for_arrow(uri, expected):
    assert arrow_uri(uri) == expected


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as file:
        file.writestr("first", b"x" * 100)
        file.writestr("second", b"hello " * 9)
    archive = archives.Archive(*open_folder(str(tmp_path / "a.zip")))
    at, size = archive.place("second")
    assert archive.source.read_at(size, at) == b"hello " * 9


def test_mixing_meets_target_weights(spark, empty):
    rows = [(k, "word " * 20, "big" if k % 10 else None, "x") for k in range(6000)]
    df = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(df, {"big": 1.0, None: 1.0}).toPandas()
    assert list(mixed.columns) == ["doc_id", "text", "source", "score", "copy"]
    assert abs(mixed["source"].isna().mean() - 0.5) < 0.03 and abs(len(mixed) - 6000) < 300
    copies = mixed.groupby("doc_id").size()
    drawn = copies[copies.index % 10 == 0].reindex(range(0, 6000, 10), fill_value=0)
    assert abs(drawn.mean() - 5) < 0.4 and abs(drawn.var() - 5) < 1.2
    again = mixing.mix_sources(df.repartition(7), {"big": 1.0, None: 1.0}).toPandas()
    assert again.groupby("doc_id").size().equals(copies)
    assert mixing.mix_sources(empty).count() == 0


@pytest.mark.parametrize("rate", [0.0, 0.3, 5.0, 900.0])
def test_poisson_steps(rate):
    first, steps = mixing.poisson_steps(rate)
    mean = first + np.sum(1 - steps)
    assert abs(mean - rate) < 1e-6 * max(1, rate) and abs(steps[-1] - 1) < 1e-9


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 8)).round(2)
    vectors[100:900] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [1.0] * 3), (9005, [None] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 50 == 0).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        assert near["rank"].tolist() == [1, 2, 3, 4, 5] and query not in near["vec_id"].tolist()
        scores = (units @ units[query]).round(12)
        scores[query] = -2
        true = np.lexsort((np.arange(3000), -scores))[:5]
        hits += len(set(true) & set(near["vec_id"]))
        assert np.allclose(near["score"], scores[near["vec_id"]])
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 300
    few = neighbours.nearest(df.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_longest_repeats_match_brute_force():
    draw = random.Random(5)
    docs = [[draw.randrange(3) for _ in range(n)] for n in (0, 1, 2, 30, 0, 57, 9)] + [[1] * 40]
    found = repetition.longest_repeats(np.array(sum(docs, [])), np.array([len(d) for d in docs])).tolist()
    for doc in docs:
        own, found = found[:len(doc)], found[len(doc):]
        for i, length in enumerate(own):
            def twice(n):
                return i + n <= len(doc) and any(doc[j:j + n] == doc[i:i + n] for j in range(len(doc) - n + 1) if j != i)
            assert (length == 0 or twice(length)) and not twice(length + 1)


def test_repetition_rules(documents, texts, empty):
    rows = {r["doc_id"]: r for r in repetition.quality_rules(documents).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = rows[3 * k]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 2000 else None
        if repeated is not None:
            assert row["n_repeat_words"] == len(repeated)
            assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert rows[3 * 5]["kept"] and not rows[0]["kept"] and not rows[3 * texts.index("x y z " * 40)]["kept"]
    assert repetition.quality_rules(empty).count() == 0


def test_simhash_components_match_brute_force(documents, texts, empty):
    rows = {r["doc_id"]: r for r in fingerprints.near_duplicates(documents).collect()}
    prints = np.array([fingerprints.simhash(t, 4) for t in texts]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    label = np.arange(len(texts))
    for _ in texts:
        label = np.array([label[row].min() for row in near])
    assert [rows[3 * k]["component_id"] for k in range(len(texts))] == (3 * label).tolist()
    assert fingerprints.near_duplicates(empty).count() == 0


def slow_fingerprint(text, size):
    """Bit by bit, from the hash of every shingle."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition(texts):
    for text in [*texts[:-4], texts[-2], "Ab cD É é AB", "\x0b a\x0cb \x1c"]:
        assert fingerprints.simhash(text, 4) % (1 << 64) == slow_fingerprint(text, 4)


def test_links_in_divided_cells(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART", 20)
    draw = np.random.default_rng(4)
    prints = {int(b) for b in (1 << draw.integers(0, 62, 90)) | (1 << draw.integers(0, 62, 90))}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    edges = fingerprints.links(df, 4).collect()
    assert all((e["a"] ^ e["b"]).bit_count() <= 4 * len(prints) for e in edges)
    assert {e["a"] for e in edges} | {e["b"] for e in edges} == prints


def test_repeated_passages_match_brute_force(documents, texts, empty):
    first, split = {}, [WORD.findall(t or "") for t in texts]
    for k, words in enumerate(split):
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), k)
    rows = {r["doc_id"]: r for r in passages.remove_repeats(documents).collect()}
    for k, words in enumerate(split):
        gone = {i + j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < k for j in range(13)}
        assert rows[3 * k]["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (rows[3 * k]["n_words"], rows[3 * k]["n_removed"]) == (len(words), len(gone))
    assert passages.remove_repeats(empty).count() == 0


def test_repeats_are_found_when_rows_change_their_order(spark, texts, monkeypatch):
    """A part that is computed again can bring its rows in another order."""
    def shuffled(batches):
        rows = pa.Table.from_batches(list(batches))
        yield from rows.take(np.random.default_rng().permutation(len(rows))).combine_chunks().to_batches()

    monkeypatch.setattr(passages, "BLOCK_BYTES", 2000)
    rows = [(k, f"{k} " + t) for k, t in enumerate([texts[10]] * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).mapInArrow(shuffled, "doc_id long, text string")
    gone = {r["doc_id"]: r["n_removed"] for r in passages.remove_repeats(df).collect()}
    n_words = len(WORD.findall(texts[10]))
    assert gone == {0: 0} | {k: n_words for k in range(1, 40)}


# Made-up personal data in the formats that real texts use.
PRIVATE = ["jo.doe7@mail.example.com", "+1 (136) 555-7479", "4111 1111 1111 1111", "123-45-6789", "233.254.104.120",
           "2020-02-29", "29.02.2020", "02/29/2020"]
PUBLIC = ["000-12-3456", "1234567890123456", "256.1.1.1", "2021-02-31", "version 1.2.3", "12 345"]


def test_pseudonyms_keep_format_and_links(spark):
    rows = [(k, f"see {v}, or {v}.") for k, v in enumerate(PRIVATE + PUBLIC)] + [(90, None), (91, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(df, "key").collect()}
    other = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(df, "other").collect()}
    for k, value in enumerate(PRIVATE):
        first, second = re.fullmatch(r"see (.*), or (.*)\.", found[k]).groups()
        assert first == second != value and found[k] != other[k]
        shape = lambda v: re.sub("[a-z]", "a", re.sub(r"\d+" if "." in value else r"\d", "9", v))
        assert shape(first).split("@")[0] == shape(value).split("@")[0]
        assert regex.fullmatch(pseudonyms.FOUND, first)
    for k, value in enumerate(PUBLIC, len(PRIVATE)):
        assert found[k] == f"see {value}, or {value}."
    assert found[90] is None and found[91] == ""


# Made-up card numbers (in braces) beside other numbers; [ ] holds other personal data.
BESIDE_CARDS = ["{4111 1111 1111 1111} 123", "{4111111111111111} 12/27", "qty 5 {4111111111111111}",
                "{4845168114407329} [197.137.22.4]", "in 2027 {4111 1111 1111 1111}", "{4111-1111-1111-1111}-123",
                "{3782 822463 10005} 1234", "{4111111111111111} {5500 0000 0000 0004} 7", "{4111111111111111} [7@example.com]",
                "{4111111111111111} [2021-03-04]", "{41111111 11111111}", "token=[12345678901234567890]"]


def test_cards_beside_other_numbers(spark):
    rows = [(k, re.sub(r"[\[\]{}]", "", t)) for k, t in enumerate(BESIDE_CARDS)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for k, text in pseudonyms.pseudonymise(df, "key").collect():
        private = re.findall(r"[\[{](.*?)[\]}]", BESIDE_CARDS[k])
        assert not [p for p in private if p in text], text
        rest = [re.escape(part) for part in re.split(r"[\[{].*?[\]}]", BESIDE_CARDS[k])]
        assert re.fullmatch(r"[\w@. -]+".join(rest), text), text
    alone = spark.createDataFrame([(0, "4111111111111111")], "doc_id long, text string")
    same = pseudonyms.pseudonymise(alone.union(df.where("doc_id = 2")), "key").collect()
    assert same[1]["text"] == "qty 5 " + same[0]["text"]


def test_cards_in_long_lists_of_numbers(spark):
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004"]  # made up
    text = " 7 ".join(cards[k % 2] for k in range(15_000))
    rows = [*enumerate(cards), (2, text)]
    found = dict(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect())
    assert all(found[k] != card for k, card in enumerate(cards))
    assert found[2] == " 7 ".join(found[k % 2] for k in range(15_000))


def test_dates_of_timestamps_and_of_the_last_days(spark):
    texts = ["at 2021-03-04T10:15:00Z", "at 2099-12-31", "at 1900-01-01", "at 2021-03-04Tx"]  # made up
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(pseudonyms.pseudonymise(df, "key").collect())
    assert re.fullmatch(r"at \d{4}-\d\d-\d\dT10:15:00Z", found[0])
    assert all(found[k] != texts[k] for k in range(3)) and found[3] == texts[3]
    first, last = np.datetime64("1900-01-01"), np.datetime64("2099-12-31")
    assert (last - first).astype(int) + 1 == np.prod(pseudonyms.DAY_HALVES)


def test_phone_numbers_of_other_countries(spark):
    # Made-up numbers; the last three rows are one number.
    texts = ["+49 30 12345678", "+33 1 23 45 67 89", "+44 20 7946 0958", "+353 1 234 5678", "+49 (30) 123456",
             "+33 1 23 45 67 89 197.137.22.4", "+1 (136) 555-7479", "+11365557479", "(136) 555-7479"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(pseudonyms.pseudonymise(df, "key").collect())
    for k, text in enumerate(texts[:5]):
        country = text.split()[0]
        assert found[k] != text and found[k].startswith(country + " ")
        assert re.sub(r"\d", "9", found[k]) == re.sub(r"\d", "9", text)
    assert found[5].startswith(found[1] + " ") and "137.22" not in found[5]
    assert len({re.sub(r"\D", "", found[k])[-10:] for k in (6, 7, 8)}) == 1 and found[8] != texts[8]


def test_permutation_has_no_collisions(spark):
    halves = spark.range(7 * 11).select(F.floor(F.col("id") / 11).alias("l"), (F.col("id") % 11).alias("r"))
    moved = halves.select(pseudonyms.permute(F.col("l"), F.col("r"), 7, 11, "k", "t").alias("p")).select("p.*")
    assert moved.distinct().count() == 77 and moved.agg(F.max("l"), F.max("r")).first() == (6, 10)


def test_toxicity_finds_unseen_misspellings(spark, empty):
    draw = random.Random(1)
    clean = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(300)]
    bad = ["grumblefot", "snarkwhistle", "blatherskite"]  # made-up insults
    def text(toxic, words):
        return " ".join(draw.choices(clean, k=40) + (draw.choices(words, k=3) if toxic else []))
    labels = np.array([k % 2 for k in range(400)])
    model = SubwordClassifier.train(pa.array([text(t, bad) for t in labels]), labels)
    misspelt = ["grumblefott", "snarkwhisttle", "blatherskitee"]
    scores = model.score(pa.array([text(k % 2, misspelt) for k in range(100)]))
    assert np.mean(scores[1::2, None] > scores[::2]) > 0.95  # ranks toxic above clean
    blatant = [" ".join(draw.choices(misspelt, k=12) + draw.choices(clean, k=6)) for _ in range(20)]
    assert (model.score(pa.array(blatant)) >= TOXIC_FROM).all()
    rows = spark.createDataFrame([(1, None, "a", "b"), (2, "", "a", "b")], SCHEMA)
    assert all(0 <= r["score"] <= 1 for r in toxicity_scores(rows, model).collect())
    assert toxicity_scores(empty, model).count() == 0
