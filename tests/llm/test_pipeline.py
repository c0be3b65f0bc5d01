"""Every stage of the corpus pipeline on small rows: nulls, empty texts,
repeated rows, near copies, empty tables, and columns of the documents that
share a name with one that an operator adds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ovenbird.llm.common import stored

SCHEMA = ("doc_id long, text string, source string, n_chars long, "
          "score string, copy string, component_id string, fingerprint string, "
          "_n int, _found int, _copy int, _kept int, _toxicity int, row string, found string, toxicity string")
OWN = ("own score", "own copy", "own component", "own fingerprint", 1, 2, 3, 4, 5, "own row", "own found", "own toxicity")
CLASHING = ("score", "copy", "component_id", "fingerprint", "_n", "_found", "_copy", "_kept", "_toxicity", "row", "found", "toxicity")
INSULTS = ["grumblefot", "snarkwhistle", "blatherskite"]  # made up for the test
COPIED, NEAR, REPEATED, TOXIC = (500, 501, 502), (600, 601), 700, range(800, 830)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by document id."""
    draw = random.Random(11)
    words = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(500)]
    say = lambda n: " ".join(draw.choices(words, k=n))
    out = {k: say(60) for k in range(200)}
    out |= {k: say(50) + " " + " ".join(draw.choices(INSULTS, k=10)) for k in TOXIC}
    out |= dict.fromkeys(COPIED, say(80))
    long = say(4000)
    out |= {NEAR[0]: long, NEAR[1]: long + " end"}
    out |= {REPEATED: say(70), 900: None, 901: "", 902: "call 4111 1111 1111 1111 " + say(60)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "abc"[k % 3] if k % 7 else None, None if t is None else len(t), *OWN) for k, t in texts.items()]
    rows += [r for r in rows if r[0] == REPEATED]
    rows += [(None, "a text without an id " * 3, "a", 63, *OWN)] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(tmp_path_factory, spark, docs):
    """The tables that the pipeline reads."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    docs.where("doc_id is not null").select("doc_id", F.col("doc_id").between(TOXIC[0], TOXIC[-1]).cast("int").alias("toxic")) \
        .distinct().write.parquet(f"{path}/labels.parquet")
    return path


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda k: (k is None, k))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_of_documents(spark, docs, folder, name, stage):
    out = stage(spark, docs, folder)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in docs.schema]
    assert {tuple(r) for r in out.select(*CLASHING).distinct().collect()} == {OWN}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_toxic_documents_go(spark, docs, folder):
    kept = set(ids(corpus_pipeline.drop_toxic(spark, docs, folder)))
    assert len(kept & set(TOXIC)) <= 3
    assert kept >= set(ids(docs)) - set(TOXIC)


def test_one_of_each_group_stays(spark, docs, folder, texts):
    kept = ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder))
    gone = {*COPIED[1:], NEAR[1], 901}  # a null text is as empty as an empty one
    assert kept == [*sorted(set(texts) - gone), None]


def test_personal_data_goes_and_all_documents_stay(spark, docs, folder):
    out = corpus_pipeline.replace_personal_data(spark, docs, folder)
    assert ids(out) == ids(docs)
    text, n_chars = out.where("doc_id = 902").select("text", "n_chars").first()
    assert "4111 1111 1111 1111" not in text and n_chars == len(text)


def test_all_stages_in_a_row(spark, folder, texts):
    pieces = corpus_pipeline.run(spark, folder)
    pieces = stored(pieces, "pieces").toPandas()
    found = set(pieces["doc_id"].dropna().astype(int))
    assert found <= set(texts) - {*COPIED[1:], NEAR[1], 901}
    assert len(found & set(TOXIC)) <= 3 and len(found) > 80
    for _, rows in pieces.groupby("sequence_id"):
        assert rows["length"].sum() <= 4096


def test_no_documents_at_all(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
