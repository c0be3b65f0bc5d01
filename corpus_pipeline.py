"""From raw documents to packed training windows, in five stages.

Toxic documents go, one document of each near-duplicate group stays, personal
data is replaced by pseudonyms, sources are mixed to their target weights, and
the result is packed into windows of token ids.  Every stage works on all that
the stage before it kept; its result is written and read back, so a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm.common import read_table, stored, unused
from ovenbird.llm.fingerprints import near_duplicates
from ovenbird.llm.jobs import PACKED_END, pseudonym_key
from ovenbird.llm.mixing import mix_sources
from ovenbird.llm.packing import pack
from ovenbird.llm.pseudonyms import pseudonymise
from ovenbird.llm.tokens import tokenizer_file
from ovenbird.llm.toxicity import TOXIC_FROM, fit, toxicity_scores
from ovenbird.operators.ranking import dedupe


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = fit(docs, read_table(spark, sf_dir, "labels"))
    score = unused(docs.columns, "toxicity")
    return toxicity_scores(docs, model, into=score).where(F.col(score) < TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group: that with the smallest id.

    Rows are grouped by a key of their id and text, so every row is judged by
    its own text, also where ids are null or repeated.  Rows equal in both are
    one.
    """
    key = unused(docs.columns, "key")
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    ids = rows.select(F.col(key).alias("key"), F.col("doc_id").alias("id")).distinct()
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), shingle=4, distance=4) \
        .select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min_by("key", F.struct(F.col("id").isNull(), "id", "key"))
    kept = stored(groups.join(ids, "key").groupBy("component_id").agg(first.alias("key")), "kept-rows")
    once = dedupe(rows, [key, "doc_id", "text"], [F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))])
    return once.join(kept.select(F.col("key").alias(key)), key, "left_semi").drop(key)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms."""
    replaced = pseudonymise(docs, pseudonym_key(spark))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their source's target weight, in random order."""
    number = unused(docs.columns, "copy")
    return mix_sources(docs, number=number).drop(number)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token windows, related documents together."""
    return pack(docs, tokenizer_file(), PACKED_END)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
