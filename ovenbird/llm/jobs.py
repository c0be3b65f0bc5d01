"""One ``(spark, location) -> DataFrame`` function per corpus operator.

Each applies its operator to the whole tables of ``location`` and returns one
row per document, piece, page or query, with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm.archives import read_archives, write_archives
from ovenbird.llm.collocations import collocations
from ovenbird.llm.common import read_table
from ovenbird.llm.fingerprints import near_duplicates
from ovenbird.llm.id_files import read_id_files, write_id_files
from ovenbird.llm.mixing import mix_sources
from ovenbird.llm.neighbours import nearest
from ovenbird.llm.packing import pack
from ovenbird.llm.passages import remove_repeats
from ovenbird.llm.pseudonyms import pseudonymise
from ovenbird.llm.repetition import quality_rules
from ovenbird.llm.tokens import tokenizer_file
from ovenbird.llm.toxicity import TOXIC_FROM, fit, held_out, toxicity_scores

# Ids that end a document in packed windows and in id files.
PACKED_END, FILED_END = 2, 1


def retrieval_packing(spark: SparkSession, location: str) -> DataFrame:
    """Documents packed with their lexical neighbours into windows of 4096
    ids: one row per piece, with a checksum of its ids."""
    pieces = pack(read_table(spark, location, "documents"), tokenizer_file(), PACKED_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, location: str) -> DataFrame:
    """Documents written to binary id files and read back: where each begins,
    how many ids it has and their checksum."""
    folder, written = write_id_files(read_table(spark, location, "documents"), tokenizer_file(), FILED_END)
    return read_id_files(folder, written).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scoring(spark: SparkSession, location: str) -> DataFrame:
    """Every document's toxicity, learnt from two thirds of the labels."""
    documents = read_table(spark, location, "documents")
    model = fit(documents, read_table(spark, location, "labels"))
    return toxicity_scores(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Pages written to WARC archives and read back from them."""
    folder, written = write_archives(read_table(spark, location, "pages"), "2024-01-01T00:00:00Z")
    return read_archives(folder, written).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mixing(spark: SparkSession, location: str) -> DataFrame:
    """Documents replicated so that small sources gain weight, and shuffled."""
    return mix_sources(read_table(spark, location, "documents"))


def simhash_components(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles, and the smallest
    document that links of at most four bits reach."""
    found = near_duplicates(read_table(spark, location, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms are drawn with: ``ovenbird.pseudonym.key``
    of the session.  The default only suits data that is not secret."""
    return spark.conf.get("ovenbird.pseudonym.key", "ovenbird")


def personal_data_pseudonyms(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymise(read_table(spark, location, "documents"), pseudonym_key(spark))


def repetition_rules(spark: SparkSession, location: str) -> DataFrame:
    """Every document's repetition measures, and whether it is kept."""
    return quality_rules(read_table(spark, location, "documents"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Documents without the passages that a smaller document has already: how
    many words went, and a digest of those kept."""
    return remove_repeats(read_table(spark, location, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest(read_table(spark, location, "embeddings"), F.col("vec_id") % 50 == 0, n=5)


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of two or three words that mark each language most."""
    return collocations(read_table(spark, location, "documents"))
