"""Log messages condensed into templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.plans.telemetry import ATTEMPT_KEYS

VARIABLE = "<*>"
# Marks around a word, and what makes the rest of it the name of a thing (a
# path, table, column or setting) and not a word of the sentence.
EDGES = r"^[.,;:!?()\[\]{}'\"<>]+|[.,;:!?()\[\]{}'\"<>]+$"
NAME = r"[._/`=]"


def template(message: Column) -> Column:
    """The message's words with single spaces between them, the variable ones
    replaced by ``<*>``.

    Words with a digit are variable, and names are.  A message that consists
    mostly of names keeps them, since nothing would be left to tell it by.
    """
    words = F.filter(F.split(message, " "), lambda w: w != "")
    has_digit = lambda w: w.rlike("[0-9]")
    is_name = lambda w: F.regexp_replace(w, EDGES, "").rlike(NAME)
    plain = F.filter(words, lambda w: ~has_digit(w))
    few_names = F.size(F.filter(plain, is_name)) * 2 <= F.size(plain)
    return F.array_join(F.transform(words, lambda w: F.when(has_digit(w) | (few_names & is_name(w)), F.lit(VARIABLE)).otherwise(w)), " ")


def log_message_templates(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """``error_type, template, line_count, attempts, example_message``: how
    often each kind of message occurs in the logs of each kind of failure.

    Every attempt's lines are counted by template first, so only these counts
    meet the diagnoses.
    """
    said = lines.dropDuplicates([*ATTEMPT_KEYS, "line_no"]).where(F.trim("message") != "")
    counted = said.groupBy(*ATTEMPT_KEYS, template(F.col("message")).alias("template")).agg(
        F.count(F.lit(1)).alias("_lines"), F.min("message").alias("_example"))
    return (counted.join(classified.select(*ATTEMPT_KEYS, "error_type"), list(ATTEMPT_KEYS))
            .groupBy("error_type", "template")
            .agg(F.sum("_lines").alias("line_count"), F.count(F.lit(1)).alias("attempts"), F.min("_example").alias("example_message")))
