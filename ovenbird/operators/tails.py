"""Tails of task logs delivered as out-of-order, partly repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One task attempt: a log is the set of its lines.
ATTEMPT_KEYS = ("dag_id", "run_id", "task_id", "try_number")


def tail_lines(lines: DataFrame, n: int) -> DataFrame:
    """The last ``n`` distinct lines of every attempt, as ``tail``: an array of
    ``struct<line_no, message>`` in ascending line order.

    ``dense_rank() <= n`` over descending line numbers is planned with a
    partial group limit before the shuffle, so each task ships at most ``n``
    line numbers per attempt however long the log; repeated deliveries of a
    line share its rank and collapse in the set.  Memory per attempt is
    bounded by ``n``.
    """
    w = Window.partitionBy(*ATTEMPT_KEYS).orderBy(F.col("line_no").desc())
    last = (lines.select(*ATTEMPT_KEYS, "line_no", "message")
            .withColumn("_rank", F.dense_rank().over(w))
            .where(F.col("_rank") <= n))
    return last.groupBy(*ATTEMPT_KEYS).agg(
        F.array_sort(F.collect_set(F.struct("line_no", "message"))).alias("tail"))
