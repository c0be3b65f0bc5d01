"""Session helpers: a tuned builder and the shared folder for durable state."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on.  UTC makes calendar days and months the same
# on every executor; AQE re-plans joins and splits skewed shuffle partitions
# at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only what is measured: no plan-time broadcast from file-size
    # estimates; AQE broadcasts a join side whose materialised shuffle output
    # is under 32 MB, and dimensions are broadcast after a bounded row count
    # (``operators.joins.join_dimension``).
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete checkpoint files of datasets that are no longer used.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "ovenbird",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, ledgers, stream sinks and tables.

    The cluster names it in ``spark.checkpoint.dir``.  When that is unset, a
    local session uses the warehouse folder; on a cluster that could be one
    machine's own disk, so the job stops instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.conf.get("spark.master", "local").split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ovenbird"
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session has no local context; the server's own
        # checkpoint setting applies.
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def source_tag(source: str) -> str:
    """A short name for an input location, to keep its state apart."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def state_dir(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """A folder under the shared root for one job's durable state.

    The source location is part of the name, so two inputs never share a sink,
    a checkpoint or a ledger.
    """
    return f"{shared_root(spark)}/{kind}/{name}-{source_tag(source)}"


def checkpointed(df, eager: bool = True):
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def spread(df):
    """Checkpoint ``df`` dealt evenly.  A join that follows shuffles both
    sides itself, so adaptive execution can split a key that many rows share."""
    return checkpointed(df.hint("rebalance"))
