"""ovenbird: a Spark-native refresh of a bakery chain's sales and review data.

Raw (bronze) tables are cleaned into silver relations, assembled into a gold
star schema and marts, and gated by declared data checks.  Telemetry of the
refresh itself (failure events, task logs and repair changes) is processed by
the same engine, in batch or as streams.

Layout:

* ``sources``   -- declared raw schemas, readers, schema validation, sinks.
* ``functions`` -- column expressions (cleaning, labels, ratings, time).
* ``operators`` -- reusable DataFrame operators (dedupe, ranking, checks,
  approximate counts, connected components, log tails).
* ``plans``     -- the models and jobs built from those pieces.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one ``(spark, source_dir) -> DataFrame`` entry per job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
