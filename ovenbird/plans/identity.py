"""Customer identity resolution: IDs that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.operators.components import connected_components, star_edges
from ovenbird.session import spread


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer IDs linked by a shared non-empty email or phone,
    directly or through a chain.  ``cluster_id`` is the smallest ID in the
    cluster; singletons are clusters of one.

    Sharing is expressed as star edges to each email's (phone's) smallest ID,
    so a popular address adds one edge per customer, not one per pair.
    """
    # Cleaned once; the IDs and both kinds of edges are read from it.
    customers = spread(customers.select("customer_id", "email_address", "phone_number"))
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    edges = star_edges(customers, "customer_id", "email_address").unionByName(
        star_edges(customers, "customer_id", "phone_number"))
    comps = connected_components(edges)
    labelled = spread(ids.join(comps, ids["customer_id"] == comps["node"], "left").select(
        "customer_id", F.coalesce(F.col("component"), F.col("customer_id")).alias("cluster_id")))
    # Both sides are stored, so the join can split a cluster of very many customers.
    sizes = spread(labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")))
    return labelled.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
