"""Customer identity: customer IDs that belong to one buyer, linked through shared e-mail addresses.

The links form a bipartite graph of IDs and addresses; its connected components are the buyers.
Components are found by minimum-label propagation run as Spark joins and aggregations: every ID
starts with itself as label, each address takes the smallest label of its IDs, each ID the
smallest label of its addresses and then that label's own label, until no label changes. Each round is
checkpointed, so the lineage stays short and a lost executor only repeats the current round. As
labels jump ahead, rounds grow with the logarithm of the longest chain of links; a shared address never pairs its IDs with each other,
so a hot address costs one aggregate, not a quadratic join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..sources.tables import work_root


def identity_links(typed: DataFrame, id_col: str = "customer_id", email_col: str = "customer_email") -> DataFrame:
    """Distinct (customer_id, email) links: trimmed ID to trimmed, lower-cased address."""
    return (
        typed.select(blank_to_null(id_col).alias("customer_id"), F.lower(blank_to_null(email_col)).alias("email"))
        .where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
        .distinct()
    )


def connected_ids(links: DataFrame) -> DataFrame:
    """Label every ID with the smallest ID (by code point) of its connected component."""
    spark = links.sparkSession
    work_root(spark)  # checkpoints need the session's shared folder
    links = links.checkpoint()
    labels = links.select("customer_id").distinct().withColumn("label", F.col("customer_id")).checkpoint()
    seen = None
    while True:
        email_label = links.join(labels, "customer_id").groupBy("email").agg(F.min("label").alias("near"))
        near = links.join(email_label, "email").groupBy("customer_id").agg(F.min("near").alias("near"))
        # An ID passes what it finds on to the ID that it has been labelled with so far.
        found = near.join(labels, "customer_id").select(F.inline(F.array(
            F.struct("customer_id", "near"), F.struct(F.col("label").alias("customer_id"), "near")
        )))
        lower = found.groupBy("customer_id").agg(F.min("near").alias("label"))
        following = lower.select(F.col("customer_id").alias("label"), F.col("label").alias("next"))
        labels = lower.join(following, "label").select("customer_id", F.col("next").alias("label")).checkpoint()
        # Labels only ever become smaller, so an unchanged sum of their hashes means that none did.
        state = labels.agg(F.sum(F.xxhash64("customer_id", "label").cast("decimal(38,0)"))).first()[0]
        if state == seen:
            return labels
        seen = state


def customer_identity_clusters(typed: DataFrame) -> DataFrame:
    """One row per linked customer ID: its cluster (smallest ID) and the number of IDs in it."""
    labels = connected_ids(identity_links(typed))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
