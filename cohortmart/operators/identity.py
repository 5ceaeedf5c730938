"""Customer-identity groups: customer ids connected through shared transactions.

A transaction whose lines carry several customer ids links those ids; links
are followed transitively. The graph is built as a star per transaction (each
id linked to the transaction's smallest id), never as all pairs, and the
connected components are found by iterative min-label propagation with pointer
jumping: every round each id takes the smallest label among itself and its
neighbours, then the label of its label. Each round's labels are checkpointed
to cut lineage, so a lost executor only redoes one round.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)



def customer_links(stg_sales: DataFrame) -> DataFrame:
    """Undirected star edges (src, dst) between ids sharing a non-NULL transaction."""
    pairs = (stg_sales.filter(F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("transaction_id", "customer_id").agg(F.count("*").alias("_n"))
             .select("transaction_id", "customer_id"))
    hubs = (pairs.groupBy("transaction_id")
            .agg(F.min("customer_id").alias("hub"), F.count("*").alias("ids"))
            .filter(F.col("ids") > 1).select("transaction_id", "hub"))
    star = (pairs.join(hubs, "transaction_id")
            .filter(F.col("customer_id") != F.col("hub"))
            .select(F.col("customer_id").alias("src"), F.col("hub").alias("dst")))
    both = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.groupBy("src", "dst").agg(F.count("*").alias("_n")).select("src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node id (byte order) of the node's component.

    Each round carries the previous label through the propagation aggregate, so
    whether anything changed is read from the checkpointed round itself.
    """
    edges = edges.checkpoint(eager=True)
    labels = edges.groupBy(F.col("src").alias("node")).agg(F.min("src").alias("label")).checkpoint(eager=True)
    for round_no in count(1):
        offers = (edges.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("offer")), "dst")
                  .select(F.col("src").alias("node"), F.col("offer").alias("label"),
                          F.lit(None).cast("string").alias("old")))
        own = labels.select("node", "label", F.col("label").alias("old"))
        spread = own.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        via = spread.select(F.col("node").alias("label"), F.col("label").alias("via"))
        jumped = (spread.join(via, "label", "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("via"), F.col("label"))).alias("label"),
                          "old"))
        new = jumped.withColumn("changed", F.col("label") != F.col("old")).checkpoint(eager=True)
        changed = new.filter(F.col("changed")).count()
        labels = new.select("node", "label")
        log.info("identity groups: round %d, %d labels changed", round_no, changed)
        if changed == 0:
            return labels


def conflict_customer_groups(stg_sales: DataFrame) -> DataFrame:
    """customer_id, group_id (smallest id of its group) and group_size, for every linked id."""
    labels = connected_components(customer_links(stg_sales))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("customer_id"), F.col("label").alias("group_id"),
                    F.col("group_size").cast("bigint")))
