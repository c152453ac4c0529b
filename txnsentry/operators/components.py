"""Connected groups of nodes, and of accounts in the transfer graph, ignoring direction.

Edges are rewired in alternating star steps: every node points its larger neighbours, then
its smaller ones, at the smallest node it knows.  Trees halve in depth with each pair of
steps, long chains too, until each component is one star around its smallest id.  Each round
is stored in the shared folder, and only a count and a checksum are read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.session import materialize

SRC, DST = "from_account_id", "to_account_id"


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionAll(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.min("parent").alias("least"))
    return (both.where(F.col("parent") > F.col("node")).join(least, "node")
            .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = links.join(least, "node").where(F.col("parent") != F.col("least")).select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return moved.unionAll(least.withColumnRenamed("least", "parent")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, a table of two columns; the component is its smallest node.

    Loops and repeated edges change nothing, and edges with a null end are left out.
    """
    one, other = (F.col(c) for c in edges.columns)
    links = edges.where(one != other).select(F.greatest(one, other).alias("node"), F.least(one, other).alias("parent")).distinct()
    links, before = materialize(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if state == before:
            break
        before = state
        links = materialize(_small_star(_large_star(links)))
    roots = links.select(F.col("parent").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.withColumnRenamed("parent", "component").unionAll(roots)


def communities(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """account_id, community_id (smallest id in it), community_size (account nodes in it)."""
    own = accounts.select("account_id").distinct()
    known = (edges.select(SRC, DST).join(own.withColumnRenamed("account_id", SRC), SRC, "left_semi")
             .join(own.withColumnRenamed("account_id", DST), DST, "left_semi"))
    labels = own.join(connected_components(known).withColumnRenamed("node", "account_id"), "account_id", "left")
    labels = labels.select("account_id", F.coalesce("component", "account_id").alias("community_id"))
    sizes = labels.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "community_id").select("account_id", "community_id", "community_size")
