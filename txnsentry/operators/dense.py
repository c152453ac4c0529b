"""Groups of accounts that deal mostly with each other, found by raising the modularity.

Accounts start alone.  In each round every account weighs the groups around it, and a random
half of those that would gain by it move to the best one; were all to move at once, neighbours
would keep swapping places.  When hardly any move is left, each group becomes one node of a
smaller graph and the rounds go on there.  A last series over the single accounts mends what
moving whole groups could not.  Each round is stored in the shared folder, with numbers in place
of account ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.operators.components import DST, SRC, connected_components
from txnsentry.operators.graph import numbered
from txnsentry.session import materialize


def account_pairs(edges: DataFrame) -> DataFrame:
    """(node, other, weight) in both directions: the transfers between two accounts, whoever sent them."""
    one, other = F.col(SRC), F.col(DST)
    pairs = edges.where(one != other).groupBy(F.least(one, other).alias("node"), F.greatest(one, other).alias("other")).agg(
        F.sum("txn_count").cast("double").alias("weight"))
    return pairs.unionAll(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"), "weight"))


def move_round(links: DataFrame, nodes: DataFrame, total: float, seed: int) -> DataFrame:
    """``nodes`` (node, degree, label, moved) after a random half of them took the label that gains most.

    ``total`` is the sum of all degrees.  ``moved`` tells who would gain by another label, whether drawn or not.
    """
    sizes = nodes.groupBy("label").agg(F.sum("degree").alias("size"))
    around = links.join(nodes.select(F.col("node").alias("other"), "label"), "other").select("node", "label", "weight")
    own = nodes.select("node", "label", F.lit(0.0).alias("weight"))
    choices = around.unionAll(own).groupBy("node", "label").agg(F.sum("weight").alias("weight")).join(sizes, "label")
    state = nodes.select("node", "degree", F.col("label").alias("current"))
    stays = F.col("label") == F.col("current")
    rest = F.col("size") - F.when(stays, F.col("degree")).otherwise(0.0)
    gains = choices.join(state, "node").withColumn("gain", F.col("weight") - F.col("degree") * rest / total)
    best = gains.groupBy("node").agg(F.first("degree").alias("degree"), F.first("current").alias("current"),
                                     F.max(F.struct("gain", "label")).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("now"))
    better = F.col("best.gain") > F.col("now") + 1e-9
    drawn = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(2)) == 0
    return best.select("node", "degree", F.when(better & drawn, F.col("best.label")).otherwise(F.col("current")).alias("label"), better.alias("moved"))


def settle(links: DataFrame, nodes: DataFrame, total: float, rounds: int, least_moved: float) -> DataFrame:
    """Repeat rounds until at most a share ``least_moved`` of the nodes would still gain by moving."""
    for seed in range(rounds):
        nodes = materialize(move_round(links, nodes, total, seed))
        moved, count = nodes.agg(F.count_if("moved"), F.count("*")).first()
        if moved <= least_moved * count:
            break
    return nodes


def modular_groups(links: DataFrame, *, levels: int = 8, rounds: int = 8, least_moved: float = 0.02) -> DataFrame:
    """(node, label) for every node of ``links``, which holds each weighted pair in both directions."""
    links = materialize(links)
    single = materialize(links.groupBy("node").agg(F.sum("weight").alias("degree")))
    total = single.agg(F.sum("degree")).first()[0]
    if not total:
        return single.select("node", F.col("node").alias("label"))
    labels = single.withColumn("label", F.col("node"))
    inner, nodes = links, labels
    for _ in range(levels):
        nodes = settle(inner, nodes, total, rounds, least_moved)
        steps = nodes.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = materialize(labels.join(steps, "label").select("node", "degree", F.col("next").alias("label")))
        ends = nodes.select("node", F.col("label").alias("from")), nodes.select(F.col("node").alias("other"), F.col("label").alias("to"))
        before = nodes.count()
        inner = materialize(inner.join(ends[0], "node").join(ends[1], "other").where(F.col("from") != F.col("to"))
                            .groupBy(F.col("from").alias("node"), F.col("to").alias("other")).agg(F.sum("weight").alias("weight")))
        nodes = materialize(nodes.groupBy(F.col("label").alias("node")).agg(F.sum("degree").alias("degree")).withColumn("label", F.col("node")))
        if nodes.count() == before:
            break
    return settle(links, labels, total, rounds, least_moved).select("node", "label")


def dense_communities(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """account_id, community_id (smallest id in it) and community_size; accounts without partners are alone.

    A group whose members are not all tied together inside it is split into its connected parts,
    which never lowers the modularity.
    """
    numbers = numbered(accounts.select("account_id"))
    known = edges.join(numbers.toDF(SRC, "one"), SRC).join(numbers.toDF(DST, "other"), DST)
    links = materialize(account_pairs(known.select(F.col("one").alias(SRC), F.col("other").alias(DST), "txn_count")))
    groups = materialize(modular_groups(links))
    inside = (links.join(groups, "node").join(groups.select(F.col("node").alias("other"), F.col("label").alias("other_label")), "other")
              .where(F.col("label") == F.col("other_label")).select("node", "other"))
    found = numbers.join(connected_components(inside).withColumnRenamed("node", "n"), "n", "left")
    found = materialize(found.select("account_id", F.coalesce("component", "n").alias("component")))
    named = found.groupBy("component").agg(F.min("account_id").alias("community_id"), F.count(F.lit(1)).alias("community_size"))
    return found.join(named, "component").select("account_id", "community_id", "community_size")
