"""Path and cycle queries on the transfer graph.

Cycles are found with chains of equi-joins on the edge table.  Triangles use
degree ordering: each undirected edge is oriented from the endpoint of lower
(degree, id) rank to the higher one, so every node's out-list has at most
sqrt(2E) entries and the two-hop expansion that closes triangles stays within
O(E^1.5) rows even around hub accounts.  Longer cycles start at their account of
highest degree, so hubs begin paths and never lie in their middle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.operators.graph import Graph, by_number, numbered, top_k
from txnsentry.session import materialize

SRC, DST = "from_account_id", "to_account_id"


def _edges(g_or_edges, stored: bool = False) -> DataFrame:
    """The transfer edges of a graph (or an edge table); ``stored`` checkpoints them for repeated joins."""
    edges = g_or_edges.transfers if isinstance(g_or_edges, Graph) else g_or_edges
    if stored:
        edges = materialize(edges.select(SRC, DST, "total_amount", "txn_count"))
    return edges


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs (a < b) joined by an edge in either direction; self-loops dropped."""
    return (edges.select(F.least(SRC, DST).alias("a"), F.greatest(SRC, DST).alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def triangles(edges: DataFrame) -> DataFrame:
    """Every undirected triangle of three distinct accounts once, as x < y < z."""
    pairs = undirected_pairs(edges)
    deg = (pairs.select(F.col("a").alias("n")).unionAll(pairs.select(F.col("b").alias("n")))
           .groupBy("n").agg(F.count(F.lit(1)).alias("d")))
    ranked = (pairs.join(deg.select(F.col("n").alias("a"), F.col("d").alias("da")), "a")
              .join(deg.select(F.col("n").alias("b"), F.col("d").alias("db")), "b"))
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = materialize(ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                                         F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v")))
    first = oriented.select(F.col("u").alias("p"), F.col("v").alias("q"))
    second = oriented.select(F.col("u").alias("q"), F.col("v").alias("r"))
    closing = oriented.select(F.col("u").alias("p"), F.col("v").alias("r"))
    wedges = first.join(second, "q").join(closing, ["p", "r"], "left_semi")
    ids = F.sort_array(F.array("p", "q", "r"))
    return wedges.select(ids[0].alias("x"), ids[1].alias("y"), ids[2].alias("z"))


def _edge_view(edges: DataFrame, src: str, dst: str, suffix: str) -> DataFrame:
    return edges.select(F.col(SRC).alias(src), F.col(DST).alias(dst), F.col("total_amount").alias(f"amt{suffix}"),
                        F.col("txn_count").alias(f"cnt{suffix}"))


def rings_3(g, limit: int | None = 20, store_edges: bool = True) -> DataFrame:
    """Directed rings node_1 -> node_2 -> node_3 -> node_1 with node_1 < node_2 < node_3.

    ``store_edges`` writes the edge table once before its several joins; pass
    False when the edges are already a stored table.
    """
    edges = _edges(g, stored=store_edges)
    t = triangles(edges)
    out = (t.join(_edge_view(edges, "x", "y", "1"), ["x", "y"])
           .join(_edge_view(edges, "y", "z", "2"), ["y", "z"])
           .join(_edge_view(edges, "z", "x", "3"), ["z", "x"])
           .select(F.col("x").alias("node_1"), F.col("y").alias("node_2"), F.col("z").alias("node_3"),
                   (F.col("amt1") + F.col("amt2") + F.col("amt3")).alias("ring_total_amount"),
                   (F.col("cnt1") + F.col("cnt2") + F.col("cnt3")).alias("ring_txn_count")))
    return top_k(out, [F.desc("ring_total_amount"), "node_1", "node_2", "node_3"], limit)


def rings_4(g, limit: int | None = 20, store_edges: bool = True) -> DataFrame:
    """Directed rings of four accounts whose ids ascend along the path."""
    rings = cycles(g, 4, 4, store_edges).filter(F.col("accounts") == F.sort_array("accounts"))
    nodes = [f"node_{i}" for i in range(1, 5)]
    out = rings.select(*[F.col("accounts")[i].alias(node) for i, node in enumerate(nodes)],
                       F.col("total_amount").alias("ring_total_amount"), F.col("txn_count").alias("ring_txn_count"))
    return top_k(out, [F.desc("ring_total_amount"), *nodes], limit)


def ring_rotations(g, limit: int | None = 20, store_edges: bool = True) -> DataFrame:
    """Closed three-edge walks a1 -> a2 -> a3 -> a1 over three distinct edges with a1 != a2 != a3.

    Every directed triangle appears once per starting account; a self-loop on
    a1 plus a reciprocal pair (a1, a2) gives the walk (a1, a2, a1).
    """
    edges = _edges(g, stored=store_edges)
    pair = edges.select(F.col(SRC).alias("s"), F.col(DST).alias("d"))
    t = triangles(edges)

    def directed(a: str, b: str, c: str) -> DataFrame:
        return (t.join(pair.select(F.col("s").alias(a), F.col("d").alias(b)), [a, b], "left_semi")
                .join(pair.select(F.col("s").alias(b), F.col("d").alias(c)), [b, c], "left_semi")
                .join(pair.select(F.col("s").alias(c), F.col("d").alias(a)), [c, a], "left_semi")
                .select(F.col(a).alias("p"), F.col(b).alias("q"), F.col(c).alias("r")))

    cyc = directed("x", "y", "z").unionAll(directed("x", "z", "y"))
    rot = (cyc.select(F.col("p").alias("account_1"), F.col("q").alias("account_2"), F.col("r").alias("account_3"))
           .unionAll(cyc.select(F.col("q"), F.col("r"), F.col("p")))
           .unionAll(cyc.select(F.col("r"), F.col("p"), F.col("q"))))
    loops = pair.filter(F.col("s") == F.col("d")).select(F.col("s").alias("account_1"))
    recip = (pair.filter(F.col("s") != F.col("d"))
             .join(pair.select(F.col("d").alias("s"), F.col("s").alias("d")), ["s", "d"], "left_semi")
             .select(F.col("s").alias("account_1"), F.col("d").alias("account_2")))
    degenerate = recip.join(loops, "account_1", "left_semi").select(
        "account_1", "account_2", F.col("account_1").alias("account_3"))
    out = rot.unionAll(degenerate)
    return top_k(out, ["account_1", "account_2", "account_3"], limit)


def _ranked_edges(edges: DataFrame) -> DataFrame:
    """(u, v, amt, cnt) without self-loops; ends are (rank, id), where the account with most edges ranks first."""
    edges = edges.filter(F.col(SRC) != F.col(DST))
    ranks = (edges.select(F.explode(F.array(SRC, DST)).alias("id")).groupBy("id")
             .agg((-F.count(F.lit(1))).alias("rank")).select("id", F.struct("rank", "id").alias("end")))
    return (edges.join(ranks.select(F.col("id").alias(SRC), F.col("end").alias("u")), SRC)
            .join(ranks.select(F.col("id").alias(DST), F.col("end").alias("v")), DST)
            .select("u", "v", F.col("total_amount").alias("amt"), F.col("txn_count").alias("cnt")))


def _from_smallest(items: str, ids: str) -> Column:
    """The array ``items`` turned to begin at the place of the smallest of ``ids``."""
    at = F.array_position(ids, F.array_min(ids)).cast("int")
    return F.concat(F.slice(items, at, F.size(items)), F.slice(items, F.lit(1), at - 1))


def cycles(g, min_len: int = 3, max_len: int = 5, store_edges: bool = True) -> DataFrame:
    """Every simple directed cycle with min_len..max_len accounts, once, smallest id first.

    A cycle of L accounts is built from its account s with most edges (then the
    smallest id) and met in the middle: a forward path of ceil(L/2) edges from
    s and a backward path of the remaining edges into s, both only through
    accounts ranked after s, joined on their shared end and kept when all L
    accounts differ.  Paths never grow beyond half a cycle nor run through a
    busier account than their start.  Edge amounts travel as arrays and are
    summed from the smallest id on.
    """
    if not 2 <= min_len <= max_len <= 6:
        raise ValueError("cycle lengths must satisfy 2 <= min_len <= max_len <= 6")
    e = materialize(_ranked_edges(_edges(g, stored=store_edges)))

    def first_edges(start: str, meet: str) -> DataFrame:
        return e.filter(F.col(start) < F.col(meet)).select(
            F.col(start).alias("start"), F.col(meet).alias("meet"), F.array("u.id", "v.id").alias("nodes"),
            F.array("amt").alias("amts"), F.array("cnt").alias("cnts"))

    forward, backward = {1: first_edges("u", "v")}, {1: first_edges("v", "u")}
    lengths = range(min_len, max_len + 1)
    for k in range(2, max((length + 1) // 2 for length in lengths) + 1):
        forward[k] = (forward[k - 1].join(e.withColumnRenamed("u", "meet"), "meet")
                      .filter((F.col("v") > F.col("start")) & ~F.array_contains("nodes", F.col("v.id")))
                      .select("start", F.col("v").alias("meet"), F.concat("nodes", F.array("v.id")).alias("nodes"),
                              F.concat("amts", F.array("amt")).alias("amts"),
                              F.concat("cnts", F.array("cnt")).alias("cnts")))
    for j in range(2, max(length // 2 for length in lengths) + 1):
        backward[j] = (backward[j - 1].join(e.withColumnRenamed("v", "meet"), "meet")
                       .filter((F.col("u") > F.col("start")) & ~F.array_contains("nodes", F.col("u.id")))
                       .select("start", F.col("u").alias("meet"), F.concat(F.array("u.id"), "nodes").alias("nodes"),
                               F.concat(F.array("amt"), "amts").alias("amts"),
                               F.concat(F.array("cnt"), "cnts").alias("cnts")))

    found = []
    for length in lengths:
        k, j = (length + 1) // 2, length // 2
        fw = forward[k].select("start", "meet", F.col("nodes").alias("f_nodes"), F.col("amts").alias("f_amts"),
                               F.col("cnts").alias("f_cnts"))
        bw = backward[j].select("start", "meet", F.col("nodes").alias("b_nodes"), F.col("amts").alias("b_amts"),
                                F.col("cnts").alias("b_cnts"))
        nodes = F.concat("f_nodes", F.slice("b_nodes", 2, j - 1)) if j > 1 else F.col("f_nodes")
        found.append(fw.join(bw, ["start", "meet"])
                     .select(nodes.alias("nodes"), F.concat("f_amts", "b_amts").alias("amts"),
                             F.concat("f_cnts", "b_cnts").alias("cnts"))
                     .filter(F.size(F.array_distinct("nodes")) == length)
                     .select(F.lit(length).alias("cycle_length"), _from_smallest("nodes", "nodes").alias("accounts"),
                             F.aggregate(_from_smallest("amts", "nodes"), F.lit(0.0), lambda acc, x: acc + x)
                             .alias("total_amount"),
                             F.aggregate("cnts", F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("txn_count")))
    out = found[0]
    for df in found[1:]:
        out = out.unionAll(df)
    return out


def _self_closers(edges: DataFrame, hops: int) -> DataFrame:
    """account_id, itself = 1 for accounts that close a trail of at most ``hops`` distinct edges."""
    closers = [edges.filter(F.col(SRC) == F.col(DST)).select(F.col(SRC).alias("account_id"))]
    if hops >= 2:
        directed = edges.filter(F.col(SRC) != F.col(DST)).select(SRC, DST)
        recip = directed.join(directed.select(F.col(DST).alias(SRC), F.col(SRC).alias(DST)), [SRC, DST], "left_semi")
        closers.append(recip.select(F.col(SRC).alias("account_id")))
    if hops >= 3:
        closers.append(triangles(edges).select(F.explode(F.array("x", "y", "z")).alias("account_id")))
    selfs = closers[0]
    for df in closers[1:]:
        selfs = selfs.unionAll(df)
    return selfs.distinct().withColumn("itself", F.lit(1))


def _gather(adj: DataFrame, lists: DataFrame, longest: int, checkpoint: bool) -> DataFrame:
    """(node, nodes): for every account the distinct others among its neighbours and the ``nodes`` of their lists.

    Lists are joined to one array per account, which takes a tenth of the memory of a row per
    pair.  Accounts whose lists hold more than ``longest`` numbers are opened into rows instead.
    """
    root = F.col("root")
    lengths = adj.join(lists.select("node", F.size("nodes").alias("n")), "node").groupBy("root").agg(F.sum("n").alias("n"))
    busy = lengths.where(F.col("n") > longest).select("root")
    busy = materialize(busy) if checkpoint else busy
    met = adj.join(lists, "node").select("root", F.array_append("nodes", F.col("node")).alias("nodes"))
    joined = (met.join(busy, "root", "left_anti").groupBy("root")
              .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
              .select(root.alias("node"), F.array_remove("nodes", root).alias("nodes")))
    opened = (met.join(busy, "root", "left_semi").repartition("root").select("root", F.explode("nodes").alias("node"))
              .where("root != node").distinct().groupBy("root").agg(F.collect_list("node").alias("nodes")))
    return joined.unionAll(opened)


def neighbourhood_sizes(accounts: DataFrame, edges: DataFrame, hops: int = 3, checkpoint: bool = True,
                        longest: int = 1_000_000) -> DataFrame:
    """account_id and the number of distinct accounts reachable over 1..hops undirected edges without reusing one.

    Other accounts count when within ``hops`` undirected steps.  Each account
    hands the list of what it reaches to its neighbours, so a step moves lists
    of numbers instead of pairs of ids.  The account itself counts when it
    closes a trail of at most ``hops`` distinct edges: a self-loop (1), a
    reciprocal pair (2) or an undirected triangle (3).
    """
    if not 1 <= hops <= 3:
        raise ValueError("hops must be between 1 and 3")
    numbers = numbered(accounts.select("account_id").unionAll(edges.select(SRC)).unionAll(edges.select(DST)))
    links = by_number(edges, numbers)
    links = materialize(links) if checkpoint else links
    pairs = undirected_pairs(links)
    pairs = materialize(pairs) if checkpoint else pairs
    adj = pairs.select(F.col("a").alias("root"), F.col("b").alias("node")).unionAll(pairs.select("b", "a"))
    lists = adj.groupBy(F.col("root").alias("node")).agg(F.collect_list(adj["node"]).alias("nodes"))
    for _ in range(2, hops + 1):
        lists = _gather(adj, materialize(lists) if checkpoint else lists, longest, checkpoint)
    others = lists.select(F.col("node").alias("n"), F.size("nodes").alias("others"))

    selfs = _self_closers(links, hops).withColumnRenamed("account_id", "n")
    sizes = numbers.join(others, "n", "left").join(selfs, "n", "left").select(
        "account_id", (F.coalesce("others", F.lit(0)) + F.coalesce("itself", F.lit(0))).alias("size"))
    return accounts.select("account_id").join(sizes, "account_id", "left").select(
        "account_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("cluster_size"))


def cluster_stats(g: Graph, hops: int = 3, store_edges: bool = True) -> DataFrame:
    accounts = g.accounts.select("account_id")
    sizes = neighbourhood_sizes(materialize(accounts) if store_edges else accounts, _edges(g, stored=store_edges),
                                hops)
    return sizes.agg(F.min("cluster_size").alias("min_cluster"), F.max("cluster_size").alias("max_cluster"),
                     F.avg("cluster_size").alias("avg_cluster"),
                     F.count(F.lit(1)).alias("total_accounts"))


def approx_neighbourhood_sizes(accounts: DataFrame, edges: DataFrame, hops: int = 3, lg_k: int = 12) -> DataFrame:
    """account_id and an estimate of ``neighbourhood_sizes`` from mergeable HyperLogLog sketches.

    Each account starts with a sketch of itself; every hop unions the sketches
    of its undirected neighbours into its own, so after ``hops`` rounds the
    sketch covers the ball of that radius.  Work per hop is one sketch per
    edge, however large the neighbourhoods grow around hubs.  The account
    itself is then counted by the exact closed-trail rule, as in the exact
    measure.  Relative error is about 1.04 / sqrt(2 ** lg_k).
    """
    if not 1 <= hops <= 3:
        raise ValueError("hops must be between 1 and 3")
    pairs = materialize(undirected_pairs(edges))  # every hop reads them
    adj = (pairs.select(F.col("a").alias("node"), F.col("b").alias("nbr"))
           .unionAll(pairs.select(F.col("b").alias("node"), F.col("a").alias("nbr"))))
    ids = accounts.select(F.col("account_id").alias("node"))
    nodes = ids.unionAll(adj.select("node")).distinct()
    sketches = materialize(nodes.groupBy("node").agg(F.hll_sketch_agg("node", lg_k).alias("sk")))
    for hop in range(hops):
        incoming = adj.join(sketches.withColumnRenamed("node", "nbr"), "nbr").select("node", "sk")
        merged = incoming.unionAll(sketches).groupBy("node").agg(F.hll_union_agg("sk", True).alias("sk"))
        sketches = materialize(merged) if hop < hops - 1 else merged
    # Of the last and largest sketches only the estimates are stored.
    others = materialize(sketches.select(F.col("node").alias("account_id"),
                                         (F.hll_sketch_estimate("sk") - 1).alias("others")))
    closers = _self_closers(edges, hops)
    return (accounts.select("account_id").join(others, "account_id", "left").join(closers, "account_id", "left")
            .select("account_id", (F.greatest(F.coalesce("others", F.lit(0)), F.lit(0))
                                   + F.coalesce("itself", F.lit(0))).cast("bigint").alias("cluster_size")))
