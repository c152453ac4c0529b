"""The account graph as DataFrames, and its pattern queries.

Nodes: customers, accounts and merchants with gold features (decimals as
doubles).  Edges: ownership (customer to account) and aggregated transfers
(account to account).  Transfers are written only between account nodes, so
a transfer to an account that never sends is left out.

Every ranked query takes ``limit`` (``None`` returns all rows) and orders by
its metric with ids as tie-breakers, so results are deterministic.  A limited
``orderBy`` is planned as a per-partition top-k with a single merge, not a
full sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.functions.cleaning import decimals_to_doubles
from txnsentry.session import materialize

CUSTOMER_NODE_COLUMNS = ("customer_id", "name", "country", "risk_score", "total_txn_count", "avg_amount",
                         "max_single_txn", "pct_flagged", "unique_merchants_total", "international_txn_count")
ACCOUNT_NODE_COLUMNS = ("account_id", "customer_id", "account_type", "currency", "balance", "status",
                        "total_txn_count", "total_amount", "dormancy_days", "balance_velocity", "avg_daily_volume",
                        "night_txn_pct")
MERCHANT_NODE_COLUMNS = ("merchant_id", "name", "category", "country", "risk_tier", "total_txns", "flagged_txns",
                         "flag_rate", "unique_customers", "avg_txn_amount", "total_volume")
TRANSFER_EDGE_COLUMNS = ("from_account_id", "to_account_id", "txn_count", "total_amount", "avg_amount",
                         "min_amount", "max_amount", "first_txn", "last_txn", "has_flagged_txn")

NODE_LABELS = ("Customer", "Account", "Merchant")
EDGE_TYPES = ("OWNS", "TRANSACTED_WITH")


def top_k(df: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    """Order by ``order``; keep the first ``limit`` rows when a limit is given."""
    ordered = df.orderBy(*order)
    return ordered if limit is None else ordered.limit(limit)


def customer_nodes(customer_features: DataFrame) -> DataFrame:
    return decimals_to_doubles(customer_features.select(*CUSTOMER_NODE_COLUMNS))


def account_nodes(account_features: DataFrame) -> DataFrame:
    return decimals_to_doubles(account_features.select(*ACCOUNT_NODE_COLUMNS))


def merchant_nodes(merchant_risk: DataFrame) -> DataFrame:
    return decimals_to_doubles(merchant_risk.select(*MERCHANT_NODE_COLUMNS))


def owns_edges(account_features: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer to account, kept only where both nodes exist."""
    edges = account_features.select("customer_id", "account_id", "account_type", "status")
    return (edges.join(customers.select("customer_id"), "customer_id", "left_semi")
            .join(accounts.select("account_id"), "account_id", "left_semi")
            .select("customer_id", "account_id", "account_type", "status"))


def between_nodes(edges: DataFrame, accounts: DataFrame, src: str = "from_account_id",
                  dst: str = "to_account_id") -> DataFrame:
    """Edges whose both ends are account nodes."""
    ids = accounts.select("account_id")
    return (edges.join(ids.withColumnRenamed("account_id", src), src, "left_semi")
            .join(ids.withColumnRenamed("account_id", dst), dst, "left_semi"))


def transfer_edges(transaction_pairs: DataFrame, accounts: DataFrame, keep_dangling: bool = False) -> DataFrame:
    edges = decimals_to_doubles(transaction_pairs.select(*TRANSFER_EDGE_COLUMNS))
    if not keep_dangling:
        edges = between_nodes(edges, accounts)
    return edges.select(*TRANSFER_EDGE_COLUMNS)


def numbered(ids: DataFrame) -> DataFrame:
    """(account_id, n): the distinct ids of a one-column table, numbered from 0 without gaps, stored.

    Searches that meet an id many times carry its number, a tenth of its size.
    """
    row = F.monotonically_increasing_id()
    stored = materialize(ids.toDF("account_id").where("account_id IS NOT NULL").distinct()
                         .sortWithinPartitions("account_id").withColumn("row", row))
    # Rows are numbered within their partition, whose own number stands in the upper bits.
    part = F.shiftright("row", 33)
    sizes = stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("start"))
    n = F.col("start") + F.col("row") - F.shiftleft("part", 33)
    return materialize(stored.withColumn("part", part).join(F.broadcast(starts), "part").select("account_id", n.cast("int").alias("n")))


def by_number(edges: DataFrame, numbers: DataFrame, src: str = "from_account_id", dst: str = "to_account_id") -> DataFrame:
    """The distinct (src, dst) of an edge table with numbers in place of ids; edges with an unnumbered end are left out."""
    return (edges.select(src, dst).distinct()
            .join(numbers.toDF(src, "__src"), src).join(numbers.toDF(dst, "__dst"), dst)
            .select(F.col("__src").alias(src), F.col("__dst").alias(dst)))


@dataclass(frozen=True)
class Graph:
    customers: DataFrame
    accounts: DataFrame
    merchants: DataFrame
    owns: DataFrame
    transfers: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"customer_nodes": self.customers, "account_nodes": self.accounts,
                "merchant_nodes": self.merchants, "owns_edges": self.owns, "transfer_edges": self.transfers}


def build_graph(customer_features: DataFrame, account_features: DataFrame, transaction_pairs: DataFrame,
                merchant_risk: DataFrame, keep_dangling: bool = False) -> Graph:
    cn = customer_nodes(customer_features)
    an = account_nodes(account_features)
    mn = merchant_nodes(merchant_risk)
    return Graph(cn, an, mn, owns_edges(account_features, cn, an),
                 transfer_edges(transaction_pairs, an, keep_dangling))


def node_counts(g: Graph) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(label).alias("label"), "count")
             for label, df in zip(NODE_LABELS, (g.customers, g.accounts, g.merchants))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("count") > 0)


def edge_counts(g: Graph) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(t).alias("relationship"), "count")
             for t, df in zip(EDGE_TYPES, (g.owns, g.transfers))]
    return parts[0].unionByName(parts[1]).filter(F.col("count") > 0)


def owners(g: Graph) -> DataFrame:
    """account_id with its owner customer node's id, name, risk_score and country."""
    return g.owns.select("account_id", "customer_id").join(
        g.customers.select("customer_id", "name", "risk_score", "country"), "customer_id", "inner")


def high_velocity_pairs(g: Graph, min_count: int = 5, limit: int | None = 25) -> DataFrame:
    out = g.transfers.filter(F.col("txn_count") >= min_count).select(
        F.col("from_account_id").alias("from_account"), F.col("to_account_id").alias("to_account"),
        "txn_count", "total_amount", "avg_amount", F.col("has_flagged_txn").alias("has_flag"))
    return top_k(out, [F.desc("txn_count"), "from_account", "to_account"], limit)


def flagged_network(g: Graph, limit: int | None = 30) -> DataFrame:
    own = owners(g)
    snd = own.select(F.col("account_id").alias("from_account_id"), F.col("name").alias("sender_customer"),
                     F.col("risk_score").alias("sender_risk"))
    rcv = own.select(F.col("account_id").alias("to_account_id"), F.col("name").alias("receiver_customer"),
                     F.col("risk_score").alias("receiver_risk"))
    out = (g.transfers.filter(F.col("has_flagged_txn") == 1)
           .join(snd, "from_account_id", "left").join(rcv, "to_account_id", "left")
           .select("sender_customer", "sender_risk", F.col("from_account_id").alias("from_account"),
                   F.col("to_account_id").alias("to_account"), "receiver_customer", "receiver_risk",
                   F.col("total_amount").alias("flagged_edge_amount"),
                   F.col("txn_count").alias("edge_txn_count")))
    return top_k(out, [F.desc("flagged_edge_amount"), "from_account", "to_account"], limit)


def multi_account_customers(g: Graph, min_accounts: int = 3, limit: int | None = 20) -> DataFrame:
    """Owners of many account nodes.

    Counts are aggregated first and ranked; account lists are collected only
    for the customers that make the cut.
    """
    counts = g.owns.groupBy("customer_id").agg(F.count(F.lit(1)).alias("acct_count"))
    ranked = (counts.filter(F.col("acct_count") >= min_accounts)
              .join(g.customers.select("customer_id", F.col("name").alias("customer_name"), "risk_score",
                                       "pct_flagged"), "customer_id", "inner"))
    chosen = top_k(ranked, [F.desc("acct_count"), F.desc("pct_flagged"), "customer_id"], limit)
    lists = (g.owns.join(chosen.select("customer_id"), "customer_id", "left_semi")
             .groupBy("customer_id").agg(F.sort_array(F.collect_list("account_id")).alias("account_ids")))
    out = chosen.join(lists, "customer_id", "inner").select(
        "customer_id", "customer_name", "risk_score", "pct_flagged", "acct_count", "account_ids")
    return out.orderBy(F.desc("acct_count"), F.desc("pct_flagged"), "customer_id")


def degrees(edges: DataFrame) -> DataFrame:
    """account_id, in_degree, out_degree over unique directed edges."""
    ins = edges.groupBy(F.col("to_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    outs = edges.groupBy(F.col("from_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return ins.join(outs, "account_id", "inner")


def money_mules(g: Graph, min_in: int = 3, min_out: int = 3, limit: int | None = 20) -> DataFrame:
    d = degrees(g.transfers).filter((F.col("in_degree") >= min_in) & (F.col("out_degree") >= min_out))
    own = owners(g).select("account_id", F.col("name").alias("owner_name"), F.col("risk_score").alias("owner_risk"))
    out = (d.join(g.accounts.select("account_id", F.col("total_amount").alias("throughput"),
                                    F.col("balance_velocity").alias("velocity")), "account_id", "inner")
           .join(own, "account_id", "left")
           .select(F.col("account_id").alias("mule_account"), "owner_name", "owner_risk", "in_degree",
                   "out_degree", (F.col("in_degree") + F.col("out_degree")).alias("total_degree"),
                   "throughput", "velocity"))
    return top_k(out, [F.desc("total_degree"), "mule_account"], limit)


def merchant_hotspots(g: Graph, min_rate: float = 10.0, limit: int | None = 20) -> DataFrame:
    out = g.merchants.filter(F.col("flag_rate") > min_rate).select(
        "merchant_id", F.col("name").alias("merchant_name"), "category", "country", "risk_tier", "total_txns",
        "flagged_txns", F.col("flag_rate").alias("flag_rate_pct"), "unique_customers", "total_volume")
    return top_k(out, [F.desc("flag_rate_pct"), "merchant_id"], limit)


def cross_border_flows(g: Graph, limit: int | None = 25) -> DataFrame:
    own = owners(g)
    snd = own.select(F.col("account_id").alias("from_account_id"), F.col("name").alias("sender"),
                     F.col("country").alias("sender_country"))
    rcv = own.select(F.col("account_id").alias("to_account_id"), F.col("name").alias("receiver"),
                     F.col("country").alias("receiver_country"))
    out = (g.transfers.join(snd, "from_account_id", "inner").join(rcv, "to_account_id", "inner")
           .filter(F.col("sender_country") != F.col("receiver_country"))
           .select("sender", "sender_country", F.col("from_account_id").alias("from_account"), "receiver",
                   "receiver_country", F.col("to_account_id").alias("to_account"), "total_amount", "txn_count",
                   F.col("has_flagged_txn").alias("has_flag")))
    return top_k(out, [F.desc("total_amount"), "from_account", "to_account"], limit)


def transaction_graph(accounts: DataFrame, txn: DataFrame) -> DataFrame:
    """Transaction-level edges: relationship, src_id, dst_id, since.

    OWNS links a customer to each account (since = opened_at); SENT links the
    sending account to the transaction; RECEIVED_BY and AT_MERCHANT link the
    transaction to its receiver and merchant when present, unknown ids kept.
    """
    no_time = F.lit(None).cast("timestamp")
    owns = accounts.select(F.lit("OWNS").alias("relationship"), F.col("customer_id").alias("src_id"),
                           F.col("account_id").alias("dst_id"), F.col("opened_at").alias("since"))
    sent = txn.select(F.lit("SENT"), F.col("from_account_id"), F.col("txn_id"), no_time)
    received = txn.filter(F.col("to_account_id").isNotNull()).select(
        F.lit("RECEIVED_BY"), F.col("txn_id"), F.col("to_account_id"), no_time)
    at_merchant = txn.filter(F.col("merchant_id").isNotNull()).select(
        F.lit("AT_MERCHANT"), F.col("txn_id"), F.col("merchant_id"), no_time)
    return owns.unionAll(sent).unionAll(received).unionAll(at_merchant)
