"""Runnable jobs: each takes a session and the folder of the source extract.

Every job reads the whole source tables from ``folder`` (one Parquet table
per name), derives what it needs with Spark, and returns a DataFrame without
collecting it.  Parameters keep their documented defaults.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators import (associations, centrality, components, dense, detectors, fraud_model, graph as graph_ops, history, paths, quality,
                                 reports)
from txnsentry.operators.feed import feed_rejects as _feed_rejects, valid_messages
from txnsentry.operators.gold import (CUSTOMER_INPUTS, GOLD_INPUTS, NETWORK_INPUTS, Gold, account_activity as _account_activity,
                                     approx_customer_distincts as _approx_customer_distincts, build_gold_tables,
                                     gold_account_features as _gold_account_features,
                                     gold_customer_features as _gold_customer_features,
                                     gold_merchant_risk as _gold_merchant_risk,
                                     gold_transaction_pairs as _gold_transaction_pairs, ts_literal)
from txnsentry.operators.graph import Graph, build_graph
from txnsentry.operators.silver import Silver, build_silver_tables, silver_rejects as _silver_rejects
from txnsentry.operators.upsert import merge_increment
from txnsentry.plans import assistant, catalog, increment, pipeline, versions
from txnsentry.plans.catalog import register_views
from txnsentry.session import fresh_work_dir, materialize
from txnsentry.sources import responses
from txnsentry.sources.layers import read_layer, write_layer
from txnsentry.sources.tables import read_sources, read_table, table_glob
from txnsentry.streaming import alerts, ingest, velocity
from txnsentry.streaming.ingest import read_feed_stream, read_live_stream


def silver_tables(spark: SparkSession, folder: str) -> Silver:
    src = read_sources(spark, folder)
    return build_silver_tables(src.customer, src.merchant, src.account, src.transaction)


def gold_tables(spark: SparkSession, folder: str, as_of=None) -> tuple[Silver, Gold]:
    s = silver_tables(spark, folder)
    return s, build_gold_tables(s.transaction, s.customer, s.account, s.merchant, as_of)


def _graph(s: Silver, txn: DataFrame, as_of=None) -> Graph:
    """The graph over stored transactions.  The tables that nearly every pattern joins repeatedly are stored too."""
    g = build_gold_tables(txn, s.customer, s.account, s.merchant, as_of)
    return build_graph(g.customer_features, materialize(g.account_features), materialize(g.transaction_pairs),
                       g.merchant_risk)


def graph_tables(spark: SparkSession, folder: str, as_of=None) -> Graph:
    """The graph of the extract; only the transaction columns it needs are stored on the way."""
    s = silver_tables(spark, folder)
    return _graph(s, materialize(s.transaction.select(*GOLD_INPUTS)), as_of)


def transfer_network(spark: SparkSession, folder: str) -> Graph:
    """The graph for searches along transfers: accounts with only their ids, transfers with only their count and amount.

    Its other tables are described but not computed.
    """
    s = silver_tables(spark, folder)
    txn = materialize(s.transaction.select(*NETWORK_INPUTS))
    accounts = materialize(graph_ops.account_nodes(_gold_account_features(txn, s.account)).select("account_id"))
    transfers = graph_ops.transfer_edges(_gold_transaction_pairs(txn), accounts)
    g = build_gold_tables(s.transaction, s.customer, s.account, s.merchant)
    described = build_graph(g.customer_features, g.account_features, g.transaction_pairs, g.merchant_risk)
    return replace(described, accounts=accounts,
                   transfers=materialize(transfers.select("from_account_id", "to_account_id", "txn_count", "total_amount")))


# Silver and gold tables.

def silver_customer(spark: SparkSession, folder: str) -> DataFrame:
    return silver_tables(spark, folder).customer


def silver_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return silver_tables(spark, folder).merchant


def silver_account(spark: SparkSession, folder: str) -> DataFrame:
    return silver_tables(spark, folder).account


def silver_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return silver_tables(spark, folder).transaction


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of removed source rows, written to the shared work folder and read back."""
    src = read_sources(spark, folder)
    rejects = _silver_rejects(src.customer, src.merchant, src.account, src.transaction)
    path = fresh_work_dir(spark, "silver_rejects")
    write_layer(rejects, path)
    return read_layer(spark, path)


def gold_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Customer features from stored transactions, of which only the columns they need are written."""
    s = silver_tables(spark, folder)
    return _gold_customer_features(materialize(s.transaction.select(*CUSTOMER_INPUTS)), s.customer)


def gold_account_features(spark: SparkSession, folder: str) -> DataFrame:
    return gold_tables(spark, folder)[1].account_features


def gold_transaction_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return gold_tables(spark, folder)[1].transaction_pairs


def gold_merchant_risk(spark: SparkSession, folder: str) -> DataFrame:
    return gold_tables(spark, folder)[1].merchant_risk


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with its customer's behaviour just before it."""
    return history.point_in_time_features(materialize(silver_tables(spark, folder).transaction.select(*history.INPUTS)))


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    return _account_activity(silver_tables(spark, folder).transaction)


# Graph tables and pattern queries.

def customer_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.customer_nodes(gold_customer_features(spark, folder))


def account_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.account_nodes(gold_account_features(spark, folder))


def merchant_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.merchant_nodes(gold_merchant_risk(spark, folder))


def owns_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph_tables(spark, folder).owns


def transfer_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph_tables(spark, folder).transfers


def node_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.node_counts(graph_tables(spark, folder))


def edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.edge_counts(graph_tables(spark, folder))


def rings_3(spark: SparkSession, folder: str) -> DataFrame:
    return paths.rings_3(transfer_network(spark, folder), store_edges=False)


def rings_4(spark: SparkSession, folder: str) -> DataFrame:
    return paths.rings_4(transfer_network(spark, folder), store_edges=False)


def ring_rotations(spark: SparkSession, folder: str) -> DataFrame:
    return paths.ring_rotations(transfer_network(spark, folder), store_edges=False)


def high_velocity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.high_velocity_pairs(graph_tables(spark, folder))


def flagged_network(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.flagged_network(graph_tables(spark, folder))


def multi_account_customers(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.multi_account_customers(graph_tables(spark, folder))


def money_mules(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.money_mules(graph_tables(spark, folder))


def merchant_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.merchant_hotspots(graph_tables(spark, folder))


def cross_border_flows(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.cross_border_flows(graph_tables(spark, folder))


def cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    return paths.cluster_stats(transfer_network(spark, folder), store_edges=False)


def cycles(spark: SparkSession, folder: str) -> DataFrame:
    return paths.cycles(transfer_network(spark, folder), store_edges=False)


# Detectors.

def velocity_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.velocity_spikes(silver_tables(spark, folder).transaction)


def structuring(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.structuring(silver_tables(spark, folder).transaction)


def new_account_abuse(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder)
    return detectors.new_account_abuse(s.transaction, s.account)


def high_risk_payments(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.high_risk_payments(silver_tables(spark, folder).transaction)


def _alerts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The stored transactions and the alerts found in them."""
    s = silver_tables(spark, folder)
    txn = materialize(s.transaction.select(*dict.fromkeys(GOLD_INPUTS + detectors.ALERT_INPUTS)))
    return txn, detectors.fraud_alerts(txn, s.account, _graph(s, txn))


def fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _alerts(spark, folder)[1]


def score_detectors(spark: SparkSession, folder: str) -> DataFrame:
    txn, alerts = _alerts(spark, folder)
    return detectors.score_detectors(alerts, txn)


def fraud_scores(spark: SparkSession, folder: str, cutoff: str = fraud_model.DEFAULT_CUTOFF) -> DataFrame:
    """Scores of the transactions from ``cutoff`` on, by a model fitted on the earlier ones and saved in the work folder."""
    s = silver_tables(spark, folder)
    return fraud_model.fit_and_score(s.transaction, s.account, os.path.join(fresh_work_dir(spark, "fraud_model"), "model"), cutoff)


# Reports.

def top_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_risk_customers(gold_customer_features(spark, folder))


def top_risk_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_risk_merchants(gold_tables(spark, folder)[1].merchant_risk)


def flagged_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flagged_customers(gold_customer_features(spark, folder))


def flagged_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flagged_merchants(gold_tables(spark, folder)[1].merchant_risk)


def merchants_above_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merchants_above_rate(gold_tables(spark, folder)[1].merchant_risk)


def dormant_high_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dormant_high_velocity(gold_tables(spark, folder)[1].account_features)


def volume_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_by_country(silver_tables(spark, folder).transaction)


def derived_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.derived_sample(silver_tables(spark, folder).transaction)


# Quality checks and summaries.

def source_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_summary(read_sources(spark, folder).as_dict())


def layer_counts(spark: SparkSession, folder: str, layer: str = "silver") -> DataFrame:
    if layer == "bronze":
        tables = {f"bronze_{k}": v for k, v in read_sources(spark, folder).as_dict().items()}
    elif layer == "silver":
        tables = silver_tables(spark, folder).as_dict()
    elif layer == "gold":
        tables = gold_tables(spark, folder)[1].as_dict()
    else:
        raise ValueError(f"unknown layer {layer!r}")
    return quality.layer_counts(tables)


def flag_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return quality.flag_breakdown(read_table(spark, folder, "fact_transaction"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(read_sources(spark, folder).as_dict())


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_constraints(read_sources(spark, folder).as_dict())


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_transactions(read_table(spark, folder, "fact_transaction"))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of unreadable feed messages, written to the shared work folder and read back."""
    rejects = _feed_rejects(read_table(spark, folder, "txn_feed"))
    path = fresh_work_dir(spark, "feed_rejects")
    write_layer(rejects, path)
    return read_layer(spark, path)


# Assistant logs.

def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return responses.parse_envelopes(read_table(spark, folder, "assistant_responses"))


def flatten_graph_results(spark: SparkSession, folder: str) -> DataFrame:
    return responses.flatten_graph_results(read_table(spark, folder, "graph_responses"))


def register_all_views(spark: SparkSession, folder: str, stored: bool = False) -> Graph:
    """Expose silver, gold and graph tables by name; returns the graph.

    With ``stored``, each layer is written before the next is built from it,
    so many queries over the views do not each re-derive the tables.
    """
    def keep(df: DataFrame) -> DataFrame:
        return materialize(df) if stored else df

    s = Silver(*(keep(df) for df in silver_tables(spark, folder).as_dict().values()))
    g = build_gold_tables(s.transaction, s.customer, s.account, s.merchant)
    g = Gold(*(keep(df) for df in g.as_dict().values()))
    graph = build_graph(g.customer_features, g.account_features, g.transaction_pairs, g.merchant_risk)
    graph = Graph(*(keep(df) for df in graph.as_dict().values()))
    register_views({**s.as_dict(), **g.as_dict(), **graph.as_dict()})
    return graph


# A question the analysts ask often: transaction count and amount per sender country.
DEFAULT_SQL = ("SELECT from_country, COUNT(*) AS txn_count, SUM(amount) AS total_amount "
               "FROM silver_transaction GROUP BY from_country")


def run_sql(spark: SparkSession, folder: str, text: str = DEFAULT_SQL) -> DataFrame:
    register_all_views(spark, folder)
    return catalog.run_sql(spark, text)


def answer_logged_questions(spark: SparkSession, folder: str) -> DataFrame:
    graph = register_all_views(spark, folder, stored=True)
    return assistant.answer_logged_questions(read_table(spark, folder, "assistant_responses"), graph)


# Transaction-level graph and incremental merge.

def transaction_graph(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder)
    return graph_ops.transaction_graph(s.account, s.transaction)


def merge_transaction_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's valid messages into fact_transaction, written to a new path and read back."""
    current = read_table(spark, folder, "fact_transaction")
    batch = valid_messages(read_table(spark, folder, "txn_feed"))
    path = fresh_work_dir(spark, "merged_transactions")
    write_layer(merge_increment(current, batch), path)
    return read_layer(spark, path)


# Layered refresh.

def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_sources(spark, folder).as_dict()


def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.ingest_bronze(spark, _sources(spark, folder), fresh_work_dir(spark, "layers"))


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_work_dir(spark, "layers")
    pipeline.ingest_bronze(spark, _sources(spark, folder), root)
    return pipeline.build_silver(spark, root)


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_work_dir(spark, "layers")
    pipeline.ingest_bronze(spark, _sources(spark, folder), root)
    pipeline.build_silver(spark, root)
    return pipeline.build_gold(spark, root)


def export_graph(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_work_dir(spark, "layers")
    pipeline.ingest_bronze(spark, _sources(spark, folder), root)
    pipeline.build_silver(spark, root)
    pipeline.build_gold(spark, root)
    return pipeline.export_graph(spark, root)


def refresh_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.refresh_all_layers(spark, _sources(spark, folder), fresh_work_dir(spark, "layers"))


def refresh_increment(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The gold rows that the feed's messages change in freshly stored layers."""
    root = fresh_work_dir(spark, "layers")
    pipeline.refresh_all_layers(spark, _sources(spark, folder), root, as_of)
    return increment.refresh_increment(spark, root, read_table(spark, folder, "txn_feed"), as_of)


# Weekly refreshes of the merchant risk table: every Monday of August and September.
RISK_REFRESHES = tuple(dt.datetime(2026, 8, 3) + dt.timedelta(weeks=i) for i in range(9))


def merchant_risk_history(spark: SparkSession, folder: str, refreshes: tuple[dt.datetime, ...] = RISK_REFRESHES) -> DataFrame:
    """Every version of the merchant risk table over refreshes that each see the transactions up to then."""
    s = silver_tables(spark, folder)
    txn = materialize(s.transaction.select("merchant_id", "from_customer_id", "is_flagged", "amount", "txn_timestamp"))
    merchants = materialize(s.merchant)
    path = os.path.join(fresh_work_dir(spark, "merchant_risk"), "history")
    for i, at in enumerate(refreshes):
        versions.extend_history(spark, path, _gold_merchant_risk(txn.where(F.col("txn_timestamp") < ts_literal(at)), merchants), "merchant_id", at, first=i == 0)
    return versions.read_history(spark, path, "merchant_id")


# Streams over the feed (run to completion of the available input).

def stream_ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder)
    root = fresh_work_dir(spark, "stream_ingest")
    accounts, merchants = materialize(s.account), materialize(s.merchant)
    feed = read_feed_stream(spark, table_glob(folder, "txn_feed"))
    ingest.stream_ingest(feed, accounts, merchants, root).awaitTermination()
    return ingest.read_ingested(spark, root)


def stream_velocity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Busy windows of the feed, counted on the first received copy of each transaction."""
    root = fresh_work_dir(spark, "stream_velocity")
    feed = read_feed_stream(spark, table_glob(folder, "txn_feed"))
    ingest.stream_ingest(feed, None, None, root).awaitTermination()
    velocity.stream_velocity(ingest.read_first_copies_stream(spark, root), root).awaitTermination()
    return velocity.read_windows(spark, root)


def stream_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Velocity and structuring alerts of the live feed's closed windows, with the owners of the accounts."""
    root = fresh_work_dir(spark, "stream_alerts")
    accounts = materialize(silver_tables(spark, folder).account)
    ingest.stream_ingest(read_live_stream(spark, table_glob(folder, "live_feed")), None, None, root).awaitTermination()
    alerts.stream_alerts(ingest.read_first_copies_stream(spark, root), accounts, root).awaitTermination()
    return alerts.read_alerts(spark, root)


# Graph extensions.

def associated_customers(spark: SparkSession, folder: str) -> DataFrame:
    return associations.associated_customers(silver_tables(spark, folder).customer)


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder)
    return associations.customer_clusters(associations.associated_customers(s.customer), s.transaction)


def merchant_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return associations.merchant_overlap(silver_tables(spark, folder).transaction)


def communities(spark: SparkSession, folder: str) -> DataFrame:
    g = transfer_network(spark, folder)
    return components.communities(g.accounts, g.transfers)


def dense_communities(spark: SparkSession, folder: str) -> DataFrame:
    g = transfer_network(spark, folder)
    return dense.dense_communities(g.accounts, g.transfers)


def betweenness(spark: SparkSession, folder: str) -> DataFrame:
    g = transfer_network(spark, folder)
    return centrality.betweenness(g.accounts, g.transfers)


def approx_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    g = transfer_network(spark, folder)
    return centrality.approx_betweenness(g.accounts, g.transfers)


def approx_customer_distincts(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder)
    return _approx_customer_distincts(s.transaction, s.customer)


def neighbourhood_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per account node, the distinct accounts within three undirected hops (the rows behind cluster_stats)."""
    g = transfer_network(spark, folder)
    return paths.neighbourhood_sizes(g.accounts, g.transfers)


def approx_neighbourhood_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of neighbourhood_sizes, for graphs whose hubs make the exact measure quadratic."""
    g = transfer_network(spark, folder)
    return paths.approx_neighbourhood_sizes(g.accounts, g.transfers)
