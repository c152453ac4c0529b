"""Each job against independently written reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck_views, scale_dir
from txnsentry import jobs
from txnsentry.operators import detectors_sql, extensions_sql, gold_sql, graph_sql, quality_sql, silver_sql

CASES = {
    "silver_customer": silver_sql.SILVER_CUSTOMER_SQL,
    "silver_merchant": silver_sql.SILVER_MERCHANT_SQL,
    "silver_account": silver_sql.SILVER_ACCOUNT_SQL,
    "silver_transaction": silver_sql.SILVER_TRANSACTION_SQL,
    "silver_rejects": quality_sql.SILVER_REJECTS_SQL,
    "gold_customer_features": gold_sql.GOLD_CUSTOMER_FEATURES_SQL,
    "gold_account_features": gold_sql.GOLD_ACCOUNT_FEATURES_SQL,
    "gold_transaction_pairs": gold_sql.GOLD_TRANSACTION_PAIRS_SQL,
    "gold_merchant_risk": gold_sql.GOLD_MERCHANT_RISK_SQL,
    "account_activity": gold_sql.ACCOUNT_ACTIVITY_SQL,
    "customer_nodes": graph_sql.CUSTOMER_NODES_SQL,
    "account_nodes": graph_sql.ACCOUNT_NODES_SQL,
    "merchant_nodes": graph_sql.MERCHANT_NODES_SQL,
    "owns_edges": graph_sql.OWNS_EDGES_SQL,
    "transfer_edges": graph_sql.TRANSFER_EDGES_SQL,
    "node_counts": graph_sql.NODE_COUNTS_SQL,
    "edge_counts": graph_sql.EDGE_COUNTS_SQL,
    "rings_3": graph_sql.RINGS_3_SQL,
    "rings_4": graph_sql.RINGS_4_SQL,
    "ring_rotations": graph_sql.RING_ROTATIONS_SQL,
    "high_velocity_pairs": graph_sql.HIGH_VELOCITY_PAIRS_SQL,
    "flagged_network": graph_sql.FLAGGED_NETWORK_SQL,
    "multi_account_customers": graph_sql.MULTI_ACCOUNT_CUSTOMERS_SQL,
    "money_mules": graph_sql.MONEY_MULES_SQL,
    "merchant_hotspots": graph_sql.MERCHANT_HOTSPOTS_SQL,
    "cross_border_flows": graph_sql.CROSS_BORDER_FLOWS_SQL,
    "cluster_stats": graph_sql.CLUSTER_STATS_SQL,
    "neighbourhood_sizes": graph_sql.NEIGHBOURHOOD_SIZES_SQL,
    "cycles": graph_sql.CYCLES_SQL,
    "velocity_spikes": detectors_sql.VELOCITY_SPIKES_SQL,
    "structuring": detectors_sql.STRUCTURING_SQL,
    "new_account_abuse": detectors_sql.NEW_ACCOUNT_ABUSE_SQL,
    "high_risk_payments": detectors_sql.HIGH_RISK_PAYMENTS_SQL,
    "fraud_alerts": detectors_sql.FRAUD_ALERTS_SQL,
    "score_detectors": detectors_sql.SCORE_DETECTORS_SQL,
    "top_risk_customers": detectors_sql.TOP_RISK_CUSTOMERS_SQL,
    "top_risk_merchants": detectors_sql.TOP_RISK_MERCHANTS_SQL,
    "flagged_customers": detectors_sql.FLAGGED_CUSTOMERS_SQL,
    "flagged_merchants": detectors_sql.FLAGGED_MERCHANTS_SQL,
    "merchants_above_rate": detectors_sql.MERCHANTS_ABOVE_RATE_SQL,
    "dormant_high_velocity": detectors_sql.DORMANT_HIGH_VELOCITY_SQL,
    "volume_by_country": detectors_sql.VOLUME_BY_COUNTRY_SQL,
    "layer_counts": quality_sql.LAYER_COUNTS_SQL,
    "flag_breakdown": quality_sql.FLAG_BREAKDOWN_SQL,
    "check_unique": quality_sql.CHECK_UNIQUE_SQL,
    "check_constraints": quality_sql.CHECK_CONSTRAINTS_SQL,
    "validate_transactions": quality_sql.VALIDATE_TRANSACTIONS_SQL,
    "associated_customers": extensions_sql.ASSOCIATED_CUSTOMERS_SQL,
    "merchant_overlap": extensions_sql.MERCHANT_OVERLAP_SQL,
    "transaction_graph": extensions_sql.TRANSACTION_GRAPH_SQL,
    "communities": extensions_sql.COMMUNITIES_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    folder = scale_dir(request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    assert_same_rows(getattr(jobs, name)(spark, folder), con, CASES[name])
