"""Reference SQL (DuckDB dialect) for the graph tables and their pattern queries.

Ring and walk queries are written as brute-force edge self-joins, the
neighbourhood sizes as explicit one-, two- and three-step joins, and cycles
as a recursive path search, independently of the DataFrame algorithms.
Ranked queries use the same id tie-breakers as the library.
"""

from __future__ import annotations

from txnsentry.operators.gold_sql import with_gold

GRAPH_CTES = """
customer_nodes AS (
  SELECT customer_id, name, country, risk_score, total_txn_count, CAST(avg_amount AS DOUBLE) AS avg_amount,
         CAST(max_single_txn AS DOUBLE) AS max_single_txn, pct_flagged, unique_merchants_total,
         international_txn_count
  FROM gold_customer_features
),
account_nodes AS (
  SELECT account_id, customer_id, account_type, currency, CAST(balance AS DOUBLE) AS balance, status,
         total_txn_count, CAST(total_amount AS DOUBLE) AS total_amount, dormancy_days,
         CAST(balance_velocity AS DOUBLE) AS balance_velocity, CAST(avg_daily_volume AS DOUBLE) AS avg_daily_volume,
         night_txn_pct
  FROM gold_account_features
),
merchant_nodes AS (
  SELECT merchant_id, name, category, country, risk_tier, total_txns, flagged_txns, flag_rate, unique_customers,
         CAST(avg_txn_amount AS DOUBLE) AS avg_txn_amount, CAST(total_volume AS DOUBLE) AS total_volume
  FROM gold_merchant_risk
),
owns_edges AS (
  SELECT customer_id, account_id, account_type, status FROM gold_account_features
  WHERE customer_id IN (SELECT customer_id FROM customer_nodes)
    AND account_id IN (SELECT account_id FROM account_nodes)
),
transfer_edges AS (
  SELECT from_account_id, to_account_id, txn_count, CAST(total_amount AS DOUBLE) AS total_amount,
         CAST(avg_amount AS DOUBLE) AS avg_amount, CAST(min_amount AS DOUBLE) AS min_amount,
         CAST(max_amount AS DOUBLE) AS max_amount, first_txn, last_txn, has_flagged_txn
  FROM gold_transaction_pairs
  WHERE from_account_id IN (SELECT account_id FROM account_nodes)
    AND to_account_id IN (SELECT account_id FROM account_nodes)
),
owner AS (
  SELECT o.account_id, c.customer_id, c.name, c.risk_score, c.country
  FROM owns_edges o JOIN customer_nodes c USING (customer_id)
)
"""


def with_graph(body: str, extra_ctes: str = "") -> str:
    ctes = GRAPH_CTES
    if extra_ctes.strip():
        ctes = ctes.strip() + ",\n" + extra_ctes.strip()
    return with_gold(body, ctes)


CUSTOMER_NODES_SQL = with_graph("SELECT * FROM customer_nodes")
ACCOUNT_NODES_SQL = with_graph("SELECT * FROM account_nodes")
MERCHANT_NODES_SQL = with_graph("SELECT * FROM merchant_nodes")
OWNS_EDGES_SQL = with_graph("SELECT * FROM owns_edges")
TRANSFER_EDGES_SQL = with_graph("SELECT * FROM transfer_edges")

NODE_COUNTS_SQL = with_graph("""
SELECT * FROM (
  SELECT 'Customer' AS label, count(*) AS count FROM customer_nodes
  UNION ALL SELECT 'Account', count(*) FROM account_nodes
  UNION ALL SELECT 'Merchant', count(*) FROM merchant_nodes
) WHERE count > 0
""")

EDGE_COUNTS_SQL = with_graph("""
SELECT * FROM (
  SELECT 'OWNS' AS relationship, count(*) AS count FROM owns_edges
  UNION ALL SELECT 'TRANSACTED_WITH', count(*) FROM transfer_edges
) WHERE count > 0
""")

RINGS_3_SQL = with_graph("""
SELECT e1.from_account_id AS node_1, e2.from_account_id AS node_2, e3.from_account_id AS node_3,
       e1.total_amount + e2.total_amount + e3.total_amount AS ring_total_amount,
       e1.txn_count + e2.txn_count + e3.txn_count AS ring_txn_count
FROM transfer_edges e1
JOIN transfer_edges e2 ON e1.to_account_id = e2.from_account_id
JOIN transfer_edges e3 ON e2.to_account_id = e3.from_account_id AND e3.to_account_id = e1.from_account_id
WHERE e1.from_account_id < e2.from_account_id AND e2.from_account_id < e3.from_account_id
ORDER BY ring_total_amount DESC, node_1, node_2, node_3
LIMIT 20
""")

RINGS_4_SQL = with_graph("""
SELECT e1.from_account_id AS node_1, e2.from_account_id AS node_2, e3.from_account_id AS node_3,
       e4.from_account_id AS node_4,
       e1.total_amount + e2.total_amount + e3.total_amount + e4.total_amount AS ring_total_amount,
       e1.txn_count + e2.txn_count + e3.txn_count + e4.txn_count AS ring_txn_count
FROM transfer_edges e1
JOIN transfer_edges e2 ON e1.to_account_id = e2.from_account_id
JOIN transfer_edges e3 ON e2.to_account_id = e3.from_account_id
JOIN transfer_edges e4 ON e3.to_account_id = e4.from_account_id AND e4.to_account_id = e1.from_account_id
WHERE e1.from_account_id < e2.from_account_id AND e2.from_account_id < e3.from_account_id
  AND e3.from_account_id < e4.from_account_id
ORDER BY ring_total_amount DESC, node_1, node_2, node_3, node_4
LIMIT 20
""")

RING_ROTATIONS_SQL = with_graph("""
SELECT e1.from_account_id AS account_1, e2.from_account_id AS account_2, e3.from_account_id AS account_3
FROM transfer_edges e1
JOIN transfer_edges e2 ON e1.to_account_id = e2.from_account_id
JOIN transfer_edges e3 ON e2.to_account_id = e3.from_account_id AND e3.to_account_id = e1.from_account_id
WHERE e1.from_account_id <> e2.from_account_id AND e2.from_account_id <> e3.from_account_id
  AND NOT (e1.from_account_id = e2.from_account_id AND e1.to_account_id = e2.to_account_id)
  AND NOT (e2.from_account_id = e3.from_account_id AND e2.to_account_id = e3.to_account_id)
  AND NOT (e1.from_account_id = e3.from_account_id AND e1.to_account_id = e3.to_account_id)
ORDER BY account_1, account_2, account_3
LIMIT 20
""")

HIGH_VELOCITY_PAIRS_SQL = with_graph("""
SELECT from_account_id AS from_account, to_account_id AS to_account, txn_count, total_amount, avg_amount,
       has_flagged_txn AS has_flag
FROM transfer_edges WHERE txn_count >= 5
ORDER BY txn_count DESC, from_account, to_account
LIMIT 25
""")

FLAGGED_NETWORK_SQL = with_graph("""
SELECT s.name AS sender_customer, s.risk_score AS sender_risk, e.from_account_id AS from_account,
       e.to_account_id AS to_account, r.name AS receiver_customer, r.risk_score AS receiver_risk,
       e.total_amount AS flagged_edge_amount, e.txn_count AS edge_txn_count
FROM transfer_edges e
LEFT JOIN owner s ON s.account_id = e.from_account_id
LEFT JOIN owner r ON r.account_id = e.to_account_id
WHERE e.has_flagged_txn = 1
ORDER BY flagged_edge_amount DESC, from_account, to_account
LIMIT 30
""")

MULTI_ACCOUNT_CUSTOMERS_SQL = with_graph("""
SELECT c.customer_id, c.name AS customer_name, c.risk_score, c.pct_flagged, o.acct_count, o.account_ids
FROM (SELECT customer_id, count(*) AS acct_count, list(account_id ORDER BY account_id) AS account_ids
      FROM owns_edges GROUP BY customer_id HAVING count(*) >= 3) o
JOIN customer_nodes c USING (customer_id)
ORDER BY acct_count DESC, pct_flagged DESC, customer_id
LIMIT 20
""")

MONEY_MULES_SQL = with_graph("""
SELECT a.account_id AS mule_account, o.name AS owner_name, o.risk_score AS owner_risk,
       i.n AS in_degree, x.n AS out_degree, i.n + x.n AS total_degree,
       a.total_amount AS throughput, a.balance_velocity AS velocity
FROM account_nodes a
JOIN (SELECT to_account_id AS account_id, count(DISTINCT from_account_id) AS n FROM transfer_edges GROUP BY 1) i
  USING (account_id)
JOIN (SELECT from_account_id AS account_id, count(DISTINCT to_account_id) AS n FROM transfer_edges GROUP BY 1) x
  USING (account_id)
LEFT JOIN owner o USING (account_id)
WHERE i.n >= 3 AND x.n >= 3
ORDER BY total_degree DESC, mule_account
LIMIT 20
""")

MERCHANT_HOTSPOTS_SQL = with_graph("""
SELECT merchant_id, name AS merchant_name, category, country, risk_tier, total_txns, flagged_txns,
       flag_rate AS flag_rate_pct, unique_customers, total_volume
FROM merchant_nodes WHERE flag_rate > 10.0
ORDER BY flag_rate_pct DESC, merchant_id
LIMIT 20
""")

CROSS_BORDER_FLOWS_SQL = with_graph("""
SELECT s.name AS sender, s.country AS sender_country, e.from_account_id AS from_account,
       r.name AS receiver, r.country AS receiver_country, e.to_account_id AS to_account,
       e.total_amount, e.txn_count, e.has_flagged_txn AS has_flag
FROM transfer_edges e
JOIN owner s ON s.account_id = e.from_account_id
JOIN owner r ON r.account_id = e.to_account_id
WHERE s.country <> r.country
ORDER BY total_amount DESC, from_account, to_account
LIMIT 25
""")

CLUSTER_CTES = """
adj AS (
  SELECT DISTINCT from_account_id AS node, to_account_id AS nbr FROM transfer_edges
  WHERE from_account_id <> to_account_id
  UNION
  SELECT DISTINCT to_account_id, from_account_id FROM transfer_edges WHERE from_account_id <> to_account_id
),
reach AS (
  SELECT DISTINCT root, node FROM (
    SELECT a1.node AS root, a1.nbr AS node FROM adj a1
    UNION ALL
    SELECT a1.node, a2.nbr FROM adj a1 JOIN adj a2 ON a1.nbr = a2.node
    UNION ALL
    SELECT a1.node, a3.nbr FROM adj a1 JOIN adj a2 ON a1.nbr = a2.node JOIN adj a3 ON a2.nbr = a3.node
  ) WHERE root <> node
),
closes AS (
  SELECT from_account_id AS account_id FROM transfer_edges WHERE from_account_id = to_account_id
  UNION
  SELECT e.from_account_id FROM transfer_edges e JOIN transfer_edges f
    ON e.from_account_id = f.to_account_id AND e.to_account_id = f.from_account_id
  WHERE e.from_account_id <> e.to_account_id
  UNION
  SELECT a1.node FROM adj a1 JOIN adj a2 ON a1.nbr = a2.node JOIN adj a3 ON a2.nbr = a3.node
  WHERE a3.nbr = a1.node AND a1.node <> a2.nbr
)
"""

CLUSTER_STATS_SQL = with_graph("""
SELECT CAST(min(size) AS BIGINT) AS min_cluster, CAST(max(size) AS BIGINT) AS max_cluster,
       avg(size) AS avg_cluster, CAST(count(*) AS BIGINT) AS total_accounts
FROM (
  SELECT a.account_id,
         (SELECT count(*) FROM reach r WHERE r.root = a.account_id)
         + CASE WHEN a.account_id IN (SELECT account_id FROM closes) THEN 1 ELSE 0 END AS size
  FROM account_nodes a
)
""", CLUSTER_CTES)

NEIGHBOURHOOD_SIZES_SQL = with_graph("""
SELECT a.account_id,
       CAST((SELECT count(*) FROM reach r WHERE r.root = a.account_id)
            + CASE WHEN a.account_id IN (SELECT account_id FROM closes) THEN 1 ELSE 0 END AS BIGINT) AS cluster_size
FROM account_nodes a
""", CLUSTER_CTES)

CYCLES_SQL = "WITH RECURSIVE" + with_graph("""
SELECT CAST(len AS INTEGER) AS cycle_length, accounts, amt AS total_amount, cnt AS txn_count FROM closed
""", """
simple_edges AS (
  SELECT from_account_id AS s, to_account_id AS d, total_amount, txn_count FROM transfer_edges
  WHERE from_account_id <> to_account_id
),
walks AS (
  SELECT s AS start, d AS last, [s, d] AS accounts, total_amount AS amt, txn_count AS cnt, 2 AS len
  FROM simple_edges WHERE s < d
  UNION ALL
  SELECT w.start, e.d, list_append(w.accounts, e.d), w.amt + e.total_amount, w.cnt + e.txn_count, w.len + 1
  FROM walks w JOIN simple_edges e ON e.s = w.last
  WHERE w.len < 5 AND e.d > w.start AND NOT list_contains(w.accounts, e.d)
),
closed AS (
  SELECT w.len, w.accounts, w.amt + e.total_amount AS amt, w.cnt + e.txn_count AS cnt
  FROM walks w JOIN simple_edges e ON e.s = w.last AND e.d = w.start
  WHERE w.len >= 3
)
""")[4:]
