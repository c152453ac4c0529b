"""Reference SQL (DuckDB dialect) for customer associations, merchant overlap,
the transaction-level graph and transfer-graph communities."""

from __future__ import annotations

from txnsentry.operators.graph_sql import with_graph
from txnsentry.operators.silver_sql import with_silver

ASSOCIATED_CUSTOMERS_SQL = with_silver("""
SELECT a.customer_id AS customer_id_1, b.customer_id AS customer_id_2, a.attribute, a.value
FROM attrs a JOIN attrs b ON a.attribute = b.attribute AND a.value = b.value AND a.customer_id < b.customer_id
WHERE (a.attribute, a.value) IN (SELECT attribute, value FROM attrs GROUP BY attribute, value
                                 HAVING count(*) BETWEEN 2 AND 50)
""", """
attrs AS (
  SELECT DISTINCT customer_id, attribute, value FROM (
    SELECT customer_id, 'phone' AS attribute, phone AS value FROM silver_customer
    UNION ALL
    SELECT customer_id, 'email_domain', lower(split_part(email, '@', -1)) FROM silver_customer
  ) WHERE value IS NOT NULL
)
""")

MERCHANT_OVERLAP_SQL = with_silver("""
SELECT a.merchant_id AS merchant_id_1, b.merchant_id AS merchant_id_2, count(*) AS shared_accounts
FROM pays a JOIN pays b ON a.account_id = b.account_id AND a.merchant_id < b.merchant_id
GROUP BY 1, 2 HAVING count(*) >= 3
""", """
pays AS (
  SELECT DISTINCT from_account_id AS account_id, merchant_id FROM silver_transaction WHERE merchant_id IS NOT NULL
)
""")

TRANSACTION_GRAPH_SQL = with_silver("""
SELECT 'OWNS' AS relationship, customer_id AS src_id, account_id AS dst_id, opened_at AS since FROM silver_account
UNION ALL
SELECT 'SENT', from_account_id, txn_id, NULL FROM silver_transaction
UNION ALL
SELECT 'RECEIVED_BY', txn_id, to_account_id, NULL FROM silver_transaction WHERE to_account_id IS NOT NULL
UNION ALL
SELECT 'AT_MERCHANT', txn_id, merchant_id, NULL FROM silver_transaction WHERE merchant_id IS NOT NULL
""")

COMMUNITIES_SQL = "WITH RECURSIVE" + with_graph("""
SELECT l.account_id, l.community_id, s.community_size
FROM labels l JOIN (SELECT community_id, count(*) AS community_size FROM labels GROUP BY community_id) s
  USING (community_id)
""", """
und AS (
  SELECT from_account_id AS a, to_account_id AS b FROM transfer_edges WHERE from_account_id <> to_account_id
  UNION
  SELECT to_account_id, from_account_id FROM transfer_edges WHERE from_account_id <> to_account_id
),
reach(root, node) AS (
  SELECT account_id, account_id FROM account_nodes
  UNION
  SELECT r.root, u.b FROM reach r JOIN und u ON u.a = r.node
),
labels AS (
  SELECT root AS account_id, min(node) AS community_id FROM reach GROUP BY root
)
""")[4:]
