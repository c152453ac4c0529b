"""Reference SQL (DuckDB dialect) for the detectors, their alert list and scores, and the reports."""

from __future__ import annotations

from txnsentry.operators.gold_sql import with_gold
from txnsentry.operators.graph_sql import with_graph
from txnsentry.operators.silver_sql import with_silver

VELOCITY_CTE = """
velocity AS (
  SELECT from_account_id, CAST(max(c) AS BIGINT) AS max_window_count, min(txn_timestamp) AS first_alert_at
  FROM (SELECT from_account_id, txn_timestamp,
               count(*) OVER (PARTITION BY from_account_id ORDER BY txn_timestamp
                              RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS c
        FROM silver_transaction WHERE txn_timestamp IS NOT NULL)
  WHERE c > 10 GROUP BY from_account_id
)
"""

STRUCTURING_CTE = """
structuring AS (
  SELECT from_account_id, CAST(max(c) AS BIGINT) AS max_window_count, min(txn_timestamp) AS first_alert_at
  FROM (SELECT from_account_id, txn_timestamp,
               count(*) OVER (PARTITION BY from_account_id ORDER BY txn_timestamp
                              RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS c
        FROM silver_transaction
        WHERE txn_timestamp IS NOT NULL AND amount >= 9500 AND amount < 10000)
  WHERE c >= 3 GROUP BY from_account_id
)
"""

NEW_ACCOUNT_CTE = """
new_account AS (
  SELECT a.account_id, a.opened_at, CAST(count(*) AS BIGINT) AS large_txn_count,
         CAST(sum(t.amount) AS DECIMAL(25,2)) AS large_txn_total
  FROM silver_transaction t JOIN silver_account a ON t.from_account_id = a.account_id
  WHERE t.amount >= 3000 AND t.txn_timestamp >= a.opened_at
    AND t.txn_timestamp <= a.opened_at + INTERVAL 48 HOUR
  GROUP BY a.account_id, a.opened_at HAVING count(*) >= 2
)
"""

HIGH_RISK_CTE = """
high_risk AS (
  SELECT txn_id, from_account_id, merchant_id, merchant_country, amount, txn_timestamp
  FROM silver_transaction
  WHERE from_country = 'GBR' AND merchant_country IN ('NGA', 'RUS', 'BRA', 'VNM', 'UKR') AND amount >= 500
)
"""

DETECTOR_CTES = ",\n".join(c.strip() for c in (VELOCITY_CTE, STRUCTURING_CTE, NEW_ACCOUNT_CTE, HIGH_RISK_CTE))

VELOCITY_SPIKES_SQL = with_silver("SELECT * FROM velocity", VELOCITY_CTE)
STRUCTURING_SQL = with_silver("SELECT * FROM structuring", STRUCTURING_CTE)
NEW_ACCOUNT_ABUSE_SQL = with_silver("SELECT * FROM new_account", NEW_ACCOUNT_CTE)
HIGH_RISK_PAYMENTS_SQL = with_silver("SELECT * FROM high_risk", HIGH_RISK_CTE)

ALERTS_CTES = DETECTOR_CTES + """,
alerts AS (
  SELECT DISTINCT account_id, pattern FROM (
    SELECT from_account_id AS account_id, 'velocity_spikes' AS pattern FROM velocity
    UNION ALL SELECT from_account_id, 'structuring' FROM structuring
    UNION ALL SELECT account_id, 'new_account_abuse' FROM new_account
    UNION ALL SELECT from_account_id, 'high_risk_payments' FROM high_risk
    UNION ALL SELECT unnest(accounts), 'cycles' FROM closed
    UNION ALL SELECT from_account_id, 'high_velocity_pairs' FROM transfer_edges WHERE txn_count >= 5
    UNION ALL SELECT to_account_id, 'high_velocity_pairs' FROM transfer_edges WHERE txn_count >= 5
  )
)
"""

_CYCLE_EXTRA = """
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
"""

FRAUD_ALERTS_SQL = "WITH RECURSIVE" + with_graph("SELECT account_id, pattern FROM alerts",
                                                  _CYCLE_EXTRA.strip() + ",\n" + ALERTS_CTES)[4:]

SCORE_DETECTORS_SQL = "WITH RECURSIVE" + with_graph("""
SELECT p.pattern,
       CAST(coalesce(s.alerted, 0) AS BIGINT) AS alerted, CAST(coalesce(s.labelled, 0) AS BIGINT) AS labelled,
       CAST(coalesce(s.hits, 0) AS BIGINT) AS hits,
       CASE WHEN coalesce(s.alerted, 0) > 0 THEN s.hits / s.alerted END AS precision,
       CASE WHEN coalesce(s.labelled, 0) > 0 THEN s.hits / s.labelled END AS recall
FROM patterns p LEFT JOIN (
  SELECT pattern, count_if(al) AS alerted, count_if(lb) AS labelled, count_if(al AND lb) AS hits
  FROM (SELECT coalesce(a.pattern, l.pattern) AS pattern, a.account_id IS NOT NULL AS al,
               l.account_id IS NOT NULL AS lb
        FROM alerts a FULL OUTER JOIN labelled l ON a.pattern = l.pattern AND a.account_id = l.account_id)
  GROUP BY pattern
) s USING (pattern)
""", _CYCLE_EXTRA.strip() + ",\n" + ALERTS_CTES + """,
patterns AS (
  SELECT * FROM (VALUES ('velocity_spikes', 'velocity_spike'), ('structuring', 'structuring'),
    ('new_account_abuse', 'new_account_exploitation'), ('high_risk_payments', 'cross_border_anomaly'),
    ('cycles', 'circular_ring'), ('high_velocity_pairs', 'high_velocity_pair')) t(pattern, label)
),
flagged_rows AS (
  SELECT split_part(flag_reason, ':', 1) AS label, from_account_id, to_account_id
  FROM silver_transaction WHERE is_flagged
),
labelled AS (
  SELECT DISTINCT p.pattern, x.account_id FROM (
    SELECT label, from_account_id AS account_id FROM flagged_rows
    UNION ALL
    SELECT label, to_account_id FROM flagged_rows
    WHERE label IN ('circular_ring', 'high_velocity_pair') AND to_account_id IS NOT NULL
  ) x JOIN patterns p ON p.label = x.label
)
""")[4:]

TOP_RISK_CUSTOMERS_SQL = with_gold("""
SELECT name, country, total_txn_count, flagged_count, pct_flagged, max_single_txn, avg_amount_30d
FROM gold_customer_features ORDER BY pct_flagged DESC, customer_id LIMIT 15
""")

TOP_RISK_MERCHANTS_SQL = with_gold("""
SELECT name, category, country, risk_tier, total_txns, flagged_txns, flag_rate
FROM gold_merchant_risk ORDER BY flag_rate DESC, merchant_id LIMIT 15
""")

FLAGGED_CUSTOMERS_SQL = with_gold("""
SELECT name, country, total_txn_count, flagged_count, pct_flagged, max_single_txn
FROM gold_customer_features WHERE flagged_count > 0 ORDER BY pct_flagged DESC, customer_id LIMIT 20
""")

FLAGGED_MERCHANTS_SQL = with_gold("""
SELECT name, category, country, risk_tier, total_txns, flagged_txns, flag_rate
FROM gold_merchant_risk WHERE flagged_txns > 0 ORDER BY flag_rate DESC, merchant_id LIMIT 20
""")

MERCHANTS_ABOVE_RATE_SQL = with_gold("""
SELECT merchant_id, name, category, flag_rate, total_txns, flagged_txns
FROM gold_merchant_risk WHERE flag_rate > 15
""")

DORMANT_HIGH_VELOCITY_SQL = with_gold("""
SELECT account_id, customer_id, dormancy_days, balance_velocity, total_amount, last_txn_at
FROM gold_account_features WHERE dormancy_days > 30
""")

VOLUME_BY_COUNTRY_SQL = with_silver("""
SELECT from_country, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM silver_transaction GROUP BY from_country
""")
