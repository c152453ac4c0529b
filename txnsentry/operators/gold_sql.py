"""Reference SQL (DuckDB dialect) for the gold tables at the default as-of instant
(2026-10-01 00:00 UTC), written directly from the transaction rows."""

from __future__ import annotations

from txnsentry.operators.silver_sql import half_up_double, mean_cents, with_silver

# Look-back starts for as_of 2026-10-01: midnight UTC 1, 7 and 30 days before.
IN_1 = "txn_timestamp > TIMESTAMPTZ '2026-09-30 00:00:00+00'"
IN_7 = "txn_timestamp > TIMESTAMPTZ '2026-09-24 00:00:00+00'"
IN_30 = "txn_timestamp > TIMESTAMPTZ '2026-09-01 00:00:00+00'"
AS_OF_DATE = "DATE '2026-10-01'"

GOLD_CUSTOMER_CTE = f"""
gold_customer_features AS (
  SELECT f.*, c.name, c.country, c.risk_score FROM (
    SELECT from_customer_id AS customer_id,
           CAST(count(*) AS BIGINT) AS total_txn_count,
           CAST(count_if(coalesce({IN_1}, false)) AS BIGINT) AS txn_count_24h,
           CAST(count_if(coalesce({IN_7}, false)) AS BIGINT) AS txn_count_7d,
           CAST(count_if(coalesce({IN_30}, false)) AS BIGINT) AS txn_count_30d,
           {mean_cents("amount")} AS avg_amount,
           {mean_cents(f"CASE WHEN {IN_30} THEN amount END")} AS avg_amount_30d,
           {half_up_double("stddev_samp(amount)", 2)} AS stddev_amount,
           {half_up_double(f"stddev_samp(CASE WHEN {IN_30} THEN amount END)", 2)} AS stddev_amount_30d,
           CAST(max(amount) AS DECIMAL(16,2)) AS max_single_txn,
           CAST(min(amount) AS DECIMAL(16,2)) AS min_single_txn,
           CAST(count(DISTINCT merchant_id) AS BIGINT) AS unique_merchants_total,
           CAST(count(DISTINCT CASE WHEN {IN_7} THEN merchant_id END) AS BIGINT) AS unique_merchants_7d,
           CAST(count_if(coalesce(is_flagged, false)) AS BIGINT) AS flagged_count,
           {half_up_double("count_if(coalesce(is_flagged, false)) / count(*) * 100", 2)} AS pct_flagged,
           CAST(count_if(coalesce(is_international, false)) AS BIGINT) AS international_txn_count,
           {half_up_double("avg(hour_of_day)", 1)} AS avg_txn_hour
    FROM silver_transaction GROUP BY from_customer_id
  ) f JOIN silver_customer c USING (customer_id)
)
"""

GOLD_ACCOUNT_CTE = f"""
acct_rows AS (
  SELECT from_account_id AS account_id,
         CAST(count(*) AS BIGINT) AS total_txn_count,
         CAST(sum(amount) AS DECIMAL(26,2)) AS total_amount,
         {mean_cents("amount")} AS avg_txn_amount,
         max(txn_timestamp) AS last_txn_at,
         min(txn_timestamp) AS first_txn_at,
         {half_up_double("count_if(coalesce(hour_of_day >= 22 OR hour_of_day < 6, false)) / count(*) * 100", 2)} AS night_txn_pct
  FROM silver_transaction GROUP BY from_account_id
),
acct_days AS (
  SELECT account_id, {mean_cents("day_amount", 26)} AS avg_daily_volume,
         CAST(max(day_amount) AS DECIMAL(26,2)) AS max_daily_volume
  FROM (SELECT from_account_id AS account_id, txn_date, sum(amount) AS day_amount
        FROM silver_transaction GROUP BY from_account_id, txn_date)
  GROUP BY account_id
),
acct_spans AS (
  SELECT *,
         CAST(date_diff('day', CAST(last_txn_at AT TIME ZONE 'UTC' AS DATE), {AS_OF_DATE}) AS INTEGER)
           AS dormancy_days,
         CAST(date_diff('day', CAST(first_txn_at AT TIME ZONE 'UTC' AS DATE),
                        CAST(last_txn_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS active_span_days
  FROM acct_rows
),
gold_account_features AS (
  SELECT r.account_id, r.total_txn_count, r.total_amount, r.avg_txn_amount, r.last_txn_at, r.first_txn_at,
         r.night_txn_pct, r.dormancy_days, r.active_span_days,
         CAST(CASE WHEN r.active_span_days > 0
                   THEN CAST((2 * CAST(r.total_amount * 100 AS HUGEINT) + r.active_span_days)
                             // (2 * r.active_span_days) AS DECIMAL(38,0)) / 100
                   ELSE r.total_amount END AS DECIMAL(27,2)) AS balance_velocity,
         d.avg_daily_volume, d.max_daily_volume,
         a.customer_id, a.account_type, a.currency, a.balance, a.status
  FROM acct_spans r JOIN acct_days d USING (account_id) JOIN silver_account a USING (account_id)
)
"""

GOLD_PAIRS_CTE = f"""
gold_transaction_pairs AS (
  SELECT from_account_id, to_account_id,
         CAST(count(*) AS BIGINT) AS txn_count,
         CAST(sum(amount) AS DECIMAL(26,2)) AS total_amount,
         {mean_cents("amount")} AS avg_amount,
         CAST(min(amount) AS DECIMAL(16,2)) AS min_amount,
         CAST(max(amount) AS DECIMAL(16,2)) AS max_amount,
         min(txn_timestamp) AS first_txn,
         max(txn_timestamp) AS last_txn,
         CAST(max(CAST(is_flagged AS INTEGER)) AS INTEGER) AS has_flagged_txn
  FROM silver_transaction WHERE to_account_id IS NOT NULL
  GROUP BY from_account_id, to_account_id
)
"""

GOLD_MERCHANT_CTE = f"""
gold_merchant_risk AS (
  SELECT f.*, m.name, m.category, m.country, m.risk_tier FROM (
    SELECT merchant_id,
           CAST(count(*) AS BIGINT) AS total_txns,
           CAST(count_if(coalesce(is_flagged, false)) AS BIGINT) AS flagged_txns,
           {half_up_double("count_if(coalesce(is_flagged, false)) / count(*) * 100", 2)} AS flag_rate,
           CAST(count(DISTINCT from_customer_id) AS BIGINT) AS unique_customers,
           {mean_cents("amount")} AS avg_txn_amount,
           {half_up_double("stddev_samp(amount)", 2)} AS stddev_txn_amount,
           CAST(max(amount) AS DECIMAL(16,2)) AS max_txn_amount,
           CAST(sum(amount) AS DECIMAL(26,2)) AS total_volume
    FROM silver_transaction WHERE merchant_id IS NOT NULL GROUP BY merchant_id
  ) f JOIN silver_merchant m USING (merchant_id)
)
"""

GOLD_CTES = ",\n".join(c.strip() for c in (GOLD_CUSTOMER_CTE, GOLD_ACCOUNT_CTE, GOLD_PAIRS_CTE,
                                           GOLD_MERCHANT_CTE))


def with_gold(body: str, extra_ctes: str = "") -> str:
    ctes = GOLD_CTES
    if extra_ctes.strip():
        ctes += ",\n" + extra_ctes.strip()
    return with_silver(body, ctes)


GOLD_CUSTOMER_FEATURES_SQL = with_gold("SELECT * FROM gold_customer_features")
GOLD_ACCOUNT_FEATURES_SQL = with_gold("SELECT * FROM gold_account_features")
GOLD_TRANSACTION_PAIRS_SQL = with_gold("SELECT * FROM gold_transaction_pairs")
GOLD_MERCHANT_RISK_SQL = with_gold("SELECT * FROM gold_merchant_risk")

ACCOUNT_ACTIVITY_SQL = with_silver(f"""
SELECT from_account_id, txn_count,
       CAST((2 * peak * 10000 + txn_count) // (2 * txn_count) AS DOUBLE) / 100 AS peak_hour_pct,
       active_days,
       CAST((2 * txn_count * 100 + active_days) // (2 * active_days) AS DOUBLE) / 100 AS avg_daily_txn_count
FROM (
  SELECT from_account_id, CAST(count(*) AS BIGINT) AS txn_count,
         CAST(count(DISTINCT txn_date) AS BIGINT) AS active_days,
         (SELECT max(n) FROM (SELECT count(*) AS n FROM silver_transaction s2
                              WHERE s2.from_account_id = s.from_account_id AND s2.txn_timestamp IS NOT NULL
                              GROUP BY s2.hour_of_day)) AS peak
  FROM silver_transaction s WHERE txn_timestamp IS NOT NULL GROUP BY from_account_id
)
""")
