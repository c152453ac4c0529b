"""Reference SQL (DuckDB dialect) for the silver tables.

Written independently of the DataFrame code, over the raw source tables
registered as views under their own names, and used by the tests to check
the Spark results.  Surviving duplicates are chosen by the same documented
ranking: newest time (NULL last), then the smallest id; for transactions the
latest time, the largest amount, then the remaining columns ascending.
"""

from __future__ import annotations


def half_up_double(expr: str, places: int) -> str:
    """Round a double half-up on its shortest decimal text, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {places}) AS DOUBLE)"


def mean_cents(col: str, precision: int = 16) -> str:
    """Mean of a positive 2-place decimal, held to 6 places and then rounded half-up to 2."""
    s = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    q6 = f"((2 * {s} * 10000 + {n}) // (2 * {n}))"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST((2 * {q6} + 10000) // 20000 AS DECIMAL(38,0)) / 100 "
            f"AS DECIMAL({precision},2)) END")


SILVER_CTES = r"""
c_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at DESC NULLS LAST, customer_id) AS rn
  FROM dim_customer
),
silver_customer AS (
  SELECT customer_id, name, email, phone, upper(trim(country, ' ')) AS country,
         CASE WHEN risk_score < 0 THEN 0.0::DOUBLE
              WHEN risk_score > 100 THEN 100.0::DOUBLE
              ELSE CAST(risk_score AS DOUBLE) END AS risk_score,
         created_at, updated_at
  FROM c_ranked
  WHERE rn = 1 AND regexp_matches(email, '^[^@]+@[^@]+\.[^@]+$')
    AND name IS NOT NULL AND email IS NOT NULL AND upper(trim(country, ' ')) IS NOT NULL
),
m_norm AS (
  SELECT merchant_id, name, lower(trim(category, ' ')) AS category, upper(trim(country, ' ')) AS country,
         city, lower(trim(risk_tier, ' ')) AS risk_tier, created_at
  FROM dim_merchant
),
silver_merchant AS (
  SELECT merchant_id, name, category, country, city, risk_tier, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY name, country ORDER BY created_at DESC NULLS LAST, merchant_id) AS rn
    FROM m_norm WHERE risk_tier IN ('low', 'medium', 'high')
  ) WHERE rn = 1
),
a_norm AS (
  SELECT account_id, customer_id, account_type, currency, balance, lower(trim(status, ' ')) AS status,
         opened_at, closed_at
  FROM dim_account
),
silver_account AS (
  SELECT a.account_id, a.customer_id, a.account_type, a.currency, a.balance,
         CASE WHEN a.status = 'closed' AND a.closed_at IS NULL THEN 'active' ELSE a.status END AS status,
         a.opened_at, a.closed_at, c.name AS customer_name, c.country AS customer_country
  FROM a_norm a JOIN silver_customer c ON a.customer_id = c.customer_id
  WHERE a.status IN ('active', 'suspended', 'closed')
),
t_dedup AS (
  SELECT txn_id, from_account_id, to_account_id, merchant_id, amount, currency, txn_timestamp, channel,
         txn_type, is_flagged, flag_reason
  FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY txn_timestamp DESC NULLS LAST,
             amount DESC NULLS LAST, from_account_id ASC NULLS FIRST, to_account_id ASC NULLS FIRST,
             merchant_id ASC NULLS FIRST, currency ASC NULLS FIRST, channel ASC NULLS FIRST,
             txn_type ASC NULLS FIRST, is_flagged ASC NULLS FIRST, flag_reason ASC NULLS FIRST) AS rn
    FROM fact_transaction
  ) WHERE rn = 1
),
silver_transaction AS (
  SELECT t.*, s.customer_id AS from_customer_id, s.customer_name AS from_customer_name,
         s.customer_country AS from_country, s.account_type AS from_account_type,
         r.customer_country AS to_country, m.name AS merchant_name, m.category AS merchant_category,
         m.country AS merchant_country, m.risk_tier AS merchant_risk_tier,
         CAST(hour(t.txn_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
         CAST(dayofweek(t.txn_timestamp AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
         CAST(t.txn_timestamp AT TIME ZONE 'UTC' AS DATE) AS txn_date,
         CASE WHEN m.country IS NOT NULL THEN coalesce(s.customer_country <> m.country, false)
              WHEN r.customer_country IS NOT NULL THEN coalesce(s.customer_country <> r.customer_country, false)
              ELSE false END AS is_international,
         CASE WHEN t.amount < 50 THEN 'micro' WHEN t.amount < 500 THEN 'small'
              WHEN t.amount < 5000 THEN 'medium' WHEN t.amount < 10000 THEN 'large'
              ELSE 'xlarge' END AS amount_bucket
  FROM t_dedup t
  JOIN silver_account s ON t.from_account_id = s.account_id
  LEFT JOIN silver_account r ON t.to_account_id = r.account_id
  LEFT JOIN silver_merchant m ON t.merchant_id = m.merchant_id
  WHERE t.amount > 0
)
"""


def with_silver(body: str, extra_ctes: str = "") -> str:
    """A full statement: the silver CTEs, optional further CTEs, then ``body``."""
    ctes = SILVER_CTES.strip()
    if extra_ctes.strip():
        ctes += ",\n" + extra_ctes.strip()
    return f"WITH\n{ctes}\n{body.strip()}\n"


SILVER_CUSTOMER_SQL = with_silver("SELECT * FROM silver_customer")
SILVER_MERCHANT_SQL = with_silver("SELECT * FROM silver_merchant")
SILVER_ACCOUNT_SQL = with_silver("SELECT * FROM silver_account")
SILVER_TRANSACTION_SQL = with_silver("SELECT * FROM silver_transaction")
