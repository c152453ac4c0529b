"""Reference SQL (DuckDB dialect) for the quality checks and summaries over the raw source tables."""

from __future__ import annotations

from txnsentry.operators.silver_sql import with_silver

FLAG_BREAKDOWN_SQL = """
SELECT flag_reason, count(*) AS count FROM fact_transaction WHERE is_flagged GROUP BY flag_reason
"""

CHECK_UNIQUE_SQL = """
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, count(*) AS occurrences
FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer', 'email', email, count(*) FROM dim_customer WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'dim_merchant', 'merchant_id', merchant_id, count(*) FROM dim_merchant WHERE merchant_id IS NOT NULL
GROUP BY merchant_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_account', 'account_id', account_id, count(*) FROM dim_account WHERE account_id IS NOT NULL
GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_transaction', 'txn_id', txn_id, count(*) FROM fact_transaction WHERE txn_id IS NOT NULL
GROUP BY txn_id HAVING count(*) > 1
"""

VALIDATE_TRANSACTIONS_SQL = """
SELECT txn_id, 'currency' AS check_name, currency AS bad_value FROM fact_transaction
WHERE currency IS NULL OR currency NOT IN ('GBP', 'USD', 'EUR')
UNION ALL
SELECT txn_id, 'timestamp',
       strftime(txn_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')
FROM fact_transaction
WHERE txn_timestamp IS NULL OR txn_timestamp < TIMESTAMPTZ '2026-07-02 00:00:00+00'
   OR txn_timestamp > TIMESTAMPTZ '2026-10-01 00:00:00+00'
"""


def _null_checks(table: str, columns: list[str]) -> list[str]:
    return [f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}" for c in columns]


def _length_checks(table: str, limits: dict[str, int]) -> list[str]:
    return [f"SELECT '{table}', 'length', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {table}"
            for c, n in limits.items()]


def _enum_check(table: str, column: str, allowed: tuple[str, ...]) -> str:
    values = ", ".join(f"'{v}'" for v in allowed)
    return (f"SELECT '{table}', 'enum', '{column}', count(*) FILTER (WHERE {column} NOT IN ({values})) "
            f"FROM {table}")


def _pk_check(table: str, key: str) -> str:
    return (f"SELECT '{table}', 'primary_key', '{key}', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) "
            f"FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})")


def _fk_check(child: str, column: str, parent: str, key: str) -> str:
    return (f"SELECT '{child}', 'foreign_key', '{column}', count(*) FROM {child} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")


_PARTS = (
    _null_checks("dim_customer", ["customer_id", "name", "email", "country", "risk_score", "created_at",
                                  "updated_at"])
    + _null_checks("dim_merchant", ["merchant_id", "name", "category", "country", "risk_tier", "created_at"])
    + _null_checks("dim_account", ["account_id", "customer_id", "account_type", "currency", "balance", "status",
                                   "opened_at"])
    + _null_checks("fact_transaction", ["txn_id", "from_account_id", "amount", "currency", "txn_timestamp",
                                        "channel", "txn_type", "is_flagged"])
    + _length_checks("dim_customer", {"name": 200, "email": 255, "phone": 20, "country": 3})
    + _length_checks("dim_merchant", {"name": 200, "category": 50, "country": 3, "city": 100, "risk_tier": 10})
    + _length_checks("dim_account", {"account_type": 20, "currency": 3, "status": 15})
    + _length_checks("fact_transaction", {"currency": 3, "channel": 20, "txn_type": 20, "flag_reason": 100})
    + [_enum_check("dim_merchant", "risk_tier", ("low", "medium", "high")),
       _enum_check("dim_account", "account_type", ("current", "savings", "credit")),
       _enum_check("dim_account", "status", ("active", "suspended", "closed")),
       _enum_check("fact_transaction", "channel", ("online", "mobile", "atm", "branch", "pos")),
       _enum_check("fact_transaction", "txn_type", ("payment", "transfer", "withdrawal", "deposit")),
       "SELECT 'fact_transaction', 'positive', 'amount', count(*) FILTER (WHERE amount <= 0) FROM fact_transaction",
       _pk_check("dim_customer", "customer_id"), _pk_check("dim_merchant", "merchant_id"),
       _pk_check("dim_account", "account_id"), _pk_check("fact_transaction", "txn_id"),
       "SELECT 'dim_customer', 'unique', 'email', coalesce(sum(n) FILTER (WHERE n > 1), 0) "
       "FROM (SELECT email, count(*) AS n FROM dim_customer WHERE email IS NOT NULL GROUP BY email)",
       _fk_check("dim_account", "customer_id", "dim_customer", "customer_id"),
       _fk_check("fact_transaction", "from_account_id", "dim_account", "account_id"),
       _fk_check("fact_transaction", "to_account_id", "dim_account", "account_id"),
       _fk_check("fact_transaction", "merchant_id", "dim_merchant", "merchant_id")]
)

CHECK_CONSTRAINTS_SQL = ("SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (\n"
                         + "\nUNION ALL\n".join(_PARTS) + "\n)")

LAYER_COUNTS_SQL = with_silver("""
SELECT * FROM (
  SELECT 'silver_customer' AS table_name, count(*) AS row_count FROM silver_customer
  UNION ALL SELECT 'silver_merchant', count(*) FROM silver_merchant
  UNION ALL SELECT 'silver_account', count(*) FROM silver_account
  UNION ALL SELECT 'silver_transaction', count(*) FROM silver_transaction
  UNION ALL SELECT 'total', (SELECT count(*) FROM silver_customer) + (SELECT count(*) FROM silver_merchant)
                            + (SELECT count(*) FROM silver_account) + (SELECT count(*) FROM silver_transaction)
)
""")

SILVER_REJECTS_SQL = with_silver("""
SELECT 'dim_customer' AS source_table, customer_id AS record_id,
       CASE WHEN rn > 1 THEN 'superseded'
            WHEN NOT coalesce(regexp_matches(email, '^[^@]+@[^@]+\\.[^@]+$'), false) THEN 'invalid_email'
            ELSE 'missing_field' END AS reason
FROM c_ranked
WHERE customer_id NOT IN (SELECT customer_id FROM silver_customer)
UNION ALL
SELECT 'dim_merchant', merchant_id,
       CASE WHEN coalesce(risk_tier NOT IN ('low', 'medium', 'high'), true) THEN 'invalid_tier' ELSE 'superseded' END
FROM m_norm WHERE merchant_id NOT IN (SELECT merchant_id FROM silver_merchant)
UNION ALL
SELECT 'dim_account', account_id,
       CASE WHEN coalesce(status NOT IN ('active', 'suspended', 'closed'), true) THEN 'invalid_status'
            ELSE 'unknown_customer' END
FROM a_norm WHERE account_id NOT IN (SELECT account_id FROM silver_account)
UNION ALL
SELECT 'fact_transaction', txn_id, reason FROM (
  SELECT txn_id,
         CASE WHEN rn > 1 THEN 'duplicate_id'
              WHEN NOT coalesce(amount > 0, false) THEN 'non_positive_amount'
              WHEN from_account_id NOT IN (SELECT account_id FROM silver_account) OR from_account_id IS NULL
                THEN 'unknown_sender' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY txn_timestamp DESC NULLS LAST,
               amount DESC NULLS LAST, from_account_id ASC NULLS FIRST, to_account_id ASC NULLS FIRST,
               merchant_id ASC NULLS FIRST, currency ASC NULLS FIRST, channel ASC NULLS FIRST,
               txn_type ASC NULLS FIRST, is_flagged ASC NULLS FIRST, flag_reason ASC NULLS FIRST) AS rn
        FROM fact_transaction)
) WHERE reason IS NOT NULL
""")
