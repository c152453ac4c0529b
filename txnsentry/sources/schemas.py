"""Declared schemas of the source tables and of the feed payload.

Every field is nullable so that dirty extracts load; the constraints the
source database declares are checked separately (see operators.quality).
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

MONEY = DecimalType(15, 2)
SCORE = DecimalType(5, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DIM_CUSTOMER = _schema(
    ("customer_id", StringType()), ("name", StringType()), ("email", StringType()), ("phone", StringType()),
    ("country", StringType()), ("risk_score", SCORE), ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

DIM_MERCHANT = _schema(
    ("merchant_id", StringType()), ("name", StringType()), ("category", StringType()), ("country", StringType()),
    ("city", StringType()), ("risk_tier", StringType()), ("created_at", TimestampType()),
)

DIM_ACCOUNT = _schema(
    ("account_id", StringType()), ("customer_id", StringType()), ("account_type", StringType()),
    ("currency", StringType()), ("balance", MONEY), ("status", StringType()), ("opened_at", TimestampType()),
    ("closed_at", TimestampType()),
)

FACT_TRANSACTION = _schema(
    ("txn_id", StringType()), ("from_account_id", StringType()), ("to_account_id", StringType()),
    ("merchant_id", StringType()), ("amount", MONEY), ("currency", StringType()),
    ("txn_timestamp", TimestampType()), ("channel", StringType()), ("txn_type", StringType()),
    ("is_flagged", BooleanType()), ("flag_reason", StringType()),
)

# The enriched transactions as they are stored, by day.
SILVER_TRANSACTION = StructType([*FACT_TRANSACTION.fields, *_schema(
    ("from_customer_id", StringType()), ("from_customer_name", StringType()), ("from_country", StringType()),
    ("from_account_type", StringType()), ("to_country", StringType()), ("merchant_name", StringType()),
    ("merchant_category", StringType()), ("merchant_country", StringType()), ("merchant_risk_tier", StringType()),
    ("hour_of_day", IntegerType()), ("day_of_week", IntegerType()), ("txn_date", DateType()),
    ("is_international", BooleanType()), ("amount_bucket", StringType()),
).fields])

TXN_FEED = _schema(
    ("msg_partition", IntegerType()), ("msg_offset", LongType()), ("received_at", TimestampType()),
    ("msg_key", StringType()), ("payload", StringType()),
)

# The live feed comes from one partition, which its messages don't name.
LIVE_FEED = _schema(*((f.name, f.dataType) for f in TXN_FEED if f.name != "msg_partition"))

ASSISTANT_RESPONSES = _schema(
    ("response_id", LongType()), ("asked_at", TimestampType()), ("question", StringType()),
    ("status_code", IntegerType()), ("body", StringType()),
)

GRAPH_RESPONSES = _schema(
    ("response_id", LongType()), ("query_name", StringType()), ("requested_at", TimestampType()),
    ("http_status", IntegerType()), ("body", StringType()),
)

# The feed payload is read as text first so that numbers and decimal strings,
# ISO-8601 times and explicit nulls can all be converted by the job itself.
FEED_PAYLOAD = _schema(
    ("txn_id", StringType()), ("from_account_id", StringType()), ("to_account_id", StringType()),
    ("merchant_id", StringType()), ("amount", StringType()), ("currency", StringType()),
    ("txn_timestamp", StringType()), ("channel", StringType()), ("txn_type", StringType()),
    ("is_flagged", StringType()), ("flag_reason", StringType()),
)

SOURCE_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_merchant": DIM_MERCHANT,
    "dim_account": DIM_ACCOUNT,
    "fact_transaction": FACT_TRANSACTION,
}

ALL_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "txn_feed": TXN_FEED,
    "live_feed": LIVE_FEED,
    "assistant_responses": ASSISTANT_RESPONSES,
    "graph_responses": GRAPH_RESPONSES,
}

# Source tables in load order: parents before children.
SOURCE_ORDER = ("dim_customer", "dim_merchant", "dim_account", "fact_transaction")
