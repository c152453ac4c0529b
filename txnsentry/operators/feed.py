"""Reading the live transaction feed: payload parsing, validity and redeliveries.

A message is valid when its payload is exactly one JSON object whose txn_id,
from_account_id, amount (a number or a decimal string) and txn_timestamp
(ISO-8601 with its date) convert.  Absent and null fields both become NULL; extra fields
are ignored.  The same functions serve the batch jobs and the streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.json_text import json_object
from txnsentry.sources.schemas import FACT_TRANSACTION, FEED_PAYLOAD

PAYLOAD_FIELDS = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in FEED_PAYLOAD)
TRANSACTION_COLUMNS = tuple(FACT_TRANSACTION.fieldNames())
REQUIRED_FIELDS = ("txn_id", "from_account_id", "amount", "txn_timestamp")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Message metadata with the raw payload, typed transaction fields and ``reject_reason`` (NULL when valid)."""
    df = feed.withColumn("__p", json_object(F.col("payload"), PAYLOAD_FIELDS))

    def p(name: str) -> Column:
        return F.col(f"__p.{name}")

    typed = [
        p("txn_id").alias("txn_id"),
        p("from_account_id").alias("from_account_id"),
        p("to_account_id").alias("to_account_id"),
        p("merchant_id").alias("merchant_id"),
        p("amount").try_cast("decimal(15,2)").alias("amount"),
        p("currency").alias("currency"),
        F.when(p("txn_timestamp").rlike(r"^\s*\d{4}-\d{2}-\d{2}"), p("txn_timestamp").try_cast("timestamp")).alias("txn_timestamp"),
        p("channel").alias("channel"),
        p("txn_type").alias("txn_type"),
        p("is_flagged").try_cast("boolean").alias("is_flagged"),
        p("flag_reason").alias("flag_reason"),
    ]
    out = df.select("msg_partition", "msg_offset", "received_at", "msg_key", "payload",
                    F.col("__p").isNull().alias("__unreadable"), *typed)
    missing = None
    for name in REQUIRED_FIELDS:
        cond = F.col(name).isNull()
        missing = cond if missing is None else missing | cond
    reason = (F.when(F.col("payload").isNull(), "null_payload")
              .when(F.col("__unreadable"), "malformed_json")
              .when(missing, "bad_field"))
    return out.withColumn("reject_reason", reason).drop("__unreadable")


def valid_messages(feed: DataFrame) -> DataFrame:
    return parse_feed(feed).filter(F.col("reject_reason").isNull()).drop("reject_reason", "payload")


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Messages that cannot be read as a transaction, with the reason."""
    return (parse_feed(feed).filter(F.col("reject_reason").isNotNull())
            .select("msg_partition", "msg_offset", "msg_key", F.col("reject_reason").alias("reason")))
