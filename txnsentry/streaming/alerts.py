"""Alerts raised from the live feed, once for each window that has closed.

Reads the first received copies that ingestion has stored.  Windows are counted in Spark's
keyed state, and append mode hands a window on only when the watermark has passed its end, so
an alert is final and its state is dropped.  The file sink commits each micro-batch once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

OUTPUT_COLUMNS = ("pattern", "window_start", "window_end", "account_id", "txn_count", "total_amount", "customer_id",
                  "customer_name", "customer_country")
# Amounts that structuring keeps to: from just below the reporting threshold up to it.
NEAR_THRESHOLD = (9500, 10000)


def _windows(txn: DataFrame, pattern: str, counts: Column, length: str, slide: str, least: int) -> DataFrame:
    """Windows of an account with at least ``least`` transactions that count."""
    # The condition is tied to the event time, so that rows that don't count still move the watermark.
    counted = txn.where(F.when(counts, F.col("txn_timestamp")).isNotNull())
    found = (counted.groupBy(F.window("txn_timestamp", length, slide).alias("w"), F.col("from_account_id").alias("account_id"))
             .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount")))
    return found.where(F.col("txn_count") >= least).select(
        F.lit(pattern).alias("pattern"), F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "account_id", "txn_count", "total_amount")


def alert_windows(first_copies: DataFrame, accounts: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Velocity spikes (over 10 in an hour) and structuring (3 or more near the threshold in a week), with owners.

    On a stream only closed windows are given; on a static table all of them.
    """
    txn = first_copies.select("from_account_id", "amount", "txn_timestamp")
    if txn.isStreaming:
        txn = txn.withWatermark("txn_timestamp", delay)
    low, high = NEAR_THRESHOLD
    found = _windows(txn, "velocity_spikes", F.lit(True), "1 hour", "5 minutes", 11).unionByName(
        _windows(txn, "structuring", (F.col("amount") >= low) & (F.col("amount") < high), "7 days", "1 day", 3))
    owners = accounts.select("account_id", "customer_id", "customer_name", "customer_country")
    return found.join(owners, "account_id", "left").select(*OUTPUT_COLUMNS)


def stream_alerts(first_copies: DataFrame, accounts: DataFrame, root: str, delay: str = "1 hour",
                  available_now: bool = True) -> StreamingQuery:
    """Start the alert stream; it appends to ``fraud_alerts`` under ``root`` and resumes from its checkpoint there."""
    writer = (alert_windows(first_copies, accounts, delay).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", os.path.join(root, "_checkpoints", "alerts")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(os.path.join(root, "fraud_alerts"))


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "fraud_alerts")).select(*OUTPUT_COLUMNS)
