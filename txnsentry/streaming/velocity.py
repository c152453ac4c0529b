"""Sliding-window transaction counts per account over the live feed.

A native stateful aggregation: valid messages, one per txn_id within the
watermark, counted per (window, account) on the slide grid.  Append mode
emits a window only once the watermark has passed its end, so every emitted
count is final; state for closed windows is dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnsentry.operators.feed import parse_feed
from txnsentry.streaming.ingest import first_received

OUTPUT_COLUMNS = ("window_start", "window_end", "from_account_id", "txn_count")


def velocity_windows(feed_stream: DataFrame, window: str = "1 hour", slide: str = "5 minutes",
                     more_than: int = 10, delay: str = "1 hour") -> DataFrame:
    """Windows above ``more_than``; on a static feed the same counts are computed in one batch.

    Takes the raw feed or the first copies that ingestion stored.  A stream of
    the raw feed counts any one of the copies that arrive in the same batch, so
    read the stored ones where copies can differ.
    """
    stored = "txn_id" in feed_stream.columns
    valid = feed_stream if stored else parse_feed(feed_stream).filter(F.col("reject_reason").isNull())
    rows = valid.select("txn_id", "from_account_id", "txn_timestamp")
    if feed_stream.isStreaming:
        once = rows.withWatermark("txn_timestamp", delay).dropDuplicatesWithinWatermark(["txn_id"])
    else:
        once = first_received(valid)
    counts = (once.groupBy(F.window("txn_timestamp", window, slide).alias("w"), "from_account_id")
              .agg(F.count(F.lit(1)).alias("txn_count")))
    return counts.filter(F.col("txn_count") > more_than).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "from_account_id", "txn_count")


def stream_velocity(feed_stream: DataFrame, root: str, available_now: bool = True, **params) -> StreamingQuery:
    """Start the window stream writing Parquet under ``root``; its checkpoint lives beside it."""
    out = velocity_windows(feed_stream, **params)
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", os.path.join(root, "_checkpoints", "velocity")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(os.path.join(root, "velocity_windows"))


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "velocity_windows")).select(*OUTPUT_COLUMNS)
