"""Streaming ingestion of the live transaction feed.

Each micro-batch: parse payloads against the declared schema; quarantine the
messages that do not convert; keep the first received copy of every txn_id
(received_at, then partition, then offset), dropping ids already ingested by
an earlier batch within ``delay`` of reception; append these with their raw
payload to a bronze table with lineage; enrich them exactly like silver transactions and
append them to the output table.

Every batch writes into folders named by its batch id, replacing what a
replayed batch may have left, so a restart from the checkpoint neither loses
nor repeats rows.  Earlier output is looked up only for the reception window
``delay`` wide, which bounds the work per batch.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnsentry.operators.dedup import keep_first
from txnsentry.operators.detectors import parse_seconds
from txnsentry.operators.feed import parse_feed
from txnsentry.operators.silver import enrich_transactions
from txnsentry.sources.layers import add_lineage, write_layer
from txnsentry.sources.schemas import FACT_TRANSACTION, LIVE_FEED, TXN_FEED

OUTPUT_COLUMNS = ("txn_id", "from_account_id", "to_account_id", "merchant_id", "amount", "currency",
                  "txn_timestamp", "channel", "txn_type", "is_flagged", "flag_reason", "received_at",
                  "from_customer_id", "from_country", "to_country", "merchant_country", "hour_of_day",
                  "is_international", "amount_bucket")


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files with the declared message schema."""
    reader = spark.readStream.schema(TXN_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_live_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The live feed as a stream, with its one partition numbered 0."""
    reader = spark.readStream.schema(LIVE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).withColumn("msg_partition", F.lit(0)).select(*TXN_FEED.fieldNames())


def first_received(valid: DataFrame) -> DataFrame:
    """One message per txn_id: the earliest received_at, then the lowest partition and offset."""
    ranking = [F.col("received_at").isNull(), F.unix_micros("received_at"), F.col("msg_partition"),
               F.col("msg_offset")]
    return keep_first(valid, ["txn_id"], ranking)


class FeedIngestor:
    """The per-batch function of the ingestion stream; without ``accounts`` it stops at the bronze table."""

    def __init__(self, accounts: DataFrame | None, merchants: DataFrame | None, root: str, delay_seconds: int):
        self.accounts = accounts
        self.merchants = merchants
        self.root = root
        self.delay_seconds = delay_seconds

    def path(self, table: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.root, table)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def _earlier_ids(self, spark: SparkSession, batch_id: int, since) -> DataFrame | None:
        if batch_id == 0 or since is None:
            return None
        done = spark.read.parquet(self.path("bronze_txn_feed"))  # holds every first copy, whatever its amount
        lo = since - dt.timedelta(seconds=self.delay_seconds)
        return (done.filter((F.col("batch_id") < batch_id) & (F.col("received_at") >= F.lit(lo)))
                .select("txn_id"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_feed(batch).persist()
        try:
            rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(
                "msg_partition", "msg_offset", "msg_key", F.col("reject_reason").alias("reason"))
            write_layer(rejects, self.path("feed_quarantine", batch_id))

            valid = parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
            first = first_received(valid)
            since = valid.agg(F.min("received_at")).first()[0]
            earlier = self._earlier_ids(spark, batch_id, since)
            if earlier is not None:
                first = first.join(earlier, "txn_id", "left_anti")
            first = first.persist()

            now = dt.datetime.now(dt.timezone.utc)
            bronze = add_lineage(first, "txn_feed", str(batch_id), now)
            write_layer(bronze, self.path("bronze_txn_feed", batch_id))

            if self.accounts is not None:
                txn_cols = list(FACT_TRANSACTION.fieldNames())
                base = first.select(*txn_cols, "received_at").filter(F.col("amount") > 0)
                enriched = enrich_transactions(base, self.accounts, self.merchants, keep=("received_at",))
                write_layer(enriched.select(*OUTPUT_COLUMNS), self.path("stream_transactions", batch_id))
            first.unpersist()
        finally:
            parsed.unpersist()


def stream_ingest(feed_stream: DataFrame, accounts: DataFrame | None, merchants: DataFrame | None, root: str,
                  delay="1 hour", available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingestion stream; its checkpoint lives under ``root``."""
    ingest = FeedIngestor(accounts, merchants, root, parse_seconds(delay))
    writer = (feed_stream.writeStream.foreachBatch(ingest)
              .option("checkpointLocation", os.path.join(root, "_checkpoints", "ingest")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "stream_transactions")).select(*OUTPUT_COLUMNS)


def read_first_copies_stream(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table that ingestion writes under ``root``, as a stream for the jobs that follow it."""
    path = os.path.join(root, "bronze_txn_feed")
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
