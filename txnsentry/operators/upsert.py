"""Keyed upserts on stored tables without a transactional table format.

An upsert is an anti-join of the existing rows against the new keys plus the
new rows; the result is written to a new path, since a job cannot overwrite
the files it is reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.operators.dedup import keep_first, newest_first
from txnsentry.operators.graph import between_nodes
from txnsentry.sources.schemas import FACT_TRANSACTION


def upsert_nodes(existing: DataFrame, new: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """New rows replace existing rows with the same key; other existing rows stay."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = existing.join(new.select(*keys), keys, "left_anti")
    return kept.unionByName(new.select(*existing.columns))


def upsert_edges(existing: DataFrame, new: DataFrame, nodes: DataFrame, src: str = "from_account_id",
                 dst: str = "to_account_id") -> DataFrame:
    """New edges whose both ends are nodes replace existing edges with the same (src, dst)."""
    written = between_nodes(new, nodes, src, dst)
    return upsert_nodes(existing, written, [src, dst])


def latest_messages(batch: DataFrame, key: str = "txn_id") -> DataFrame:
    """The message received last per key (received_at, then partition, then offset)."""
    ranking = newest_first("received_at") + [-F.col("msg_partition"), -F.col("msg_offset")]
    return keep_first(batch, [key], ranking)


def merge_increment(current: DataFrame, batch: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per id: the batch's latest version where it has one, else one current row.

    ``batch`` holds parsed feed messages (transaction columns plus
    received_at, msg_partition, msg_offset).  Adds ``source`` ('current' or
    'feed').  Merging the same batch again gives the same table.
    """
    cols = list(FACT_TRANSACTION.fieldNames())
    fresh = latest_messages(batch, key).select(*cols).withColumn("source", F.lit("feed"))
    cur = current.select(*cols)
    if "source" in current.columns:
        cur = current.select(*cols, "source")
    else:
        cur = cur.withColumn("source", F.lit("current"))
    cur = keep_first(cur, [key], [], tiebreak=[c for c in cols if c != key])
    return cur.join(fresh.select(key), key, "left_anti").unionByName(fresh)


def replace_transactions(current: DataFrame, batch: DataFrame, key: str = "txn_id") -> DataFrame:
    """As ``merge_increment`` without ``source``, but ids only in ``current`` keep all their rows.

    For tables that are deduplicated afterwards, so that the same copy wins before and after.
    """
    cols = list(FACT_TRANSACTION.fieldNames())
    fresh = latest_messages(batch, key).select(*cols)
    return current.select(*cols).join(fresh.select(key), key, "left_anti").unionByName(fresh)
